"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document and a
sample for the remaining 0.4. For that sample each document has an inclusion probability p and a uniform
draw u, and is ranked by u / (1 - u) divided by p / (1 - p). The sample size is fixed in advance,
in the same unit as the targets, and filled in rank order. With a size of 1 per document this reduces
to classic fixed-size sampling.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sitetally.llm.frames import store, unwrap_rows, wrap_rows
from sitetally.operators.joins import Salt, lookup
from sitetally.operators.ordering import with_prefix_sums
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

# Quantize preferences to this many steps, so their sums are exact and reruns are deterministic.
_STEPS = 1024

# Maps a document's columns (as a struct) and its size to a score from 0 to 1.
PreferenceFn = Callable[[Column, Column], Column] | None


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    preference: PreferenceFn = None,
    share: float = 1.0,
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    The budget, `share` times the total size, is split by the `source` and `weight` columns of `weights`.
    Each target is capped at `most_copies` times its source's size; the excess is redistributed by weight
    to the other sources, up to their caps. Each source's output is within half a document of its target.

    `preference` raises a document's inclusion probability in proportion to how far its score exceeds the
    source mean. The draw is a hash of id, size and `seed`, so results are deterministic under any partitioning.
    Rows with the same id, size and preference tie, and are included or excluded together. A null
    source is treated like any other. Documents get no copies if their size is null, zero or negative,
    or their source has no positive weight. Duplicate weight rows are summed. Empty input gives empty output.
    """
    allocated = _allocate_copies(
        docs, weights, size, preference, share, most_copies, seed
    )
    return unwrap_rows(
        allocated,
        {name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    preference: PreferenceFn = None,
    share: float = 1.0,
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated as many times as `allocate_copies` specifies.

    Rows are shuffled into a seeded random order, so sources are interleaved and copies are spread out.
    """
    allocated = _allocate_copies(
        docs, weights, size, preference, share, most_copies, seed
    )
    exploded = allocated.withColumn(
        "copy", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )
    with_sort_key = exploded.select("row", xxhash64("draw", "copy").alias("place"))
    return unwrap_rows(
        with_sort_key.repartition("place").sortWithinPartitions("place"), {}
    )


def _allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    preference: PreferenceFn,
    share: float,
    most_copies: int,
    seed: int,
) -> DataFrame:
    if share < 0 or most_copies < 1:
        raise ValueError("share must not be negative, and most_copies at least 1")
    rows = wrap_rows(docs, "source", greatest(size.cast("long"), lit(0)).alias("size"))
    preference_score = preference(col("row"), col("size")) if preference else lit(0)
    rows = rows.withColumns(
        {
            "liking": F.round(
                least(greatest(preference_score, lit(0)), lit(1)) * _STEPS
            ).cast("long"),
            "draw": (
                shiftrightunsigned(xxhash64("row.doc_id", "size", lit(seed)), 12) + 0.5
            )
            / 2**52,
        }
    )
    output_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        doc_metadata = store(rows.drop("row"))
        sources = store(_with_targets(doc_metadata, weights, share, most_copies))
        sampling_plan = store(
            lookup(
                sources,
                _find_cutoff_ranks(doc_metadata, sources),
                "source",
                nulls_match=True,
            ),
            output_folder,
        )
    sampled = coalesce(_sampling_rank() <= col("last_rank"), lit(False)).cast("long")
    copies = when(col("size") > 0, col("certain") + sampled).otherwise(0)
    return _join_on_source(rows, sampling_plan).withColumn("copies", copies)


def _with_targets(
    doc_metadata: DataFrame, weights: DataFrame, share: float, most_copies: int
) -> DataFrame:
    """Compute each source's size, `target`, guaranteed copies (`certain`), size to sample (`rest`) and mean preference."""
    mean_preference = expr("try_divide(sum(size * liking), sum(size)) AS mean_liking")
    source_sizes = doc_metadata.groupBy("source").agg(
        F.sum("size").alias("source_size"), mean_preference
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    limit = when(isnotnull("weight"), col("source_size") * most_copies).otherwise(0)
    sources = store(
        lookup(source_sizes, source_weights, "source", nulls_match=True).withColumn(
            "limit", limit
        )
    )

    # Water-filling: raise the size per unit of weight until uncapped sources absorb the excess from capped ones.
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("limit") <= zeroifnull("weight") * level
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, col("limit")).otherwise(0)
        )
        n_capped, next_level = sources.agg(
            count_if(is_capped),
            remaining_budget / F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            break
        level = max(level, next_level)
        prev_n_capped = n_capped

    return (
        sources.withColumn("target", least("limit", zeroifnull("weight") * level))
        .withColumn("certain", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("rest", expr("target - certain * source_size"))
        .drop("weight", "limit")
    )


def _find_cutoff_ranks(doc_metadata: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the rank at which each source's sample is full. Skewed sources are sorted and summed across partitions."""
    ranked = (
        _join_on_source(doc_metadata.filter("size > 0"), sources)
        .withColumn("rank", _sampling_rank())
        .filter("rank IS NOT NULL")
    )
    size_by_rank = ranked.groupBy("source", "rest", "rank").agg(
        F.sum("size").alias("size")
    )
    within_budget = with_prefix_sums(
        size_by_rank, {"before": "size"}, ["rank"], ["source"]
    ).filter("before + size / 2 <= rest")
    return within_budget.groupBy("source").agg(F.max("rank").alias("last_rank"))


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup(rows, sources, "source", salt=Salt("draw"), nulls_match=True)


def _sampling_rank() -> Column:
    """Return the Pareto rank: the draw's odds divided by the inclusion odds, or null if there is nothing to sample.

    Inclusion probabilities stay between 0 and 1, and their size-weighted sum equals the source's `rest`.
    """
    rate = try_divide("rest", "source_size")
    inclusion_prob = (
        rate + least(rate, 1 - rate) * (col("liking") - col("mean_liking")) / _STEPS
    )
    return try_divide(
        col("draw") / (1 - col("draw")), try_divide(inclusion_prob, 1 - inclusion_prob)
    )
