"""An exact n-gram Jaccard self-join using vertical partitioning (Rong et al. 2017).

The global shingle order is partitioned into fragments, which splits every set into segments. A pair's
overlap is computed per fragment and summed, so no task needs two complete sets.

Prefix and positional filters generate candidates with no false negatives: similar sets must share one
of their rarest shingles, their *prefix*, and enough shingles must follow it in both (Xiao et al. 2008).
Sets that share a prefix shingle form a *bucket*. Buckets are processed in passes: a few pivots are
compared with the members outside their component, then removed. A bucket is resolved once its members
are in one component, so a cluster of n near-duplicates takes about n comparisons, not n * n / 2.

Texts from the same template share buckets without matching. Their outlines, which bound the overlap per
fragment, prune such pairs in the bucket join, before they are materialized. No pair is compared twice.
"""

from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from sitetally.llm.components import connected_components
from sitetally.llm.frames import ROW_KEY_COLUMNS, row_key, store, unwrap_rows, wrap_rows
from sitetally.llm.segments import (
    segment_sets,
    compute_fragment_boundaries,
    overlap_upper_bound,
)
from sitetally.llm.shingles import build_ordered_sets
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.operators.ordering import top_n_per_group
from sitetally.operators.skew import HotKeys
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope
from sitetally.sinks.tables import create_empty_df

# Number of pivots per bucket in the first passes and in all later ones.
_FIRST_PIVOTS, _LATER_PIVOTS = (1, 32), 512


def jaccard_groups(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `component_size` per input row.

    A document's set is its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter
    text is a single shingle. Two documents share an edge if their intersection is at least `percent`
    percent of their union. `component_id` is the smallest id in the connected component, and
    `component_size` is its row count. Shingles are compared by hashes of 56 bits or more.

    A null or blank text has an empty set and matches nothing. Every row is a separate document, so
    repeated rows are duplicates. A null id is never the smallest unless all are null. Other columns
    are ignored. Empty input yields empty output.
    """
    members = _assign_components(docs, shingle_words, percent, fragments)
    return members.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Keep exactly one unchanged row per `jaccard_groups` component: the one with the smallest id.

    Rows with the same id and text are deduplicated even if the text is empty.
    """
    members = _assign_components(docs, shingle_words, percent, fragments)
    canonical_keys = members.filter("first.key = key AND first.tag = tag").select(
        *ROW_KEY_COLUMNS
    )
    return unwrap_rows(
        wrap_rows(docs, *row_key())
        .join(canonical_keys, ROW_KEY_COLUMNS, "left_semi")
        .dropDuplicates(ROW_KEY_COLUMNS),
        {},
    )


def jaccard_pairs(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity edges behind `jaccard_groups` and the mapping from documents to sets.

    The first DataFrame has `set_id`, a greater `other_set_id` and `jaccard` for every edge between two
    distinct sets. The second has `doc_id` and `set_id` (null for an empty set) for every input row.
    Exact duplicates share a set and add no edges, but n near-duplicates produce up to n * n / 2 edges.
    """
    pairs_folder = create_scratch_folder(docs.sparkSession)
    members_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        rows, canonical_nodes = _deduplicate_sets(
            docs, shingle_words, percent, fragments
        )
        edges, _ = _find_similarity_edges(
            rows, canonical_nodes, percent, fragments, skip_connected=False
        )
        set_edges = lookup(
            edges, canonical_nodes.toDF("node_set", "node"), "node", salt=Salt("pivot")
        )
        set_edges = lookup(
            set_edges,
            canonical_nodes.toDF("pivot_set", "pivot"),
            "pivot",
            salt=Salt("node", keys_in=edges),
        )
        endpoints = (
            "least(node_set, pivot_set) AS set_id",
            "greatest(node_set, pivot_set) AS other_set_id",
        )
        members = rows.selectExpr(
            "doc_id", "if(n_shingles > 0, digest, NULL) AS set_id"
        )
        return store(
            set_edges.selectExpr(*endpoints, "jaccard").distinct(), pairs_folder
        ), store(members, members_folder)


def _deduplicate_sets(
    docs: DataFrame, shingle_words: int, percent: int, fragments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `build_ordered_sets` rows and the lowest `node` per `digest`. Only those nodes enter the join."""
    if shingle_words < 1 or fragments < 1 or not 0 < percent <= 100:
        raise ValueError(
            "needs a word per shingle, a fragment, and a percentage from 1 to 100"
        )
    rows = build_ordered_sets(docs, shingle_words, percent)
    return rows, store(
        rows.filter("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"))
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, percent: int, fragments: int
) -> DataFrame:
    output_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        rows, canonical_nodes = _deduplicate_sets(
            docs, shingle_words, percent, fragments
        )
        _, roots = _find_similarity_edges(
            rows, canonical_nodes, percent, fragments, skip_connected=True
        )
        set_roots = canonical_nodes.join(roots, "node", "left").selectExpr(
            "digest", "coalesce(root, node) AS root"
        )
        members = lookup(rows.drop("shared"), set_roots, "digest", salt=Salt("node"))
        members = store(
            members.withColumn("root", coalesce("root", "node")).drop("digest")
        )
        canonical_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY_COLUMNS)
        ).alias("first")
        components = members.groupBy("root").agg(
            canonical_doc, count("*").alias("component_size")
        )
        return store(
            lookup(members, components, "root", salt=Salt("node")), output_folder
        )


def _find_similarity_edges(
    rows: DataFrame,
    canonical_nodes: DataFrame,
    percent: int,
    fragments: int,
    *,
    skip_connected: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges found among `canonical_nodes` and, with `skip_connected`, the graph's `connected_components`."""
    sets = rows.filter("shared IS NOT NULL").selectExpr(
        "node", "n_shingles AS size", "shared"
    )
    prefix = expr(
        f"slice(shared, 1, size(shared) - ({percent} * size + 99) div 100 + 1)"
    )
    prefixes = sets.select(
        "node", "size", size("shared").alias("n_shared"), prefix.alias("prefix")
    )
    postings = store(
        prefixes.join(canonical_nodes.select("node"), "node", "left_semi")
        .select(
            "node", "size", "n_shared", posexplode("prefix").alias("place", "shingle")
        )
        .selectExpr(
            "shingle", "node", "size", "n_shared - place AS rest", "node AS root"
        )
    )
    bucket_salt = Salt("node", HotKeys(postings, ["shingle"]))
    postings = _filter_unresolved_buckets(postings, bucket_salt, percent)
    candidate_sets = sets.join(postings.select("node").distinct(), "node", "left_semi")
    segmented = store(
        segment_sets(candidate_sets, compute_fragment_boundaries(sets, fragments))
    )
    segments = segmented.select(
        "node", posexplode("segments").alias("fragment", "segment")
    ).filter("size(segment) > 0")
    edges = create_empty_df(rows.sparkSession, "node long, pivot long, jaccard double")
    roots = create_empty_df(rows.sparkSession, "node long, root long")
    compared_pairs = []
    for n_pivots in chain(_FIRST_PIVOTS, repeat(_LATER_PIVOTS)):
        if postings.isEmpty():
            return edges, roots
        # Prefer nodes outside `usual_root`, since removing them resolves the bucket, then the likeliest matches.
        order = [
            col("root") == col("usual_root"),
            desc(col("rest") / col("size")),
            "node",
        ]
        pivots = store(top_n_per_group(postings, "turn", n_pivots, order, ["shingle"]))
        # With one pivot a bucket has fewer pairs than members, and outlines would cost more than they save.
        outlines = segmented.select("node", "outline") if n_pivots > 1 else None
        candidates = _generate_candidates(
            postings, pivots, outlines, bucket_salt, fragments, percent
        )
        compared_pairs.append(store(_select_new_pairs(candidates, compared_pairs)))
        new_edges = store(_similar(compared_pairs[-1], segments, fragments, percent))
        edges = edges.union(new_edges)
        remaining = postings.join(pivots, ["shingle", "node"], "left_anti").drop(
            "usual_root"
        )
        if skip_connected and not new_edges.isEmpty():
            roots = connected_components(new_edges.drop("jaccard").union(roots))
            remaining = (
                remaining.drop("root")
                .join(roots, "node", "left")
                .withColumn("root", coalesce("root", "node"))
            )
        postings = _filter_unresolved_buckets(store(remaining), bucket_salt, percent)


def _filter_unresolved_buckets(
    postings: DataFrame, salt: Salt, percent: int
) -> DataFrame:
    """Keep postings that could still connect two components, adding `usual_root`, a random bucket member's root."""
    sampled_root = min_by("root", xxhash64("node")).alias("usual_root")
    has_multiple_roots = (F.min("root") != F.max("root")).alias("mixed")
    # The smaller set of a similar pair must have enough remaining shingles to match a set of its own size.
    min_size = F.min(
        when(_meets_threshold(col("rest"), 2 * col("size"), percent), col("size"))
    ).alias("least")
    buckets = postings.groupBy("shingle").agg(
        sampled_root, has_multiple_roots, min_size, F.max("rest").alias("most")
    )
    members = lookup(
        postings,
        buckets.filter("mixed AND least IS NOT NULL"),
        "shingle",
        "inner",
        salt=salt,
    )
    can_match = _meets_threshold(
        least("rest", "most"), col("size") + col("least"), percent
    )
    return store(members.filter(can_match).drop("mixed", "least", "most"))


def _generate_candidates(
    postings: DataFrame,
    pivots: DataFrame,
    outlines: DataFrame | None,
    salt: Salt,
    fragments: int,
    percent: int,
) -> DataFrame:
    """Pair postings with pivots, bounding overlap by the shingles remaining from a pair's first common shingle."""
    total_size = col("size") + col("pivot.size")
    pivot_columns = ["node", "size", "rest", "root"]
    can_match = (col("root") != col("pivot.root")) & _meets_threshold(
        least("rest", "pivot.rest"), total_size, percent
    )
    if outlines is not None:
        postings, pivots = (
            lookup(side, outlines, "node", "inner") for side in (postings, pivots)
        )
        can_match &= _meets_threshold(
            overlap_upper_bound("outline", "pivot.outline", fragments),
            total_size,
            percent,
        )
        pivot_columns.append("outline")
    candidates = lookup(
        postings,
        pivots.select("shingle", struct(*pivot_columns).alias("pivot")),
        "shingle",
        "inner",
        salt=salt,
    )
    return candidates.filter(can_match).select(
        "node", col("pivot.node").alias("pivot"), total_size.alias("sizes")
    )


def _select_new_pairs(
    candidates: DataFrame, compared_pairs: list[DataFrame]
) -> DataFrame:
    """Deduplicate unordered candidate pairs across buckets and exclude those compared in earlier passes."""
    endpoints = least("node", "pivot").alias("low"), greatest("node", "pivot").alias(
        "high"
    )
    pairs = candidates.groupBy(*endpoints).agg(
        F.min("pivot").alias("pivot"), F.min("sizes").alias("sizes")
    )
    if compared_pairs:
        pairs = pairs.join(
            union_by_name(*compared_pairs).select(*endpoints).hint("merge"),
            ["low", "high"],
            "left_anti",
        )
    return pairs.selectExpr("if(pivot = low, high, low) AS node", "pivot", "sizes")


def _similar(
    pairs: DataFrame, segments: DataFrame, fragments: int, percent: int
) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the similarity threshold."""
    pair_fragments = pairs.withColumn(
        "fragment", explode(sequence(lit(0), lit(fragments - 1)))
    )
    pivot_segments = segments.toDF("pivot", "fragment", "pivot_segment")
    with_segments = lookup(pair_fragments, segments, ["node", "fragment"], "inner")
    segment_pairs = lookup(
        with_segments,
        pivot_segments,
        ["pivot", "fragment"],
        "inner",
        salt=Salt("node", keys_in=pair_fragments),
    )
    fragment_overlap = size(array_intersect("segment", "pivot_segment"))
    overlaps = segment_pairs.groupBy("node", "pivot", "sizes").agg(
        F.sum(fragment_overlap).alias("overlap")
    )
    matches = overlaps.filter(_meets_threshold(col("overlap"), col("sizes"), percent))
    return matches.selectExpr("node", "pivot", "overlap / (sizes - overlap) AS jaccard")


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)
