import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from sitetally.llm.frames import word_count
from sitetally.llm.mixing import allocate_copies, mix_sources
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    words_of,
)
from tests.support import create_df, collect_sorted_rows, settings

WEIGHTS_SCHEMA = "source string, weight double"


def test_caps_targets_and_redistributes_excess(spark):
    """Of the 10,000 total, "tiny" is capped at 300, then "small" at 2,100 (down from 2,425). The rest is split evenly."""
    sizes = {"tiny": 100, "small": 700, "hot": 6000, None: 3000, "unwanted": 200}
    rows = [
        (n, None, None, source, 10)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    rows += [
        (1, None, None, "hollow", None),
        (-1, None, None, "tiny", 0),
        (-2, None, None, "hot", -5),
    ]
    weights = [
        ("tiny", 3),
        ("small", 2),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("hollow", 9),
        ("unwanted", None),
    ]
    with settings(spark, AT_SCALE_CONF):
        allocations_df = allocate_copies(
            create_documents_df(spark, rows),
            create_df(spark, weights, WEIGHTS_SCHEMA),
            col("n_chars"),
        )
        totals = collect_sorted_rows(
            allocations_df.groupBy("source", "source_size", "target").agg(
                expr("sum(size * copies)")
            )
        )
    assert totals == [
        (None, 3000, pytest.approx(3800), 3800),
        ("hollow", 0, 0, 0),
        ("hot", 6000, pytest.approx(3800), 3800),
        ("small", 700, 2100, 2100),
        ("tiny", 100, 300, 300),
        ("unwanted", 200, 0, 0),
    ]
    assert collect_sorted_rows(
        allocations_df.filter("source IS NULL").select("copies").distinct()
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        allocations_df.filter("doc_id < 0"), "size", "copies"
    ) == [(0, 0), (0, 0)]
    assert_keeps_columns(allocations_df)


def test_sample_is_fixed_size_weighted_and_independent_of_partitioning(spark):
    docs_df = create_df(
        spark,
        [(n, "one", n % 2) for n in range(20_000)],
        "doc_id long, source string, liked int",
    )

    def collect_allocations(df):
        weights_df = create_df(spark, [("one", 1)], WEIGHTS_SCHEMA)
        return collect_sorted_rows(
            allocate_copies(
                df,
                weights_df,
                lit(1),
                preference=lambda row, _: row["liked"],
                share=1.4,
            )
        )

    allocations = collect_allocations(docs_df)
    extra_copies = Counter(
        preference for _, _, preference, *_, copies in allocations if copies == 2
    )
    assert extra_copies.total() == 8000
    assert (extra_copies[0] / 10_000, extra_copies[1] / 10_000) == pytest.approx(
        (0.2, 0.6), abs=0.015
    )
    assert collect_allocations(docs_df.repartition(3)) == allocations


def reference_copy_counts(
    sizes: list[int], preferences: list[float], draws: list[float], target: float
) -> list[int]:
    """Return the copy count of each document in a single source.

    Every document gets the same base count. Extra copies, at most one per document, are then
    assigned in Pareto rank order while at least half of the document fits the remaining budget.
    """
    base_copies, remaining = divmod(target, sum(sizes))
    rate = remaining / sum(sizes)
    mean_preference = sum(
        size * preference for size, preference in zip(sizes, preferences)
    ) / sum(sizes)
    inclusion_probs = [
        rate + min(rate, 1 - rate) * (preference - mean_preference)
        for preference in preferences
    ]
    ranks = [
        draw / (1 - draw) * (1 - prob) / prob
        for draw, prob in zip(draws, inclusion_probs)
    ]
    copies = [int(base_copies)] * len(sizes)
    for i in sorted(range(len(sizes)), key=ranks.__getitem__):
        copies[i] += sizes[i] / 2 <= remaining
        remaining -= sizes[i]
    return copies


def test_copy_counts_match_reference_pareto_sampling(spark):
    rng = random.Random(0)
    weights = {"a": 1, "b": 2, None: 4}
    rows = [
        (n, rng.choice([*weights, "a"]), rng.randint(1, 900), rng.randrange(9) / 8)
        for n in range(600)
    ]
    docs_df = create_df(
        spark, rows, "doc_id long, source string, words long, liking double"
    )
    docs_df = docs_df.withColumn(
        "drawn",
        expr(
            "(shiftrightunsigned(xxhash64(doc_id, words, 5), 12) + 0.5D) / pow(2, 52)"
        ),
    )
    weights_df = create_df(spark, weights.items(), WEIGHTS_SCHEMA)
    allocations = collect_sorted_rows(
        allocate_copies(
            docs_df,
            weights_df,
            col("words"),
            preference=lambda row, _: row["liking"],
            seed=5,
        )
    )
    for source, weight in weights.items():
        _, _, sizes, preferences, draws, *_, copies = zip(
            *(row for row in allocations if row[1] == source)
        )
        assert list(copies) == reference_copy_counts(
            sizes, preferences, draws, weight / 7 * sum(row[2] for row in rows)
        )


def test_mix_replicates_rows_unchanged_and_is_within_half_a_document_of_target(spark):
    rng = random.Random(0)
    rows = [(n, "word " * rng.randint(1, 400), None, "ab"[n % 2]) for n in range(300)]
    rows += [(None, text, None, "a") for text in EDGE_CASE_TEXTS] + [
        (7, "w " * 40_000, None, "c")
    ] * 2
    docs_df = create_documents_df(spark, rows)
    weights_df = create_df(spark, [("a", 1), ("b", 2), ("c", 4)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(docs_df, weights_df, word_count("text"))
    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "text", "lang", "source")
    assert mixed_df.columns == docs_df.columns and set(sampled_rows) <= set(rows)
    words_per_weight = sum(len(words_of(row[1])) for row in rows) / 7
    for source, weight in (("a", 1), ("b", 2)):
        assert (
            abs(
                sum(len(words_of(row[1])) for row in sampled_rows if row[3] == source)
                - weight * words_per_weight
            )
            <= 200
        )
    assert sampled_rows.count(rows[-1]) == 2


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_sorted_rows(
            mix_sources(
                create_documents_df(spark, []),
                create_df(spark, [], WEIGHTS_SCHEMA),
                word_count("text"),
            )
        )
        == []
    )
