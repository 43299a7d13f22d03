import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from sitetally.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
)
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def reference_grid_cells(values: list, bits: int) -> list[int]:
    non_null = sorted(value for value in values if value is not None)
    midranks = {
        value: non_null.index(value) + non_null.count(value) / 2 for value in non_null
    }
    return [
        int(midranks[non_null[0] if value is None else value] * 2**bits / len(non_null))
        for value in values
    ]


def reference_hilbert_index(x: int, y: int, side: int) -> int:
    """Compute the Hilbert index recursively from four half-size curves, with the first and last reflected."""
    if side == 1:
        return 0
    half = side // 2
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
    x = x % half
    y = y % half
    x, y = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half**2 + reference_hilbert_index(x, y, half)


def test_shard_assignments_match_reference_hilbert_sort(spark):
    rng = random.Random(0)
    sources = rng.choices([None, *"abcdefgh", *["hot"] * 5], k=400)
    sizes = [
        rng.choice([None, 7, rng.randrange(999), rng.randrange(999)]) for _ in sources
    ]
    cells = zip(reference_grid_cells(sources, 5), reference_grid_cells(sizes, 5))
    hilbert_order = sorted(
        (reference_hilbert_index(x, y, 32), doc_id)
        for doc_id, (x, y) in enumerate(cells)
    )
    expected, shard_sizes = [], Counter()
    for position, (index, doc_id) in enumerate(hilbert_order):
        expected.append(
            (doc_id, index, shard := position * 7 // 400, shard_sizes[shard])
        )
        shard_sizes[shard] += 1
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, None, None, *attributes)
            for doc_id, attributes in enumerate(zip(sources, sizes))
        ],
    )
    sharded_df = assign_hilbert_shards(docs_df, ["source", "n_chars"], 7, bits=5)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "curve_index", "shard", "slot"
    ) == sorted(expected)


def test_shards_are_balanced_and_contiguous_despite_skew_nulls_and_duplicates(spark):
    rows = [
        (n, "t", "en", "hot", 7) if n % 2 else (n, "t", "abc"[n % 3], f"s{n % 11}", n)
        for n in range(500)
    ]
    rows += [
        (None, text, None, None, None) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]
    ] + rows[:5]
    with settings(spark, AT_SCALE_CONF):
        sharded_df = assign_hilbert_shards(
            create_documents_df(spark, rows), ["lang", "source", "n_chars"], 7
        )
        assignments = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
        assert_keeps_columns(sharded_df)
    assert Counter(
        collect_sorted_rows(sharded_df, "doc_id", "text", "lang", "source", "n_chars")
    ) == Counter(rows)
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert (
        set(shard_sizes) == set(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS x", "id div 32 AS y"
    )
    sharded_df = assign_hilbert_shards(grid_df, ["x", "y"], 16, bits=5)
    manifest_df = shard_ranges(sharded_df, ["x", "y"])
    assert manifest_df.filter("64 BETWEEN x.least AND x.greatest").count() == 4
    assert manifest_df.filter("20 BETWEEN y.least AND y.greatest").count() == 4
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_hilbert_shards(
        create_documents_df(spark, [(n, None) for n in range(count)]), ["lang"], 24
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [(0, 0), (12, 0)][:count]
