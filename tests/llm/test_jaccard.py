import random
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from sitetally.llm import components, jaccard, shingles
from sitetally.llm.components import connected_components
from sitetally.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_pairs
from sitetally.llm.segments import segment_sets, overlap_upper_bound
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import create_df, collect_sorted_rows, settings

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = words_of(text and text.translate(ASCII_LOWER))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compute the expected near-duplicate groups by brute-force comparison of all pairs."""
    sets = [reference_shingles(text, shingle_size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min(ids, default=None), len(group))
        for row, shingle_set, ids, group in zip(rows, sets, member_ids, groups)
    ]


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, vocab_size: int = 10**9
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words)


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate near-threshold clusters with and without their original text, a chain, subsets and very short texts."""
    rng = random.Random(0)
    chain = [f"link{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        generate_text(0, 40_000),
    ]
    texts += [
        apply_random_edits(texts[-1], 300, rng),
        *(" ".join(chain[i : i + 60]) for i in range(0, 140, 4)),
    ]
    texts += [
        " ".join(f"cut{n}" for n in range(count))
        for count in (12, 16, 19, 20, 23, 24, 29, 40)
    ]
    for cluster in range(12):
        texts += [
            apply_random_edits(
                generate_text(cluster, 30 + 15 * cluster),
                rng.randint(cluster % 2, 4),
                rng,
                2,
            )
            for _ in range(20)
        ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id"),
        (None, texts[9]),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "fragments", "overrides"),
    [(4, 85, 8, AT_SCALE_CONF), (5, 80, 3, {})],
)
def test_groups_match_brute_force(
    spark, monkeypatch, size, percent, fragments, overrides
):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 20_000)
    rows = generate_near_duplicate_rows()
    with settings(spark, overrides):
        groups_df = jaccard_groups(
            create_documents_df(spark, rows),
            shingle_words=size,
            percent=percent,
            fragments=fragments,
        )
    assert Counter(collect_sorted_rows(groups_df)) == Counter(
        reference_groups(rows, size, percent)
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = [text for _, text in generate_near_duplicate_rows()]
    pairs_df, members_df = jaccard_pairs(create_documents_df(spark, enumerate(texts)))
    sets = {
        set_id: reference_shingles(texts[doc_id], 5)
        for doc_id, set_id in collect_sorted_rows(members_df)
    }
    assert all(
        sets[set_id] == reference_shingles(texts[doc_id], 5)
        for doc_id, set_id in collect_sorted_rows(members_df)
    )
    assert sets.pop(None) == set() and members_df.count() == len(texts)
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    similarities = [
        (a, b, overlap / (len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
    ]
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in similarities if 0.8 <= pair[2] < 1
    ]


@pytest.fixture
def compared(monkeypatch) -> list[frozenset]:
    """Record the candidate pairs whose segments are intersected, with one entry per comparison."""
    pairs, original_similar = [], jaccard._similar

    def record_pairs(candidates_df, *args):
        pairs.extend(
            map(frozenset, collect_sorted_rows(candidates_df, "node", "pivot"))
        )
        return original_similar(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_similar", record_pairs)
    return pairs


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark, compared):
    rng = random.Random(0)
    original = generate_text("family", 200)
    rows = [
        (n, apply_random_edits(original, 1 + n % 2, rng)) for n in range(10, 1010)
    ] + [(2000, original)] * 500
    rows += [
        (1, None),
        (2, ""),
        (3, generate_text(3, 50)),
        (3, generate_text(3, 50)),
        (3, "same id"),
        (None, generate_text(3, 50)),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert (
        set(collect_sorted_rows(deduplicated_df, "doc_id", "text"))
        == {rows[0], *rows[-6:-1]}
        and deduplicated_df.count() == 5
    )
    assert len(compared) < 3 * 1000
    assert_keeps_columns(deduplicated_df)


def test_templated_text_pairs_are_pruned_by_overlap_bound_and_compared_at_most_once(
    spark, compared
):
    rng = random.Random(0)
    slot_values = [rng.choices("ab", k=40) for _ in range(300)]
    slot_values += [["c", *values[1:]] for values in slot_values[:10]]
    texts = [
        " ".join(
            f"{generate_text(slot, 6)} {value}{slot}"
            for slot, value in enumerate(values)
        )
        for values in slot_values
    ]
    actual = collect_sorted_rows(
        jaccard_groups(
            create_documents_df(spark, enumerate(texts)), shingle_words=4, percent=85
        )
    )
    assert (
        actual == reference_groups(list(enumerate(texts)), 4, 85)
        and sum(size == 2 for *_, size in actual) == 20
    )
    assert len(set(compared)) == len(compared) < 15 * len(texts)


def test_overlap_upper_bound_holds_and_is_tight_for_similar_sets(spark):
    rng = random.Random(0)
    boundaries = np.array([1 << 60, 1 << 62])
    ranks = [rng.getrandbits(63) for _ in range(900)]
    sets = [
        set(rng.sample(ranks[:size], size - num_removed))
        for size in (1, 9, 80, 900)
        for num_removed in (0, 0, size // 9)
    ]
    segmented = collect_sorted_rows(
        segment_sets(
            create_df(
                spark, enumerate(map(sorted, sets)), "node long, shared array<long>"
            ),
            boundaries,
        )
    )
    assert all(
        len(segments) == 3 and sum(segments, []) == sorted(sets[node])
        for node, segments, _ in segmented
    )
    pairs = [
        (a, b, sketch_a, sketch_b)
        for (a, _, sketch_a), (b, _, sketch_b) in combinations(segmented, 2)
    ]
    sketches_df = create_df(
        spark, pairs, "a long, b long, one array<long>, other array<long>"
    )
    for a, b, upper_bound in collect_sorted_rows(
        sketches_df.select(
            "a", "b", overlap_upper_bound("one", "other", 3).alias("most")
        )
    ):
        assert len(sets[a] & sets[b]) <= upper_bound
        assert len(sets[a] ^ sets[b]) > 20 or upper_bound <= len(sets[a] & sets[b]) + 1


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(jaccard_groups(create_documents_df(spark, []))) == []


def test_star_graph_spanning_many_tasks_adopts_smaller_root_in_one_step(
    spark, monkeypatch
):
    store_calls = []
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 1)
    monkeypatch.setattr(
        components,
        "store",
        lambda edges_df, store=components.store: store_calls.append(1)
        or store(edges_df),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        roots_df = connected_components(
            spark.range(500).selectExpr("1 AS x", "id AS y")
        )
    assert (
        collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 500)]
        and len(store_calls) == 2
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 1)
    path_edges = pairwise(random.Random(0).sample(range(61), 61))
    star_edges = [(500, n) for n in range(100, 900)]
    edges = [
        *path_edges,
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -3),
        (70, 70),
        (None, 5),
    ]
    expected = [
        (-2, -3),
        (-1, -3),
        *((n, 0) for n in range(1, 61)),
        *((n, 100) for n in range(101, 900)),
    ]
    with settings(
        spark, AT_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert (
            collect_sorted_rows(
                connected_components(create_df(spark, edges, "x long, y long"))
            )
            == expected
        )
