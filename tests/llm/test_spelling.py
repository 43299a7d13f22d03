import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from sitetally.llm import spelling
from sitetally.llm.fm_index import WordIndex
from sitetally.llm.spelling import count_words, group_spellings, find_similar_words
from tests.llm.corpus import AT_SCALE_CONF, EDGE_CASE_TEXTS, create_documents_df
from tests.support import create_df, collect_sorted_rows, settings

VOCABULARY_SCHEMA = "word string, n long"


def reference_neighbors(counts: dict[str, int]) -> dict[str, set[str]]:
    """Find each word's neighbors at edit distance 1 by trying every deletion and substitution."""
    alphabet = set("".join(counts))
    neighbors = {word: set() for word in counts}
    for word in counts:
        for position, letter in product(range(len(word)), ["", *alphabet]):
            if (
                candidate := word[:position] + letter + word[position + 1 :]
            ) in counts and candidate != word:
                neighbors[word].add(candidate)
                neighbors[candidate].add(word)
    return neighbors


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = reference_neighbors(counts)
    parents = {}
    for word, n in counts.items():
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 2 * n else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )


def generate_dense_vocabulary() -> dict[str, int]:
    """Generate word counts for a vocabulary with many similar spellings.

    Includes short words over a small alphabet, words sharing a long prefix (a third of the total),
    very long words, and a chain of spelling variants.
    """
    rng = random.Random(0)
    words = {"".join(rng.choices("abé🦔", k=rng.randint(1, 7))) for _ in range(1500)}
    words |= {
        "unmistakably" + "".join(rng.choices("abé", k=rng.randint(3, 6)))
        for _ in range(900)
    }
    words |= {
        "a" * 600,
        "a" * 601,
        "a" * 300 + "b" + "a" * 300,
        "\x00",
        "\x00a",
        "\uffff",
        "Ａ",
    }
    chain = {"z" * length: 2**length for length in range(9, 30)}
    return {word: rng.choice([1, 2, 2, 4, 9]) for word in sorted(words)} | chain


@hypothesis_settings(deadline=None, max_examples=150)
@given(
    strategies.sets(
        strategies.text("ab𝄞", min_size=1, max_size=5), min_size=1, max_size=30
    )
)
def test_word_index_finds_each_substitution_and_deletion_once(words):
    words = sorted(words)
    halves = [
        (word_id, *half)
        for word_id, word in enumerate(words)
        for half in split_into_halves(len(word))
    ]
    actual = [
        (words[a], words[b])
        for pair in WordIndex(words).near(*np.array(halves).T)
        for a, b in zip(*pair)
    ]
    neighbors = reference_neighbors(dict.fromkeys(words, 1))
    assert sorted(actual) == sorted(
        (word, neighbor)
        for word in words
        for neighbor in neighbors[word]
        if len(neighbor) <= len(word)
    )


def split_into_halves(length: int) -> list[tuple[int, int]]:
    return [
        (start, end)
        for start, end in ((0, length // 2), (length // 2, length))
        if start < end
    ]


@pytest.mark.parametrize(
    ("bucket_words", "overrides"), [(20_000, {}), (40, AT_SCALE_CONF)]
)
def test_group_spellings_matches_brute_force(
    spark, monkeypatch, bucket_words, overrides
):
    monkeypatch.setattr(spelling, "_BUCKET_WORDS", bucket_words)
    monkeypatch.setattr(spelling, "_SHARD_LETTERS", 1000)
    counts = generate_dense_vocabulary()
    with settings(spark, overrides):
        assert collect_sorted_rows(
            group_spellings(create_df(spark, counts.items(), VOCABULARY_SCHEMA))
        ) == reference_groups(counts)


def test_oversized_bucket_is_split_without_dropping_or_duplicating_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "_BUCKET_WORDS", 40)
    vocabulary_df = create_df(
        spark, (counts := generate_dense_vocabulary()).items(), VOCABULARY_SCHEMA
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(spelling._bucket_by_length(vocabulary_df), "bucket")
            ).values()
        )
        <= 40
    )
    expected = sorted(
        (word, neighbor)
        for word, neighbors in reference_neighbors(counts).items()
        for neighbor in neighbors
    )
    assert (
        collect_sorted_rows(find_similar_words(vocabulary_df), "word", "near")
        == expected
    )


def test_count_words_scans_full_text_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Colour, COLOUR-colour's Éclair éclair",
        "Éclair1Éclair×",
        "four " * 50_000 + "colour",
    ]
    rows = [(None, text) for text in texts] + [(1, "Éclair")] * 2
    assert collect_sorted_rows(count_words(create_documents_df(spark, rows))) == [
        ("colour", 4),
        ("Éclair", 4),
    ]
    assert collect_sorted_rows(
        count_words(create_documents_df(spark, rows), least_length=7, least_n=1)
    ) == [("a" * 3000, 1), ("Éclair×", 1)]


def test_group_spellings_handles_edge_case_vocabularies(spark):
    rows = [
        ("colour", 3, "x"),
        ("colour", 3),
        ("color", 3),
        (None, 9),
        ("", 9),
        ("colr", None),
    ]
    assert collect_sorted_rows(
        group_spellings(create_df(spark, rows, f"{VOCABULARY_SCHEMA}, root string"))
    ) == [
        ("color", "colour", "colour", 3, 1, 6),
        ("colour", None, "colour", 6, 1, None),
    ]
    assert (
        collect_sorted_rows(
            group_spellings(count_words(create_documents_df(spark, [])))
        )
        == []
    )
