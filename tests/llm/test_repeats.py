import random
import re
from collections import Counter

import pytest

from sitetally.llm import repeats, suffixes
from sitetally.llm.frames import row_key
from sitetally.llm.repeats import (
    drop_repeated_passages,
    find_repeated_passages,
    remove_repeats,
)
from sitetally.llm.suffixes import AnchorLayout, run_prefix_doubling, read_blocks
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows, settings


def reference_repeat_removal(
    texts: list[str | None], size: int
) -> list[tuple[tuple, bytes]]:
    """Return each text's duplicate spans and remaining bytes by counting every window of `size` bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + size]
        for data in encoded
        for offset in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - size + 1):
            if window_counts[data[offset : offset + size]] > 1:
                mask[offset : offset + size] = b"\x01" * size
        spans = tuple(match.span() for match in re.finditer(b"\x01+", mask))
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def reference_passages(texts: list[str | None], size: int) -> list[tuple]:
    """Return each text's duplicate word spans by counting every window of `size` words."""
    windows = [
        list(zip(*(words[shift:] for shift in range(size))))
        for words in map(words_of, texts)
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    results = []
    for text_windows in windows:
        mask = bytearray(len(text_windows) + size)
        for offset, window in enumerate(text_windows):
            if window_counts[window] > 1:
                mask[offset : offset + size] = b"\x01" * size
        results.append(tuple(match.span() for match in re.finditer(b"\x01+", mask)))
    return results


def generate_texts_with_repeats(size: int) -> list[str | None]:
    """Generate texts with repeats just below, at and above `size`.

    Includes repeats at text boundaries and overlapping, periodic and widely shared repeats.
    """
    rng = random.Random(size)
    pool = generate_text("pool", 8 * size)
    common = generate_text("common", size // 3, "east")

    def sample_excerpt() -> str:
        start = rng.randrange(len(pool))
        return pool[
            start : start
            + rng.choice([size - 1, size, size + 1, rng.randrange(4 * size)])
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * size,
        "c" * size,
        "d" * (size + 1),
        generate_text("long", 40 * size) + common,
    ]
    for n in range(60):
        fillers = [
            generate_text((n, position), rng.choice([0, 1, size // 4]), "south")
            for position in range(3)
        ]
        texts.append(
            fillers[0]
            + sample_excerpt()
            + fillers[1]
            + rng.choice([sample_excerpt(), common, common[n:]])
            + fillers[2]
        )
        texts.append(
            "".join(
                f"{word} " * rng.randrange(size // 3)
                for word in generate_text(n % 7, 4).split()
            )
        )
    for n, length in enumerate([size - 1, size, size + 1] * 12):
        passage = generate_text(("twice", n), size)[:length]
        texts += [f"{'<' * (n % 2) * n}{passage}>", f"[{passage}{']' * (n % 5) * n}"]
    full_text = generate_text("halves", size)[: size + 9]
    return [*texts, full_text[: size // 2], full_text[size // 2 :], full_text]


@pytest.mark.parametrize(("size", "group_rows"), [(400, 20_000), (400, 8), (24, 8)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, size, group_rows):
    monkeypatch.setattr(repeats, "_GROUP_ROWS", group_rows)
    monkeypatch.setattr(suffixes, "_RANKED_AT_ONCE", 50)
    monkeypatch.setattr(suffixes, "_CHUNK_SYMBOLS", 3000)
    unique_texts = [generate_text(("unique", n), size) for n in range(4)]
    rows = [
        *enumerate(generate_texts_with_repeats(size)),
        (-1, unique_texts[0]),
        (-1, unique_texts[0]),
        (-1, unique_texts[1]),
        (None, unique_texts[2]),
    ]
    with settings(
        spark, AT_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        deduplicated_df = remove_repeats(
            create_documents_df(spark, rows), min_bytes=size
        )
        actual = [
            (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
            for row in deduplicated_df.collect()
        ]
    expected = reference_repeat_removal([text for _, text in rows], size)
    assert Counter(actual) == Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )
    assert_keeps_columns(deduplicated_df)


@pytest.mark.parametrize(("size", "group_rows"), [(51, 8), (7, 20_000)])
def test_find_repeated_passages_matches_brute_force(
    spark, monkeypatch, size, group_rows
):
    """Map each character of the generated texts to a word, separated by random whitespace."""
    monkeypatch.setattr(repeats, "_GROUP_ROWS", group_rows)
    monkeypatch.setattr(suffixes, "_CHUNK_SYMBOLS", 3000)
    rng = random.Random(0)
    separators = [" ", "\n", " \t"]
    texts = [
        text and "".join(f"{ord(char)}{rng.choice(separators)}" for char in text)
        for text in generate_texts_with_repeats(size)
    ]
    duplicate_text = generate_text("repeated row", size)
    shortest_repeat = "i " * (size + 1)
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, " " * 500, shortest_repeat]),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    passages_df = find_repeated_passages(
        create_documents_df(spark, rows), min_words=size
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_passages([text for _, text in rows], size),
    )
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.passages))) for row in passages_df.collect()
    ) == Counter(expected)
    assert_keeps_columns(passages_df)


def test_prefix_doubling_alone_finds_interior_of_long_repeat(spark):
    passage = generate_text("shared", 2000)
    texts_df = create_documents_df(
        spark, [(n, f"{n}{passage}{n}") for n in range(3)]
    ).select(*row_key(), "text")
    spans = []
    for block in read_blocks(
        [run_prefix_doubling(texts_df, AnchorLayout(400)).toArrow()]
    ):
        spans += zip(
            *(block.located(block.spans[boundary])[1] for boundary in ("start", "end"))
        )
    assert len(spans) == 3
    assert all(
        1 <= start <= 200 and len(passage) - 200 <= end <= len(passage) + 1
        for start, end in spans
    )


def test_text_stays_valid_utf8_when_span_splits_multibyte_character(spark):
    """The characters before the passage share their last byte, and those after it share their first byte."""
    passage = generate_text(0, 20)
    rows = [
        (1, f"one é{passage}ж two"),
        (2, f"three ѩ{passage}з four"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    deduplicated_df = drop_repeated_passages(
        docs_df := create_documents_df(spark, rows), min_bytes=40
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "one  two"),
        (2, "three  four"),
        *rows[3:],
    ]


def test_handles_empty_and_whitespace_only_input(spark):
    assert collect_sorted_rows(remove_repeats(create_documents_df(spark, []))) == []
    assert collect_sorted_rows(
        find_repeated_passages(create_documents_df(spark, [(1, " " * 500)])), "passages"
    ) == [([],)]
