import base64
import math
import random
import string
from collections import Counter
from itertools import pairwise

import pytest
import zstandard

from sitetally.llm.quality import (
    _WIDE_BANDS,
    COUNT_COLUMNS,
    PROSE_BANDS,
    QualityRules,
    evaluate_quality,
    estimate_bands,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_band_comparison(data: bytes) -> int:
    """Return -1, 0 or 1 if the compression ratio is below, within or above the default band for the input length."""
    ratio, (_, min_ratio, max_ratio) = (
        len(zstandard.compress(data, 3)) / len(data),
        PROSE_BANDS[-1],
    )
    for (start_length, *start_bounds), (end_length, *end_bounds) in pairwise(
        PROSE_BANDS
    ):
        if start_length <= len(data) < end_length:
            fraction = math.log(len(data) / start_length, end_length / start_length)
            min_ratio, max_ratio = (
                start + fraction * (end - start)
                for start, end in zip(start_bounds, end_bounds)
            )
    return (ratio > max_ratio) - (ratio < min_ratio)


def reference_rejection_reason(text: str | None) -> str | None:
    (n_words, *_, n_repeat_words), data = plain_counts(text), (text or "").encode()
    if n_words < 50 or 2 * n_repeat_words > n_words:
        return "too_short" if n_words < 50 else "repeated_words"
    chunks = [data[start : start + 1024] for start in range(0, len(data), 1024)]
    exceeds_outlier_limit = (
        sum(len(chunk) for chunk in chunks if reference_band_comparison(chunk))
        / len(data)
        > 0.3
    )
    return {
        -1: "repetitive",
        1: "incompressible",
        0: "odd_chunks" if exceeds_outlier_limit else None,
    }[reference_band_comparison(data)]


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "ж🦔",
        "#",
        "<|>",
        "\x00",
        " ",
        "longer than eight",
        *" " * 6,
        *"\n\n\n\r\t\x0b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *("".join(rng.choices(fragments, k=size)) for size in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (50, texts[50])]
    result_df = evaluate_quality(create_documents_df(spark, rows))
    assert_keeps_columns(result_df)
    assert Counter(collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS)) == Counter(
        (n, *plain_counts(text)) for n, text in rows
    )


def test_each_rule_rejects_with_expected_reason(spark):
    # Synthetic data: random bytes, base64-encoded into words to resemble an attachment.
    noise = " ".join(
        base64.b64encode(random.Random(n).randbytes(30)).decode() for n in range(100)
    )
    template = " ".join(f"configuration_parameter_number_{n}" for n in range(100))
    cases = {
        None: "too_short",
        generate_text(1, 49): "too_short",
        generate_text(1, 50): None,
        generate_text(2, 500): None,
        generate_text(3, 50_000): None,
        "buy it now " * 40: "repeated_words",
        template: "repetitive",
        noise: "incompressible",
        f"{generate_text(4, 900)} {template}": "odd_chunks",
        f"{noise} {template}": "odd_chunks",
    }
    result_df = evaluate_quality(
        create_documents_df(spark, enumerate(cases)), QualityRules(bands=_WIDE_BANDS)
    )
    for text, reason, kept, base_failed, ratio in collect_sorted_rows(
        result_df, "text", "reject_reason", "kept", "base_failed", "compression_ratio"
    ):
        assert (reason, kept, base_failed) == (
            cases[text],
            not reason,
            reason in ("too_short", "repeated_words"),
        )
        assert ratio == (
            text
            and pytest.approx(
                len(zstandard.compress(text.encode(), 3)) / len(text.encode())
            )
        )


@pytest.mark.parametrize("copies", [0, 1000])
def test_estimated_bands_reject_noise_and_keep_prose(spark, copies):
    rng = random.Random(0)
    clean_texts = [generate_text(n, int(60 * 1.004**n)) for n in range(1000)] + [
        generate_text("copied", 400)
    ] * copies
    # Synthetic data: words of random letters or hex digits, and prose corrupted with symbols.
    expected_rejections = {
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
        ): "incompressible"
        for alphabet in (string.ascii_lowercase, "0123456789abcdef")
        for n_words in (400, 1500)
    }
    expected_rejections[generate_text("spoiled", 1000).replace(" ", "### ")] = (
        "repetitive"
    )
    docs_df = create_documents_df(
        spark, enumerate([*clean_texts, *expected_rejections])
    )
    result_df = evaluate_quality(docs_df, QualityRules(bands=estimate_bands(docs_df)))
    assert (
        dict(collect_sorted_rows(result_df.filter("NOT kept"), "text", "reject_reason"))
        == expected_rejections
    )


def test_estimate_bands_raises_on_too_few_texts(spark):
    with pytest.raises(ValueError, match="at least 30 texts"):
        estimate_bands(
            create_documents_df(spark, [(n, generate_text(n, 100)) for n in range(9)])
        )


def test_thresholds_are_inclusive_and_empty_input_returns_no_rows(spark):
    text = "a b c a b c d e f g h i"
    ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    rules = QualityRules(
        least_words=12, bands=((1, ratio, ratio),), most_odd_chunk_share=0
    )
    assert collect_sorted_rows(
        evaluate_quality(create_documents_df(spark, [(1, text)]), rules),
        "n_repeat_words",
        "kept",
    ) == [(6, True)]
    assert collect_sorted_rows(evaluate_quality(create_documents_df(spark, []))) == []
