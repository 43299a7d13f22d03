import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from sitetally.llm import language
from sitetally.llm.frames import ROW_KEY_COLUMNS, row_key, total
from sitetally.llm.language import (
    LanguageModel,
    compute_code_lengths,
    identify_languages,
    filter_identified,
    train_language_model,
)
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows, settings

TRAINING_ROWS = [
    (n, generate_text(n, 10 * n, lang), lang) for lang in SYLLABLES for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (100, None, "north"),
        (101, "", "silent"),
        (102, "unlabelled text", None),
    ]
    return train_language_model(
        create_documents_df(spark, TRAINING_ROWS + ignored_rows), order=3
    )


def reference_context_counts(
    training_texts: list[str], order: int
) -> dict[bytes, Counter]:
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                context_counts[data[pos - length : pos]][byte] += 1
    return context_counts


def reference_code_length(
    text: str, context_counts: dict[bytes, Counter], order: int
) -> float:
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = {
                symbol: n
                for symbol, n in context_counts[data[pos - length : pos]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def bits_by_id(docs_df: DataFrame, model: LanguageModel) -> np.ndarray:
    code_lengths_df = compute_code_lengths(docs_df, model).join(
        docs_df.select("doc_id", *row_key()), ROW_KEY_COLUMNS
    )
    return np.array(
        [bits for _, bits in collect_sorted_rows(code_lengths_df, "doc_id", "bits")]
    )


def assert_code_lengths_match_reference(spark, model: LanguageModel) -> None:
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(("new", n), 30, lang) for lang in SYLLABLES for n in range(3)),
        "thcióнов Thing",
    ]
    assert model.trunk.languages == sorted(SYLLABLES)
    for lang, actual in zip(
        model.trunk.languages,
        bits_by_id(create_documents_df(spark, enumerate(texts)), model).T,
        strict=True,
    ):
        context_counts = reference_context_counts(
            [text for _, text, label in TRAINING_ROWS if label == lang],
            model.trunk.order,
        )
        assert actual == pytest.approx(
            [
                reference_code_length(text or "", context_counts, model.trunk.order)
                for text in texts
            ]
        )


def test_code_lengths_match_reference(spark, model):
    assert model.branches.isEmpty()
    assert_code_lengths_match_reference(spark, model)


@pytest.mark.parametrize("broadcast_grams", [60, 400])
def test_sharded_model_code_lengths_match_reference(
    spark, monkeypatch, broadcast_grams
):
    for name, value in {
        "_SHARD_GRAMS": 900,
        "_LANE_BYTES": 2000,
        "_PORTION_BYTES": 300,
        "_BLOCK_BYTES": 4000,
    }.items():
        monkeypatch.setattr(language, name, value)
    with settings(spark, AT_SCALE_CONF):
        model = train_language_model(
            create_documents_df(spark, TRAINING_ROWS), broadcast_grams=broadcast_grams
        )
        assert len(model.trunk.counts) <= broadcast_grams < model.branches.count() / 10
        assert model.trunk.shard_count > 4
        assert_code_lengths_match_reference(spark, model)


def test_sharded_model_probabilities_sum_to_one(spark):
    model = train_language_model(
        create_documents_df(spark, TRAINING_ROWS), broadcast_grams=300
    )
    contexts = ["", "than", "zq in", "ción"]
    texts = [
        context.encode() + suffix
        for context in contexts
        for suffix in (b"", *(bytes([n]) for n in range(256)))
    ]
    for bits in np.split(
        bits_by_id(
            create_df(spark, enumerate(texts), "doc_id long, text binary"), model
        ),
        len(contexts),
    ):
        assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx(1)


def test_raises_when_broadcast_limit_is_too_small_for_root(spark):
    with pytest.raises(ValueError, match="broadcast_grams"):
        train_language_model(
            create_documents_df(spark, TRAINING_ROWS), broadcast_grams=5
        )


def test_identifies_unseen_documents_from_full_text_ignoring_metadata(spark, model):
    cases = {
        generate_text(("unseen", n), 5, lang): lang
        for lang in SYLLABLES
        for n in range(30)
    }
    cases |= {
        f"{generate_text(0, 20_000, 'north')} {generate_text(0, 80_000, 'east')}": "east"
    }
    cases |= dict.fromkeys([None, "", " \n", "12 34 !", "🦔"], "und")
    rows = [(None, text, "wrong") for text in cases] * 2
    predictions_df = identify_languages(create_documents_df(spark, rows), model)
    assert_keeps_columns(predictions_df)
    assert Counter(collect_sorted_rows(predictions_df, "text", "lang_pred")) == Counter(
        [*cases.items()] * 2
    )
    scores = collect_sorted_rows(predictions_df, "lang_pred", "score")
    assert all(
        0.9 < score <= 1 if lang != "und" else score == 0 for lang, score in scores
    )


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        (1, generate_text("a", 40)),
        (2, "γραμμένο μόνο για τη δοκιμή"),
        (3, None),
        (4, "2 + 2"),
        (5, generate_text(5, 9, "east")),
    ]
    filtered_df = filter_identified(docs_df := create_documents_df(spark, rows), model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(1,), (5,)]


def test_handles_ties_and_empty_inputs(spark):
    tied_model = train_language_model(
        create_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    empty_model = train_language_model(create_documents_df(spark, []))
    docs_df = create_documents_df(spark, [(1, "some text")])
    assert collect_sorted_rows(
        identify_languages(docs_df, tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert collect_sorted_rows(
        identify_languages(docs_df, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert (
        collect_sorted_rows(
            identify_languages(create_documents_df(spark, []), tied_model)
        )
        == []
    )


def test_large_model_retains_all_ngrams(spark):
    # Synthetic data: random letters, so nearly all of the longer n-grams occur only once.
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    ngrams = [
        text[start : start + size]
        for size in range(1, 6)
        for start in range(len(text) - size + 1)
    ]
    trunk, branches_df = train_language_model(
        create_documents_df(spark, [(1, text, "north")]), broadcast_grams=30_000
    )
    assert (
        len(trunk.counts) <= 30_000
        and len(trunk.counts) + branches_df.count() == len(set(ngrams)) > 200_000
    )
    assert trunk.counts["count"].sum() + total(branches_df, "n") == len(ngrams)
