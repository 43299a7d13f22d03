"""Validate the built-in queries on the sample corpus against reference implementations and held-out labels."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from sitetally.llm import queries
from tests.llm.corpus import words_of
from tests.llm.test_jaccard import reference_groups
from tests.llm.test_language import reference_code_length, reference_context_counts
from tests.llm.test_perplexity import ReferenceKneserNey
from tests.llm.test_quality import plain_counts, reference_rejection_reason
from tests.llm.test_repeats import reference_passages, reference_repeat_removal


@pytest.fixture(scope="module")
def folder(request, data_dir) -> Path:
    return data_dir / getattr(request, "param", "sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> pd.DataFrame:
    tables = (
        pd.read_parquet(folder / f"{name}.parquet").set_index("doc_id")
        for name in ("documents", "labels")
    )
    joined_df = next(tables).join(next(tables)).sort_index().fillna({"text": ""})
    return joined_df.assign(
        held_out=[zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in joined_df.index]
    )


@pytest.fixture
def run(spark, folder):
    return (
        lambda query: query(spark, str(folder))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def to_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(df[list(columns)].itertuples(index=False, name=None))


def test_shard_assignment(run, docs):
    result_df = run(queries.hilbert_shard_assignment)
    encoded_texts = docs.text.map(str.encode)
    assert to_tuples(result_df, "size", "text_crc32") == [
        (len(data) + 8, zlib.crc32(data)) for data in encoded_texts
    ]
    shard_sizes = result_df.shard.value_counts()
    assert sorted(to_tuples(result_df, "shard", "slot")) == [
        (n, slot) for n in range(24) for slot in range(shard_sizes[n])
    ]
    assert shard_sizes.max() - shard_sizes.min() <= 1


def test_packed_pieces(run, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    token_ids = docs.text.map(
        lambda text: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
    )
    pieces_df = run(queries.packed_pieces).sort_values(["sequence_id", "offset"])
    position = 0
    packed_counts = Counter()
    for (
        doc_id,
        start,
        length,
        crc,
        doc_tokens,
        sequence_id,
        offset,
    ) in pieces_df.itertuples():
        assert (start, doc_tokens, (sequence_id, offset)) == (
            packed_counts[doc_id],
            len(token_ids[doc_id]),
            divmod(position, 2048),
        )
        assert (
            crc == zlib.crc32(token_ids[doc_id][start : start + length])
            and offset + length <= 2048
        )
        position, packed_counts[doc_id] = position + length, start + length
    assert packed_counts == token_ids.map(len).to_dict()


def test_perplexity_keeps_high_quality_and_drops_most_low_quality_documents(run, docs):
    retention_rates = (
        run(queries.trigram_perplexity).kept[docs.held_out].groupby(docs.quality).mean()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.5


@pytest.mark.parametrize("folder", ["sf0.001"], indirect=True)
def test_held_out_perplexities_match_reference(run, docs):
    reference_model = ReferenceKneserNey(
        list(docs.text[(docs.quality == 1) & ~docs.held_out])
    )
    actual = run(queries.trigram_perplexity).perplexity[docs.held_out]
    assert np.allclose(
        actual, docs.text[docs.held_out].map(reference_model.perplexity), equal_nan=True
    )


def test_repeated_substrings(run, docs):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for text, (spans, retained_bytes) in zip(
            docs.text, reference_repeat_removal(list(docs.text), 400)
        )
    ]
    result_df = run(queries.repeated_substrings)
    passages = reference_passages(list(docs.text), 51)
    assert (
        to_tuples(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
    expected = [
        (len(spans), sum(end - start for start, end in spans), bool(spans))
        for spans in passages
    ]
    assert (
        to_tuples(result_df, "n_passages", "n_passage_words", "has_repeated_passage")
        == expected
    )


def test_held_out_language_accuracy(run, docs):
    result_df = run(queries.predicted_languages)
    assert (
        result_df.held_out.equals(docs.held_out) and result_df.score.between(0, 1).all()
    )
    assert (result_df.lang_pred == docs.lang)[docs.held_out].mean() > 0.98


@pytest.mark.parametrize("folder", ["sf0.001"], indirect=True)
def test_held_out_language_predictions_match_reference(run, docs):
    counts_by_lang = {
        lang: reference_context_counts(list(texts), 4)
        for lang, texts in docs.text[~docs.held_out].groupby(docs.lang)
    }
    result_df = run(queries.predicted_languages)
    for doc_id, text in docs.text[
        docs.held_out & (result_df.lang_pred != "und")
    ].items():
        bits, lang = min(
            (reference_code_length(text, context_counts, 4), lang)
            for lang, context_counts in counts_by_lang.items()
        )
        assert result_df.lang_pred[doc_id] == lang
        assert result_df.bits_per_byte[doc_id] == pytest.approx(
            bits / len(text.encode())
        )


def test_compression_quality(run, docs):
    result_df = run(queries.compression_quality)
    assert to_tuples(result_df, *result_df.columns[:5]) == list(
        map(plain_counts, docs.text)
    )
    assert result_df.base_failed.equals(
        (result_df.n_words < 50) | (2 * result_df.n_repeat_words > result_df.n_words)
    )
    assert list(result_df.reject_reason.fillna("")) == [
        reference_rejection_reason(text) or "" for text in docs.text
    ]
    assert (
        not result_df.kept[result_df.base_failed].any()
        and result_df.kept[~result_df.base_failed & (docs.quality == 1)].all()
    )


@pytest.mark.parametrize("folder", ["sf0.1"], indirect=True)
def test_compression_rejects_most_held_out_low_quality_documents_passing_base_rules(
    run, docs
):
    result_df = run(queries.compression_quality)
    retention_rates = (
        result_df.kept[docs.held_out & ~result_df.base_failed]
        .groupby(docs.quality)
        .mean()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.5


def test_jaccard_components(run, docs):
    assert list(
        run(queries.jaccard_components).itertuples(name=None)
    ) == reference_groups(list(docs.text.items()), 4, 85)


def test_source_mix(run, docs):
    result_df = run(queries.source_mix)
    word_counts = docs.text.map(words_of).map(len)
    weights = pd.Series(
        {source: 1 + i % 3 for i, source in enumerate(sorted(set(docs.source)))}
    )
    targets = weights / weights.sum() * word_counts.sum()
    assert result_df["size"].equals(word_counts) and np.allclose(
        result_df.target, targets[docs.source]
    )
    assert (
        (result_df.taken.groupby(docs.source).sum() - targets).abs()
        <= word_counts.groupby(docs.source).max() / 2
    ).all()


@pytest.mark.parametrize("folder", ["sf0.1"], indirect=True)
def test_held_out_toxicity(run, docs):
    """Use the larger sample because the smaller one has only about ten held-out toxic documents."""
    flagged_rates = (
        run(queries.toxicity_scores).predicted[docs.held_out].groupby(docs.toxic).mean()
    )
    assert flagged_rates[0] < 0.01 and flagged_rates[1] > 0.75
