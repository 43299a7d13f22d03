from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sitetally.llm.frames import store
from sitetally.llm.queries import SCHEMAS
from sitetally.llm.tokens import TOKEN_DTYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import create_arrow_table, collect_sorted_rows

SHARED_PASSAGE = generate_text("shared", 120)
CLEAN_ROWS = [
    (n, generate_text(n, 150, lang), lang, "abc"[n % 3], None)
    for n, lang in enumerate(["north", "south"] * 30)
]
EDGE_CASE_ROWS = [
    (100, None, "north", "a", None),
    (101, "", None, None, 0),
    (102, "12 + 30 = 42", "north", "a", 12),
    (103, CLEAN_ROWS[0][1], "north", "b", None),
    (104, f"{CLEAN_ROWS[1][1]} que", "south", "b", None),
    (105, f"{generate_text(105, 150)}<{SHARED_PASSAGE}>", "north", "c", None),
    (106, f"[{SHARED_PASSAGE}]{generate_text(106, 150)}", None, "c", None),
    (None, generate_text("long", 20_000), "north", None, None),
    CLEAN_ROWS[2],
]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    stage_outputs = {"input": create_documents_df(spark, CLEAN_ROWS + EDGE_CASE_ROWS)}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = store(stage(spark, list(stage_outputs.values())[-1], ""))
    return stage_outputs


def ids(docs_df) -> list:
    return [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]


def test_all_stages_except_last_preserve_schema(results):
    for docs_df in list(results.values())[:-1]:
        assert docs_df.dtypes == results["input"].dtypes
        assert_keeps_columns(docs_df)


def test_filters_remove_invalid_and_duplicate_content_and_keep_clean_documents(results):
    assert ids(results["language_id"]) == [
        None,
        *sorted([2, *range(60)]),
        103,
        104,
        105,
        106,
    ]
    assert ids(results["jaccard_dedup"]) == [None, *range(60), 105, 106]
    texts = dict(collect_sorted_rows(results["suffix_array_dedup"], "doc_id", "text"))
    assert (texts[105], texts[106]) == (
        f"{generate_text(105, 150)}<>",
        f"[]{generate_text(106, 150)}",
    )
    assert all(
        texts[doc_id] == text for doc_id, text, *_ in [*CLEAN_ROWS, EDGE_CASE_ROWS[-2]]
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(
            results["suffix_array_dedup"], "text", "n_chars"
        )
    )


def test_mix_follows_source_weights_and_is_fully_packed(results):
    mixed_rows = collect_sorted_rows(results["source_mix"], "source", "text")
    word_counts = {
        name: sum(len(words_of(text)) for source, text in mixed_rows if source == name)
        for name in "abc"
    }
    # Of 29,300 words, b and c are capped at 3x their size; a and the null source split the remaining 10,400.
    assert word_counts == {"a": pytest.approx(5200, abs=75), "b": 9000, "c": 9900}
    sequences = results["packing"].collect()
    packed_doc_ids = [
        piece.doc_id
        for sequence in sequences
        for piece in sequence.boundaries
        if piece.start == 0
    ]
    assert sorted(
        packed_doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    ) == ids(results["source_mix"])
    assert {
        len(np.frombuffer(sequence.input_ids, TOKEN_DTYPE)) for sequence in sequences
    } == {2048}


@pytest.fixture(scope="module")
def unfiltered(spark):
    """Return edge-case input for downstream stages, bypassing the first stage's filter.

    Each text appears twice: once with all other columns populated and once with them null.
    """
    populated_rows = [
        (n, text, "north", "a", 1) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return create_documents_df(
        spark, populated_rows + [(None, text) for text in EDGE_CASE_TEXTS]
    )


def test_standalone_jaccard_dedup_keeps_texts_without_words(spark, unfiltered):
    deduplicated_df = corpus_pipeline.keep_one_of_near_copies(
        spark, unfiltered.union(unfiltered), ""
    )
    null_id_rows = [(None, text) for text in EDGE_CASE_TEXTS if not words_of(text)]
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [*enumerate(EDGE_CASE_TEXTS), *null_id_rows]
    )


def test_standalone_passage_dedup_keeps_null_and_empty_texts(spark, unfiltered):
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, unfiltered, "")
    expected = [
        (text, None if text is None else len(text)) for text in EDGE_CASE_TEXTS[:-1]
    ]
    assert Counter(collect_sorted_rows(deduplicated_df, "text", "n_chars")) == Counter(
        expected * 2
    )


def test_standalone_mixing_drops_texts_without_words(spark, unfiltered):
    mixed_rows = collect_sorted_rows(
        corpus_pipeline.mix_to_weights(spark, unfiltered, ""), "source", "text"
    )
    assert all(words_of(text) for _, text in mixed_rows)
    assert {text for source, text in mixed_rows if source is None} == set(
        filter(words_of, EDGE_CASE_TEXTS)
    )


def test_standalone_packing_emits_eos_token_for_null_and_empty_texts(spark, unfiltered):
    sequences = corpus_pipeline.pack_sequences(spark, unfiltered, "").collect()
    first_pieces = [
        piece
        for sequence in sequences
        for piece in sequence.boundaries
        if piece.start == 0
    ]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(ids(unfiltered))
    assert [piece.length for piece in first_pieces if piece.doc_id in (0, 1)] == [1, 1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], SCHEMAS["documents"]), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
