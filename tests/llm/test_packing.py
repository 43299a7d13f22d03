import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitetally.llm.packing import assemble_sequences, pack_pieces
from sitetally.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows, settings


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def both() -> tuple[Encoder, Tokenizer]:
    path = tokenizer_file("word_bpe_49k.json")
    return Encoder(path, wordwise=True, slots=16), Tokenizer.from_file(path)


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trips_all_documents(spark, name, wordwise):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 30_000),
                *(generate_text(n, n) for n in range(40)),
            ]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        encoder = Encoder(tokenizer_file(name), wordwise=wordwise)
        pieces_df = pack_pieces(
            create_documents_df(spark, rows, 5), encoder, end_id=1, length=64
        )
        sequences = sorted(assemble_sequences(pieces_df, pad_id=7, length=64).collect())

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}
    unpacked = []
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.input_ids, TOKEN_DTYPE).tolist(), 0
        for piece in sequence.boundaries:
            if piece.start == 0:
                unpacked.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.offset, piece.doc_id, piece.start) == (
                offset,
                unpacked[-1][0],
                len(unpacked[-1][2]),
            )
            unpacked[-1][2].extend(
                token_ids[offset : (offset := offset + piece.length)]
            )
        assert token_ids[offset:] == [7] * (64 - sequence.n_tokens)

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(token_ids))
        for doc_id, count, token_ids in unpacked
        if count == len(token_ids)
    ) == Counter(expected)


TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85 ̸́.,!'<=7Σİé×»)",
    "'s",
    "'ll",
    "It",
    "cañón",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@examples(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(both, texts):
    encoder, tokenizer = both
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "text", ["W\u030a", "H\u0331", "J\u030c", "T\u0308", "Y\u030a"]
)
def test_encodes_combining_marks_that_compose_only_with_lowercase(both, text):
    encoder, tokenizer = both
    text = f"{text.lower()} {text}"
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_wordwise_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_file("byte_bpe_50k.json"), wordwise=True)


def test_empty_input_returns_no_sequences(spark, both):
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack_pieces(create_documents_df(spark, []), both[0], end_id=1), pad_id=0
            )
        )
        == []
    )
