"""Sequence packing: concatenate tokenised documents and split them into fixed-length training sequences.

The first pass tokenises every document once and records its offset within its partition. A prefix sum
over the partition totals converts these to global token offsets, which the second pass uses to split at
sequence boundaries. No text or tokens are shuffled, and only the last sequence can be short.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from sitetally.llm.arrays import (
    encode_runs,
    lengths_to_offsets,
    chunk_batches,
    concat_ranges,
    decode_runs,
)
from sitetally.llm.frames import share, store
from sitetally.llm.tokens import TOKEN_DTYPE, Encoder

_PORTION_BYTES = 512 << 10


def pack_pieces(
    docs: DataFrame, encoder: Encoder, *, end_id: int, length: int = 2048
) -> DataFrame:
    """Pack documents into sequences of `length` tokens and return one row per document piece.

    Output columns are `doc_id`, `start` (token offset within the document), `length`, `ids`,
    `doc_tokens`, `sequence_id` (consecutive from 0) and `offset` (token offset within the sequence).
    Only `doc_id` and `text` are read from the input.

    Every input row is a separate document terminated by `end_id`, including duplicates and rows with
    a null id. Null or empty text produces only that token. Long documents span multiple sequences.
    Documents are packed in input order. Empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError("a sequence must hold a token")
    spark = docs.sparkSession
    id_field = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    broadcast_encoder = share(spark, encoder)
    tokenised = store(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _tokenise(batches, broadcast_encoder.value, end_id),
            f"{id_field}, part long, before long, doc_tokens long, ids binary",
        )
    )
    partition_totals = dict(
        sorted(tokenised.groupBy("part").sum("doc_tokens").collect())
    )
    partition_offsets = pa.table(
        {
            "part": list(partition_totals),
            "base": [0, *accumulate(partition_totals.values())][:-1],
        }
    )
    # Safe to broadcast: one row per partition, regardless of partition size.
    with_offsets = tokenised.join(
        broadcast(spark.createDataFrame(partition_offsets, "part long, base long")),
        "part",
    )
    return with_offsets.selectExpr(
        "doc_id", "base + before AS position", "ids"
    ).mapInArrow(
        lambda batches: (_split_into_pieces(batch, length) for batch in batches),
        f"{id_field}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, length: int = 2048
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `input_ids` padded to `length`, and sorted `boundaries`."""
    piece_struct = struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")
    # Each group has at most `length` pieces, which bounds the size of collect_list.
    grouped = pieces.repartition("sequence_id").groupBy("sequence_id")
    sequences = grouped.agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids,
            length * TOKEN_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("input_ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _tokenise(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in chunk_batches(batches, _PORTION_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id),
                "before": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": encode_runs(ids, offsets),
            }
        )
        batch_offset += len(ids)


def _split_into_pieces(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    ids, offsets = decode_runs(batch["ids"], TOKEN_DTYPE)
    doc_starts = batch["position"].to_numpy()
    doc_tokens = np.diff(offsets)
    piece_counts = (doc_starts + doc_tokens - 1) // length - doc_starts // length + 1
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_id = concat_ranges(doc_starts // length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_id * length)
    piece_ends = np.minimum(
        (doc_starts + doc_tokens)[doc_idx], (sequence_id + 1) * length
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_ends - piece_starts,
            "ids": encode_runs(ids, lengths_to_offsets(piece_ends - piece_starts)),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": piece_starts % length,
        }
    )
