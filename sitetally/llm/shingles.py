"""Shingle sets sorted in a global order, rarest shingle first, as required by a similarity join.

Computing the order takes one shuffle of about four bytes per shingle. The corpus is stored in
compressed blocks; each block requests the document frequency of its distinct shingles and sorts its
sets using the responses. A shingle is requested only once per block, however common it is.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from sitetally.llm.arrays import (
    encode_runs,
    lengths_to_offsets,
    flatten_bytes,
    chunk_batches,
    decode_runs,
    offsets_to_run_ids,
    sum_runs,
    scramble,
)
from sitetally.llm.cells import group_by_shard
from sitetally.llm.frames import choose_partition_count, row_key, store, total
from sitetally.llm.words import Words, split_words, extract_word_ngrams
from sitetally.operators.sizes import get_shuffle_partitions
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 8 << 20

# The most significant byte of a shingle's rank is its frequency class; the rest is its hash.
_HASH_BITS = 56


def build_ordered_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return one row per row of `docs`: `doc_id`, the row key, a unique `node`, `n_shingles` and the set's `digest`.

    `shared` holds the ascending ranks of the shingles that may also occur in another document. It is
    null if they make up less than `percent` of the set, since no other set can then reach that
    similarity. It is also null for most duplicates of a set, except the one with the lowest node.
    """
    output_dir = create_scratch_folder(docs.sparkSession)
    id_field = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    with scratch_scope(docs.sparkSession):
        numbered = docs.select(
            "doc_id", *row_key(), monotonically_increasing_id().alias("node"), "text"
        )
        blocks = store(
            numbered.mapInArrow(_to_blocks, "block long, bytes long, rows binary")
        )
        num_shards = choose_partition_count(
            blocks, total(blocks, "bytes"), _SHARD_BYTES
        )
        requests = blocks.mapInArrow(
            lambda batches: _build_frequency_requests(
                batches, shingle_words, num_shards
            ),
            "shard long, slots binary, counts binary, block long",
        )
        responses = requests.groupBy("shard").applyInArrow(
            _compute_frequency_classes, "asker long, shard long, classes binary"
        )
        num_partitions = get_shuffle_partitions(blocks)
        grouped_blocks = blocks.repartition(num_partitions, "block").groupBy("block")
        sets = grouped_blocks.cogroup(
            responses.repartition(num_partitions, "asker").groupBy("asker")
        ).applyInArrow(
            lambda block, block_responses: _order_sets(
                block, block_responses, shingle_words, num_shards, percent
            ),
            f"{id_field}, key long, tag int, node long, n_shingles long, digest binary, shared array<long>",
        )
        return store(sets, output_dir)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, and the per-text offsets. Only A-Z are lowercased."""
    words = split_words(*flatten_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(words.bounds)
    # Pad texts that have too few words to one full shingle, using a sentinel word that occurs in no text.
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    _, hashes, offsets = extract_word_ngrams(
        Words(words.starts, padded, lengths_to_offsets(word_counts + padding)),
        (*range(shingle_words),),
    )
    _sort_runs(hashes, offsets)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(sum_runs(is_first[:-1], offsets))


def _to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, _BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch)
        payload = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {"block": batch["node"][:1], "bytes": [batch.nbytes], "rows": [payload]}
        )


def _build_frequency_requests(
    batches: Iterable[pa.RecordBatch], shingle_words: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["rows"]):
            hashes, _ = build_shingle_sets(
                pa.ipc.open_stream(payload.as_buffer()).read_all()["text"],
                shingle_words,
            )
            slots, counts = np.unique(_slots(hashes, num_shards), return_counts=True)
            requests = group_by_shard(
                slots >> 32,
                slots=slots.astype(np.uint32),
                counts=counts.clip(max=255).astype(np.uint8),
            )
            yield pa.record_batch(
                requests | {"block": pa.repeat(block_id, len(requests["shard"]))}
            )


def _compute_frequency_classes(questions: pa.Table) -> pa.Table:
    """Return the frequency class of each requested slot. Class 0 guarantees that it occurs in only one document."""
    slots, offsets = decode_runs(questions["slots"], np.uint32)
    slot_codes, _ = pd.factorize(slots)
    doc_frequencies = np.bincount(
        slot_codes, decode_runs(questions["counts"], np.uint8)[0]
    )
    classes = (4 * np.log2(doc_frequencies)).clip(max=127).astype(np.uint8)[slot_codes]
    return pa.table(
        {
            "asker": questions["block"],
            "shard": questions["shard"],
            "classes": encode_runs(classes, offsets),
        }
    )


def _order_sets(
    block: pa.Table,
    answers: pa.Table,
    shingle_words: int,
    num_shards: int,
    percent: int,
) -> pa.Table:
    rows = pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()
    hashes, offsets = build_shingle_sets(rows["text"], shingle_words)
    sizes = np.diff(offsets)
    slots = _slots(hashes, num_shards)
    classes, _ = decode_runs(answers.sort_by("shard")["classes"], np.uint8)
    requested_slots, _ = np.unique(slots, return_counts=True)
    shared_indices = pd.Index(requested_slots[classes > 0]).get_indexer(slots)

    # The digest consists of two sums, so it is independent of shingle order.
    digests = np.column_stack(
        [sum_runs(hashes, offsets), sum_runs(scramble(hashes), offsets)]
    )
    n_shared = sum_runs(shared_indices >= 0, offsets)
    is_candidate = (
        (sizes > 0)
        & (100 * n_shared >= percent * sizes)
        & ~pd.DataFrame(digests).duplicated().to_numpy()
    )
    selected = np.flatnonzero(
        (shared_indices >= 0) & is_candidate[offsets_to_run_ids(offsets)]
    )
    ranks = (
        classes[classes > 0][shared_indices[selected]].astype(np.uint64) << _HASH_BITS
        | hashes[selected] >> 64 - _HASH_BITS
    )
    rank_offsets = lengths_to_offsets(n_shared * is_candidate)
    _sort_runs(ranks, rank_offsets)
    shared = pa.ListArray.from_arrays(
        rank_offsets, ranks.astype(np.int64), mask=pa.array(~is_candidate)
    )
    return (
        rows.drop_columns("text")
        .append_column("n_shingles", pa.array(sizes))
        .append_column(
            "digest", encode_runs(digests.ravel(), 2 * np.arange(len(offsets)))
        )
        .append_column("shared", shared)
    )


def _slots(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard and a 32-bit slot in it. Collisions only inflate frequencies, so no match is lost."""
    return (((hashes >> 32) % num_shards) << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _sort_runs(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
