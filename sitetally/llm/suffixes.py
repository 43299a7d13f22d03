"""A sparse suffix array of a corpus, built by distributed prefix doubling (Manber and Myers 1993).

Sorting one suffix per byte would shuffle about 30 times the corpus size in each step. Instead,
suffixes start only at *anchors* (minimizers): in each window of `spacing` positions, the position
whose next eight bytes have the smallest hash (Schleimer et al. 2003). Identical text has identical
anchors wherever it occurs. An anchor's *phrase* extends to the anchor of the window that starts right
after it, and the phrase's 64-bit hash is the suffix's initial rank.

Each step pairs a suffix's rank with the rank at the end of its compared prefix, sorts all pairs in
Spark and re-ranks them, doubling the number of phrases compared. A suffix drops out once it is unique
or reaches the length threshold. Between steps, suffixes are stored in *blocks* of whole documents, so
pairing is a local lookup. Each block deduplicates its pairs, so very common text creates no hot key.

The *symbols* of a text are its bytes or, if the layout sets `of_words`, the 32-bit hashes of its words.
All positions and lengths are measured in symbols.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sitetally.llm.arrays import (
    lengths_to_offsets,
    eight_byte_windows,
    find_run_offsets,
    flatten_bytes,
    chunk_batches,
    chunk_slices,
    decode_runs,
    offsets_to_run_ids,
    sum_runs,
    rebatch_by_key,
)
from sitetally.llm.cells import group_by_shard
from sitetally.llm.frames import ROW_KEY_COLUMNS, store, total
from sitetally.llm.words import HASH_MULTIPLIER, hash_spans, split_words

_CHUNK_SYMBOLS = 1 << 17
_BLOCK_BYTES, _SPLIT_BYTES = 8 << 20, 256 << 10
_POSITION_MASK = (1 << 24) - 1
_RANKED_AT_ONCE = 500_000

# Positions are symbol offsets into the concatenated texts of a block.
_DOC_DTYPE = np.dtype([("key", "<i8"), ("tag", "<i4"), ("start", "<u4")])
_SUFFIX_DTYPE = np.dtype(
    [
        ("at", "<u4"),
        ("length", "<u2"),
        ("core_level", "<i2"),
        ("stem_sum", "<u4"),
        ("rank", "<i8"),
    ]
)
_SPAN_DTYPE = np.dtype([("start", "<i8"), ("end", "<i8")])
_RESPONSE_DTYPE = np.dtype([("index", "<i4"), ("rank", "<i8"), ("members", "<i8")])
_BLOCK_SCHEMA = (
    "block long, docs binary, shared binary, cores binary, spans binary, pairs long"
)


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor placement for a match window of `window` symbols.

    The anchor of a window's first `spacing` positions is at most `flank` symbols from its start, which
    leaves at least `stem` symbols of the window. Identical windows have that anchor at the same offset.
    """

    window: int
    of_words: bool = False

    def __post_init__(self) -> None:
        if not (min_window := 6 if self.of_words else 16) <= self.window <= 4096:
            raise ValueError(f"a window must be {min_window} to 4096 long")

    @property
    def symbol(self) -> np.dtype:
        return np.dtype(np.uint32 if self.of_words else np.uint8)

    @property
    def spacing(self) -> int:
        return self.window // (3 if self.of_words else 4)

    @property
    def flank(self) -> int:
        return self.spacing - 1

    @property
    def stem(self) -> int:
        return self.window - self.flank

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts, and the per-text offsets."""
        if not self.of_words:
            return flatten_bytes(texts)
        word_chunks = [
            split_words(*flatten_bytes(texts[chunk]))
            for chunk in chunk_slices(texts, _SPLIT_BYTES)
        ]
        counts = np.concatenate([np.diff(words.bounds) for words in word_chunks])
        return np.concatenate(
            [words.hashes.astype(self.symbol) for words in word_chunks]
        ), lengths_to_offsets(counts)


class Block(NamedTuple):
    """A group of documents and the prefix doubling state of their suffixes.

    `shared` holds the suffixes whose first `length` symbols match another's; matches have equal ranks.
    `spans` holds the merged prefixes of those that reached the threshold. `cores` holds the suffixes
    that were still shared at their `core_level`, the last step that depends only on their stem: two
    anchors with equal stems both appear there, with equal ranks and equal `stem_sum` checksums.
    """

    number: int
    docs: np.ndarray
    shared: np.ndarray
    cores: np.ndarray
    spans: np.ndarray

    def located(
        self, positions: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the row keys of the documents at `positions`, and the offsets within those documents."""
        docs = self.docs[
            np.searchsorted(self.docs["start"], positions, side="right") - 1
        ]
        return {name: docs[name].copy() for name in ROW_KEY_COLUMNS}, positions.astype(
            np.int64
        ) - docs["start"]


class Pairs(NamedTuple):
    """Pairs to be ranked. A pair with no `wanted` occurrence is treated as unique."""

    first: np.ndarray
    second: np.ndarray
    wanted: np.ndarray


def run_prefix_doubling(texts: DataFrame, geometry: AnchorLayout) -> DataFrame:
    """Return the blocks of `texts` (row key and `text`) once every suffix is unique or has reached the threshold."""
    blocks = store(
        texts.mapInArrow(
            lambda batches: _build_initial_blocks(batches, geometry), _BLOCK_SCHEMA
        )
    )
    for level in count(1):
        if not total(blocks, "pairs"):
            return blocks
        apply_step = partial(_apply_doubling_step, geometry=geometry, level=level)
        blocks = store(
            rank_pairs(
                blocks,
                partial(_doubling_pairs, geometry=geometry),
                apply_step,
                _BLOCK_SCHEMA,
            )
        )


def rank_pairs(
    blocks: DataFrame,
    get_pairs: Callable[[Block], Pairs],
    apply_ranks: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort the pairs of all blocks globally, then call `apply_ranks` with each block and the results for its pairs.

    Each result has `members`, the pair's global count, and `rank`, which increases with the sort order.
    Both are 0 for a unique pair.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            pairs = get_pairs(block)
            codes, unique_indices = _factorize_pairs(pairs)
            columns = {
                "first": pairs.first[unique_indices],
                "second": pairs.second[unique_indices],
            }
            columns |= {
                "asker": np.full(len(unique_indices), block.number),
                "index": np.arange(len(unique_indices)),
            }
            columns |= {
                "count": np.bincount(codes),
                "wanted": np.bincount(codes, pairs.wanted) > 0,
            }
            yield pa.record_batch(columns)

    def apply_responses(block_rows: pa.Table, response_rows: pa.Table) -> pa.Table:
        (block,) = read_blocks([block_rows])
        (codes, unique_indices), block_responses = (
            _factorize_pairs(get_pairs(block)),
            decode_runs(response_rows["answers"], _RESPONSE_DTYPE)[0],
        )
        results = np.zeros(len(unique_indices), _RESPONSE_DTYPE)
        results[block_responses["index"]] = block_responses
        return apply_ranks(block, results.take(codes))

    requests = blocks.mapInArrow(
        build_requests,
        "first long, second long, asker long, index long, count long, wanted boolean",
    )
    sorted_requests = requests.repartitionByRange(
        "first", "second"
    ).sortWithinPartitions("first", "second")
    responses = sorted_requests.mapInArrow(_rank_runs, "shard long, answers binary")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(apply_responses, schema)
    )


def read_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Block]:
    dtypes = {
        "docs": _DOC_DTYPE,
        "shared": _SUFFIX_DTYPE,
        "cores": _SUFFIX_DTYPE,
        "spans": _SPAN_DTYPE,
    }
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            yield Block(
                block_id,
                *(
                    np.frombuffer(batch[name][row].as_buffer(), dtype)
                    for name, dtype in dtypes.items()
                ),
            )


def _serialize_block(block: Block, geometry: AnchorLayout) -> pa.Table:
    arrays = {name: [getattr(block, name).tobytes()] for name in Block._fields[1:]}
    return pa.table(
        {"block": [block.number]}
        | arrays
        | {"pairs": [len(_find_successor_suffixes(block, geometry)[0])]}
    )


def _find_successor_suffixes(
    block: Block, geometry: AnchorLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of shared suffixes below the threshold that end at another one, and of those successors."""
    starts = block.shared["at"].astype(np.int64)
    lengths = block.shared["length"]
    successors = np.searchsorted(starts, starts + lengths).clip(max=len(starts) - 1)
    indices = np.flatnonzero(
        (starts[successors] == starts + lengths) & (lengths < geometry.window)
    )
    return indices, successors[indices]


def _doubling_pairs(block: Block, geometry: AnchorLayout) -> Pairs:
    indices, successors = _find_successor_suffixes(block, geometry)
    return Pairs(
        block.shared["rank"][indices],
        block.shared["rank"][successors],
        np.ones(len(indices), bool),
    )


def _apply_doubling_step(
    block: Block, found: np.ndarray, geometry: AnchorLayout, level: int
) -> pa.Table:
    still_shared = found["members"] > 0
    indices, successors = (
        side[still_shared] for side in _find_successor_suffixes(block, geometry)
    )
    shared = block.shared.take(indices)
    shared["length"] += block.shared["length"][successors]
    shared["rank"] = found["rank"][still_shared]

    completed = shared[shared["length"] >= geometry.window]
    starts = np.sort(np.append(block.spans["start"], completed["at"]))
    ends = np.sort(np.append(block.spans["end"], completed["at"] + completed["length"]))
    gaps = starts[1:] > ends[:-1]
    spans = np.rec.fromarrays(
        [
            np.append(starts[:1], starts[1:][gaps]),
            np.append(ends[:-1][gaps], ends[-1:]),
        ],
        _SPAN_DTYPE,
    )
    cores = np.concatenate([block.cores, shared[shared["core_level"] == level]])
    return _serialize_block(
        block._replace(shared=shared, cores=cores, spans=spans), geometry
    )


def _factorize_pairs(pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each pair, and the index of one occurrence of each distinct pair."""
    first = pd.factorize(pairs.first)[0]
    second = pd.factorize(pairs.second)[0]
    codes, uniques = pd.factorize(first * len(second) + second)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _rank_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank each run of equal pairs by the position of its first row."""
    base_rank = TaskContext.get().partitionId() << 40
    for rows, offsets in rebatch_by_key(batches, ["first", "second"], _RANKED_AT_ONCE):
        pair_counts = sum_runs(rows["count"].to_numpy(), offsets)
        is_wanted = sum_runs(rows["wanted"].to_numpy(zero_copy_only=False), offsets) > 0
        run_ids = offsets_to_run_ids(offsets)
        selected = np.flatnonzero(((pair_counts > 1) & is_wanted)[run_ids])
        response_fields = [
            rows["index"].to_numpy()[selected],
            base_rank + offsets[run_ids[selected]],
            pair_counts[run_ids[selected]],
        ]
        yield pa.record_batch(
            group_by_shard(
                rows["asker"].to_numpy()[selected],
                answers=np.rec.fromarrays(response_fields, _RESPONSE_DTYPE),
            )
        )
        base_rank += len(rows)


def _build_initial_blocks(
    batches: Iterable[pa.RecordBatch], geometry: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        chunk_batches(batches, _BLOCK_BYTES), TaskContext.get().partitionId() << 24
    ):
        symbols, offsets = geometry.symbols(batch["text"])
        docs = np.rec.fromarrays(
            [*(batch[name].to_numpy() for name in ROW_KEY_COLUMNS), offsets[:-1]],
            _DOC_DTYPE,
        )
        # Process in chunks to keep working memory bounded for very long texts.
        if chunks := [
            _build_initial_suffixes(symbols, offsets, start, geometry)
            for start in range(0, len(symbols), _CHUNK_SYMBOLS)
        ]:
            suffixes = np.concatenate(chunks)
            block = Block(
                block_id,
                docs,
                suffixes,
                suffixes[suffixes["core_level"] == 0],
                np.zeros(0, _SPAN_DTYPE),
            )
            yield from _serialize_block(block, geometry).to_batches()


def _build_initial_suffixes(
    symbols: np.ndarray, offsets: np.ndarray, start: int, geometry: AnchorLayout
) -> np.ndarray:
    """Return a one-phrase suffix for each anchor in the chunk that begins at `start`."""
    base = max(start - geometry.flank, 0)
    end = min(start + _CHUNK_SYMBOLS, len(symbols))
    symbol_bytes = symbols.itemsize
    gram_length = 8 // symbol_bytes
    lookahead = geometry.spacing + gram_length
    offsets = offsets - base
    context = symbols[base : end + geometry.window + lookahead].view(np.uint8)
    grams = (
        eight_byte_windows(
            context, (end - base + geometry.window + geometry.spacing) * symbol_bytes
        )[::symbol_bytes]
        * HASH_MULTIPLIER
    )
    minimizers = _find_minimizers(grams, geometry.spacing)

    last_windows = find_run_offsets(minimizers)[1:] - 1
    last_windows = last_windows[
        (minimizers[last_windows] >= start - base)
        & (minimizers[last_windows] < end - base)
    ]
    doc_indices = np.searchsorted(offsets, minimizers[last_windows], side="right") - 1
    # Minimizer windows that cross a document boundary must not determine an anchor or the end of a phrase.
    within_doc = (last_windows >= offsets[doc_indices]) & (
        minimizers[last_windows] + lookahead <= offsets[doc_indices + 1]
    )
    anchors = minimizers[last_windows[within_doc]]
    text_ends = offsets[doc_indices[within_doc] + 1]

    lengths = minimizers[anchors + 1] - anchors
    gram_sums = np.cumsum(grams >> 32)
    levels = np.where(
        anchors + geometry.stem <= text_ends,
        _core_levels(anchors, minimizers, geometry.stem - lookahead),
        -1,
    )
    stem_sums = gram_sums[anchors + geometry.stem - gram_length] - gram_sums[anchors]
    ranks = hash_spans(context, anchors * symbol_bytes, lengths * symbol_bytes)
    return np.rec.fromarrays(
        [base + anchors, lengths, levels, stem_sums, ranks], _SUFFIX_DTYPE
    )


def _find_minimizers(grams: np.ndarray, spacing: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window. Ties go to the rightmost, to skip over runs."""
    minima = (grams | _POSITION_MASK) - np.arange(len(grams), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, spacing - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return (~minima & _POSITION_MASK).view(np.int64)


def _core_levels(
    anchors: np.ndarray, minimizers: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return floor(log2) of the number of consecutive phrases that start within `max_distance` of each anchor."""
    phrase_counts = np.zeros(len(anchors), np.int32)
    positions = anchors.copy()
    while len(active := np.flatnonzero(positions - anchors <= max_distance)):
        phrase_counts[active] += 1
        positions[active] = minimizers[positions[active] + 1]
    return np.frexp(phrase_counts)[1] - 1
