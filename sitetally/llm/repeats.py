"""Exact substring deduplication with a suffix array (Lee et al. 2022).

A byte is removed if it lies in a *window*, a string of `min_bytes`, that also starts anywhere else.
Prefix doubling (see `suffixes`) finds the repeats from anchor to anchor. That leaves their ends,
which lie between anchors, and repeats barely longer than a window. There the suffix array names the
few suffixes that can match, and their surroundings are compared byte by byte.

The same array over words in place of bytes finds the passages that repeat for so many words.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from sitetally.llm.arrays import (
    encode_runs,
    lengths_to_offsets,
    find_run_offsets,
    flatten_bytes,
    decode_runs,
    offsets_to_run_ids,
    sum_runs,
    scramble,
    rebatch_by_key,
)
from sitetally.llm.frames import (
    ROW_KEY_COLUMNS,
    row_key,
    store,
    unwrap_rows,
    wrap_rows_without_text,
    wrap_rows,
)
from sitetally.llm.suffixes import (
    Block,
    AnchorLayout,
    Pairs,
    run_prefix_doubling,
    rank_pairs,
    read_blocks,
)
from sitetally.operators.joins import lookup
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

# About so many suffixes are compared at once. A larger group is dealt to several tasks, which then compare notes.
_GROUP_ROWS = 20_000
_ANCHOR_DTYPE = np.dtype([("at", "<i4"), ("way", "<i4")])


def remove_repeats(docs: DataFrame, *, min_bytes: int = 400) -> DataFrame:
    """`docs` with `spans`, the maximal removed runs of UTF-8 bytes as `start` and `end`, and `kept`, the other bytes.

    Every occurrence of a repeated window goes, the first too, also within one text and where
    occurrences overlap. Matches never cross texts, and all are judged on the input.

    A null text counts as empty; it and any text shorter than a window have no spans. Every row is
    a document of its own, whatever its id, so a repeated row is a copy. No rows give no rows.
    """
    return unwrap_rows(
        _remove_repeated_spans(docs, min_bytes, whole_characters=False),
        {"spans": col("spans"), "kept": col("kept")},
    )


def drop_repeated_passages(docs: DataFrame, *, min_bytes: int = 400) -> DataFrame:
    """`docs` with each text reduced to what `remove_repeats` keeps, less the rest of any character that it cuts.

    Rows that lose their whole text go. Those that lose nothing stay as they are, even if null or empty.
    """
    rows = _remove_repeated_spans(docs, min_bytes, whole_characters=True).where(
        "size(spans) = 0 OR length(kept) > 0"
    )
    text = when(isnotnull("row.text"), col("kept").cast("string"))
    return unwrap_rows(rows.withColumn("row", col("row").withField("text", text)), {})


def find_repeated_passages(docs: DataFrame, *, min_words: int = 51) -> DataFrame:
    """`docs` without `text`, and with `passages`: the maximal runs of words, as `start` and `end`, in repeated windows.

    A window of `min_words` is repeated if the same words also start anywhere else, whatever white
    space parts them and however few bytes they take. Odd rows fare as in `remove_repeats`.
    """
    rows = _with_spans(
        wrap_rows_without_text(docs, *row_key()),
        find_repeated_spans(docs, AnchorLayout(min_words, of_words=True)),
    )
    return unwrap_rows(rows, {"passages": col("spans")})


def find_repeated_spans(docs: DataFrame, geometry: AnchorLayout) -> DataFrame:
    """The row key, `start` and `end` of every maximal run of symbols that repeated windows cover."""
    texts = docs.where(octet_length("text") >= geometry.window).select(
        *row_key(), "text"
    )
    kept_in = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        inner, anchors = _read_suffix_array(texts, geometry)
        surroundings = lookup(
            texts, anchors.dropDuplicates(ROW_KEY_COLUMNS), ROW_KEY_COLUMNS, "inner"
        ).mapInArrow(
            lambda batches: _extract_anchor_contexts(batches, geometry),
            "key long, tag int, at long, way long, before long, after long, bytes binary",
        )
        return store(
            _merge_spans(inner.union(_find_matching_windows(surroundings, geometry))),
            kept_in,
        )


def _read_suffix_array(
    texts: DataFrame, geometry: AnchorLayout
) -> tuple[DataFrame, DataFrame]:
    """The spans that doubling proves repeated, and per document the anchors left to compare. The array is freed."""
    spans_in = create_scratch_folder(texts.sparkSession)
    anchors_in = create_scratch_folder(texts.sparkSession)
    with scratch_scope(texts.sparkSession):
        blocks = run_prefix_doubling(texts, geometry)
        unsettled = partial(_unresolved_core_pairs, geometry=geometry)
        spans = blocks.mapInArrow(
            _extract_block_spans, "key long, tag int, start long, end long"
        )
        anchors = rank_pairs(
            blocks, unsettled, _anchors_to_compare, "key long, tag int, anchors binary"
        )
        return store(spans, spans_in), store(anchors, anchors_in)


def _remove_repeated_spans(
    docs: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _delete_spans(texts, spans, whole_characters)

    rows = _with_spans(
        wrap_rows(docs, *row_key()), find_repeated_spans(docs, AnchorLayout(min_bytes))
    )
    # Unmarked, the function would be copied into a filter on its result and run twice, in two workers.
    return rows.withColumn(
        "kept", arrow_udf(kept, "binary").asNondeterministic()("row.text", "spans")
    )


def _with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    per_row = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return lookup(rows, per_row, ROW_KEY_COLUMNS).withColumn(
        "spans", coalesce("spans", array())
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans joined. A window partition holds the spans of one document."""
    in_order = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opening = spans.withColumn(
        "opens", when(coalesce(col("start") > reached, lit(True)), col("start"))
    )
    runs = opening.withColumn("start", F.max("opens").over(in_order))
    return runs.groupBy(*ROW_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))


def _extract_block_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        keys, start = block.located(block.spans["start"])
        yield pa.record_batch(
            keys
            | {"start": start, "end": start + block.spans["end"] - block.spans["start"]}
        )


def _unresolved_core_pairs(block: Block, geometry: AnchorLayout) -> Pairs:
    """All cores by rank and stem. Wanted are those with a window that the doubling has not removed."""
    at = block.cores["at"].astype(np.int64)
    span = np.searchsorted(block.spans["start"], at - geometry.flank, side="right")
    unsettled = np.append(0, block.spans["end"])[span] < at + geometry.window
    return Pairs(
        block.cores["stem_sum"].astype(np.int64), block.cores["rank"].copy(), unsettled
    )


def _anchors_to_compare(block: Block, found: np.ndarray) -> pa.Table:
    """Per document, the anchors that share their core with an unsettled one, each with a way if its group is dealt."""
    chosen = np.flatnonzero(found["members"])
    chosen = chosen[np.argsort(block.cores["at"][chosen])]
    positions = block.cores["at"][chosen]
    ways = -(-found["members"][chosen] // _GROUP_ROWS)
    keys, at = block.located(positions)
    draw = scramble((keys["key"] + at).view(np.uint64)).view(np.int64)
    anchors = np.rec.fromarrays(
        [at, np.where(ways > 1, draw % ways, -1)], _ANCHOR_DTYPE
    )
    by_doc = find_run_offsets(positions - at)
    return pa.table(
        {name: own[by_doc[:-1]] for name, own in keys.items()}
        | {"anchors": encode_runs(anchors, by_doc)}
    )


def _extract_anchor_contexts(
    batches: Iterable[pa.RecordBatch], geometry: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    """Each anchor's stem between two flanks, of which `before` and `after` symbols belong to its text."""
    width = geometry.flank + geometry.window
    for batch in batches:
        data, bounds = geometry.symbols(batch["text"])
        around = sliding_window_view(np.pad(data, geometry.flank), width)
        anchors, by_doc = decode_runs(batch["anchors"], _ANCHOR_DTYPE)
        owners = offsets_to_run_ids(by_doc)
        for first in range(0, len(anchors), _GROUP_ROWS):
            doc = owners[first : first + _GROUP_ROWS]
            at, way = (
                anchors[name][first : first + _GROUP_ROWS].astype(np.int64)
                for name in _ANCHOR_DTYPE.names
            )
            yield pa.record_batch(
                {name: batch[name].take(doc) for name in ROW_KEY_COLUMNS}
                | {"at": at, "way": way, "before": np.minimum(at, geometry.flank)}
                | {
                    "after": np.minimum(
                        np.diff(bounds)[doc] - at - geometry.stem, geometry.flank
                    )
                }
                | {
                    "bytes": encode_runs(
                        around[bounds[doc] + at].ravel(), width * np.arange(len(at) + 1)
                    )
                }
            )


def _find_matching_windows(
    surroundings: DataFrame, geometry: AnchorLayout
) -> DataFrame:
    """The spans of the windows that two of the surroundings have in common."""
    width = geometry.symbol.itemsize
    group = xxhash64(
        substring("bytes", geometry.flank * width + 1, geometry.stem * width), "way"
    )
    grouped = (
        surroundings.withColumn("group", group)
        .repartition("group")
        .sortWithinPartitions("group")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in rebatch_by_key(batches, ["group"], _GROUP_ROWS // 4):
            yield from _compare_contexts(rows, geometry)

    found = store(
        grouped.mapInArrow(
            compare, "key long, tag int, start long, end long, window binary"
        )
    )
    # Each way of a dealt group names a window once, so a partition here has one row per way at most.
    notes = found.where("window IS NOT NULL").withColumn(
        "ways", count("*").over(Window.partitionBy("window"))
    )
    return (
        found.where("window IS NULL")
        .union(notes.where("ways > 1").drop("ways"))
        .drop("window")
    )


def _compare_contexts(
    batch: pa.RecordBatch, geometry: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    """Two windows are equal if they agree leftwards and rightwards from their anchors, each for its share."""
    flank, size = geometry.flank, geometry.window
    around = decode_runs(batch["bytes"], geometry.symbol)[0].reshape(len(batch), -1)
    at, before, after = (batch[name].to_numpy() for name in ("at", "before", "after"))
    is_dealt = batch["way"].to_numpy() >= 0
    left_place, left_common = _compute_ranks_and_lcp(around[:, flank - 1 :: -1])
    right_place, right_common = _compute_ranks_and_lcp(around[:, flank:])

    def findings(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray, windows: list
    ) -> pa.RecordBatch:
        spans = {"start": start, "end": end, "window": pa.array(windows, pa.binary())}
        return pa.record_batch(
            {name: batch[name].take(rows) for name in ROW_KEY_COLUMNS} | spans
        )

    most_left = np.full(len(batch), -1)
    least_left = np.full(len(batch), flank)
    for left in range(flank + 1):
        fits = np.flatnonzero((before >= left) & (after >= flank - left))
        same_left = np.cumsum(left_common < left)[left_place[fits]]
        same_right = np.cumsum(right_common < size - left)[right_place[fits]]
        windows = pd.Index(same_left * (len(batch) + 1) + same_right)
        repeated = fits[windows.duplicated(keep=False)]
        most_left[repeated], least_left[repeated] = left, np.minimum(
            least_left[repeated], left
        )
        if is_dealt.any():
            noted = fits[is_dealt[fits]][~windows[is_dealt[fits]].duplicated()]
            # Neighbouring anchors see the same window, which must not count as its own repeat.
            name = partial(hashlib.blake2b, digest_size=16, salt=left.to_bytes(2))
            digests = [
                name(window).digest()
                for window in around[noted, flank - left : flank - left + size]
            ]
            yield findings(noted, at[noted] - left, at[noted] - left + size, digests)
    # All windows of an anchor contain its stem, so together they are one span.
    hit = np.flatnonzero(most_left >= 0)
    yield findings(
        hit, (at - most_left)[hit], (at - least_left + size)[hit], [None] * len(hit)
    )


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place in sorted order, and for each place the length of the prefix shared with the one before."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"V{strings[0].nbytes}").ravel())
    ordered = strings[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])
    return np.argsort(order), np.append(0, common)


def _delete_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    span_bounds = lengths_to_offsets(spans.value_lengths().to_numpy())
    start, end = (
        bounds[offsets_to_run_ids(span_bounds)] + edge.to_numpy()
        for edge in spans.flatten().flatten()
    )
    if whole_characters and len(start):
        for _ in range(3):
            start -= data[start] >> 6 == 0b10
            end += (data[end.clip(max=len(data) - 1)] >> 6 == 0b10) & (end < len(data))
        start[1:] = np.maximum(start[1:], end[:-1])
    edges = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]])
    is_kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return encode_runs(
        data[is_kept], bounds - lengths_to_offsets(sum_runs(end - start, span_bounds))
    )
