"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

Let `mass` be the sum of a context's discounts, `total` the sum of its counts and `backoff` their ratio. Then

    P(w | u v) = backoff(u v) * (P(w | v) + (count(u v w) - discount) / mass(u v)).

Bigrams and unigrams are smoothed the same way, using continuation counts (distinct preceding words). Hence

    P(w | u v) = backoff(u v) * backoff(v) * P(w) * gain(u v w),

where the gain is 1 unless the bigram (v w) was seen. The backoffs belong to the bigram and the word that
end at the previous position. A model sharded by bigram can therefore score a position with one lookup in
one shard, apart from the unigram factors. Those are broadcast for frequent words, while a rare word needs
a second lookup in its home shard. Skew is bounded: a shard holds at most one entry per vocabulary word
for any one bigram.

A trigram is stored as a triple of word ids in the order v, w, u.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, least, lit, pmod, zeroifnull

from sitetally.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    chunk_batches,
    offsets_to_run_ids,
    sum_runs,
    scramble,
)
from sitetally.llm.cells import compress_array, decompress_array
from sitetally.llm.frames import (
    select_most_frequent,
    choose_partition_count,
    share,
    store,
    store_bucketed,
)
from sitetally.llm.word_triples import (
    MIN_RARE_ID,
    find_column_run_offsets,
    pack,
    pack_cells,
    unpack_cells,
    argsort_triples,
    unpack,
)
from sitetally.llm.words import split_words
from sitetally.operators.joins import lookup
from sitetally.sinks.folders import Folder
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

BATCH_BYTES = 4 << 20
SHARD_COLUMNS = ["keys", "values", "words", "figures"]

# Reserved ids: an empty slot in a triple, and a text boundary (start or end). Frequent word ids follow.
_NONE, _EDGE, _FIRST_WORD = 0, 1, 2
_SHARD_TOKENS, _MOST_BUCKETS = 1_000_000, 100_000
# Finalize shards in several passes, so only some of their entries are on disk alongside the counts and the model.
_FINALIZE_PASSES = 2
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_CELL_SCHEMA = "shard long, keys binary, values binary"
# Per word: the number of bigrams ending in it, then the total count and count-of-counts of bigrams starting with it.
_WORD_STAT_COLUMNS = ["preceded", "total", "n1", "n2", "n3", "n4", "more"]


class SmoothingParams(NamedTuple):
    """Unigram and bigram smoothing constants. `spare` is each word's uniform share of the unigram discount mass."""

    word_discounts: np.ndarray
    bigram_discounts: np.ndarray
    spare: float
    n_bigrams: int

    def weigh(self, figures: np.ndarray) -> np.ndarray:
        """Compute each word's probability, context total and backoff from its statistics (all 0 if unseen)."""
        preceded = figures[0]
        total = figures[1]
        count_of_counts = figures[2:]
        probability = (
            preceded - self.word_discounts[preceded.clip(max=3)] + self.spare
        ) / self.n_bigrams
        backoff = np.where(
            total > 0,
            self.bigram_discounts[[1, 2, 3, 3, 3]]
            @ count_of_counts
            / total.clip(min=1),
            1,
        )
        return np.stack([probability, total.clip(min=1), backoff])


class Lexicon(NamedTuple):
    """The broadcast part of the model: frequent word hashes, and `weights` for each reserved or frequent word id."""

    words: pd.Index
    weights: np.ndarray
    smoothing: SmoothingParams


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model. `shards` has up to two rows for each `shard` id below `shard_count`.

    One row holds trigrams and contexts in `keys` and `values`; the other holds rare `words` and their statistics
    in `figures`. Unused SHARD_COLUMNS are null. `store_shards` buckets the rows, so scoring never shuffles them.
    """

    lexicon: Lexicon
    shards: DataFrame
    shard_count: int


class Shard:
    """One shard of a `TrigramModel`, deserialized inside a task. Omitted columns are treated as empty."""

    def __init__(
        self,
        lexicon: Lexicon,
        keys: bytes = b"",
        values: bytes = b"",
        words: bytes = b"",
        figures: bytes = b"",
    ) -> None:
        entries = unpack(keys) if keys else np.zeros((3, 0), np.uint64)
        words = _decompress_or_empty(words, np.uint64)
        self._values = _decompress_or_empty(values, np.float32)
        self._lexicon = lexicon
        self._rare = pd.Index(
            pd.unique(np.append(words, entries[2][entries[2] >= MIN_RARE_ID]))
        )
        # Shard-local ids: frequent words first, then one id for all unknown words, then this shard's rare words.
        local_stats = np.zeros((len(_WORD_STAT_COLUMNS), 1 + len(self._rare)), np.int64)
        local_stats[:, 1 : 1 + len(words)] = _decompress_or_empty(
            figures, np.int64
        ).reshape(len(_WORD_STAT_COLUMNS), -1)
        self._probability, self._total, self._backoff = np.hstack(
            [lexicon.weights, lexicon.smoothing.weigh(local_stats)]
        )
        self._size, self._word_microbits = len(self._total), _to_microbits(
            self._probability * self._backoff
        )

        pair_offsets = find_column_run_offsets(entries[:2])
        is_context = entries[2] == _NONE
        previous, word, earliest = self._numbers(entries)
        self._predecessors = sum_runs(~is_context, pair_offsets)
        # A context entry sorts first among the entries of its bigram.
        self._pair_backoff = np.where(is_context, self._values, 1)[pair_offsets[:-1]]
        self._pair_index = pd.Index((previous * self._size + word)[pair_offsets[:-1]])
        self._trigram_index = pd.Index(
            offsets_to_run_ids(pair_offsets) * self._size + earliest
        )

    def microbits(self, visits: np.ndarray) -> np.ndarray:
        """Return each lookup's contribution to its text's -log2 probability. Integers keep sums order-independent."""
        local_ids = self._numbers(visits)
        includes_unigram = (visits[0] == _NONE) | (
            is_prediction(visits) & (visits[1] < MIN_RARE_ID)
        )
        microbits = self._word_microbits[local_ids[1]] * includes_unigram
        pair = self._pair_index.get_indexer(local_ids[0] * self._size + local_ids[1])
        matched = np.flatnonzero(pair >= 0)
        pair, (previous, word, earliest) = pair[matched], local_ids.take(matched, 1)
        count = self._predecessors[pair]
        higher_order_term = (
            count - self._lexicon.smoothing.bigram_discounts[count.clip(max=3)]
        ) / self._total[previous]
        higher_order_term += _take_or_zero(
            self._values, self._trigram_index.get_indexer(pair * self._size + earliest)
        )
        gain = 1 + higher_order_term / (
            self._backoff[previous] * self._probability[word]
        )
        microbits[matched] += _to_microbits(gain * self._pair_backoff[pair])
        return microbits

    def _numbers(self, ids: np.ndarray) -> np.ndarray:
        is_rare = ids >= MIN_RARE_ID
        local_ids = ids.astype(np.int64)
        local_ids[is_rare] = (
            self._lexicon.weights.shape[1] + 1 + self._rare.get_indexer(ids[is_rare])
        )
        return local_ids


def train_trigrams(
    reference_docs: DataFrame, *, broadcast_words: int = 500_000
) -> TrigramModel:
    """Train a trigram model on the full texts of `reference_docs`, preserving case and punctuation.

    The vocabulary is never pruned. Statistics for the `broadcast_words` most frequent words are broadcast,
    which saves work without affecting results. Texts without words are ignored, and duplicate rows are
    counted each time. Discounts fall back to 0.5, 1 and 1.5 when there is too little data to estimate them.
    """
    if not 0 <= broadcast_words <= MIN_RARE_ID - _FIRST_WORD:
        raise ValueError(f"broadcast_words must be 0 to {MIN_RARE_ID - _FIRST_WORD}")
    spark = reference_docs.sparkSession
    output_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        frequent_words, n_words, shard_count, trigram_counts = _count_trigrams(
            reference_docs, broadcast_words
        )
        discounts = _estimate_discounts(
            trigram_counts.agg(
                *(F.sum(col("profile")[index]) for index in range(4))
            ).first()
        )
        for pass_index in range(_FINALIZE_PASSES):
            compute_weights = partial(
                _compute_context_weights,
                discounts=discounts,
                shard_count=shard_count,
                turn=pass_index,
            )
            finalized = (
                trigram_counts.mapInArrow(compute_weights, _CELL_SCHEMA)
                .groupBy("shard")
                .applyInArrow(_finalize_shard, _CELL_SCHEMA)
            )
            pair_shards = store_shards(finalized, shard_count, output_folder)
    with scratch_scope(spark):
        partial_stats = pair_shards.select("keys").mapInArrow(
            _compute_word_stats,
            ", ".join(f"{n} long" for n in ["word", *_WORD_STAT_COLUMNS]),
        )
        word_stats = store(
            partial_stats.groupBy("word")
            .sum(*_WORD_STAT_COLUMNS)
            .toDF("word", *_WORD_STAT_COLUMNS)
        )
        is_frequent = col("word").between(0, MIN_RARE_ID - 1)
        lexicon = _lexicon(
            word_stats.where(is_frequent),
            frequent_words,
            _estimate_smoothing(word_stats, n_words),
        )
        shards = store_shards(
            _distribute_word_stats(
                word_stats.where(~is_frequent), pair_shards, shard_count
            ),
            shard_count,
            output_folder,
        )
    return TrigramModel(lexicon, shards, shard_count)


def store_shards(shard_rows: DataFrame, shard_count: int, folder: Folder) -> DataFrame:
    """Append rows to the shards in `folder`, bucketed by shard id. Missing SHARD_COLUMNS are filled with nulls."""
    columns = (
        (
            col(name)
            if name in shard_rows.columns
            else lit(None).cast("binary").alias(name)
        )
        for name in SHARD_COLUMNS
    )
    return store_bucketed(
        shard_rows.select("shard", *columns), "shard", bucket_count(shard_count), folder
    )


def bucket_count(shard_count: int) -> int:
    return min(shard_count, _MOST_BUCKETS)


def build_lookup_requests(
    texts: pa.Array, frequent_words: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return shard lookups and their per-text offsets: one per position, plus a unigram lookup per rare word."""
    trigrams, offsets = _extract_trigrams(texts, frequent_words)
    rare_positions = np.flatnonzero(trigrams[1] >= MIN_RARE_ID)
    requests = np.repeat(trigrams, 1 + (trigrams[1] >= MIN_RARE_ID), axis=1)
    requests[::2, rare_positions + np.arange(len(rare_positions))] = _NONE
    return requests, offsets + np.searchsorted(rare_positions, offsets)


def is_prediction(visits: np.ndarray) -> np.ndarray:
    """Return False for unigram and start-of-text lookups, which only supply factors for other positions."""
    return (visits[0] != _NONE) & ((visits[0] != _EDGE) | (visits[1] != _EDGE))


def shard_of(triples: np.ndarray, shard_count: int) -> np.ndarray:
    """Hash-partition by the leading pair. 0 scrambles to 0, so a unigram maps to its signed hash modulo `shard_count`."""
    return (scramble(triples[0]) + triples[1]).view(np.int64) % shard_count


def _extract_trigrams(
    texts: pa.Array, frequent_words: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return trigrams and their per-text offsets: one for the start of a text, one per word and one for its end."""
    tokens = split_words(*flatten_bytes(texts))
    lengths = np.diff(tokens.bounds)
    rank = frequent_words.get_indexer(tokens.hashes.view(np.int64))
    ids = np.where(
        rank >= 0,
        (rank + _FIRST_WORD).astype(np.uint64),
        np.maximum(tokens.hashes, MIN_RARE_ID),
    )
    ids = np.insert(
        ids, np.append([0] * 3, np.repeat(tokens.bounds[1:][lengths > 0], 2)), _EDGE
    )[:-1]
    return np.stack([ids[1:-1], ids[2:], ids[:-2]]), lengths_to_offsets(
        np.where(lengths > 0, lengths + 2, 0)
    )


def _count_trigrams(
    reference_docs: DataFrame, broadcast_words: int
) -> tuple[pd.Index, int, int, DataFrame]:
    """Return the frequent words, the vocabulary size, the shard count, and the trigram counts sharded by context."""
    spark = reference_docs.sparkSession
    output_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        texts = store(reference_docs.select("text"))
        with scratch_scope(spark):
            partial_counts = texts.mapInArrow(_count_words, "word long, count long")
            counts = store(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            n_words, n_tokens = counts.agg(
                F.count("*"), zeroifnull(F.sum("count"))
            ).first()
            top_counts = select_most_frequent(counts, broadcast_words).toArrow()
        words = pd.Index(
            top_counts.sort_by([("count", "descending"), ("word", "ascending")])[
                "word"
            ].to_numpy()
        )

        words_bc = share(spark, words)
        shard_count = choose_partition_count(texts, n_tokens, _SHARD_TOKENS)
        cells = texts.mapInArrow(
            lambda batches: _count_batch_trigrams(batches, words_bc.value, shard_count),
            _CELL_SCHEMA,
        )
        merged = cells.groupBy("shard").applyInArrow(
            _merge_counts, "keys binary, counts binary, profile array<long>"
        )
        return words, n_words, shard_count, store(merged, output_folder)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, 2 * BATCH_BYTES):
        hashes = split_words(*flatten_bytes(batch["text"])).hashes.view(np.int64)
        yield pa.record_batch(
            pa.array(hashes).value_counts().flatten(), ["word", "count"]
        )


def _count_batch_trigrams(
    batches: Iterable[pa.RecordBatch], words: pd.Index, shard_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, BATCH_BYTES):
        trigrams, _ = _extract_trigrams(batch["text"], words)
        # Reorder to u, v, w so that the leading pair is the context.
        trigrams = trigrams.compress(is_prediction(trigrams), 1)[[2, 0, 1]]
        keys, counts = _sum_by_key(trigrams, np.ones(trigrams.shape[1], np.int64))
        yield from pack_cells(
            shard_of(keys, shard_count), keys, counts.astype(np.uint32)
        )


def _merge_counts(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge counts batch by batch, so memory scales with a shard's distinct trigrams rather than their occurrences."""
    keys = np.zeros((3, 0), np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in cells:
        batch_keys, batch_counts = unpack_cells(batch, np.uint32)
        keys, counts = _sum_by_key(
            np.hstack([keys, batch_keys]), np.append(counts, batch_counts)
        )
    yield pa.record_batch(
        {
            "keys": [pack(keys)],
            "counts": [compress_array(counts)],
            "profile": [_count_of_counts(counts)],
        }
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct triples and the total count of each."""
    order = argsort_triples(keys)
    keys = keys.take(order, 1)
    run_offsets = find_column_run_offsets(keys)
    return keys.take(run_offsets[:-1], 1), sum_runs(counts[order], run_offsets)


def _compute_context_weights(
    batches: Iterable[pa.RecordBatch],
    discounts: np.ndarray,
    shard_count: int,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the model entries for pass `turn`: a weight per trigram and per context, sharded by bigram."""
    for row in _rows(batches):
        keys = unpack(row["keys"])
        counts = decompress_array(row["counts"], np.int64)
        context_offsets = find_column_run_offsets(keys[:2])
        trigram_discounts = discounts[counts.clip(max=3)]
        mass = sum_runs(trigram_discounts, context_offsets)
        contexts = keys.take(context_offsets[:-1], 1)
        contexts[2] = _NONE
        entries = np.hstack([keys[[1, 2, 0]], contexts])
        values = np.append(
            (counts - trigram_discounts) / mass[offsets_to_run_ids(context_offsets)],
            mass / sum_runs(counts, context_offsets),
        )
        shard_ids = shard_of(entries, shard_count)
        selected = np.flatnonzero(shard_ids % _FINALIZE_PASSES == turn)
        order = selected[argsort_triples(entries.take(selected, 1))]
        yield from pack_cells(
            shard_ids[order], entries.take(order, 1), values[order].astype(np.float32)
        )


def _finalize_shard(cells: pa.Table) -> pa.Table:
    keys, values = unpack_cells(cells, np.float32)
    order = argsort_triples(keys)
    compressed = {
        "keys": [pack(keys.take(order, 1))],
        "values": [compress_array(values[order])],
    }
    return pa.table({"shard": cells["shard"][:1]} | compressed)


def _compute_word_stats(shards: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial per-word sums of _WORD_STAT_COLUMNS from each shard's bigrams."""
    for row in _rows(shards):
        entries = unpack(row["keys"])
        bigrams = entries[:2].compress(entries[2] != _NONE, 1)
        pair_offsets = find_column_run_offsets(bigrams)
        word_indices, words = pd.factorize(
            bigrams.take(pair_offsets[:-1], 1).ravel().view(np.int64)
        )
        (first, second), counts = word_indices.reshape(2, -1), np.diff(pair_offsets)
        sums = np.zeros((len(_WORD_STAT_COLUMNS), len(words)), np.int64)
        np.add.at(sums[0], second, 1)
        np.add.at(sums[1], first, counts)
        np.add.at(sums, (1 + counts.clip(max=5), first), 1)
        yield pa.record_batch([words, *sums], ["word", *_WORD_STAT_COLUMNS])


def _estimate_smoothing(figures: DataFrame, n_words: int) -> SmoothingParams:
    count_of_counts = (
        count_if(least("preceded", lit(5)) == count) for count in range(1, 6)
    )
    sums = (zeroifnull(F.sum(name)) for name in _WORD_STAT_COLUMNS)
    count_of_counts, sums = figures.agg(array(*count_of_counts), array(*sums)).first()
    discounts = _estimate_discounts(count_of_counts[:4])
    # The two extra shares are for the end-of-text marker and out-of-vocabulary words.
    uniform_share = (discounts[[1, 2, 3, 3, 3]] @ count_of_counts or 1) / (n_words + 2)
    return SmoothingParams(
        discounts, _estimate_discounts(sums[2:6]), uniform_share, sums[0] or 1
    )


def _lexicon(
    figures: DataFrame, frequent_words: pd.Index, smoothing: SmoothingParams
) -> Lexicon:
    word_ids, *columns = figures.toArrow().columns
    sums = np.zeros(
        (len(_WORD_STAT_COLUMNS), _FIRST_WORD + len(frequent_words)), np.int64
    )
    sums[:, word_ids.to_numpy()] = [column.to_numpy() for column in columns]
    return Lexicon(frequent_words, smoothing.weigh(sums), smoothing)


def _distribute_word_stats(
    figures: DataFrame, pairs: DataFrame, shard_count: int
) -> DataFrame:
    """Replicate each rare word's statistics to its home shard and to every shard with a bigram containing it."""
    required_words = pairs.select("shard", "keys").mapInArrow(
        _extract_rare_words, "shard long, word long"
    )
    home_shard = pmod("word", lit(shard_count))
    replicas = lookup(
        required_words.where(col("shard") != home_shard), figures, "word", "inner"
    )
    sharded_stats = figures.withColumn("shard", home_shard).unionByName(replicas)
    return sharded_stats.groupBy("shard").applyInArrow(
        _finalize_word_stats, "shard long, words binary, figures binary"
    )


def _extract_rare_words(shards: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(shards):
        ids = unpack(row["keys"])[:2]
        words = pd.unique(ids[ids >= MIN_RARE_ID]).view(np.int64)
        yield pa.record_batch(
            {"shard": np.full(len(words), row["shard"]), "word": words}
        )


def _finalize_word_stats(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("word")
    words = rows["word"].to_numpy()
    word_stats = np.concatenate([rows[name].to_numpy() for name in _WORD_STAT_COLUMNS])
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "words": [compress_array(words)],
            "figures": [compress_array(word_stats)],
        }
    )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts equal 1, 2, 3 and 4."""
    return np.bincount(counts.clip(max=5), minlength=5)[1:5]


def _estimate_discounts(profile: Iterable[int | None]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the count-of-counts in `profile`."""
    n = np.array([frequency or 0 for frequency in profile], np.float64)
    if n.all():
        counts = np.arange(1, 4)
        estimated = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimated > 0).all():
            return np.append(0, estimated)
    return np.array(_FALLBACK_DISCOUNTS)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decompress_or_empty(compressed: bytes, dtype: np.typing.DTypeLike) -> np.ndarray:
    return decompress_array(compressed, dtype) if compressed else np.zeros(0, dtype)


def _to_microbits(probability: np.ndarray) -> np.ndarray:
    return np.rint(-1e6 * np.log2(probability)).astype(np.int64)


def _take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values` at the `indices` from `get_indexer`, or 0 where there was no match."""
    return (
        np.where(indices >= 0, values[indices], 0)
        if len(values)
        else np.zeros(len(indices), values.dtype)
    )
