"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A text
is assigned to the language whose tree encodes it in the fewest bits.

The trees keep every n-gram and need not fit in memory. A bounded number of the most frequent
contexts (`trunk`) is broadcast and encodes most bytes without a shuffle. Each remaining subtree
(`branches`), a rarer context with all its extensions, is stored in one shard. A block of texts looks
up each distinct unresolved n-gram once in the shards and sums the results. The broadcast cutoff
does not affect code lengths.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sitetally.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    flatten_bytes,
    chunk_batches,
    decode_runs,
    sum_runs,
    scramble,
)
from sitetally.llm.cells import (
    compress_array,
    stable_argsort,
    group_by_shard,
    decompress_array,
)
from sitetally.llm.context_trees import (
    GRAM_COUNT,
    UNITS_PER_BIT,
    ContextTree,
    find_branch_roots,
    compute_code_units,
    extract_byte_ngrams,
    build_context_trees,
)
from sitetally.llm.frames import (
    ROW_KEY_COLUMNS,
    select_most_frequent,
    row_key,
    share,
    store,
    unwrap_rows,
    wrap_rows,
)
from sitetally.operators.joins import Salt, lookup
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

UNDETERMINED = "und"

_PORTION_BYTES = 3 << 20
# Flush a block once its encoded batches reach this size. Larger blocks mean fewer repeated n-gram lookups.
_BLOCK_BYTES = 16 << 20
_SHARD_GRAMS = 250_000
# Replicate a shard to one more task (a `lane`) for every this many bytes of responses it has to produce.
_LANE_BYTES = 16 << 20

# Per-text record in a block. `open` is the number of bytes that the broadcast model cannot encode.
_TEXT_DTYPE = np.dtype(
    [("key", "<i8"), ("tag", "<i4"), ("bytes", "<i4"), ("open", "<i4")]
)
_REQUESTS_TYPE = pa.list_(
    pa.struct({"shard": pa.int64(), "count": pa.int64(), "grams": pa.binary()})
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": "int64",
        "texts": "binary",
        "units": "binary",
        "uses": "binary",
        "questions": _REQUESTS_TYPE,
    }
)


class _EncodedBatch(NamedTuple):
    """Texts encoded with the broadcast model: the `first` row id, code units per language, and unresolved n-grams."""

    first: np.ndarray
    texts: np.ndarray
    units: np.ndarray
    open_grams: np.ndarray


@dataclass(eq=False)
class BroadcastModel:
    """The broadcast part of a model: `counts` for the most frequent contexts, and shard routing for the rest."""

    order: int
    languages: list[str]
    counts: np.ndarray
    shard_count: int

    @cached_property
    def trees(self) -> list[ContextTree]:
        return build_context_trees(self.counts, len(self.languages))

    @cached_property
    def contexts(self) -> pd.Index:
        return pd.Index(self.counts["gram"] >> 8).unique()

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard id, or -1 if all its contexts are in the broadcast model."""
        roots = find_branch_roots(grams, self.contexts, self.order)
        return np.where(
            roots > 0,
            (scramble(roots.view(np.uint64)) % self.shard_count).astype(np.int64),
            -1,
        )


class LanguageModel(NamedTuple):
    """A trained model. `branches` holds the `lang`, `gram` and `n` of every count not in the broadcast `trunk`."""

    trunk: BroadcastModel
    branches: DataFrame


def train_language_model(
    docs: DataFrame, *, order: int = 4, broadcast_grams: int = 400_000
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in the full texts, grouped by `lang`.

    At most `broadcast_grams` counts are collected to the driver; the rest stay in the checkpoint folder. Rows with a
    null language or no text are ignored, and duplicate rows are counted each time. Empty input gives a model with no
    languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be 0 to 6")
    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    # Each occurrence of an n-gram also counts towards all its suffixes.
    length_markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = array_compact(
        F.array(
            *(
                when(col("gram") >= marker, col("gram") % marker + marker)
                for marker in length_markers
            )
        )
    )
    counts = _sum_ngram_counts(
        _sum_ngram_counts(partial_counts).withColumn("gram", explode(suffixes))
    )
    # A context has at most 256 n-grams per language, and is never more frequent than its suffixes.
    counts = store(
        counts.withColumn(
            "count", F.sum("n").over(Window.partitionBy(shiftright("gram", 8)))
        )
    )
    with scratch_scope(docs.sparkSession):
        top_counts = select_most_frequent(counts, broadcast_grams).toArrow()
    n_rare = counts.count() - len(top_counts)
    if n_rare and not len(top_counts):
        raise ValueError(
            "broadcast_grams must leave room for the single bytes of all languages"
        )
    languages = sorted(top_counts["lang"].unique().to_pylist())
    broadcast_model = BroadcastModel(
        order,
        languages,
        _to_count_records(top_counts, languages),
        max(1, math.ceil(n_rare / _SHARD_GRAMS)),
    )
    return LanguageModel(
        broadcast_model,
        counts.where(col("count") < (pc.min(top_counts["count"]).as_py() or 0)).drop(
            "count"
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` under a uniform prior, and `bits_per_byte` to `docs`.

    Predictions depend only on the full text, so duplicate rows get the same result and ids may be null or duplicated.
    Ties go to the first language in sort order. If a text is null or has no letters, or the model has no languages,
    the result is UNDETERMINED with score 0 and null bits. Empty input gives empty output. Predictions are
    joined back by row key, so the texts are shuffled only if they are selected from the result.
    """
    rows = lookup(
        wrap_rows(docs, *row_key()),
        _predict_languages(docs, model, lit(True)),
        ROW_KEY_COLUMNS,
    )
    language = get(lit(model.trunk.languages).cast("array<string>"), "language")
    prediction_columns = {
        "lang_pred": coalesce(language, lit(UNDETERMINED)),
        "score": coalesce("score", lit(0.0)),
    }
    return unwrap_rows(
        rows, prediction_columns | {"bits_per_byte": col("bits_per_byte")}
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.9,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Return, unchanged, the rows whose text is confidently identified as one of the model's languages.

    Drops undetermined and ambiguous texts, as well as those that even the best tree compresses poorly,
    which indicates a language the model was not trained on.
    """
    is_low_confidence = (col("score") < min_score) | (
        col("bits_per_byte") > max_bits_per_byte
    )
    rejected = _predict_languages(docs, model, is_low_confidence).select(
        *ROW_KEY_COLUMNS
    )
    return unwrap_rows(
        lookup(
            wrap_rows(_filter_classifiable(docs, model), *row_key()),
            rejected,
            ROW_KEY_COLUMNS,
            "left_anti",
        ),
        {},
    )


def compute_code_lengths(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's key, its text length in `bytes`, and its code length in `bits` under each language."""
    model_bc = share(docs.sparkSession, model.trunk)
    numbered = docs.select(
        *row_key(), monotonically_increasing_id().alias("number"), "text"
    )
    blocks = store(
        numbered.mapInArrow(
            lambda batches: _to_blocks(batches, model_bc.value),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )
    responses = _query_shards(
        blocks.select("block", inline("questions")), model, model_bc
    )
    cogrouped = (
        blocks.drop("questions").groupBy("block").cogroup(responses.groupBy("asker"))
    )
    return cogrouped.applyInArrow(
        _sum_code_lengths, "key long, tag int, bytes int, bits array<double>"
    )


def _filter_classifiable(docs: DataFrame, model: LanguageModel) -> DataFrame:
    return docs.where(col("text").rlike(r"\p{L}") & lit(bool(model.trunk.languages)))


def _predict_languages(
    docs: DataFrame, model: LanguageModel, wanted: Column
) -> DataFrame:
    """Return one prediction per row key for classifiable texts, filtered by the `wanted` predicate."""
    output_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        code_lengths = compute_code_lengths(
            _filter_classifiable(docs, model), model
        ).withColumn("fewest", array_min("bits"))
        predictions = code_lengths.selectExpr(
            *ROW_KEY_COLUMNS,
            "int(array_position(bits, fewest)) - 1 AS language",
            "1 / aggregate(bits, 0D, (odds, own) -> odds + pow(2, fewest - own)) AS score",
            "fewest / bytes AS bits_per_byte",
        )
        return store(
            predictions.where(wanted).dropDuplicates(ROW_KEY_COLUMNS), output_folder
        )


def _query_shards(
    questions: DataFrame, model: LanguageModel, model_bc: Broadcast
) -> DataFrame:
    """Join the blocks' lookup requests with the shards, replicating each shard according to its request volume."""
    response_bytes = 4 * len(model.trunk.languages) * F.sum("count")
    replica_counts = store(
        questions.groupBy("shard").agg(
            (floor(response_bytes / _LANE_BYTES) + 1).alias("lanes")
        )
    )
    requests = lookup(questions, replica_counts, "shard", "inner", salt=Salt("block"))
    requests = requests.selectExpr(
        "shard", "pmod(xxhash64(block), lanes) AS lane", "block", "grams"
    )
    shards = model.branches.mapInArrow(
        lambda batches: _to_shards(batches, model_bc.value), "shard long, counts binary"
    )
    replicas = lookup(shards, replica_counts, "shard", "inner")
    replicas = replicas.selectExpr(
        "shard", "explode(sequence(0L, lanes - 1)) AS lane", "counts"
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        lambda shard_requests, shard: _query_shard(
            shard_requests, shard, model_bc.value
        ),
        "asker long, shard long, units binary",
    )


def _to_blocks(
    batches: Iterable[pa.RecordBatch], broadcast_model: BroadcastModel
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in chunk_batches(batches, _PORTION_BYTES):
        buffer.append(_encode_with_broadcast_model(batch, broadcast_model))
        if sum(array.nbytes for encoded in buffer for array in encoded) >= _BLOCK_BYTES:
            yield _build_block(buffer, broadcast_model)
            buffer = []
    if buffer:
        yield _build_block(buffer, broadcast_model)


def _encode_with_broadcast_model(
    batch: pa.RecordBatch, broadcast_model: BroadcastModel
) -> _EncodedBatch:
    data, offsets = flatten_bytes(batch["text"])
    encoded = pa.array(
        extract_byte_ngrams(data, offsets, broadcast_model.order)
    ).dictionary_encode()
    grams = encoded.dictionary.to_numpy()
    gram_indices = encoded.indices.to_numpy()
    is_unresolved = broadcast_model.contexts.get_indexer(grams >> 8) < 0
    units = np.empty((len(batch), len(broadcast_model.trees)), np.int64)
    gram_units = np.zeros(len(grams), np.int64)
    for lang_index, tree in enumerate(broadcast_model.trees):
        gram_units[~is_unresolved] = compute_code_units(
            grams[~is_unresolved], tree, broadcast_model.order
        )
        units[:, lang_index] = sum_runs(gram_units[gram_indices], offsets)
    unresolved_positions = np.flatnonzero(is_unresolved[gram_indices])
    sizes = np.diff(offsets), np.diff(np.searchsorted(unresolved_positions, offsets))
    texts = np.rec.fromarrays(
        [*(batch[name].to_numpy() for name in ROW_KEY_COLUMNS), *sizes], _TEXT_DTYPE
    )
    return _EncodedBatch(
        np.array(batch["number"][:1].to_pylist()),
        texts,
        units,
        grams[gram_indices[unresolved_positions]],
    )


def _build_block(
    encoded_batches: list[_EncodedBatch], broadcast_model: BroadcastModel
) -> pa.RecordBatch:
    """Build one row: partial code units, sorted n-gram requests per shard, and each unresolved byte's n-gram index."""
    merged = _EncodedBatch._make(map(np.concatenate, zip(*encoded_batches)))
    gram_indices, grams = pd.factorize(merged.open_grams, sort=True)
    shard_ids = broadcast_model.shard_of(grams)
    order = stable_argsort(shard_ids)
    requests = [
        {
            "shard": shard_ids[indices[0]],
            "count": len(indices),
            "grams": compress_array(np.diff(grams[indices], prepend=0)),
        }
        for indices in np.split(order, find_run_offsets(shard_ids[order]))[1:-1]
    ]
    # Order within a text no longer matters. Sorting the indices keeps their deltas to about one byte each.
    gram_indices = np.sort(
        np.repeat(np.arange(len(merged.texts)) * len(grams), merged.texts["open"])
        + np.argsort(order)[gram_indices]
    )
    arrays = {
        "texts": merged.texts,
        "units": merged.units.ravel(),
        "uses": np.diff(gram_indices, prepend=0),
    }
    row = {"block": merged.first[0], "questions": requests} | {
        name: compress_array(array) for name, array in arrays.items()
    }
    return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


def _to_shards(
    batches: Iterable[pa.RecordBatch], broadcast_model: BroadcastModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _to_count_records(batch, broadcast_model.languages)
        yield pa.record_batch(
            group_by_shard(broadcast_model.shard_of(counts["gram"]), counts=counts)
        )


def _query_shard(
    questions: pa.Table, shard: pa.Table, broadcast_model: BroadcastModel
) -> pa.Table:
    trees = build_context_trees(
        np.concatenate(
            [broadcast_model.counts, decode_runs(shard["counts"], GRAM_COUNT)[0]]
        ),
        len(broadcast_model.languages),
    )
    requested_grams = [
        np.cumsum(decompress_array(deltas, np.int64))
        for deltas in questions["grams"].to_pylist()
    ]
    gram_indices, grams = pd.factorize(np.concatenate(requested_grams))
    units = np.empty((len(grams), len(trees)), np.uint32)
    for lang_index, tree in enumerate(trees):
        units[:, lang_index] = compute_code_units(grams, tree, broadcast_model.order)
    responses = [
        compress_array(units[indices].ravel())
        for indices in np.split(
            gram_indices, lengths_to_offsets(list(map(len, requested_grams)))[1:-1]
        )
    ]
    return pa.table(
        {"asker": questions["block"], "shard": questions["shard"], "units": responses}
    )


def _sum_code_lengths(block: pa.Table, answers: pa.Table) -> pa.Table:
    (row,) = block.to_pylist()
    texts = decompress_array(row["texts"], _TEXT_DTYPE)
    gram_indices = np.cumsum(decompress_array(row["uses"], np.int64))
    units = decompress_array(row["units"], np.int64).reshape(len(texts), -1).copy()
    shard_units = (
        decompress_array(compressed, np.uint32)
        for compressed in answers.sort_by("shard")["units"].to_pylist()
    )
    response_units = np.concatenate([np.zeros(0, np.uint32), *shard_units])
    n_languages = units.shape[1]
    for lang_index in range(n_languages):
        gram_units = response_units[lang_index::n_languages].astype(np.int64)
        units[:, lang_index] += sum_runs(
            gram_units[gram_indices % len(gram_units)],
            lengths_to_offsets(texts["open"]),
        )
    bits = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * n_languages, units.ravel() / UNITS_PER_BIT
    )
    return pa.table(
        {name: texts[name].copy() for name in (*ROW_KEY_COLUMNS, "bytes")}
        | {"bits": bits}
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in chunk_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _PORTION_BYTES
            ):
                grams, counts = (
                    pa.array(extract_byte_ngrams(*flatten_bytes(chunk["text"]), order))
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
                )


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _to_count_records(
    counts: pa.Table | pa.RecordBatch, languages: list[str]
) -> np.ndarray:
    lang_indices = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    columns = [
        column.to_numpy() for column in (lang_indices, counts["gram"], counts["n"])
    ]
    return np.rec.fromarrays(columns, GRAM_COUNT).view(GRAM_COUNT, np.ndarray)
