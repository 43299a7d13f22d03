"""Quality filtering by document perplexity under a trigram model trained on trusted text.

Neither the model nor the corpus needs to fit in memory. Each word position becomes a lookup request
routed to the model shard that can score it, and the partial sums are aggregated per document.
Following Wenzek et al. (2020), the threshold is a per-language perplexity quantile.

A document queries many shards, so sending its row key to each would dominate the shuffle. Instead, it is
identified by its position in a *block* of a few megabytes of text, and the block's *document index*
(the `roster` column), which maps positions to row keys, is sent only once.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    octet_length,
    pmod,
    spark_partition_id,
)

from sitetally.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    chunk_batches,
    chunk_slices,
    offsets_to_run_ids,
    sum_runs,
)
from sitetally.llm.cells import compress_array, stable_argsort, decompress_array
from sitetally.llm.frames import (
    ROW_KEY_COLUMNS,
    row_key,
    share,
    store,
    total,
    unwrap_rows,
    wrap_rows_without_text,
    wrap_rows,
)
from sitetally.llm.kneser_ney import (
    BATCH_BYTES,
    SHARD_COLUMNS,
    Lexicon,
    Shard,
    TrigramModel,
    bucket_count,
    store_shards,
    is_prediction,
    shard_of,
    build_lookup_requests,
)
from sitetally.llm.word_triples import pack, unpack_all
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

# A shard gets one replica (a *lane*) per this many bytes of text it scores in a pass, spreading the work across tasks.
_LANE_BYTES = 32 << 20
_STEPS_PER_BIT = 256

_DOC_INDEX_DTYPE = np.dtype([("key", "<i8"), ("tag", "<i4"), ("words", "<i4")])


def score_perplexity(
    docs: DataFrame, model: TrigramModel, *, passes: int = 6
) -> DataFrame:
    """Return `docs` with `text` replaced by its per-word `perplexity`, counting end-of-text as a word.

    The text is dropped because joining it back would shuffle the corpus. Lookup requests are larger
    than the compressed corpus, so scoring is split into `passes`, each of which scans the corpus and
    scores a disjoint subset of the documents. Perplexity is null if the text is null or has no words.
    Ids may be null or duplicated; identical texts get identical scores. Empty input returns an empty DataFrame.
    """
    if passes < 1:
        raise ValueError("needs a pass")
    spark = docs.sparkSession
    lexicon = share(spark, model.lexicon)
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        rows = store(
            wrap_rows_without_text(
                docs, *row_key(), octet_length("text").alias("bytes")
            )
        )
        bytes_per_pass = total(rows, "bytes") // passes
        lanes = max(1, math.ceil(bytes_per_pass / (model.shard_count * _LANE_BYTES)))
        pass_id = pmod(F.hash("doc_id", octet_length("text")), lit(passes))
        subsets = (
            docs.filter(pass_id == i).select(*row_key(), "text") for i in range(passes)
        )
        shards = _replicate_shards(model, lanes)
        scores = union_by_name(
            *(
                store(_score(subset, shards, lexicon, model.shard_count, lanes))
                for subset in subsets
            )
        )
        scored = store(
            lookup(rows, scores.dropDuplicates(ROW_KEY_COLUMNS), ROW_KEY_COLUMNS),
            output_dir,
        )
    return unwrap_rows(scored, {"perplexity": col("perplexity")})


def apply_perplexity_threshold(
    scored: DataFrame, *, quantile: float = 0.9
) -> DataFrame:
    """Add `threshold`, the `quantile` of `perplexity` per `lang`, and `kept`, true for rows at or below it.

    The quantile is approximated from a histogram of all rows with bins about 0.3% wide. The threshold
    is the maximum perplexity in the quantile's bin, so ties are kept together. A null `lang` forms its
    own group. Rows with a null perplexity are excluded from the histogram and have `kept` set to false.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    perplexity_bin = floor(log2("perplexity") * _STEPS_PER_BIT).alias("step")
    grouped = scored.filter("perplexity IS NOT NULL").groupBy("lang", perplexity_bin)
    histogram = grouped.agg(
        F.count("*").alias("rows"), F.max("perplexity").alias("highest")
    )
    lang_window = Window.partitionBy("lang")
    reaches_quantile = F.sum("rows").over(
        lang_window.orderBy("step")
    ) >= quantile * F.sum("rows").over(lang_window)
    upper_bins = histogram.withColumn("reached", reaches_quantile).filter("reached")
    thresholds = store(
        upper_bins.groupBy("lang").agg(F.min("highest").alias("threshold"))
    )
    rows = lookup(
        wrap_rows(scored, "lang", "perplexity"),
        thresholds,
        "lang",
        salt=Salt("perplexity"),
        nulls_match=True,
    )
    within_threshold = coalesce(col("perplexity") <= col("threshold"), lit(False))
    return unwrap_rows(rows, {"threshold": col("threshold"), "kept": within_threshold})


def _replicate_shards(model: TrigramModel, lanes: int) -> DataFrame:
    """Materialise one replica of each shard per lane for reuse across passes. Each lane takes the next range of shard ids."""
    if lanes == 1:
        return model.shards
    replica_count = model.shard_count * lanes
    replicas = model.shards.withColumn(
        "shard",
        expr(f"explode(sequence(shard, {replica_count - 1}L, {model.shard_count}L))"),
    )
    return store_shards(
        replicas, replica_count, create_scratch_folder(replicas.sparkSession)
    )


def _score(
    texts: DataFrame, shards: DataFrame, lexicon: Broadcast, count: int, lanes: int
) -> DataFrame:
    """Score `texts` with a merge join that streams lookup requests to each replica without shuffling the model."""
    # Sort so that a retried task produces the same blocks.
    requests = texts.sortWithinPartitions(*ROW_KEY_COLUMNS).mapInArrow(
        lambda batches: _to_shards(batches, lexicon.value, count),
        "shard long, block binary, roster binary, runs binary, visits binary",
    )
    replica_id = col("shard") + spark_partition_id() % lanes * count
    num_buckets = bucket_count(count * lanes)
    partitioned = requests.withColumn("shard", replica_id).repartition(
        num_buckets, "shard"
    )
    # Both sides are already partitioned this way, so Spark unions them without a shuffle.
    combined = partitioned.unionByName(shards, allowMissingColumns=True).repartition(
        num_buckets, "shard"
    )

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _query_shard(batches, lexicon.value)

    sorted_rows = combined.sortWithinPartitions("shard", isnotnull("runs"))
    partial_sums = sorted_rows.groupBy("shard").applyInArrow(
        score_requests, "block binary, roster binary, sums binary"
    )
    return partial_sums.groupBy("block").applyInArrow(
        _sum_document_scores, "key long, tag int, perplexity double"
    )


def _to_shards(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of lookup requests per block and shard.

    `visits` holds the packed requests and `runs` their count per document. Only one row per block
    carries the document index in `roster`.
    """
    for batch in chunk_batches(batches, BATCH_BYTES):
        requests, offsets = build_lookup_requests(batch["text"], lexicon.words)
        if not offsets[-1]:
            continue
        keys = [batch[name].to_numpy() for name in ROW_KEY_COLUMNS]
        doc_index = np.rec.fromarrays(
            [*keys, sum_runs(is_prediction(requests), offsets)], _DOC_INDEX_DTYPE
        ).tobytes()
        block_id = hashlib.blake2b(doc_index, digest_size=16).digest()
        shard_ids = shard_of(requests, shard_count)
        order = stable_argsort(shard_ids)
        doc_positions = offsets_to_run_ids(offsets)
        rows = []
        for indices in np.split(order, find_run_offsets(shard_ids[order])[1:-1]):
            doc_offsets = find_run_offsets(doc_positions[indices])
            runs = _encode_document_values(
                doc_positions[indices[doc_offsets[:-1]]], np.diff(doc_offsets)
            )
            packed = pack(requests.take(indices, 1), steps=False)
            rows.append(
                {
                    "shard": shard_ids[indices[0]],
                    "block": block_id,
                    "roster": None,
                    "runs": runs,
                    "visits": packed,
                }
            )
        rows[int.from_bytes(block_id) % len(rows)]["roster"] = doc_index
        yield pa.RecordBatch.from_pylist(rows)


def _query_shard(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield per-document partial sums for one shard. Its model rows must precede its request rows."""
    model_parts, shard = {}, None
    for batch in batches:
        model_end = batch["runs"].null_count
        for row in batch[:model_end].select(SHARD_COLUMNS).to_pylist():
            model_parts |= {name: part for name, part in row.items() if part}
        if model_end == len(batch):
            continue
        rows = batch[model_end:]
        shard = shard or Shard(lexicon, **model_parts)
        # Requests take about four times as much memory once unpacked.
        for chunk in chunk_slices(rows["visits"], BATCH_BYTES // 4):
            doc_positions, request_counts = _decode_document_values(rows["runs"][chunk])
            requests = unpack_all(rows["visits"][chunk], steps=False)
            microbits = sum_runs(
                shard.microbits(requests),
                lengths_to_offsets(np.concatenate(request_counts)),
            )
            sums = map(
                _encode_document_values,
                doc_positions,
                np.split(
                    microbits, lengths_to_offsets(list(map(len, doc_positions)))[1:-1]
                ),
            )
            yield rows[chunk].select(["block", "roster"]).append_column(
                "sums", pa.array(sums, pa.binary())
            )


def _sum_document_scores(cells: pa.Table) -> pa.Table:
    """Aggregate a block's partial sums into a perplexity for each document with at least one word.

    Duplicate blocks scale the bit and word totals equally, so they do not affect the result.
    """
    index_copies = cells["roster"].drop_null()
    doc_index = np.frombuffer(index_copies[0].as_py(), _DOC_INDEX_DTYPE)
    microbits = np.zeros(len(doc_index), np.int64)
    has_words = doc_index["words"] > 0
    np.add.at(microbits, *map(np.concatenate, _decode_document_values(cells["sums"])))
    perplexity = np.exp2(
        microbits[has_words] // len(index_copies) / 1e6 / doc_index["words"][has_words]
    )
    return pa.table(
        {name: doc_index[name][has_words] for name in ROW_KEY_COLUMNS}
        | {"perplexity": perplexity}
    )


def _encode_document_values(numbers: np.ndarray, amounts: np.ndarray) -> bytes:
    """Compress per-document `amounts`, delta-encoding `numbers`, the documents' ascending positions in the block."""
    return compress_array(
        np.append(np.diff(numbers, prepend=0), amounts).astype(np.int64)
    )


def _decode_document_values(
    cells: pa.Array | pa.ChunkedArray,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    decompressed = [
        decompress_array(blob, np.int64).reshape(2, -1) for blob in cells.to_pylist()
    ]
    return [np.cumsum(deltas) for deltas, _ in decompressed], [
        values for _, values in decompressed
    ]
