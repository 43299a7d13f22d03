"""Queries that run each corpus operator on a dataset directory and return results suitable for validation.

The directory contains `documents.parquet`, `labels.parquet` and `pages.parquet`. These are jobs rather than
operators: reading a table also applies the settings in `sitetally.llm.session` to the Spark session.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    zeroifnull,
)

from sitetally.llm.extraction import extract_text
from sitetally.llm.filter_audit import (
    FAILURE_COLUMNS,
    apply_filters,
    audit_filter_orders,
)
from sitetally.llm.frames import ROW_KEY_COLUMNS, row_key, store, word_count
from sitetally.llm.jaccard import jaccard_groups
from sitetally.llm.kneser_ney import train_trigrams
from sitetally.llm.language import identify_languages, train_language_model
from sitetally.llm.mixing import allocate_copies
from sitetally.llm.packing import pack_pieces
from sitetally.llm.perplexity import apply_perplexity_threshold, score_perplexity
from sitetally.llm.quality import COUNT_COLUMNS, evaluate_quality
from sitetally.llm.repeats import find_repeated_passages, remove_repeats
from sitetally.llm.selection import filter_by_ids
from sitetally.llm.session import configure_session
from sitetally.llm.sharding import assign_hilbert_shards
from sitetally.llm.tokens import Encoder
from sitetally.llm.toxicity import score_toxicity, train_toxicity
from sitetally.operators.joins import lookup
from sitetally.operators.ordering import number_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

END_ID = 1


def hilbert_shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, clustered by language, source and size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("crc"),
    )
    shard_exprs = [
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
        "curve_index",
    ]
    sharded = assign_hilbert_shards(store(metadata), ["lang", "source", "size"], 24)
    return sharded.selectExpr("doc_id", "size", "crc AS text_crc32", *shard_exprs)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_pieces(
        read_table(spark, sf_dir, "documents"),
        load_word_encoder(),
        end_id=END_ID,
        length=2048,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def trigram_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document perplexity and flag documents at or below the 90th percentile for their language.

    The model is trained on all documents that are labelled as high quality and not held out.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    train_labels = read_table(spark, sf_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out()
    )
    model = train_trigrams(filter_by_ids(docs, train_labels))
    return apply_perplexity_threshold(
        score_perplexity(docs, model), quantile=0.9
    ).withColumn("held_out", is_held_out())


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of duplicate substrings of at least 400 bytes.

    Repeated passages of more than 50 words are also reported, as they can be shorter than 400 bytes.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", *row_key(), "text")
    passages = (
        find_repeated_passages(docs, min_words=51)
        .filter("size(passages) > 0")
        .select(*ROW_KEY_COLUMNS, "passages")
        .dropDuplicates(ROW_KEY_COLUMNS)
    )
    deduplicated = remove_repeats(docs, min_bytes=400).withColumn(
        "n_bytes", zeroifnull(octet_length("text")).cast("long")
    )
    removal_metrics = (
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    passage_metrics = {
        "n_passages": expr("bigint(zeroifnull(array_size(passages)))"),
        "n_passage_words": expr(
            "zeroifnull(aggregate(passages, 0L, (words, run) -> words + run.end - run.start))"
        ),
        "has_repeated_passage": isnotnull("passages"),
    }
    joined = lookup(
        deduplicated.selectExpr(
            *ROW_KEY_COLUMNS, "doc_id", "n_bytes", *removal_metrics
        ),
        passages,
        ROW_KEY_COLUMNS,
    )
    return joined.withColumns(passage_metrics).drop(*ROW_KEY_COLUMNS, "passages")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using context trees trained on the documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics and quality rule results."""
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents"))
    result_columns = [
        "base_failed",
        "kept",
        "reject_reason",
        "compression_ratio",
        "odd_chunk_share",
    ]
    return evaluated.select("doc_id", *COUNT_COLUMNS, *result_columns)


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 85% on four-word shingles."""
    return jaccard_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, percent=85
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    word_counts = store(
        read_table(spark, sf_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("words")
        )
    )
    allocations = allocate_copies(
        word_counts,
        assign_cyclic_weights(word_counts),
        col("words"),
        preference=substance,
    )
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with one line per block."""
    return extract_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per source what five filters remove in each of their 120 orderings, and how much is labelled good or toxic."""
    flagged = apply_filters(
        read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )
    label_aggs = expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    labelled = lookup(
        flagged,
        read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(*label_aggs),
        "doc_id",
    )
    removal_metrics = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    return audit_filter_orders(
        labelled,
        dict(zip("ABCDE", map(col, FAILURE_COLUMNS))),
        coalesce("source", lit("")),
        removal_metrics,
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{sf_dir}/{name}.parquet")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE encoder (vocabulary size 49,408) from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        wordwise=True,
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = number_rows(
        store(docs.select("source").distinct()),
        "place",
        [asc_nulls_last("source")],
        start=0,
    )
    return sources.selectExpr("source", "place % 3 + 1 AS weight")


def substance(document: Column, words: Column) -> Column:
    """Return a preference score favouring longer documents: 0 for no words, 0.5 at 100 words, then approaching 1."""
    return words / (words + 100)
