"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve the input schema, including extra columns. Empty input yields empty output, and texts
are never truncated. Stages can run standalone, so each one configures the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sitetally.llm.frames import store, word_count
from sitetally.llm.jaccard import drop_near_duplicates
from sitetally.llm.language import filter_identified, train_language_model
from sitetally.llm.mixing import mix_sources
from sitetally.llm.packing import assemble_sequences, pack_pieces
from sitetally.llm.queries import (
    END_ID,
    assign_cyclic_weights,
    read_table,
    substance,
    load_word_encoder,
)
from sitetally.llm.repeats import drop_repeated_passages
from sitetally.llm.session import configure_session
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

# Approximate lower bound for 50 words of prose, which average about 300 bytes.
PASSAGE_BYTES = 250
SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Null and empty texts are dropped. Rows are not filtered on their own `lang`, so it may be null or wrong.
    """
    configure_session(spark)
    return filter_identified(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest id per cluster.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one.
    """
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Null and empty texts pass through unchanged.
    """
    configure_session(spark)
    return drop_repeated_passages(docs, min_bytes=PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to a cyclic word count ratio of 1:2:3:1:..., dropping documents with no words."""
    configure_session(spark)
    return mix_sources(
        docs, assign_cyclic_weights(docs), word_count("text"), preference=substance
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into token id sequences with document boundary metadata.

    Every row is packed; a null or empty text contributes only the end token.
    """
    configure_session(spark)
    pieces = pack_pieces(
        docs, load_word_encoder(), end_id=END_ID, length=SEQUENCE_TOKENS
    )
    return assemble_sequences(pieces, pad_id=END_ID, length=SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_folder = create_scratch_folder(spark)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), output_folder)
    return docs
