"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    lit,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.llm.arrays import chunk_slices
from sitetally.llm.words import WORD_PATTERN
from sitetally.operators.sizes import get_shuffle_partitions
from sitetally.sinks.folders import Folder
from sitetally.sinks.scratch import materialize

# The composite key for joining results back to documents; see `row_key`.
ROW_KEY_COLUMNS = ["key", "tag"]

_MOST_SHARED_BYTES = 512 << 20

# Rows may be megabytes wide, so row groups are small and their size is checked from the first row on.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def store(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize `rows` in shared scratch storage and return the stored copy, which survives executor loss."""
    return materialize(rows, folder, _PARQUET_OPTIONS)


def store_bucketed(
    rows: DataFrame, column: str, buckets: int, folder: Folder
) -> DataFrame:
    """Append `rows` to `folder` and return all its rows, bucketed so that grouping by `column` needs no shuffle.

    Spark only supports bucketing through tables. The catalog entry is dropped immediately, leaving the files in place.
    """
    spark = rows.sparkSession
    table_name = f"sitetally_{uuid.uuid4().hex}"
    options = ", ".join(
        f"{key!r} {str(value)!r}"
        for key, value in (_PARQUET_OPTIONS | {"path": folder.path}).items()
    )
    layout = f"USING parquet OPTIONS ({options}) CLUSTERED BY ({column}) INTO {buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) {layout}"
    )
    try:
        rows.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-limited value with its class definitions, which plain pickle would only reference by name."""
    pickled = _Pickled(cloudpickle.dumps(value))
    if len(pickled) > _MOST_SHARED_BYTES:
        raise ValueError(
            f"a {type(value).__name__} of {len(pickled)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(pickled)


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def row_key() -> list[Column]:
    """Return the ROW_KEY_COLUMNS: a 96-bit hash of id and text, so null and duplicate ids need no special handling."""
    return [
        xxhash64("doc_id", "text").alias("key"),
        F.hash("doc_id", "text").alias("tag"),
    ]


def wrap_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest all input columns in a `row` struct, avoiding name collisions with working columns."""
    return docs.select(struct("*").alias("row"), *columns)


def wrap_rows_without_text(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply `wrap_rows` and drop `text` from the struct, so the rows are narrow enough to store and shuffle."""
    return wrap_rows(docs, *columns).withColumn("row", col("row").dropFields("text"))


def unwrap_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and append `results`, replacing any columns of the same name."""
    passthrough = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough),
        *(c.alias(n) for n, c in results.items()),
    )


def measure_texts(
    compute_metrics: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply `compute_metrics` to the `text` column in chunks of whole texts and return the results as a struct."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def measure_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_metrics(texts[rows]), arrow_schema)
            for rows in chunk_slices(texts, chunk_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(measure_batch, StructType.fromDDL(schema))("text")


def word_count(text: Column | str) -> Column:
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def choose_partition_count(rows: DataFrame, total_size: int, max_size: int) -> int:
    """Choose enough partitions to cap each at `max_size`, and to use full parallelism unless they would be tiny."""
    return max(
        1,
        math.ceil(total_size / max_size),
        min(get_shuffle_partitions(rows), math.ceil(64 * total_size / max_size)),
    )


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the highest `count`. Tied rows are either all kept or all dropped.

    The cutoff comes from the top of the histogram of counts, of which at most `max_rows` rows are collected.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("rows"))
    top_bins = (
        histogram.orderBy(desc("count"))
        .limit(max_rows)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    selected_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["rows"].to_numpy()) <= max_rows
    ]
    return (
        counts.where(col("count") >= int(selected_counts[-1]))
        if len(selected_counts)
        else counts.limit(0)
    )
