"""A data-skipping index that maps each key to its files and its time range in each file.

In a time-partitioned table, finding a key's next row requires scanning all later partitions.
The index stores one narrow row per key and file, bucketed by key, so looking up a few keys
reads only a few index buckets and then only files that contain those keys.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from sitetally.functions.times import wall_clock
from sitetally.operators.joins import lookup, union_by_name
from sitetally.sinks.folders import Folder
from sitetally.sinks.incremental import FILE, Batch, IncrementalTable, by_bucket

# Sentinel for null timestamps. These rows are still open, so they sort after all others.
END_OF_TIME = datetime(9999, 12, 31)


@dataclass(frozen=True)
class FileIndex:
    """An index on a clustered `table` by its non-null string column `key` and timestamp column `time`.

    The index tracks the last committed table version it processed. It may lag behind the table, but
    every lookup refreshes it first, so results are never stale, even after an interruption.
    """

    table: IncrementalTable
    key: str
    time: str
    buckets: int = 16

    @property
    def entries(self) -> IncrementalTable:
        schema = f"{self.key} string, {FILE} string, earliest timestamp_ntz, latest timestamp_ntz, bucket string"
        return IncrementalTable(
            f"{self.table.name}_index", schema, "bucket", cluster_by=("latest",)
        )

    def position(self) -> Column:
        """Return the timestamp used to index a row, with nulls replaced by END_OF_TIME."""
        return coalesce(self.time, wall_clock(END_OF_TIME))

    def catch_up(self, target: Folder) -> None:
        """Index newly added files and compact fragmented buckets, dropping their entries for removed files."""
        indexed_version = self.entries.applied_batches(target).get(self.table.name, -1)
        files, version = self.table.added_since(target, indexed_version)
        if version == indexed_version:
            return
        time_bounds = F.min(self.position()).alias("earliest"), F.max(
            self.position()
        ).alias("latest")
        new_entries_df = (
            self.table.read_files(target, files)
            .groupBy(self.key, FILE)
            .agg(*time_bounds)
        )
        new_entries_df = new_entries_df.withColumn(
            "bucket", expr(by_bucket(self.key, self.buckets))
        )

        def merge_entries(existing_df: DataFrame) -> DataFrame:
            return union_by_name(self._still_true(target, existing_df), new_entries_df)

        buckets_to_compact = self.entries.fragmented(target, even_busy=True)
        self.entries.rewrite(
            target, buckets_to_compact, merge_entries, Batch(self.table.name, version)
        )

    def files_around(self, target: Folder, ranges_df: DataFrame) -> list[str]:
        """Return the files containing each key's rows from `since` to `until` and at its next timestamp.

        `ranges_df` has one row per key and should be cheap to read. Every returned file contains one of these keys.
        """
        self.catch_up(target)
        start_times = dict(
            ranges_df.groupBy(expr(by_bucket(self.key, self.buckets)))
            .agg(F.min("since"))
            .collect()
        )
        if not start_times:
            return []
        # Entries are sorted by time, so predicate pushdown skips older entries in buckets with no late-arriving keys.
        filters = [
            (col("bucket") == bucket) & (col("latest") >= wall_clock(ts))
            for bucket, ts in start_times.items()
        ]
        entries_df = self.entries.read(target, start_times).filter(reduce(or_, filters))
        candidates_df = self._still_true(
            target,
            lookup(entries_df, ranges_df, self.key, "inner").filter("latest >= since"),
        )
        # An entry's bounds are actual row timestamps, so the key's next row is no later than any bound after `until`.
        next_bound = "CASE WHEN earliest > until THEN earliest WHEN latest > until THEN latest END"
        upper_bound = expr(
            f"coalesce(min({next_bound}) OVER (PARTITION BY {self.key}), until)"
        )
        matched_df = candidates_df.withColumn("horizon", upper_bound).filter(
            "earliest <= horizon"
        )
        return sorted(file for (file,) in matched_df.select(FILE).distinct().collect())

    def _still_true(self, target: Folder, entries_df: DataFrame) -> DataFrame:
        """Keep only entries for live files. The file list is bounded by the size of the table's manifest."""
        live_files = pa.table({FILE: pa.array(self.table.pieces(target), pa.string())})
        return lookup(
            entries_df, target.spark.createDataFrame(live_files), FILE, "left_semi"
        )
