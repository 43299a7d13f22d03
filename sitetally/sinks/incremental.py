"""Incrementally updated tables that rewrite only the partitions affected by each batch."""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index

from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import conform_to_schema, create_empty_df
from sitetally.sinks.versions import Versions, generate_data_folder_name

Transform = Callable[[DataFrame], DataFrame]

# Partition value for rows with a null date or timestamp. It sorts after every date.
UNDATED_PARTITION = "undated"

# Column added by `read_files` that holds each row's source file.
FILE = "file"

# Compaction threshold, in folders per partition.
_MANY_PIECES = 32


@dataclass(frozen=True)
class Batch:
    """An idempotency key for a write. Batch numbers must increase within each feed."""

    feed: str
    number: int = 0

    def is_among(self, last_applied: dict[str, int]) -> bool:
        return last_applied.get(self.feed, -1) >= self.number


def by_day(column: str) -> str:
    return f"coalesce(CAST(CAST({column} AS date) AS string), '{UNDATED_PARTITION}')"


def by_month(column: str) -> str:
    """Partition by the first day of the month of a date or timestamp."""
    return by_day(f"trunc(CAST({column} AS date), 'month')")


def by_week(column: str) -> str:
    """Partition by week start (Monday), so late-arriving rows affect only the last few partitions."""
    return by_day(f"trunc(CAST({column} AS date), 'week')")


def by_bucket(column: str, buckets: int = 16) -> str:
    """Partition by a hash of the key, for tables with one row per key and no time dimension."""
    return f"CAST(pmod(xxhash64({column}), {buckets}) AS string)"


@dataclass(frozen=True)
class IncrementalTable:
    """The definition of a partitioned table, stored as `name` under a target folder.

    `partition` is a SQL expression that returns a path-safe string. Its cardinality must not grow
    with the row count. Each write is committed atomically with its batch ID, so a batch replayed
    after an interruption is either reprocessed in full or skipped.

    Tables with one row per key and no time dimension set `fold`, which reduces rows by key.
    Batches append their own reduced rows, which are merged on read and during compaction.

    With `cluster_by`, each batch is range-partitioned into files by those columns, and the manifest
    tracks individual files, which can then be read and rewritten separately; see `sinks.index`.
    """

    name: str
    schema: str
    partition: str = "'all'"
    fold: Transform | None = None
    cluster_by: tuple[str, ...] = ()

    def read(
        self, target: Folder, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. It is empty before the first batch."""
        return self._folded(self._load(target, self.pieces(target, partitions)))

    def read_files(self, target: Folder, files: Collection[str]) -> DataFrame:
        """Read the given files of a clustered table (see `pieces`), adding each row's relative path as FILE."""
        if not files:
            return create_empty_df(target.spark, f"{self.schema}, {FILE} string")
        return self._load(target, files).withColumn(
            FILE, substring_index("_metadata.file_path", "/", -3)
        )

    def pieces(
        self, target: Folder, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the current data paths (folders, or files if clustered), optionally limited to `partitions`."""
        paths = self._manifest(target)["folders"]
        return [
            path
            for path in paths
            if partitions is None or _get_partition_value(path) in partitions
        ]

    def added_since(self, target: Folder, version: int) -> tuple[list[str], int]:
        """Return the live data paths added since `version` (-1 for all of them), and the current version."""
        manifest = self._manifest(target)
        previous_paths = (
            Versions(target / self.name).read(version)["folders"]
            if version >= 0
            else []
        )
        return (
            sorted(set(manifest["folders"]).difference(previous_paths)),
            manifest["version"],
        )

    def partitions(self, target: Folder) -> list[str]:
        return sorted(set(map(_get_partition_value, self._manifest(target)["folders"])))

    def last_written(self, target: Folder) -> list[str]:
        """Return the partitions written by the latest commit."""
        return self._manifest(target)["written"]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return sorted(
            row[0] for row in rows.selectExpr(self.partition).distinct().collect()
        )

    def applied_batches(self, target: Folder) -> dict[str, int]:
        """Return the last applied batch number for each feed."""
        return self._manifest(target)["batches"]

    def has_applied(self, target: Folder, batch: Batch) -> bool:
        return batch.is_among(self.applied_batches(target))

    def fragmented(self, target: Folder, *, even_busy: bool = False) -> set[str]:
        """Return the partitions due for compaction, skipping those just written unless `fold` or `even_busy` is set."""
        manifest = self._manifest(target)
        folder_counts = Counter(
            map(
                _get_partition_value,
                set(map(_get_partition_folder, manifest["folders"])),
            )
        )
        excluded = () if self.fold or even_busy else manifest["written"]
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= _MANY_PIECES and partition not in excluded
        }

    def append(self, target: Folder, rows: DataFrame, batch: Batch) -> None:
        """Append `rows` and compact the `fragmented` partitions in the same commit."""
        rows = conform_to_schema(rows, self.schema)
        self.rewrite(
            target,
            self.fragmented(target),
            lambda existing_df: self._folded(rows.union(existing_df)),
            batch,
        )

    def merge(
        self,
        target: Folder,
        rows: DataFrame,
        combine: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Upsert `rows`, using `combine` to reduce the existing and new rows to one row per key.

        `rows` is evaluated twice, the first time only to find the affected partitions.
        """
        rows = conform_to_schema(rows, self.schema)
        affected_partitions = (
            self.partitions_of(rows) if self.partitions(target) else []
        )
        self.rewrite(
            target,
            affected_partitions,
            lambda existing_df: combine(existing_df.union(rows)),
            batch,
        )

    def rewrite(
        self,
        target: Folder,
        parts: Collection[str],
        transform: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the rows in `parts` (partition values or paths from `pieces`) by applying `transform`."""
        manifest = self._manifest(target)
        if batch and batch.is_among(manifest["batches"]):
            return
        removed_paths = {
            path
            for path in manifest["folders"]
            if path in parts or _get_partition_value(path) in parts
        }
        added_paths = self._write(
            target,
            conform_to_schema(
                transform(self._load(target, removed_paths)), self.schema
            ),
        )
        new_manifest = {
            "schema": self.schema,
            "folders": [
                path for path in manifest["folders"] if path not in removed_paths
            ]
            + added_paths,
            "written": sorted(set(map(_get_partition_value, added_paths))),
            "batches": manifest["batches"]
            | ({batch.feed: batch.number} if batch else {}),
        }
        Versions(target / self.name).publish(new_manifest, manifest)

    def _write(self, target: Folder, rows: DataFrame) -> list[str]:
        folder_name = generate_data_folder_name()
        folder = target / self.name / folder_name
        partitioned_df = rows.withColumn("part", expr(self.partition))
        if self.cluster_by:
            sort_keys = ["part", *self.cluster_by]
            partitioned_df = partitioned_df.repartitionByRange(
                *sort_keys
            ).sortWithinPartitions(*sort_keys)
        else:
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(folder.path)
        paths = [child for child in folder.names() if child.startswith("part=")]
        if self.cluster_by:
            paths = [
                f"{part}/{name}"
                for part in paths
                for name in (folder / part).names()
                if name[0] not in "._"
            ]
        return [f"{folder_name}/{path}" for path in paths]

    def _folded(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(self.fold(rows), self.schema) if self.fold else rows

    def _manifest(self, target: Folder) -> dict:
        return Versions(target / self.name).latest() or {
            "version": -1,
            "folders": [],
            "written": [],
            "batches": {},
        }

    def _load(self, target: Folder, relative_paths: Collection[str]) -> DataFrame:
        if not relative_paths:
            return create_empty_df(target.spark, self.schema)
        paths = [
            (target / self.name / relative_path).path
            for relative_path in sorted(relative_paths)
        ]
        return target.spark.read.schema(self.schema).parquet(*paths)


def _get_partition_folder(piece: str) -> str:
    """Return the 'data-ID/part=PARTITION' prefix of a partition folder or data file path."""
    return "/".join(piece.split("/")[:2])


def _get_partition_value(piece: str) -> str:
    return _get_partition_folder(piece).partition("/part=")[2]
