"""Fixed-schema tables that are loaded by atomic full refresh."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from sitetally.sinks.folders import Folder
from sitetally.sinks.versions import Versions, generate_data_folder_name

ROW_ID = "row_id"

# CSV options that round-trip any string, including quotes, line breaks and surrounding whitespace.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


class RowCountMismatch(RuntimeError):
    """Raised when the written row count differs from the source row count."""


@dataclass(frozen=True)
class Table:
    """The definition of a full-refresh table, stored as `name` under a target folder.

    `partition` is a SQL expression that computes each row's partition value, which enables
    partition pruning on read. Each file is sorted by `sort_by`, so Parquet statistics can skip
    more data when filtering on that column.
    """

    name: str
    schema: str
    partition: str | None = None
    sort_by: str | None = None
    file_format: str = "parquet"

    def create_if_missing(self, target: Folder) -> None:
        manifest_log = Versions(target / self.name)
        if manifest_log.latest() is None:
            manifest_log.publish({"schema": self.schema, "folders": []}, None)

    def replace(
        self, target: Folder, df: DataFrame, source_rows: int | None = None
    ) -> None:
        """Overwrite the table with `df`, adding a unique row ID. Create the table if it is missing.

        If `source_rows` is given, validate the written row count before publishing. On a match, both
        counts are recorded in the manifest; on a mismatch, the previous version stays current.
        """
        df = conform_to_schema(df, self.schema)
        partition_columns = []
        if self.partition:
            df = df.withColumn("part", expr(self.partition))
            partition_columns = ["part"]
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, self.sort_by)
        df = df.withColumn(ROW_ID, monotonically_increasing_id())
        self.create_if_missing(target)
        folder_name = generate_data_folder_name()
        df.write.save(
            (target / self.name / folder_name).path,
            self.file_format,
            partitionBy=partition_columns,
            **self._options,
        )
        manifest = {
            "schema": self.schema,
            "partition": self.partition,
            "folders": [folder_name],
        }
        if source_rows is not None:
            stored_rows = self._load(target, manifest).count()
            if stored_rows != source_rows:
                raise RowCountMismatch(
                    f"{self.name}: {source_rows} source rows, {stored_rows} written"
                )
            manifest |= {"source_rows": source_rows, "stored_rows": stored_rows}
        manifest_log = Versions(target / self.name)
        manifest_log.publish(manifest, manifest_log.latest())

    def manifest(self, target: Folder) -> dict:
        """Return the manifest of the current table version."""
        manifest = Versions(target / self.name).latest()
        if manifest is None:
            raise FileNotFoundError(f"no table {self.name} in {target.path}")
        return manifest

    def read(
        self,
        target: Folder,
        partitions: Collection[str] | None = None,
        with_ids: bool = False,
    ) -> DataFrame:
        """Read the current table version, scanning only `partitions` if given."""
        df = self._load(target, self.manifest(target), partitions)
        return df if with_ids else df.drop(ROW_ID)

    @property
    def _options(self) -> dict:
        return _LOSSLESS_CSV_OPTIONS if self.file_format == "csv" else {}

    def _load(
        self, target: Folder, manifest: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = f"{manifest['schema']}, {ROW_ID} bigint"
        folders = [
            target / self.name / folder_name for folder_name in manifest["folders"]
        ]
        if partitions is not None and manifest.get("partition"):
            folders = [
                partition_folder
                for folder in folders
                for name in partitions
                if (partition_folder := folder / f"part={name}").exists()
            ]
        if not folders:
            return create_empty_df(target.spark, schema)
        paths = [folder.path for folder in folders]
        df = target.spark.read.load(
            paths, self.file_format, schema, recursiveFileLookup=True, **self._options
        )
        # Spark reads empty CSV strings as null. Strings in CSV tables are never null, so restore them.
        return df.fillna("") if self.file_format == "csv" else df


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in schema order. Types are validated, never cast."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, not {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS STRUCT<{schema}>))) LIMIT 0")
