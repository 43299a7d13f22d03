"""Access to the raw source tables used by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitetally.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Sources:
    """Reader for a folder containing one Parquet file or folder, `NAME.parquet`, per raw table.

    `given` overrides tables with DataFrames, such as a database extract or ingested workbooks.
    """

    spark: SparkSession
    path: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        if table in self.given:
            return self.given[table]
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a folder, so use a glob pattern, which can also match a single file.
        return reader.parquet(f"{self.path}/{{{table}.parquet}}")

    def names(self) -> DataFrame:
        """Return the `entry_id` and `name` of every reference entry."""
        return self.read("ref_entries").select("entry_id", "name")

    def with_parent_names(self) -> DataFrame:
        """Return the reference entries with `parent_name`, such as a territory's type or a position's function."""
        entries = self.read("ref_entries")
        return entries.join(
            entries.selectExpr("entry_id AS parent_id", "name AS parent_name"),
            "parent_id",
            "left",
        )

    def parent_names(self) -> DataFrame:
        return self.with_parent_names().select("entry_id", "parent_name")

    def rules(self, rule_set: str) -> DataFrame:
        return self.read("label_rules").filter(col("rule_set") == rule_set)
