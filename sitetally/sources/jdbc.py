"""Extract query results from a relational database using partitioned JDBC reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table

SETTINGS_PREFIX = "spark.sitetally.jdbc"


@dataclass(frozen=True)
class JdbcPartitioning:
    """Options for reading `count` equal ranges of a date or numeric `column`, from `low` to `high`, in parallel.

    The bounds only set the stride: nulls and out-of-range values go to the first or last partition.
    """

    column: str
    low: date | int | str
    high: date | int | str
    count: int


@dataclass(frozen=True)
class Database:
    """A connection defined by Spark JDBC options, which may contain a password and are omitted from the repr."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> "Database":
        """Build a connection from the Spark config keys `spark.sitetally.jdbc.NAME.url`, `.user`, `.password`, etc."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        settings = spark.conf.getAll
        options = {
            key.removeprefix(prefix): value
            for key, value in settings.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise KeyError(f"{prefix}url is not set")
        return cls(spark, {"fetchsize": "10000"} | options)

    def read(
        self, query: str, schema: str, partitioning: JdbcPartitioning
    ) -> DataFrame:
        """Read the query result with the column names and types of `schema`, regardless of the database's casing."""
        df = self._reader(query).load(
            customSchema=schema,
            partitionColumn=partitioning.column,
            lowerBound=str(partitioning.low),
            upperBound=str(partitioning.high),
            numPartitions=partitioning.count,
        )
        columns = StructType.fromDDL(schema).names
        return df.select(*columns).toDF(*columns)

    def count(self, query: str) -> int:
        """Return the query's row count, pushing the count down to the database."""
        return int(
            self._reader(f"SELECT COUNT(*) AS source_rows FROM ({query}) counted")
            .load()
            .first()[0]
        )

    def _reader(self, query: str) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .option("dbtable", f"({query}) extracted")
        )


def extract(
    database: Database,
    query: str,
    partitioning: JdbcPartitioning,
    table: Table,
    target: Folder,
) -> None:
    """Overwrite `table` with the query result, failing if the written and source row counts differ.

    Concurrent inserts or deletes during the read can cause a mismatch; a retry usually succeeds.
    """
    table.replace(
        target, database.read(query, table.schema, partitioning), database.count(query)
    )
