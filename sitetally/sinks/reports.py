"""Reports: groups of datasets published together as JSON Lines for charting and email tools."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    to_json,
)

from sitetally.sinks.folders import Folder
from sitetally.sinks.versions import Versions, generate_data_folder_name

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def publish_report(
    folder: Folder,
    datasets: Mapping[str, DataFrame],
    order: Sequence[str] = (),
    split_by: str | None = None,
) -> None:
    """Atomically replace the report in `folder` with `datasets`, using a single Spark write.

    Each dataset is written to `dataset=NAME`, with its files sorted by whichever `order` columns it has.
    With `split_by`, the output is first partitioned by that column into `reader=ID` folders, which can
    be shared separately. ID is the value's first 32 characters, a hyphen and 16 hex digits of its
    SHA-256 hash, so every value maps to a valid, unique folder name.
    """
    folder_name = generate_data_folder_name()
    partition_cols = ["reader", "dataset"] if split_by else ["dataset"]
    lines_df = reduce(
        DataFrame.union,
        (_to_json_lines(df, name, order, split_by) for name, df in datasets.items()),
    )
    sorted_df = lines_df.sortWithinPartitions(*partition_cols, "position").select(
        *partition_cols, "line"
    )
    sorted_df.write.partitionBy(*partition_cols).text((folder / folder_name).path)

    manifest_log = Versions(folder)
    schemas = {name: df.schema.toDDL() for name, df in datasets.items()}
    manifest_log.publish(
        {"folders": [folder_name], "schemas": schemas}, manifest_log.latest()
    )


def get_current_report_folder(folder: Folder) -> Folder:
    """Return the data folder of the current report version."""
    return folder / _manifest(folder)["folders"][0]


def read_report(folder: Folder, dataset: str) -> DataFrame:
    """Read one dataset of the current report across all `reader` partitions."""
    manifest = _manifest(folder)
    schema = f"{manifest['schemas'][dataset]}, reader string, dataset string"
    df = folder.spark.read.json(
        (folder / manifest["folders"][0]).path, schema, mode="FAILFAST"
    )
    return df.filter(col("dataset") == dataset).drop("reader", "dataset")


def _to_json_lines(
    df: DataFrame, name: str, order: Sequence[str], split_by: str | None
) -> DataFrame:
    """Serialize each row to JSON, alongside its partition columns and its sort position within the task."""
    columns = df.columns
    df = df.withColumn("reader", _folder_name(col(split_by)) if split_by else lit(""))
    if split_by:
        # Rebalance so that small `reader` partitions produce one file and large ones are split across tasks.
        df = df.hint("rebalance", "reader")
    return df.sortWithinPartitions(
        "reader", *(column for column in order if column in columns)
    ).select(
        "reader",
        lit(name).alias("dataset"),
        monotonically_increasing_id().alias("position"),
        to_json(struct(*columns), JSON_OPTIONS).alias("line"),
    )


def _manifest(folder: Folder) -> dict:
    manifest = Versions(folder).latest()
    if manifest is None:
        raise FileNotFoundError(f"no report in {folder.path}")
    return manifest


def _folder_name(value: Column) -> Column:
    return concat(substring(value, 1, 32), lit("-"), substring(sha2(value, 256), 1, 16))
