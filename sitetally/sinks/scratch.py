"""Intermediate results stored in the cluster's checkpoint directory so that they survive executor loss."""

import sys
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from sitetally.operators.sizes import (
    UNCOMPRESSED_BYTES_KEY,
    estimate_uncompressed_bytes,
)
from sitetally.session import is_local
from sitetally.sinks.folders import Folder

_REPORT_TIMEOUT_S = 60

_enclosing_scratch: ContextVar[Folder | None] = ContextVar(
    "enclosing_scratch", default=None
)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new temporary folder, deleted when the enclosing `scratch_scope` (if any) or the application exits."""
    name = f"sitetally-{uuid.uuid4().hex}"
    if parent := _enclosing_scratch.get():
        return Folder(spark, parent.path) / name
    folder = Folder(spark, _get_checkpoint_dir(spark)) / name
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in a streaming job."""
    scope_folder = create_scratch_folder(spark)
    token = _enclosing_scratch.set(scope_folder)
    try:
        yield
    finally:
        _enclosing_scratch.reset(token)
        fs, path = scope_folder.hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(
    df: DataFrame, folder: Folder | None = None, options: Mapping | None = None
) -> DataFrame:
    """Write `df` as Parquet to `folder`, by default a new scratch folder, and read it back.

    This truncates the lineage and records the uncompressed size, so that a later `lookup`
    broadcasts the result if and only if it is small. `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    observation = Observation()
    path = ((folder or create_scratch_folder(spark)) / "rows").path
    df.observe(
        observation, estimate_uncompressed_bytes(df.schema).alias("bytes")
    ).write.options(**options or {}).parquet(path)
    return (
        spark.read.schema(df.schema)
        .option(UNCOMPRESSED_BYTES_KEY, _get_observed_bytes(observation))
        .parquet(path)
    )


def _get_observed_bytes(observation: Observation) -> int:
    """Return the observed size, or `sys.maxsize` on timeout, since Spark's listener bus drops events on overflow."""
    future = observation._jo.future()
    deadline = time.monotonic() + _REPORT_TIMEOUT_S
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return sys.maxsize
        time.sleep(0.002)
    return observation.get["bytes"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitetally-"))
    return sc.getCheckpointDir()
