"""Spark session configuration that the corpus operators are designed for. Operators never change it themselves."""

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    # Delete a step's shuffle files once its result is written, so a job only needs local disk for its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are held in memory, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply SESSION_CONFIG to a session that was built without it. Call once per job, before the first operator."""
    for key, value in SESSION_CONFIG.items():
        spark.conf.set(key, value)
    return spark
