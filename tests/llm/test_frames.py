import pytest
from pyspark.sql.functions import spark_partition_id

from sitetally.llm import frames
from sitetally.llm.frames import share, store
from sitetally.llm.quality import evaluate_quality
from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("merging", ["true", "false"])
def test_store_preserves_partitions_regardless_of_aqe_coalescing(spark, merging):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": merging}):
        repartitioned_df = (
            spark.range(1000)
            .repartition(16, "id")
            .withColumn("partition", spark_partition_id())
        )
        stored_df = store(repartitioned_df)
    assert len(stored_df.inputFiles()) == 16 and collect_sorted_rows(
        stored_df
    ) == collect_sorted_rows(repartitioned_df)


def test_store_preserves_schema_of_empty_dataframe(spark):
    stored_df = store(spark.range(9).filter("id < 0"))
    assert stored_df.dtypes == [("id", "bigint")] and stored_df.isEmpty()


def test_operators_leave_session_config_unchanged(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    store(evaluate_quality(create_documents_df(session, [(1, "a few words")])))
    assert session.conf.getAll == original_conf


def test_rejects_oversized_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "_MOST_SHARED_BYTES", 1000)
    assert share(spark, bytes(900)).value == bytes(900)
    with pytest.raises(ValueError, match="too large"):
        share(spark, bytes(1100))
