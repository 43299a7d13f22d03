import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.operators.sizes import fits_broadcast_threshold
from sitetally.sinks.scratch import materialize
from tests.support import NO_BROADCAST_CONF, create_df, collect_sorted_rows, settings


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return skewed facts (1/3 hot key, 1/6 null keys) and a lookup table with missing keys and one duplicate key."""
    fact_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS k"
    )
    lookup_df = (
        spark.range(0, 60_000, 2)
        .union(spark.range(1))
        .selectExpr("id AS k", "id + 1 AS v")
    )
    return fact_df, lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    fact_df, lookup_df = skewed
    expected_df = fact_df.join(lookup_df, "k", how)
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            lookup(fact_df, lookup_df, "k", how, salt=Salt("id")), *expected_df.columns
        ) == collect_sorted_rows(expected_df)


def test_salting_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(*skewed, "k", salt=Salt("id"))
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skew_join_applies_when_lookup_table_is_aggregated_by_join_key(spark, skewed):
    fact_df, _ = skewed
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        aggregated_df = (
            lookup(fact_df, fact_df.groupBy("k").count(), "k")
            .groupBy("k")
            .agg(F.max(col("id") + col("count")))
        )
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_lookup_table_is_broadcast_only_when_its_inputs_are_small(spark, skewed):
    fact_df, lookup_df = skewed
    dimension_df = materialize(
        spark.range(2000).selectExpr("id AS k", "id % 7 AS parent")
    )
    with_parents_df = dimension_df.join(
        dimension_df.selectExpr("k AS parent"), "parent"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert fits_broadcast_threshold(
            with_parents_df
        ) and not fits_broadcast_threshold(lookup_df)
        assert "Exchange hashpartitioning" not in get_executed_plan(
            lookup(fact_df, with_parents_df, "k")
        )
        assert "Broadcast" not in get_executed_plan(lookup(fact_df, lookup_df, "k"))


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST_CONF])
def test_null_safe_join_is_opt_in(spark, overrides):
    fact_df = create_df(
        spark, [("a", None), (None, None), ("a", "b"), ("ab", "")], "x string, y string"
    )
    lookup_df = create_df(
        spark,
        [("a", None, 1), (None, None, 2), ("a", "b", 3)],
        "x string, y string, v int",
    )
    with settings(spark, overrides):
        assert collect_sorted_rows(lookup(fact_df, lookup_df, ["x", "y"]), "v") == [
            (None,),
            (None,),
            (None,),
            (3,),
        ]
        assert collect_sorted_rows(
            lookup(fact_df, lookup_df, ["x", "y"], nulls_match=True), "v"
        ) == [(None,), (1,), (2,), (3,)]


def test_union_by_name_fills_missing_columns_with_null(spark):
    union_df = union_by_name(
        create_df(spark, [(1, "a")], "n int, s string"),
        create_df(spark, [(True, 2)], "b boolean, n int"),
    )
    assert collect_sorted_rows(union_df, "n", "s", "b") == [
        (1, "a", None),
        (2, None, True),
    ]
