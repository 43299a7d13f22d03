"""Site occupancy, headcount and stay duration metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
)

from sitetally.functions.numbers import sum_columns
from sitetally.functions.times import to_epoch_hour, from_epoch_hour
from sitetally.operators.joins import lookup
from sitetally.plans.gates.extract import site_from_path
from sitetally.plans.gates.presence import stay_seconds

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / _ACCURACY of the group's row count.
_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
_ACCURACY = 2000


def hourly_occupancy(stays: DataFrame) -> DataFrame:
    """Count the people at each site on the hour. Stays over 24 hours indicate a missing pass and are excluded."""
    one_microsecond = expr("INTERVAL 1 MICROSECOND")
    first_hour = to_epoch_hour(col("entry_time") - one_microsecond) + 1
    last_hour = to_epoch_hour(col("exit_time") - one_microsecond)
    # Pre-aggregate stays by hour range so that only distinct ranges are exploded.
    return (
        stays.filter("exit_time - entry_time <= INTERVAL 24 HOURS")
        .groupBy(
            site_from_path(),
            first_hour.alias("first_hour"),
            last_hour.alias("last_hour"),
        )
        .count()
        .filter("first_hour <= last_hour")
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .groupBy("site", from_epoch_hour(col("hour")).alias("hour_start"))
        .agg(F.sum("count").alias("people_inside"))
    )


def estimated_headcount(passes_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Count passes and approximate distinct people per site, by month and overall (`period` = 'all').

    Only people in `people_df` are counted. Passes are pre-aggregated by person and month before the
    join, and the monthly sketches are merged to get the overall estimate.
    """
    monthly_passes = passes_df.groupBy("person_id", _month_start("moment")).agg(
        count_distinct("event_id").alias("passes")
    )
    return (
        lookup(monthly_passes, people_df, "person_id", "inner")
        .groupBy(site_from_path(), "month_start")
        .agg(
            *sum_columns("passes"),
            hll_sketch_agg("person_id", _SKETCH_BITS).alias("people")
        )
        .withColumn(
            "period", explode(array(date_format("month_start", "yyyy-MM"), lit("all")))
        )
        .groupBy("site", "period")
        .agg(
            *sum_columns("passes"),
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_people")
        )
    )


def stay_quantiles(stays: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of stay duration per site and month."""
    quantiles = percentile_approx(stay_seconds(), list(_QUANTILES.values()), _ACCURACY)
    return (
        stays.dropna(subset=["entry_time", "exit_time"])
        .groupBy(site_from_path(), _month_start("entry_time"))
        .agg(
            count("*").alias("stays"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )


def _month_start(timestamp_column: str) -> Column:
    return trunc(col(timestamp_column).cast("date"), "month").alias("month_start")
