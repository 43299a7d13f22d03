"""Predict fuel consumption from mileage using per-vehicle linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_slope

from sitetally.operators.joins import Salt, lookup
from sitetally.plans.fleet.analysis import filter_named_vehicles

# Minimum number of readings required to fit a model for a vehicle.
MIN_READINGS = 5


def filter_valid_readings(telematics: DataFrame) -> DataFrame:
    return (
        filter_named_vehicles(telematics)
        .select("workbook", "row_no", "vehicle", "mileage", "fuel_used")
        .dropna()
    )


def fit_fuel_regressions(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fuel use on mileage for each vehicle.

    All models are fitted in one aggregation of running moments, regardless of the readings per vehicle.
    """
    models = readings.groupBy("vehicle").agg(
        regr_intercept("fuel_used", "mileage").alias("base_litres"),
        regr_slope("fuel_used", "mileage").alias("litres_per_km"),
        ((count("*") >= MIN_READINGS) & (F.min("mileage") < F.max("mileage"))).alias(
            "determined"
        ),
    )
    return models.filter("determined").drop("determined")


def expected_fuel(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add the model coefficients and `expected_fuel` to each reading, dropping vehicles without a model."""
    return lookup(readings, models, "vehicle", "inner", salt=Salt("row_no")).selectExpr(
        *readings.columns,
        "base_litres",
        "litres_per_km",
        "base_litres + litres_per_km * mileage AS expected_fuel"
    )
