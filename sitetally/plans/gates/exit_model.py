"""Predict at entry time whether the exit will go unrecorded, so that guards can remind people to badge out.

The strongest feature is `habit`, based on the person's historical missing-exit rate. The labels of all
earlier entries are known at prediction time, because a new entry closes the previous stay.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
)

from sitetally.functions.numbers import round_double
from sitetally.functions.text import YES
from sitetally.functions.times import wall_clock
from sitetally.operators.ordering import with_prefix_sums
from sitetally.sinks.scratch import materialize

# Smoothing strength: after this many entries, a person's own rate has the same weight as the base rate.
_PRIOR_ENTRY_COUNT = 15

_FEATURES = ["habit", "off_hours", "agency"]
_L2_REG_PARAM = 0.001
_MIN_RISK = 1e-6


def with_history(stays: DataFrame) -> DataFrame:
    """Keep stays with an entry and add the `no_exit` label and per-person `earlier_entries` and `earlier_misses`."""
    entries = stays.filter("entry_time IS NOT NULL").selectExpr(
        "first_event_id",
        "full_name",
        "outstaff",
        "entry_time",
        "1 AS entry",
        "int(exit_time IS NULL) AS no_exit",
    )
    running_totals = {"earlier_entries": "entry", "earlier_misses": "no_exit"}
    return with_prefix_sums(
        entries,
        running_totals,
        order=["entry_time", "first_event_id"],
        within=["full_name"],
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on `with_history` output and return a column expression that scores such rows."""
    entry_count, no_exit_count = train_df.agg(
        count("*"), count_if(col("no_exit") == 1)
    ).first()
    base_rate = (no_exit_count + 0.5) / (entry_count + 1)
    if no_exit_count in (0, entry_count):
        return lit(base_rate)

    features = _build_features(base_rate)
    # There are only a few thousand distinct feature vectors, so train on weighted rows instead of every entry.
    weighted_df = materialize(
        train_df.withColumns(features).groupBy(*_FEATURES, "no_exit").count()
    )
    estimator = LogisticRegression(
        labelCol="no_exit", weightCol="count", regParam=_L2_REG_PARAM
    )
    model = estimator.fit(
        VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            weighted_df
        )
    )
    weights = zip(_FEATURES, model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        features[name] * weight for name, weight in weights
    )
    return least(greatest(1 / (1 + exp(-log_odds)), lit(_MIN_RISK)), lit(1 - _MIN_RISK))


def score_entries(stays: DataFrame, learn_before: datetime) -> DataFrame:
    """Train on entries before `learn_before` and predict the `risk` of the remaining entries."""
    entries = with_history(stays)
    is_training = col("entry_time") < wall_clock(learn_before)
    risk = fit_risk_model(entries.filter(is_training))
    return entries.filter(~is_training).select(
        "first_event_id",
        "full_name",
        "entry_time",
        col("no_exit").cast("boolean"),
        risk.alias("risk"),
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    smoothed_rate = (col("earlier_misses") + _PRIOR_ENTRY_COUNT * base_rate) / (
        col("earlier_entries") + _PRIOR_ENTRY_COUNT
    )
    return {
        "habit": round_double(log(smoothed_rate / (1 - smoothed_rate)), decimals=2),
        "off_hours": (~hour("entry_time").between(5, 14)).cast("double"),
        "agency": (col("outstaff") == YES).cast("double"),
    }
