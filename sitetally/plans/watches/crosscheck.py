"""Reconcile watch assignments with the gate log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull, when

from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.plans.gates.extract import is_entry, with_direction
from sitetally.plans.watches.activity import EMPLOYEE_DAY_KEY
from sitetally.sources.raw import Sources


def crosscheck_gates(sources: Sources) -> DataFrame:
    """Reconcile gate entries and watch assignments per employee and day, across all of an employee's badges.

    The `finding` is 'both' if they match, 'no_watch' if an employee expected to wear a watch entered
    without being assigned one, or 'no_entry' if a watch was assigned with no gate entry.
    """
    entries = (
        with_direction(sources.read("gate_events"), sources)
        .filter(is_entry())
        .groupBy("person_id", expr("date(moment) AS dt"))
        .agg(F.min("moment").alias("first_entry"))
    )
    badges = lookup(
        sources.read("badge_holders"),
        sources.read("employees"),
        "employee_id",
        salt=Salt("person_id"),
    )
    assignments = sources.read("watch_assignments")
    events = union_by_name(
        lookup(entries, badges, "person_id", "inner").select(
            *EMPLOYEE_DAY_KEY, "first_entry", "has_smartwatch"
        ),
        assignments.selectExpr(
            "employee_id", "date(assign_time) AS dt", "assign_time AS first_assign"
        ),
    )
    min_timestamps = [
        F.min(name).alias(name) for name in ("first_entry", "first_assign")
    ]
    finding = (
        when(isnull("first_entry"), "no_entry")
        .when(isnull("first_assign"), "no_watch")
        .otherwise("both")
    )
    return (
        events.dropna(subset=EMPLOYEE_DAY_KEY)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(*min_timestamps, bool_or("has_smartwatch").alias("wearer"))
        .filter("wearer OR first_assign IS NOT NULL")
        .select(
            *EMPLOYEE_DAY_KEY, "first_entry", "first_assign", finding.alias("finding")
        )
    )
