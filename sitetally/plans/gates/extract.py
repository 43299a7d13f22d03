"""Filter gate events to in-scope passes and enrich them with person attributes.

A *pass* is a gate event in which a badge opened the gate for an entry or an exit.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    trim,
    when,
)

from sitetally.functions.numbers import sum_columns
from sitetally.functions.text import concat_ws_strict, split_part, format_yes_no
from sitetally.functions.times import LOCAL_OFFSET_MIN, subtract_minutes, wall_clock
from sitetally.operators.joins import Salt, lookup, resolve_names
from sitetally.operators.skew import HotKeys
from sitetally.plans.org.tree import WORKFORCE_ROOTS, unit_paths
from sitetally.sinks.scratch import materialize
from sitetally.sources.raw import Sources

IN, OUT = "in", "out"

# Transaction types that count as passes.
_ENTRY_TYPE = "Normal entry by key"
_EXIT_TYPE = "Normal exit by key"

UNKNOWN = "Unknown"

_MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class Scope:
    """Filter for passes from `start` to `end` (inclusive, home time zone) by people in org units under `roots`."""

    start: datetime
    end: datetime
    roots: tuple[str, ...] = WORKFORCE_ROOTS

    @classmethod
    def of_year(cls, year: int) -> "Scope":
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    def covers_event(self) -> Column:
        start, end = (
            bound - timedelta(minutes=LOCAL_OFFSET_MIN)
            for bound in (self.start, self.end)
        )
        event_time = col("moment")
        one_day = timedelta(days=1)
        offset_in_range = col("utc_offset_min").between(
            -_MINUTES_PER_DAY, _MINUTES_PER_DAY
        )
        # Implied by the exact predicate, but can be pushed down to Parquet to skip other years' files.
        pushdown_filter = (
            event_time.between(wall_clock(start - one_day), wall_clock(end + one_day))
            | ~offset_in_range
        )
        # Implies the exact predicate, so its timestamp arithmetic only runs around the period's first and last day.
        fast_path = (
            event_time.between(wall_clock(start + one_day), wall_clock(end - one_day))
            & offset_in_range
        )
        return pushdown_filter & (
            fast_path | utc_time().between(wall_clock(start), wall_clock(end))
        )


@dataclass(frozen=True)
class Gates:
    """Filter for gates by access control `system` and `territory_type`. None matches any value."""

    system: str | None = None
    territory_type: str | None = None

    def of_system(self, system: str | None) -> "Gates":
        """Return a copy of this filter for `system`, keeping the current system if none is given."""
        return Gates(system or self.system, self.territory_type)


def utc_time() -> Column:
    return subtract_minutes(col("moment"), col("utc_offset_min"))


def is_entry() -> Column:
    return col("direction") == IN


def site_from_path() -> Column:
    """Derive the `site` column from the top level of `path`."""
    return coalesce(trim(split_part("path", "/", 1)), lit(UNKNOWN)).alias("site")


def with_direction(
    events: DataFrame, sources: Sources, how: str = "inner"
) -> DataFrame:
    """Add `direction` to passes. Other events are dropped, or get a null direction with a left join."""
    name = col("name")
    pass_types = sources.names().filter(name.isin(_ENTRY_TYPE, _EXIT_TYPE))
    directions = pass_types.select(
        "entry_id", when(name == _ENTRY_TYPE, IN).otherwise(OUT)
    )
    return lookup(
        events,
        directions.toDF("transaction_type", "direction"),
        "transaction_type",
        how,
    )


def passes(
    events: DataFrame, sources: Sources, scope: Scope, gates: Gates = Gates()
) -> DataFrame:
    """Filter `events` to passes at `gates` within the scope's period. Redelivered events are not deduplicated."""
    passes_df = with_direction(events.filter(scope.covers_event()), sources)
    if gates.system is not None:
        passes_df = _filter_by_lookup_name(
            passes_df, "master_system_id", sources.names(), gates.system
        )
    if gates.territory_type is not None:
        passes_df = _filter_by_lookup_name(
            passes_df, "territory_id", sources.parent_names(), gates.territory_type
        )
    return passes_df


def read_holders_with_path(sources: Sources, scope: Scope) -> DataFrame:
    """Read the badge holders under the scope's roots, adding `full_name` and the org unit `path`."""
    paths = unit_paths(sources.read("org_units"), scope.roots).selectExpr(
        "unit_id AS org_id", "path"
    )
    holders = lookup(
        sources.read("badge_holders"), paths, "org_id", "inner", salt=Salt("person_id")
    )
    return holders.withColumn(
        "full_name", concat_ws_strict(" ", "last_name", "first_name", "middle_name")
    )


def people(sources: Sources, scope: Scope) -> DataFrame:
    """Build the person dimension by enriching `read_holders_with_path` with employee attributes.

    These joins run once per person, so the much larger event log needs only one lookup.
    """
    salt = Salt("person_id", keys_in=sources.read("badge_holders"))
    joined_df = lookup(
        read_holders_with_path(sources, scope),
        sources.read("employees"),
        "employee_id",
        salt=salt,
    )
    enriched_df = resolve_names(
        joined_df, sources.parent_names(), {"position_id": "function_name"}
    )
    outstaff = format_yes_no(col("outstaff")).alias("outstaff")
    return materialize(
        enriched_df.select(
            "person_id", "full_name", outstaff, "position_name", "function_name", "path"
        )
    )


def find_hot_badges(events: DataFrame, scope: Scope) -> HotKeys:
    """Find badges that account for a large share of `events`, such as a shared visitor badge.

    The hot keys are counted at the scan, before any join, and reused by all of a job's joins to the person dimension.
    """
    return HotKeys(events.filter(scope.covers_event()), ["person_id"])


def extract_passes(sources: Sources, scope: Scope) -> DataFrame:
    """Return the deduplicated in-scope passes with person and gate attributes."""
    events = sources.read("gate_events")
    people_df = people(sources, scope)
    passes_df = (
        passes(events, sources, scope)
        .drop("transaction_type", "utc_offset_min", "loaded_at")
        .distinct()
    )
    enriched_df = lookup(
        passes_df,
        people_df,
        "person_id",
        "inner",
        salt=Salt("event_id", find_hot_badges(events, scope)),
    )
    enriched_df = resolve_names(
        enriched_df, sources.names(), {"master_system_id": "system_name"}
    )
    enriched_df = resolve_names(
        enriched_df, sources.parent_names(), {"territory_id": "territory_type"}
    )
    return enriched_df.select(
        "event_id",
        "moment",
        "direction",
        "system_name",
        "territory_type",
        *people_df.columns,
    )


def audit_dropped_events(sources: Sources, scope: Scope) -> DataFrame:
    """Count event rows per gate system by `extract_passes` outcome: kept, or the first matching drop reason."""
    drop_reason = (
        when(isnull("direction"), "not_a_pass")
        .when(utc_time().isNull(), "no_time")
        .when(~scope.covers_event(), "outside_year")
    )
    counts_by_person = (
        with_direction(sources.read("gate_events"), sources, "left")
        .groupBy("master_system_id", "person_id", drop_reason.alias("fault"))
        .agg(count("*").alias("copies"), count_distinct("event_id").alias("events"))
    )
    in_scope_units = unit_paths(sources.read("org_units"), scope.roots).selectExpr(
        "unit_id AS org_id", "'kept' AS fate"
    )
    holder_outcomes = lookup(
        sources.read("badge_holders"), in_scope_units, "org_id", salt=Salt("person_id")
    ).fillna({"fate": "no_path"})
    counts_with_outcomes = lookup(counts_by_person, holder_outcomes, "person_id")
    unpivot_expr = "stack(2, coalesce(fault, fate, 'unknown_person'), events, 'repeat', copies - events)"
    return (
        resolve_names(
            counts_with_outcomes, sources.names(), {"master_system_id": "system_name"}
        )
        .selectExpr("system_name", f"{unpivot_expr} AS (outcome, event_rows)")
        .filter("event_rows > 0")
        .groupBy("system_name", "outcome")
        .agg(*sum_columns("event_rows"))
    )


def _filter_by_lookup_name(
    events: DataFrame, id_column: str, names: DataFrame, name: str
) -> DataFrame:
    return lookup(
        events,
        names.toDF(id_column, "name").filter(col("name") == name),
        id_column,
        "left_semi",
    )
