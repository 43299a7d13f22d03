"""Pair perimeter entries and exits into stays and compute time on site."""

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    when,
    zeroifnull,
)

from sitetally.functions.times import (
    HOUR_S,
    hours_minutes,
    start_of_day,
    seconds_between,
    time_of_day_between,
)
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.operators.pairing import pair_events
from sitetally.operators.skew import HotKeys
from sitetally.plans.gates.extract import (
    Gates,
    Scope,
    find_hot_badges,
    is_entry,
    passes,
    people,
)
from sitetally.plans.gates.marks import (
    DAY_FLAG_PARTITION,
    NO_ENTRY,
    NO_EXIT,
    day_flag,
    missing_side,
)
from sitetally.sinks.folders import Folder
from sitetally.sinks.scratch import materialize
from sitetally.sinks.tables import Table, conform_to_schema
from sitetally.sources.raw import Sources

GATES = Gates(system="home", territory_type="Perimeter")

# Person attributes added to each stay, in addition to the name.
ATTRIBUTES = ("outstaff", "position_name", "path")

# Day and night shift labels, and the range of entry times assigned to the day shift.
DAY_SHIFT = "Дневная"
NIGHT_SHIFT = "Ночная"
_DAY_SHIFT_ENTRIES = (time(6, 30), time(18, 30))

PRESENCE = Table(
    "presence",
    "first_event_id bigint, piece int, full_name string, outstaff string, position_name string, path string, "
    "work_date date, shift string, entry_time timestamp_ntz, exit_time timestamp_ntz, error string, "
    "duration string, day_flag string, average_hour double",
    partition=DAY_FLAG_PARTITION,
)


def stay_seconds() -> Column:
    return seconds_between(col("entry_time"), col("exit_time"))


def key_passes_by_name(
    passes_df: DataFrame, name_keys: DataFrame, hot_badges: HotKeys
) -> DataFrame:
    """Prepare passes for `pair_events` by joining the pairing key from `name_keys`. Drop passes without a key."""
    events = passes_df.select(
        "event_id", "moment", is_entry().alias("is_entry"), "person_id"
    )
    return lookup(
        events,
        name_keys.dropna(),
        "person_id",
        "inner",
        salt=Salt("event_id", hot_badges),
        keyed=True,
    )


def read_stays(
    sources: Sources,
    scope: Scope,
    gates: Gates = GATES,
    attributes: Sequence[str] = ATTRIBUTES,
    people_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per consecutive entry/exit pair and one per unmatched pass.

    People are identified by full name, so a stay can span two badges. Pairing uses a numeric surrogate
    key for the name and carries no string columns. `attributes` come from the entry badge, falling back
    to the exit badge where null. Pass `people_df` to reuse an existing result of `people`.
    """
    people_df = people(sources, scope) if people_df is None else people_df
    pairs, hot_badges = _pair_passes(sources, scope, gates, people_df)
    return _with_person_attributes(pairs, people_df, hot_badges, attributes)


def _pair_passes(
    sources: Sources, scope: Scope, gates: Gates, people_df: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return the stays, with badge IDs but no person attributes, and the hot badge keys."""
    raw_events = sources.read("gate_events")
    hot_badges = find_hot_badges(raw_events, scope)
    events = key_passes_by_name(
        passes(raw_events, sources, scope, gates),
        _assign_name_ids(people_df),
        hot_badges,
    )
    with_exit_badge = events.withColumn(
        "exit_badge", when(~col("is_entry"), col("person_id"))
    )
    return (
        pair_events(with_exit_badge, "name_id", ["person_id", "exit_badge"]),
        hot_badges,
    )


def _assign_name_ids(people_df: DataFrame) -> DataFrame:
    """Map each named badge to `name_id`, a surrogate key for its full name. Integers sort faster than strings."""
    badge_names = people_df.select("person_id", "full_name").dropna()
    name_ids = materialize(
        badge_names.select("full_name")
        .distinct()
        .withColumn("name_id", monotonically_increasing_id())
    )
    return materialize(
        lookup(badge_names, name_ids, "full_name", "inner").select(
            "person_id", "name_id"
        )
    )


def _with_person_attributes(
    pairs: DataFrame,
    people_df: DataFrame,
    hot_badges: HotKeys,
    attributes: Sequence[str],
) -> DataFrame:
    salt = Salt("first_event_id", hot_badges)
    badge_changed = expr("coalesce(exit_badge != person_id, false)")
    exit_attributes = people_df.select(
        col("person_id").alias("exit_badge"),
        struct("full_name", *attributes).alias("at_exit"),
    )
    with_exit_attributes = lookup(
        pairs.filter(badge_changed), exit_attributes, "exit_badge", salt=salt
    )
    entry_attributes = people_df.select("person_id", "full_name", *attributes)
    stays = lookup(
        union_by_name(pairs.filter(~badge_changed), with_exit_attributes),
        entry_attributes,
        "person_id",
        salt=salt,
    )
    coalesced_columns = (
        coalesce(name, f"at_exit.{name}").alias(name) for name in attributes
    )
    return stays.select(
        "first_event_id",
        "exit_event_id",
        "full_name",
        *coalesced_columns,
        "entry_time",
        "exit_time",
    )


def _first_midnight() -> Column:
    return start_of_day(date_add(col("entry_time").cast("date"), 1))


def split_at_midnight(stays: DataFrame) -> DataFrame:
    """Split stays at the first midnight they cross. Add each segment's `piece`, `work_date`, `shift` and `error`."""
    entry_time = col("entry_time")
    exit_time = col("exit_time")
    segment = col("piece")
    midnight = _first_midnight()
    crosses_midnight = exit_time >= midnight
    segment_times = {
        "entry_time": when(segment == 2, midnight).otherwise(entry_time),
        "exit_time": when(crosses_midnight & (segment == 1), midnight).otherwise(
            exit_time
        ),
    }
    derived_columns = {
        "work_date": coalesce(entry_time, exit_time).cast("date"),
        "shift": when(
            time_of_day_between(entry_time, *_DAY_SHIFT_ENTRIES), DAY_SHIFT
        ).otherwise(NIGHT_SHIFT),
        "error": missing_side().otherwise(""),
    }
    segments = stays.withColumn(
        "piece", explode(when(crosses_midnight, lit([1, 2])).otherwise(lit([1])))
    )
    return segments.withColumns(segment_times).withColumns(derived_columns)


def mean_piece_hours(stays: DataFrame) -> float | None:
    """Return the mean duration of complete stay segments in hours. A midnight split adds a segment but no time."""
    duration = (col("exit_time") - col("entry_time")).cast("decimal(18,6)")
    split_count = count_if(col("exit_time") >= _first_midnight())
    total_seconds, segment_count = (
        stays.dropna(subset=["entry_time", "exit_time"])
        .agg(F.sum(duration), count("*") + split_count)
        .first()
    )
    return float(total_seconds / segment_count / HOUR_S) if segment_count else None


def build_presence(
    stays: DataFrame, run_date: date, times: DataFrame | None = None
) -> DataFrame:
    """Build the PRESENCE rows. `average_hour` is the mean duration of all complete segments.

    The mean requires a separate scan. Pass `times` if it is a cheaper source of the stays' entry and exit times.
    """
    derived_columns = {
        "duration": hours_minutes(stay_seconds()),
        "day_flag": day_flag(col("entry_time").cast("date"), lit(run_date)),
        "average_hour": lit(mean_piece_hours(stays if times is None else times)).cast(
            "double"
        ),
    }
    return conform_to_schema(
        split_at_midnight(stays).withColumns(derived_columns), PRESENCE.schema
    )


def read_presence(
    sources: Sources,
    scope: Scope,
    run_date: date,
    gates: Gates = GATES,
    people_df: DataFrame | None = None,
) -> DataFrame:
    """Build the PRESENCE rows from raw events. The mean is computed before the person join to avoid joining twice."""
    people_df = people(sources, scope) if people_df is None else people_df
    pairs, hot_badges = _pair_passes(sources, scope, gates, people_df)
    # A duplicate badge fans out its stays in the join, which increases their weight in the mean.
    badges_are_unique = (
        people_df.groupBy("person_id").count().filter("count > 1").isEmpty()
    )
    return build_presence(
        _with_person_attributes(pairs, people_df, hot_badges, ATTRIBUTES),
        run_date,
        times=pairs if badges_are_unique else None,
    )


def refresh_presence(
    sources: Sources,
    target: Folder,
    scope: Scope,
    run_date: date,
    gates: Gates = GATES,
    people_df: DataFrame | None = None,
) -> None:
    PRESENCE.replace(target, read_presence(sources, scope, run_date, gates, people_df))


def monthly_timesheet(segments: DataFrame) -> DataFrame:
    """Aggregate days present, seconds on site and unmatched passes per person and month."""
    seconds = stay_seconds()
    shift = col("shift")
    error = col("error")
    # Track the days of the month in a bitmask to avoid the second shuffle of a distinct count.
    day_bit = when(seconds > 0, expr("shiftleft(1L, day(work_date))")).otherwise(0)
    return segments.groupBy(
        "full_name", trunc("work_date", "month").alias("month_start")
    ).agg(
        bit_count(bit_or(day_bit)).cast("bigint").alias("days_present"),
        zeroifnull(F.sum(when(shift == DAY_SHIFT, seconds))).alias("day_seconds"),
        zeroifnull(F.sum(when(shift == NIGHT_SHIFT, seconds))).alias("night_seconds"),
        count_if(error == NO_ENTRY).alias("no_entry_count"),
        count_if(error == NO_EXIT).alias("no_exit_count"),
    )
