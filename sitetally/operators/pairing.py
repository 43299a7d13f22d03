"""Pair entry events with exit events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitetally.operators.ordering import SLICE_COLUMN, partition_by_group_slice
from sitetally.sinks.scratch import materialize


def pair_events(
    events: DataFrame, key: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Pair each exit with an immediately preceding entry for the same `key`, ordered by `moment` and `event_id`.

    `is_entry` distinguishes entries from exits, and events are deduplicated. Return one row per pair
    or unmatched event, with the columns
    - `first_event_id`, `exit_event_id`, `key`, `entry_time` and `exit_time`, null for a missing side;
    - those in `extra_columns`: the entry's value, falling back to the exit's if null;
    - `closed_at`: the time of the event that closed the row. This is the exit or, for an unmatched
      entry, the next entry; null while an entry is the key's last event.

    Handles arbitrary key skew, even within a single second. Events are first paired within evenly
    sized range slices; the boundary rows (at most two per key and slice) are then paired across
    slices using the same logic.
    """
    projected = events.select(key, "moment", "event_id", "is_entry", *extra_columns)
    slice_keys_sql = f"{key}, {SLICE_COLUMN}"
    unpaired = partition_by_group_slice(
        projected, [key], ["moment", "event_id"]
    ).selectExpr(
        "*",
        "if(is_entry, NULL, event_id) AS exit_event_id",
        "if(is_entry, NULL, moment) AS closed_at",
        f"lag(event_id) {_event_window_sql(slice_keys_sql)} <=> event_id AS is_copy",
    )
    paired = materialize(
        _close_open_entries(
            unpaired.filter("NOT is_copy"), key, extra_columns, within=slice_keys_sql
        )
    )
    is_boundary = "(leads OR closed_at IS NULL)"
    boundary_pairs = _close_open_entries(
        paired.filter(is_boundary), key, extra_columns, within=key
    )
    return (
        paired.filter(f"NOT {is_boundary}")
        .union(boundary_pairs)
        .selectExpr(
            "event_id AS first_event_id",
            "exit_event_id",
            key,
            *extra_columns,
            "if(is_entry, moment, NULL) AS entry_time",
            "if(exit_event_id IS NULL, NULL, closed_at) AS exit_time",
            "closed_at",
        )
    )


def _close_open_entries(
    rows: DataFrame, key: str, extra_columns: Sequence[str], within: str
) -> DataFrame:
    """Close each open entry using the next row in its group, merging the two if that row is an unmatched exit."""
    window_sql = _event_window_sql(within)
    with_neighbours = rows.selectExpr(
        "*",
        f"lag(closed_at IS NULL) {window_sql} AS follows_open",
        f"lead(struct(is_entry, moment, {', '.join(['exit_event_id', *extra_columns])})) {window_sql} AS next",
    )
    should_merge = "closed_at IS NULL AND NOT next.is_entry"
    return with_neighbours.filter("is_entry OR follows_open IS NOT TRUE").selectExpr(
        key,
        "moment",
        "event_id",
        "is_entry",
        *(
            f"coalesce({name}, if({should_merge}, next.{name}, NULL)) AS {name}"
            for name in ("exit_event_id", *extra_columns)
        ),
        "coalesce(closed_at, next.moment) AS closed_at",
        "follows_open IS NULL AS leads",
    )


def _event_window_sql(within: str) -> str:
    return f"OVER (PARTITION BY {within} ORDER BY moment, event_id)"
