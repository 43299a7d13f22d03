"""Arithmetic, parsing and formatting for timezone-naive timestamps.

All timestamps are `timestamp_ntz`. Several built-ins (`date_format`, `date_trunc`, `timestampdiff`)
first convert them to the session time zone, which shifts values around DST transitions. These
expressions avoid those built-ins and are independent of the session time zone.
"""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    hour,
    lit,
    lpad,
    nullifzero,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
    unix_date,
    when,
)

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# UTC offset of head office local time, used for exports and reporting periods.
LOCAL_OFFSET_MIN = 180
LOCAL_OFFSET_TEXT = "+03:00"

# Month names used in the source lookup tables, in calendar order.
MONTH_NAMES = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = _HOUR_MINUTE_PATTERN + r":[0-5]\d"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"


def month_number(name: Column | str) -> Column:
    """Map a month name to its number (1-12), or null if unrecognized."""
    month_names = split(lit(" ".join(MONTH_NAMES)), " ")
    return nullifzero(
        array_position(month_names, col(name) if isinstance(name, str) else name)
    ).cast("int")


def home_clock(text: str) -> datetime:
    """Parse an ISO date or timestamp as naive local time, converting it only if it has a UTC offset."""
    parsed = datetime.fromisoformat(text)
    local_tz = timezone(timedelta(minutes=LOCAL_OFFSET_MIN))
    return parsed.astimezone(local_tz).replace(tzinfo=None) if parsed.tzinfo else parsed


def wall_clock(moment: datetime) -> Column:
    return lit(moment.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return day.cast("date").cast("timestamp_ntz")


def subtract_minutes(moment: Column, minutes: Column | int) -> Column:
    return moment - expr("INTERVAL 1 MINUTE") * minutes


def local_to_utc(moment: Column) -> Column:
    return subtract_minutes(moment, LOCAL_OFFSET_MIN)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    duration = end - start
    truncated = duration.cast("bigint")
    return truncated - (duration < truncated.cast("interval second")).cast("int")


def to_epoch_hour(moment: Column) -> Column:
    """Convert `moment` to hours since the Unix epoch, rounded down."""
    return unix_date(moment.cast("date")).cast("bigint") * 24 + hour(moment)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of `to_epoch_hour`."""
    return wall_clock(datetime(1970, 1, 1)) + expr("INTERVAL 1 HOUR") * epoch_hour


def time_of_day_between(moment: Column, start_time: time, end_time: time) -> Column:
    """Check whether the time of day is between `start_time` and `end_time`, inclusive."""
    lower, upper = (
        lit(bound.isoformat()).cast("interval hour to second")
        for bound in (start_time, end_time)
    )
    return (moment - start_of_day(moment)).between(lower, upper)


def hours_minutes(seconds: Column) -> Column:
    """Format a duration as 'HH:MM', modulo 24 hours. Negative durations wrap around."""
    return substring(hours_minutes_seconds(seconds), 1, 5)


def hours_minutes_seconds(seconds: Column) -> Column:
    """Format a duration as 'HH:MM:SS', modulo 24 hours."""
    second_of_day = pmod(seconds, lit(DAY_S))
    hours, minutes, secs = (
        lpad(field.cast("int").cast("string"), 2, "0")
        for field in (
            second_of_day / HOUR_S,
            second_of_day % HOUR_S / 60,
            second_of_day % 60,
        )
    )
    return concat(hours, lit(":"), minutes, lit(":"), secs)


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return substring_index(moment.cast("string"), ".", 1)


def home_iso_text(moment: Column) -> Column:
    """A time that is already on the home clock, as in '2025-03-07T08:05:00+03:00'."""
    return concat(translate(format_timestamp(moment), " ", "T"), lit(LOCAL_OFFSET_TEXT))


def short_date_text(day: Column) -> Column:
    """Format a date as 'dd.MM.yy'."""
    return regexp_replace(
        day.cast("date").cast("string"), r"^.*(\d\d)-(\d\d)-(\d\d)$", "$3.$2.$1"
    )


def parse_clock_seconds(text: Column) -> Column:
    """Parse 'HH:MM:SS' (00:00:00 to 23:59:59) into seconds; null for any other input."""
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("bigint") for start in (1, 4, 7)
    )
    return when(
        text.rlike(rf"^{_TIME_PATTERN}\z"), hours * HOUR_S + minutes * 60 + seconds
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date from 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss', ignoring surrounding spaces; null if invalid."""
    return regexp_extract(
        text, rf"^ *({_ISO_DATE_PATTERN})(?: {_TIME_PATTERN})? *\z", 1
    ).try_cast("date")


def parse_dotted_date(text: Column) -> Column:
    """Parse a 'dd.MM.yyyy' date; null for other formats and invalid calendar dates."""
    iso = regexp_replace(text, r"(..).(..).(....)", "$3-$2-$1")
    return when(text.rlike(r"^\d\d\.\d\d\.(?!0000)\d{4}\z"), iso.try_cast("date"))


def parse_home_time(text: Column) -> Column:
    """Parse a manually entered or exported timestamp as local time; null if invalid.

    Supported formats are 'dd.MM.yyyy HH:mm:ss', 'dd.MM.yy HH:mm' (year 20yy), 'yyyy-MM-dd HH:mm:ss'
    and 'yyyy-MM-ddTHH:mm:ss+hh:mm'. Only the last is converted; the others are assumed to be local.
    """
    iso = regexp_replace(
        text, rf"^(\d\d)\.(\d\d)\.(\d{{4}}) ({_TIME_PATTERN})\z", "$3-$2-$1 $4"
    )
    iso = regexp_replace(
        iso, rf"^(\d\d)\.(\d\d)\.(\d\d) ({_HOUR_MINUTE_PATTERN})\z", "20$3-$2-$1 $4:00"
    )
    naive_text = regexp_extract(
        iso,
        rf"^{_ISO_DATE_PATTERN}(?: {_TIME_PATTERN}\z|T{_TIME_PATTERN}(?={_OFFSET_PATTERN}\z))",
        0,
    )
    offset = (
        regexp_extract(text, rf"{_OFFSET_PATTERN}\z", 0)
        .try_cast("interval hour to minute")
        .cast("int")
    )
    return subtract_minutes(
        naive_text.try_cast("timestamp_ntz"),
        coalesce(offset - LOCAL_OFFSET_MIN, lit(0)),
    )
