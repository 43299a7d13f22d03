"""Status flags shared by both attendance tables, for rows with `entry_time` and `exit_time` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, isnull, when

NO_ENTRY, NO_EXIT = "No entry", "No exit"
YESTERDAY = "Yesterday"
OTHER_DAY = "Not yesterday"

# The attendance tables store yesterday's rows in a separate partition for the morning reports.
DAY_FLAG_PARTITION = f"if(day_flag = '{YESTERDAY}', day_flag, 'other')"


def missing_side() -> Column:
    """Return the error label for a missing entry or exit, or null if both are present."""
    return when(isnull("entry_time"), NO_ENTRY).when(isnull("exit_time"), NO_EXIT)


def day_flag(day: Column, today: Column) -> Column:
    """Flag whether `day` is the day before `today`, which is the day the morning reports cover."""
    return when(datediff(today, day) == 1, YESTERDAY).otherwise(OTHER_DAY)
