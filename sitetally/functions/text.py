"""String splitting and display formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from sitetally.functions.numbers import round_to_long

# Yes/no labels used by the source systems and reports.
YES, NO = "Да", "Нет"

# Abbreviations for billion, million and thousand in chart labels.
_MAGNITUDES = {1_000_000_000: "млрд", 1_000_000: "млн", 1_000: "тыс"}


def split_part(text: Column | str, separator: str, position: int) -> Column:
    """Return the part at the 1-based `position`; '' if out of range, null for null input."""
    return F.split_part(text, lit(separator), lit(position))


def concat_ws_strict(
    separator: str, first: Column | str, *others: Column | str
) -> Column:
    """Concatenate like `concat_ws`, but return null if any input is null."""
    return concat(
        first, *(part for other in others for part in (lit(separator), other))
    )


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as a yes/no label, treating null as no."""
    return when(flag, YES).otherwise(NO)


def grouped_digits(value: Column, suffix: str = "") -> Column:
    """Round to an integer and format with a space as the thousands separator: '1 234 568'."""
    return concat(
        translate(format_number(round_to_long(value), 0), ",", " "), lit(suffix)
    )


def short_label(value: Column) -> Column:
    """Format a two-line chart label such as '12\\nмлн'. Values below 1,000 have no suffix."""
    labels = [
        when(
            value >= magnitude,
            concat(round_to_long(value / magnitude).cast("string"), lit(f"\n{suffix}")),
        )
        for magnitude, suffix in _MAGNITUDES.items()
    ]
    return coalesce(*labels, round_to_long(value).cast("string"))


def two_words_a_line(text: Column | str) -> Column:
    """Wrap text at two words per line for a narrow table cell; null becomes ''."""
    normalized = trim(
        regexp_replace(coalesce(text, lit("")), r"\p{IsWhite_Space}+", " ")
    )
    return regexp_replace(normalized, r"\G([^ ]+ [^ ]+) ", "$1\n")
