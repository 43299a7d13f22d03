"""Deterministic sums, rounding and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    expr,
    least,
    lit,
    nanvl,
    nullifzero,
    rint,
    when,
)

# Optional sign, digits, optional fractional part and optional exponent.
_NUMBER_PATTERN = r"^ *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *\z"


def nan_to_null(col_name: str) -> Column:
    return nanvl(col_name, lit(None))


def is_number(text: Column) -> Column:
    """Check whether `text` is a plain decimal number. Unlike a cast, this rejects 'nan', 'inf' and '1d'."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    return when(is_number(text), text.try_cast("double"))


def round_double(value: Column, decimals: int = 3) -> Column:
    """Round a double, avoiding the BigDecimal conversion in `F.round`. Never returns -0.0."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def sum_columns(*col_names: str) -> list[Column]:
    """Return a plain sum aggregate for each integer column, aliased to the column name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def unrounded_sum(sql_expr: str, decimals: int = 3) -> Column:
    """Sum a SQL expression whose values typically have `decimals` decimal places; 0 if there are no values.

    A plain sum of doubles depends on row order. To avoid that, each value is split into an
    integer count of thousandths (or cents), which doubles add exactly up to 2**53, and a
    remainder that is 0 unless the value has more decimal places. This has the accuracy of a
    decimal sum and the speed of a floating-point sum, and cannot overflow.
    """
    scale = f"1e{decimals}"
    scaled_expr = f"rint(({sql_expr}) * {scale})"
    return expr(
        f"coalesce(sum({scaled_expr}) / {scale} + nanvl(sum(({sql_expr}) - {scaled_expr} / {scale}), 0D), 0D)"
    )


def unrounded_sums(*col_names: str) -> list[Column]:
    """Return `unrounded_sum` for each column, aliased to its name. Use for subtotals that are re-aggregated."""
    return [unrounded_sum(col_name).alias(col_name) for col_name in col_names]


def stable_sum(sql_expr: str, decimals: int = 3) -> Column:
    """Return the `unrounded_sum` aggregate rounded to `decimals` places."""
    return round_double(unrounded_sum(sql_expr, decimals), decimals)


def stable_sums(*col_names: str) -> list[Column]:
    """Return `stable_sum` for each column, aliased to its name."""
    return [stable_sum(col_name).alias(col_name) for col_name in col_names]


def decimal_sum(col_name: str) -> Column:
    """Return the exact decimal sum of a column with three decimal places; 0 if there are no values."""
    return expr(
        f"CAST(coalesce(sum(CAST({col_name} AS decimal(24,3))), 0) AS decimal(28,3))"
    )


def round_to_long(value: Column) -> Column:
    """Round half-even to the nearest integer and cast to bigint."""
    return bround(value).cast("bigint")


def whole_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers or decimals and round half-even to an integer; null if the divisor is 0.

    Rounding uses the remainder, because a finite-precision quotient could produce a false tie.
    """
    divisor = nullifzero(divisor)
    quotient = call_function("div", dividend, divisor)
    excess = 2 * F.abs(dividend % divisor) - F.abs(divisor)
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return when(
        (excess > 0) | ((excess == 0) & (quotient % 2 != 0)), quotient + sign
    ).otherwise(quotient)


def whole_percent(part: Column, base: Column) -> Column:
    """Return `part` as an integer percentage of `base` (both integers or decimals); 0 if `base` is 0."""
    return coalesce(whole_quotient(part.cast("decimal(30,3)") * 100, base), lit(0))


def capped_percent(part: Column, base: Column, cap: float) -> Column:
    """Return `part` as a percentage of `base`, capped at `cap`. If `base` is 0, any positive `part` yields `cap`."""
    return when(base != 0, least(100 * part / base + 0.0, lit(cap))).when(part > 0, cap)
