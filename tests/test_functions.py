import random
from datetime import date, datetime, time
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from sitetally.functions import numbers, text, times
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input (a value or a tuple of values) to its expected result."""

    def assert_column_results(column_func, input_types: str, cases: dict) -> None:
        column_names = [f"c{index}" for index, _ in enumerate(input_types.split(", "))]
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in zip(column_names, input_types.split(", "))
        )
        df = create_df(
            spark,
            [case if isinstance(case, tuple) else (case,) for case in cases],
            schema,
        )
        results = (
            df.select(column_func(*map(col, column_names)))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_column_results


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    invalid_inputs = [
        "",
        "-",
        "nan",
        "Infinity",
        "#REF!",
        "1 234,50",
        "1.",
        ".5",
        "1d",
        "0x10",
        "12\n",
        "\t12",
        "١٢",
        None,
    ]
    valid_cases = {
        " 12 ": 12.0,
        "-12.5": -12.5,
        "+007": 7.0,
        "1.2E+03": 1200.0,
        "5e-1": 0.5,
    }
    check(numbers.parse_number, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_whole_quotient_is_exact_for_all_signs_and_near_ties(check):
    pairs = [(a, b) for a in range(-26, 27) for b in (-10, -4, -1, 2, 3, 10)] + [
        (25 * 10**15 + 1, 10**16)
    ]
    expected = {(a, b): round(Fraction(a, b)) for a, b in pairs}
    check(
        numbers.whole_quotient,
        "bigint, bigint",
        expected | {(5, 0): None, (None, 2): None},
    )


def test_whole_percent(check):
    cases = {
        ("0.01", "0.08"): 12,
        ("0.03", "0.08"): 38,
        ("-1", "3"): -33,
        ("7", "0"): 0,
        ("9e17", "9e17"): 100,
    }
    check(
        numbers.whole_percent,
        "decimal(24,2), decimal(24,2)",
        {tuple(map(Decimal, k)): v for k, v in cases.items()},
    )


def test_capped_percent(check):
    cases = {
        (1, 4): 25.0,
        (9, 1): 300.0,
        (-9, 1): -900.0,
        (2, 0): 300.0,
        (0, 0): None,
        (-2, 0): None,
    }
    check(
        lambda numerator, denominator: numbers.capped_percent(
            numerator, denominator, 300.0
        ),
        "double, double",
        cases,
    )


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    thousandths = [rng.randrange(-(10**13), 10**13) for _ in range(20_000)]
    df = create_df(spark, [(value / 1000,) for value in thousandths], "x double")
    totals = {
        df.repartition(num_partitions).agg(numbers.stable_sum("x")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {sum(thousandths) / 1000}


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([], "0.0"),
        ([None], "0.0"),
        ([0.0004] * 10, "0.004"),
        ([-0.0001], "0.0"),
        ([float("inf"), 1.0], "inf"),
    ],
)
def test_stable_sum_edge_cases(spark, values, total):
    df = create_df(spark, [(value,) for value in values], "x double")
    assert str(df.agg(numbers.stable_sum("x")).first()[0]) == total


def test_grouped_digits(check):
    check(
        text.grouped_digits,
        "double",
        {1234567.5: "1 234 568", 2.5: "2", -0.2: "0", -1000.0: "-1 000", None: None},
    )


def test_short_label(check):
    cases = {
        2.5e9: "2\nмлрд",
        1e6: "1\nмлн",
        999_999.0: "1000\nтыс",
        999.5: "1000",
        -5e6: "-5000000",
        -0.3: "0",
    }
    check(text.short_label, "double", cases | {None: None})


def test_two_words_a_line(check):
    cases = {
        "a": "a",
        " a  b ": "a b",
        "a b c": "a b\nc",
        "a\u00a0b\tc\u2003d\ne": "a b\nc d\ne",
        "  ": "",
        None: "",
    }
    check(text.two_words_a_line, "string", cases)


def test_month_number(check):
    check(
        times.month_number,
        "string",
        {"Январь": 1, "Декабрь": 12, "январь": None, "": None, None: None},
    )


def test_seconds_between_floors_and_ignores_dst(check):
    start = datetime(2025, 3, 9, 1, 30)
    cases = {
        (start, datetime(2025, 3, 9, 2, 30)): 3600,
        (start, datetime(2025, 3, 9, 1, 30, 0, 999_999)): 0,
        (start, datetime(2025, 3, 9, 1, 29, 59, 500_000)): -1,
        (start, None): None,
    }
    check(times.seconds_between, "timestamp_ntz, timestamp_ntz", cases)


def test_formatted_durations_wrap_at_24_hours(check):
    check(
        times.hours_minutes,
        "bigint",
        {59: "00:00", 86_399: "23:59", 90_060: "01:01", -1: "23:59", None: None},
    )
    check(times.hours_minutes_seconds, "bigint", {0: "00:00:00", 3661: "01:01:01"})


def test_time_of_day_bounds_are_inclusive_with_microsecond_precision(check):
    cases = {
        time(6, 29, 59): False,
        time(6, 30): True,
        time(18, 30): True,
        time(18, 30, 0, 1): False,
    }
    timestamp_cases = {
        datetime.combine(date(2025, 3, 9), time_of_day): expected
        for time_of_day, expected in cases.items()
    }
    check(
        lambda ts: times.time_of_day_between(ts, time(6, 30), time(18, 30)),
        "timestamp_ntz",
        timestamp_cases,
    )


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(check):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 5, 250_000)
    check(
        times.home_iso_text,
        "timestamp_ntz",
        {dst_gap_ts: "2025-03-09T02:30:05+03:00", None: None},
    )
    check(times.short_date_text, "timestamp_ntz", {dst_gap_ts: "09.03.25"})
    check(
        lambda ts: times.from_epoch_hour(times.to_epoch_hour(ts)),
        "timestamp_ntz",
        {dst_gap_ts: datetime(2025, 3, 9, 2)},
    )


def test_parse_clock_seconds(check):
    invalid_inputs = [
        "24:00:00",
        "07:61:00",
        "7:00:00",
        " 07:00:00",
        "07:00:00\n",
        "n/a",
        "",
        None,
    ]
    check(
        times.parse_clock_seconds,
        "string",
        {"00:00:00": 0, "23:59:59": 86_399} | dict.fromkeys(invalid_inputs),
    )


def test_parse_iso_date(check):
    invalid_inputs = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 25:00:00",
        "2025-01-05T10:00:00",
        "05.01.2025",
        "holiday",
        None,
    ]
    valid_cases = {
        " 2024-02-29 ": date(2024, 2, 29),
        "2025-01-05 23:59:59": date(2025, 1, 5),
    }
    check(times.parse_iso_date, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_home_time(check):
    valid_cases = {
        "07.03.2025 08:05:09": datetime(2025, 3, 7, 8, 5, 9),
        "07.03.99 08:05": datetime(2099, 3, 7, 8, 5),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-07T02:05:00+07:00": datetime(2025, 3, 6, 22, 5),
        "2025-03-07T08:05:00-00:30": datetime(2025, 3, 7, 11, 35),
    }
    invalid_inputs = [
        "31.11.2025 10:00:00",
        "7.03.2025 08:05:00",
        "07.03.2025 08:05",
        "07.03.25 08:05:00",
        "2025-03-07 24:00:00",
        "2025-03-07 08:05:60",
        "2025-03-07T08:05:00",
        "2025-03-07T08:05:00Z",
        "2025-03-07 08:05:00+03:00",
        "2025-03-07T08:05:00+25:00",
        "0000-01-01 00:00:00",
        "2025-03-07 08:05:00\n",
        "2025-03-07",
        "-",
        "",
        None,
    ]
    check(times.parse_home_time, "string", valid_cases | dict.fromkeys(invalid_inputs))
