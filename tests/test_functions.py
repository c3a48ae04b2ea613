"""Tests for scalar functions on edge cases where the Spark built-ins behave differently."""

from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest

from martwright.functions import geo, numbers, text, times
from martwright.plans.calendar import Years, build_date_dimension


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a SQL expression of ``x`` for each value, in order."""

    def evaluate(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate


def test_title_case_capitalises_after_any_non_letter(apply):
    names = [
        "mogi-guacu",
        "sp/sp",
        "a2b",
        "SÃO PAULO",
        "d'oeste",
        "",
        "sa\u0303o",
        "ΟΣ ΟΔΟΣ",
    ]
    assert apply(text.title_case("x"), "string", names) == [
        name.title() for name in names
    ]


def test_city_and_state_trim_unicode_whitespace_and_default_to_unknown(apply):
    names = ["\t\u00a0rio  claro\u2003\n", None, " "]
    assert apply(text.clean_city("x"), "string", names) == ["Rio  Claro", "unknown", ""]
    assert apply(text.clean_state("x"), "string", names) == [
        "RIO  CLARO",
        "unknown",
        "",
    ]


def test_strip_whitespace_handles_long_internal_whitespace(apply):
    expected = f"a{' ' * 500_000}b"
    assert apply(text.strip_whitespace("x"), "string", [f" {expected} "]) == [expected]


def test_pad_zip_prefix_accepts_only_one_to_five_ascii_digits(apply):
    zips = ["37", "\u00a001037 ", "123456", "1 2", "", "\u0661", None]
    assert (
        apply(text.pad_zip_prefix("x"), "string", zips)
        == ["00037", "01037"] + [None] * 5
    )


def test_parses_only_valid_timestamps_in_exact_format(apply):
    invalid = [
        "2017-02-30 10:00:00",
        "2017-01-01",
        "2017-01-01T00:00:00",
        "2017-01-01 00:00:00\n",
    ]
    parsed = apply(
        times.parse_timestamp("x"), "string", ["2017-10-15 00:30:00", *invalid]
    )
    assert parsed == [datetime(2017, 10, 15, 0, 30)] + [None] * 4


def test_day_counts_round_down_and_ignore_daylight_saving(apply):
    # Daylight saving time started on this night in the session time zone.
    start = "TIMESTAMP_NTZ'2017-10-14 23:00:00'"
    ends = ["14 17:00:00", "15 01:00:00", "15 22:59:59", "15 23:00:00"]
    days_expr = times.whole_days_between(start, times.parse_timestamp("x"))
    assert apply(days_expr, "string", [f"2017-10-{end}" for end in ends]) == [
        -1,
        0,
        0,
        1,
    ]


def test_weekday_name_is_null_for_null_date(apply):
    assert apply(times.weekday_name("x"), "date", [date(2017, 1, 1), None]) == [
        "Sunday",
        None,
    ]


def test_date_dimension_matches_standard_library(spark):
    days = build_date_dimension(spark, Years(1999, 2030)).collect()
    assert [day.full_date for day in days] == list(
        pd.date_range("1999", "2030-12-31").date
    )
    for day in days:
        actual = (
            f"{day.date_key} {day.month_name} {day.week_of_year:02} {day.weekday_name}"
        )
        assert actual == f"{day.full_date:%Y%m%d %B %W %A}"
        assert day.is_weekend == (day.full_date.isoweekday() > 5)


def test_round_even_scales_then_rounds_half_to_even(apply):
    assert apply(numbers.round_even("x"), "double", [0.125, 1.015, 8.345]) == [
        0.12,
        1.01,
        8.35,
    ]


def test_round_quotient_is_exact_and_rounds_half_away_from_zero(apply):
    quotient_expr = numbers.round_quotient("x", str(8 * 10**14), 2)
    results = apply(quotient_expr, "bigint", [10**14, -(10**14), 10**14 - 1, None])
    assert results == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"), None]


def test_growth_is_null_when_previous_value_is_zero(apply):
    previous = [Decimal(0), Decimal(3), Decimal(-10), None]
    growth = apply(numbers.growth_pct("5.00", "x"), "decimal(18,2)", previous)
    assert growth == [None, 66.67, -150.0, None]


@pytest.mark.parametrize("count", [2, 3, 7, 11, 101])
def test_quantile_bins_match_pandas_qcut(apply, count):
    ranks = list(range(1, count + 1))
    expected = [int(code) + 1 for code in pd.qcut(ranks, 5, labels=False)]
    assert apply(numbers.quantile_bin("x", count, 5), "bigint", ranks) == expected


@pytest.mark.parametrize("tiles", [[1], [1, 2, 3], [1, 2, 3, 4], [1, 1, 2, 2, 3, 4]])
def test_ntile_assigns_remainder_rows_to_first_buckets(apply, tiles):
    assert (
        apply(
            numbers.ntile_bucket("x", len(tiles), 4), "bigint", range(1, len(tiles) + 1)
        )
        == tiles
    )


def test_distance_for_identical_and_antipodal_points(apply):
    distances = apply(
        geo.distance_km("0D", "0D", "0D", "x"), "double", [0.0, 180.0, None]
    )
    assert distances == [0.0, pytest.approx(20015.087), None]
