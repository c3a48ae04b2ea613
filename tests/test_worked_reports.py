"""Test reports against hand-computed values on a small dataset with ties, gaps and null revenue."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.reports import addresses, products, sellers, trends
from martwright.storage import checkpoint
from tests.support import collect_rows

SCHEMA = """order_id string, purchase_timestamp timestamp_ntz, product_category string,
    customer_id string, seller_id string, seller_state string, amount int, review_score int,
    delivery_days double"""
LINES = [
    ("o1", datetime(2017, 1, 2, 9), "A", "c1", "s1", "X", 60, 5, 2.0),
    ("o1", datetime(2017, 1, 2, 9), "B", "c1", "s2", "X", 60, 5, 2.0),
    ("o2", datetime(2017, 1, 8, 9), "C", "c2", "s3", "Y", 40, 4, 9.0),
    ("o3", datetime(2017, 4, 4, 20), "A", "c3", "s1", "X", 90, 2, 3.0),
    ("o3", datetime(2017, 4, 4, 20), "B", "c3", "s2", "X", 71, 2, 3.0),
    ("o4", datetime(2017, 5, 1, 7), "C", "c4", "s4", "Y", None, 0, 9.0),
    ("o5", datetime(2017, 10, 1, 20), "A", "c5", "s5", "Z", 0, 3, 9.0),
    ("o6", datetime(2018, 1, 1, 1), "A", "c1", "s2", "X", 19, 4, 2.5),
]


@pytest.fixture(scope="module")
def star(spark):
    date_part_exprs = (
        f"{part}(purchase_timestamp) AS purchase_{part}"
        for part in ("year", "month", "quarter", "date")
    )
    return checkpoint(
        spark.createDataFrame(LINES, SCHEMA).selectExpr(
            "*",
            *date_part_exprs,
            "CAST(amount AS decimal(13, 2)) AS total_revenue",
            "'S' AS customer_state",
            "'Town' AS seller_city",
            "0 AS delivery_delay_days",
            "delivery_days > 5 AS is_late",
            "product_category AS product_id",
        )
    )


def collect_columns(df, *columns):
    return collect_rows(df.select(*columns))


def test_tied_categories_share_a_rank_and_leave_a_gap(star):
    ranks = collect_columns(
        trends.category_rank_by_month(star), "month", "product_category", "revenue_rank"
    )
    assert ranks[:6] == [
        (1, "A", 1),
        (1, "B", 1),
        (1, "C", 3),
        (4, "A", 1),
        (4, "B", 2),
        (5, "C", 1),
    ]


def test_running_totals_skip_null_revenue(star):
    assert [row[3:] for row in trends.running_totals(star).collect()] == [
        (160, 2, 160, 2),
        (161, 1, 321, 3),
        (None, 1, 321, 4),
        (0, 1, 321, 5),
        (19, 1, 340, 6),
    ]


def test_mom_growth_spans_gaps_rounds_half_up_and_is_null_after_null_or_zero(star):
    growth = collect_columns(
        trends.mom_growth(star), "prev_month_revenue", "mom_growth_pct"
    )
    assert growth == [(None, None), (160, 0.63), (161, None), (None, None), (0, None)]


def test_rolling_average_counts_only_months_with_sales(star):
    averages = [
        (row[0], row[4], row[6]) for row in trends.category_rolling_avg(star).collect()
    ]
    assert averages == [
        ("A", 60, 1),
        ("A", 75, 1),
        ("A", 50, 1),
        ("A", Decimal("36.33"), 1),
        ("B", 60, 1),
        ("B", Decimal("65.50"), 1),
        ("C", 40, 1),
        ("C", 40, 1),
    ]


def test_qoq_growth_and_top_categories(star):
    assert trends.category_qoq_growth(star).where("qoq_growth_pct IS NULL").count() == 5
    assert collect_rows(trends.top_category_growth(star)) == [
        ("A", 2017, 2, 90, 60, 50.0, 1),
        ("B", 2017, 2, 71, 60, 18.33, 2),
        ("A", 2017, 4, 0, 90, -100.0, 3),
    ]


def test_extreme_growth_does_not_overflow_int64_and_ranks_first(spark):
    rows = [
        ("A", 1, "0.01"),
        *[("A", 2, "9999999999.99")] * 100,
        ("B", 3, "1"),
        ("B", 4, "2"),
    ]
    schema = "product_category string, period int, amount string"
    extreme_df = spark.createDataFrame(rows, schema).selectExpr(
        "product_category",
        "2017 AS purchase_year",
        "period AS purchase_month",
        "'o' AS order_id",
        "period AS purchase_quarter",
        "CAST(amount AS decimal(13, 2)) AS total_revenue",
    )
    expected = 9_999_999_999_989_900.0
    assert trends.mom_growth(extreme_df).collect()[1].mom_growth_pct == expected
    assert (
        trends.category_qoq_growth(extreme_df)
        .where("quarter = 2")
        .first()
        .qoq_growth_pct
        == expected
    )
    assert collect_columns(
        trends.top_category_growth(extreme_df), "qoq_growth_pct"
    ) == [(expected,), (100.0,)]


def test_seller_rank_breaks_ties_by_id(star):
    assert [
        (row[0], *row[4:])
        for row in sorted(sellers.seller_rank_in_state(star).collect())
    ] == [
        ("s1", 150, 3.5, 2.5, 1),
        ("s2", 150, 3.67, 2.5, 2),
        ("s3", 40, 4, 9, 1),
        ("s4", None, 0, 9, 2),
        ("s5", 0, 3, 9, 1),
    ]


def test_trailing_window_excludes_sales_beyond_boundary(star):
    def get_trailing_revenue(days):
        scorecard_df = sellers.trailing_scorecard(star, days).where("seller_id = 's1'")
        return [row[2] for row in sorted(scorecard_df.collect())]

    assert (get_trailing_revenue(92), get_trailing_revenue(93)) == ([60, 90], [60, 150])


def test_copurchase_pair_lift(star):
    assert collect_rows(products.copurchase_pairs(star)) == [("A", "B", 2, 4, 2, 1.5)]


def test_address_at_purchase_uses_latest_version_effective_that_day(spark, star):
    start_date = date(2017, 6, 1)
    move_date = date(2018, 1, 1)
    versions = [
        (1, "S", start_date, move_date),
        (2, "T", move_date, move_date),
        (3, "U", move_date, None),
    ]
    schema = "version_no int, customer_state string, valid_from date, valid_to date"
    history_df = spark.createDataFrame(versions, schema).selectExpr(
        "*",
        "'c1' AS customer_id",
        "valid_to IS NULL AS is_current",
        "'' AS customer_city",
        "'' AS customer_zip",
    )
    actual = sorted(addresses.address_at_purchase(star, history_df).collect())
    assert [(*row[3:5], *row[8:]) for row in actual] == [
        (120, 1, True, False),
        (19, 3, False, True),
    ]


def test_dispatch_exactly_at_deadline_is_on_time(star):
    hours_late_expr = (
        "CASE order_id WHEN 'o1' THEN 0 WHEN 'o2' THEN 3 WHEN 'o3' THEN 6 END"
    )
    dispatch_df = star.selectExpr(
        "*",
        "string(purchase_timestamp) AS shipping_limit_date",
        f"purchase_timestamp + make_dt_interval(0, {hours_late_expr}) AS order_delivered_carrier_date",
    )
    assert sorted(collect_rows(sellers.dispatch_deadlines(dispatch_df)))[1:4] == [
        ("s2", 3, 2, 1, 50, 6, 0, 0, 0),
        ("s3", 1, 1, 1, 100, 3, 1, 0, 0),
        ("s4", 1, 0, 0, None, None, 0, 0, 1),
    ]
