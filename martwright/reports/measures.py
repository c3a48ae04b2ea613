"""Shared measure definitions that keep the reports consistent."""

from pyspark.sql import DataFrame

from martwright.functions.numbers import cast_money, sum_money, round_quotient
from martwright.functions.times import whole_days_between
from martwright.operators.frames import derive
from martwright.operators.ids import packed
from martwright.plans.star import StarView

# When all amounts are null, the analyses and gold tables show 0; the SQL reports show null.
REVENUE = sum_money("total_revenue")
REVENUE_OR_NULL = cast_money("sum(total_revenue)")

ORDER_COUNT = f"count(DISTINCT {packed('order_id')})"
ITEM_COUNT = "count(*)"
LATE_ITEM_COUNT = "count_if(is_late)"
MEAN_REVIEW = "avg(review_score)"
MEAN_DELIVERY_DAYS = "avg(delivery_days)"

VALID_SCORE = "if(review_score BETWEEN 1 AND 5, review_score, NULL)"


def exact_mean(column: str, scale: int) -> str:
    """Return SQL for the exact mean of multiples of 0.5 as a double, rounded half away from zero."""
    return f"double({round_quotient(f'sum({column})', f'count({column})', scale)})"


def get_lines_with_known_delivery(star: StarView, *columns: str) -> DataFrame:
    """Return the lines that have a delivery timestamp, with non-imputed ``delivery_days``."""
    timestamp_columns = ("purchase_timestamp", "delivered_timestamp")
    lines = star.select(*columns, *timestamp_columns).where(
        "delivered_timestamp IS NOT NULL"
    )
    return derive(lines, delivery_days=whole_days_between(*timestamp_columns)).drop(
        *timestamp_columns
    )


def get_shipments(star: StarView, *columns: str) -> DataFrame:
    """Return one row per order and seller with a delivery timestamp.

    ``columns`` must be order-level or seller-level attributes.
    """
    return get_lines_with_known_delivery(
        star, "order_id", "seller_id", *columns
    ).distinct()
