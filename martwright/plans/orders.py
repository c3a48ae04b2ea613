"""Order-level transformations for timestamps, reviews and payments."""

from pyspark.sql import DataFrame

from martwright.functions.times import parse_timestamp, weekday_name, whole_days_between
from martwright.operators.frames import derive, project, summarize
from martwright.operators.picks import last_per_key

IS_DELIVERED = "order_status = 'delivered'"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

PAYMENT_COLUMNS = ("payment_type", "payment_installments", "payment_value")
REVIEW_COLUMNS = ("review_score", "review_creation_date")

# Sorts the largest payment first, so min() selects it. Ties are broken by payment type, then by
# installments, both ascending. Nulls sort last in every field.
PAYMENT_SORT_KEY = """struct(
    payment_value IS NULL AS no_value, -payment_value AS shortfall,
    payment_type IS NULL AS no_type, payment_type,
    payment_installments IS NULL AS no_installments, payment_installments,
    payment_value)"""


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the five timestamp columns from strings; invalid values become null."""
    return derive(
        orders, **{name: parse_timestamp(name) for name in ORDER_TIMESTAMP_COLUMNS}
    )


def with_delivery_measures(orders: DataFrame) -> DataFrame:
    """Add delivery durations, the late flag and purchase date parts. Requires parsed timestamps."""
    delay = whole_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
    purchase_date = f"CAST({PURCHASED_AT} AS date)"
    return project(
        orders,
        "*",
        delivery_days=whole_days_between(PURCHASED_AT, DELIVERED_AT),
        delivery_delay_days=delay,
        is_late=f"if({delay} > 0, 1, 0)",
        purchase_date=purchase_date,
        purchase_year=f"year({purchase_date})",
        purchase_month=f"month({purchase_date})",
        purchase_quarter=f"quarter({purchase_date})",
        purchase_weekday=weekday_name(purchase_date),
    )


def get_current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest record for each order, with parsed timestamps."""
    return last_per_key(parse_order_timestamps(orders), "order_id")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's latest review, comparing dates as strings; ties take the higher score."""
    latest = summarize(
        reviews, "order_id", review="max(struct(review_creation_date, review_score))"
    )
    return project(latest, "order_id", *(f"review.{name}" for name in REVIEW_COLUMNS))


def get_largest_payments(payments: DataFrame) -> DataFrame:
    """Return each order's largest payment as its primary payment, dropping the others."""
    largest = summarize(payments, "order_id", payment=f"min({PAYMENT_SORT_KEY})")
    return project(
        largest, "order_id", *(f"payment.{name}" for name in PAYMENT_COLUMNS)
    )
