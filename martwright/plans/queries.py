"""Entry points that run each cleaning step on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import orders
from martwright.plans.star import STAR_COLUMNS, build_star_view
from martwright.sources.exports import Exports
from martwright.storage import new_scratch_path


def order_delivery_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct order records with parsed timestamps, durations, late flag and date parts."""
    records = Exports.from_parquet(spark, source_dir)["orders"].drop(
        "customer_id", "export_date"
    )
    deduplicated = orders.parse_order_timestamps(records).distinct()
    selected = deduplicated.select(
        "record_no", "order_id", "order_status", *orders.ORDER_TIMESTAMP_COLUMNS
    )
    return orders.with_delivery_measures(selected)


def latest_review_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest review for each order."""
    return orders.get_latest_reviews(Exports.from_parquet(spark, source_dir)["reviews"])


def largest_payment_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the largest payment for each order."""
    return orders.get_largest_payments(
        Exports.from_parquet(spark, source_dir)["payments"]
    )


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every fact row with its customer, product, seller and calendar attributes."""
    return build_star_view(spark, source_dir).select(*STAR_COLUMNS)
