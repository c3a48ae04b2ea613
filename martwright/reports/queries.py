"""Entry points that run each report directly on Parquet exports, without a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.history import build_address_history
from martwright.plans.star import build_star_view
from martwright.reports import (
    addresses,
    products,
    sellers,
    trends,
)
from martwright.sources.exports import Exports


def category_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank categories by revenue within each month."""
    return trends.category_rank_by_month(build_star_view(spark, source_dir))


def running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cumulative revenue and order counts by month."""
    return trends.running_totals(build_star_view(spark, source_dir))


def mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month growth against the previous month with sales."""
    return trends.mom_growth(build_star_view(spark, source_dir))


def category_rolling_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each category's rolling average revenue and orders over three months with sales."""
    return trends.category_rolling_avg(build_star_view(spark, source_dir))


def category_qoq_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quarter-over-quarter revenue growth for each category."""
    return trends.category_qoq_growth(build_star_view(spark, source_dir))


def top_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 quarter-over-quarter revenue increases across all categories."""
    return trends.top_category_growth(build_star_view(spark, source_dir))


def customer_address_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with the customer's address as of the purchase date."""
    star = build_star_view(spark, source_dir)
    return addresses.address_at_purchase(
        star, build_address_history(star.exports["customers"])
    )


def seller_rank_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sellers by revenue within each state."""
    return sellers.seller_rank_in_state(build_star_view(spark, source_dir))


def seller_trailing_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each seller's trailing 90-day metrics for every day on which it had sales."""
    return sellers.trailing_scorecard(build_star_view(spark, source_dir))


def seller_dispatch_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often each seller misses dispatch deadlines and where its delays originate."""
    return sellers.dispatch_deadlines(build_star_view(spark, source_dir))


def product_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative share."""
    return products.revenue_concentration(build_star_view(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return products.copurchase_pairs(build_star_view(spark, source_dir))


def copurchase_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group products that are linked by co-purchases, directly or transitively."""
    return products.copurchase_groups(build_star_view(spark, source_dir))


def frequent_category_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the sets of categories that are frequently purchased in the same order."""
    return products.frequent_category_sets(build_star_view(spark, source_dir))
