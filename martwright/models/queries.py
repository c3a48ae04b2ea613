"""Entry points that train each model from a folder of Parquet exports.

Predictive models train on purchases before the calendar's last half year, which is held out for
evaluation. Models are saved in ``output_dir``, which defaults to the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.models import customers, orders, recommend, regressions
from martwright.plans.star import build_star_view
from martwright.storage import new_scratch_path


def predict_late_delivery(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout order's probability of late delivery, as of purchase time."""
    folder = output_dir or new_scratch_path(spark, "models")
    star = build_star_view(spark, source_dir)
    return orders.predict_late_delivery(star, star.years.last_half_year, folder)


def predict_delivery_days(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout order's delivery days at purchase, with a training-median baseline."""
    folder = output_dir or new_scratch_path(spark, "models")
    star = build_star_view(spark, source_dir)
    return orders.predict_delivery_days(star, star.years.last_half_year, folder)


def predict_low_review(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout order's probability of a one- or two-star review, as of delivery."""
    folder = output_dir or new_scratch_path(spark, "models")
    star = build_star_view(spark, source_dir)
    return orders.predict_low_review(star, star.years.last_half_year, folder)


def predict_repeat_purchase(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each existing customer's probability of ordering again within six months."""
    folder = output_dir or new_scratch_path(spark, "models")
    star = build_star_view(spark, source_dir)
    return customers.predict_repeat_purchase(star, star.years.last_half_year, folder)


def cluster_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and spend."""
    folder = output_dir or new_scratch_path(spark, "models")
    return customers.cluster_customers(build_star_view(spark, source_dir), folder)


def recommend_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products that each existing customer has not yet purchased."""
    folder = output_dir or new_scratch_path(spark, "models")
    star = build_star_view(spark, source_dir)
    return recommend.recommend_products(star, star.years.last_half_year, folder)


def forecast_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each category's revenue for the next three months from its trend."""
    return regressions.forecast_category_revenue(build_star_view(spark, source_dir))


def freight_cost_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a base fee and a per-kilogram rate for each state-to-state route."""
    return regressions.fit_freight_tariffs(build_star_view(spark, source_dir))


def adjusted_seller_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return seller delivery times adjusted for destination state."""
    return regressions.adjusted_seller_delivery(build_star_view(spark, source_dir))
