"""Approximate queries that run on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from martwright.estimates import counts, quantiles
from martwright.plans.star import build_star_view
from martwright.sources.exports import Exports
from martwright.storage import save, new_scratch_path


def approx_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the nine sources using approximate distinct counts; cheap enough to run daily."""
    return counts.profile_columns(Exports.from_parquet(spark, source_dir))


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save buyer sketches per category and month, and roll them up to estimate distinct buyers."""
    sketches = counts.build_monthly_buyer_sketches(build_star_view(spark, source_dir))
    sketch_dir = output_dir or new_scratch_path(spark, "sketches")
    return counts.estimate_distinct_buyers(
        save(sketches, sketch_dir, "monthly_buyer_sketches")
    )


def approx_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate counts for the most frequent products and sellers in the raw item export."""
    return counts.find_heavy_hitters(
        Exports.from_parquet(spark, source_dir)["order_items"]
    )


def approx_category_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of item revenue, freight and delivery days per category."""
    return quantiles.estimate_category_percentiles(build_star_view(spark, source_dir))


def approx_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer an RFM segment using approximate quintile boundaries."""
    return quantiles.estimate_customer_segments(build_star_view(spark, source_dir))
