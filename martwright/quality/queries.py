"""Entry points that run each profile and audit on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import derive
from martwright.plans.calendar import get_session_years
from martwright.quality import audits, profile
from martwright.sources.exports import Exports
from martwright.storage import temporary_folder
from martwright.storage import save, new_scratch_path


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null and distinct values in every column of the nine sources."""
    return profile.profile_columns(Exports.from_parquet(spark, source_dir))


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the input and output rows of each cleaning and loading stage."""
    return audits.stage_row_counts(
        Exports.from_parquet(spark, source_dir), get_session_years(spark)
    )


def rejected_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the order items excluded from the fact table, with rejection reasons."""
    rejected = audits.find_rejected_items(
        Exports.from_parquet(spark, source_dir), get_session_years(spark)
    )
    return save(
        rejected, output_dir or new_scratch_path(spark, "audit"), "rejected_order_items"
    )


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the duplicate and conflicting business keys in each export."""
    return audits.audit_duplicate_keys(Exports.from_parquet(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the billed and paid amounts for each order."""
    return audits.reconcile_payments(Exports.from_parquet(spark, source_dir))
