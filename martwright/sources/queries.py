"""Parse the raw CSV records stored in a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.csv_records import (
    ITEM_LAYOUT,
    REVIEW_LAYOUT,
    ingest_records,
    read_records,
)
from martwright.storage import new_scratch_path


def parse_item_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw order item records, store the valid ones and quarantine the invalid ones."""
    output_dir = output_dir or new_scratch_path(spark, "records")
    return ingest_records(read_records(spark, source_dir), ITEM_LAYOUT, output_dir)


def parse_review_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw reviews, preserving comments; store valid records and quarantine invalid ones."""
    output_dir = output_dir or new_scratch_path(spark, "records")
    return ingest_records(read_records(spark, source_dir), REVIEW_LAYOUT, output_dir)
