"""Entry points for running warehouse jobs on a directory of Parquet exports.

``location`` is the warehouse path. If omitted, the job uses a new, empty warehouse in the shared
scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import count_lookup_expr, project
from martwright.plans.star import build_star_view
from martwright.sources.exports import Exports
from martwright.sources.tables import TableSpec
from martwright.warehouse import loads, reporting, schema, tracking
from martwright.warehouse.store import Warehouse


def dim_customers(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load and return the customer dimension: one cleaned, keyed row per customer."""
    return _load_and_read_dimension(spark, source_dir, location, "customer")


def dim_products(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load and return the product dimension, with English categories and imputed measures."""
    return _load_and_read_dimension(spark, source_dir, location, "product")


def dim_sellers(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load and return the seller dimension: one cleaned, keyed row per seller."""
    return _load_and_read_dimension(spark, source_dir, location, "seller")


def upsert_orders(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert order records one export year at a time and return each order's current state."""
    warehouse = Warehouse(spark, location)
    tracking.backfill_orders(
        Exports.from_parquet(spark, source_dir)["orders"], warehouse
    )
    return warehouse.table(schema.CURRENT_ORDERS).read()


def customer_address_history(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and return the customer address history (SCD Type 2)."""
    customers = Exports.from_parquet(spark, source_dir)["customers"]
    return tracking.refresh_address_history(customers, Warehouse(spark, location))


def load_warehouse(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> Warehouse:
    """Load dimensions and facts from the exports and return the warehouse."""
    warehouse = Warehouse(spark, location)
    loads.load_facts(Exports.from_parquet(spark, source_dir), warehouse)
    return warehouse


def _load_and_read_dimension(
    spark: SparkSession, source_dir: str, location: str | None, entity: str
) -> DataFrame:
    warehouse = Warehouse(spark, location)
    loads.load_dimension(Exports.from_parquet(spark, source_dir), warehouse, entity)
    return warehouse.read(schema.ENTITY_DIMENSIONS[entity])
