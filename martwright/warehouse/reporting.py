"""Generate sets of reports from a single warehouse snapshot.

Each report scans only the fact columns and joins only the dimensions it needs, which moves less
data than caching the whole star view. A report derived from another reads that one's saved output.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from martwright.operators.frames import project
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.plans.star import StarView
from martwright.reports import customers, delivery, reviews, sales, sellers, trends
from martwright.session import parallel_map, run_concurrently
from martwright.storage import COMPRESSION_OPTIONS, checkpoint, save
from martwright.warehouse.schema import DIMENSIONS, FACT_ORDERS, STAR_TABLES
from martwright.warehouse.store import StoredStar, Warehouse

Reports = Mapping[str, Callable[[StarView], DataFrame]]

BUSINESS_ANALYSES: Reports = {
    "monthly_revenue": sales.monthly_revenue,
    "category_summary": sales.category_summary,
    "delivery_by_state": delivery.delivery_by_state,
    "review_distribution": reviews.review_distribution,
    "review_headline": reviews.review_headline,
    "orders_by_weekday": sales.orders_by_weekday,
    "orders_by_hour": sales.orders_by_hour,
    "revenue_by_payment": sales.revenue_by_payment,
}

SQL_ANALYTICS: Reports = {
    "category_rank_by_month": trends.category_rank_by_month,
    "running_totals": trends.running_totals,
    "mom_growth": trends.mom_growth,
    "customer_quartiles": customers.customer_quartiles,
    "category_rolling_avg": trends.category_rolling_avg,
    "seller_rank_in_state": sellers.seller_rank_in_state,
    "top_category_growth": trends.top_category_growth,
}


def run_business_analyses(
    warehouse: Warehouse, output_dir: str
) -> dict[str, DataFrame]:
    """Save the twelve business analysis reports by name and return them."""
    spark, star = warehouse.spark, warehouse.star()
    base_reports, order_counts = run_concurrently(
        spark,
        lambda: _save_reports(star, BUSINESS_ANALYSES, output_dir),
        lambda: _order_counts(star),
    )
    by_category = base_reports["category_summary"]
    by_state = base_reports["delivery_by_state"]
    derived = {
        "top_categories": sales.top_categories(by_category),
        "fastest_and_slowest_states": delivery.fastest_and_slowest_states(by_state),
        "customer_repeat_rate": customers.repeat_rate(order_counts),
        "top_repeat_customers": customers.top_repeat_customers(order_counts),
    }
    saved_derived = parallel_map(
        spark, lambda name: save(derived[name], output_dir, name), derived
    )
    return base_reports | dict(zip(derived, saved_derived))


def run_sql_analytics(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Register the tables as temp views, then save and return the seven window function reports."""
    spark = warehouse.spark
    warehouse.require(*STAR_TABLES)
    warehouse.register_views()
    dimensions = {name: spark.table(spec.name) for name, spec in DIMENSIONS.items()}
    star = StoredStar(spark.table(FACT_ORDERS.name), dimensions)
    return _save_reports(star, SQL_ANALYTICS, output_dir)


def _order_counts(star: StoredStar) -> DataFrame:
    """Compute ``orders_per_customer`` by surrogate key, to look up each id once, not per line."""
    keyed_lines = project(star.facts, "order_id", customer_id="customer_key")
    counts = customers.orders_per_customer(keyed_lines).withColumnRenamed(
        "customer_id", "customer_key"
    )
    id_lookup = pack_ids(
        star.dimensions["customer"].select("customer_key", "customer_id")
    )
    return unpack_ids(
        checkpoint(id_lookup.join(counts, "customer_key").drop("customer_key"))
    )


def _save_reports(
    star: StoredStar, reports: Reports, output_dir: str
) -> dict[str, DataFrame]:
    def save_report(name: str) -> tuple[str, DataFrame]:
        return name, save(reports[name](star), output_dir, name, **COMPRESSION_OPTIONS)

    return dict(parallel_map(star.facts.sparkSession, save_report, reports))
