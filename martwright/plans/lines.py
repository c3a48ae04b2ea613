"""Delivered order lines: the join shared by the master table, the fact table and the star view.

A line is an order item's first record with a known product and seller, joined to its order's first
delivered record with a known customer. An id is known if it has a match in the supplied lookup.
The join keeps the lookup's other columns, so a single join both validates an id and fetches its
attributes or surrogate key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martwright.functions.text import UNKNOWN
from martwright.functions.times import date_key
from martwright.operators.frames import Keys, derive, project, summarize
from martwright.operators.joins import join_lookup
from martwright.operators.picks import first_per_key
from martwright.plans.orders import (
    DELIVERED_AT,
    IS_DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    get_largest_payments,
    get_latest_reviews,
    parse_order_timestamps,
    with_delivery_measures,
)
from martwright.sources.exports import Exports
from martwright.sources.schemas import ITEM_KEY

# The dimensions a line must match to be loaded as a fact, in the order the audits check them.
KEY_LOOKUPS = ("customer", "product", "seller", "date")


def known_ids(exports: Exports, entity: str) -> DataFrame:
    """Return an id-only lookup of the distinct 'customer', 'product' or 'seller' ids."""
    return exports[f"{entity}s"].select(f"{entity}_id").distinct()


def record_count_agg(entity: str) -> dict[str, str]:
    """Return the aggregate expression that counts the records per id for a lookup."""
    return {f"{entity}_records": "count(*)"}


def counted_ids(exports: Exports, entity: str) -> DataFrame:
    """Return the ``known_ids`` lookup with a record count per id."""
    return summarize(exports[f"{entity}s"], f"{entity}_id", **record_count_agg(entity))


def get_delivered_orders(
    orders: DataFrame, customers: DataFrame, **aggs: str
) -> DataFrame:
    """Return each order's first delivered record with a known customer; a null delay becomes 0.

    ``aggs`` are computed over all of the order's delivered records with a known customer.
    """
    delivered = parse_order_timestamps(orders.where(IS_DELIVERED)).drop(
        "order_status", "export_date"
    )
    deduplicated = first_per_key(
        join_lookup(delivered, customers, "customer_id"), "order_id", **aggs
    )
    return derive(
        with_delivery_measures(deduplicated),
        order_status="'delivered'",
        delivery_delay_days="coalesce(delivery_delay_days, 0)",
    )


def with_latest_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's latest review. A missing score defaults to 0 and is included in averages."""
    joined = orders.join(get_latest_reviews(reviews), "order_id", "left")
    return derive(
        joined,
        review_score="coalesce(review_score, 0)",
        no_review="review_score IS NULL",
    )


def with_largest_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's largest payment. A missing payment type defaults to 'unknown'."""
    joined = orders.join(get_largest_payments(payments), "order_id", "left")
    return derive(
        joined,
        payment_type=f"coalesce(payment_type, '{UNKNOWN}')",
        no_payment="payment_type IS NULL",
    )


def conform_to_fact_schema(orders: DataFrame) -> DataFrame:
    """Apply the fact table's column names, types and defaults to the order columns."""
    columns = {
        "date_key": date_key("purchase_date"),
        "month_key": "purchase_year * 100 + purchase_month",
        "is_late": "is_late = 1",
        "purchase_timestamp": PURCHASED_AT,
        "delivered_timestamp": DELIVERED_AT,
        "estimated_timestamp": ESTIMATED_DELIVERY_AT,
    }
    if "payment_installments" in orders.columns:
        columns["payment_installments"] = "coalesce(payment_installments, 0)"
    return derive(orders, **columns)


def filter_matched_items(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Keep the item records with a known product and seller."""
    return join_lookup(
        join_lookup(items.drop("export_date"), products, "product_id"),
        sellers,
        "seller_id",
    )


def deduplicate_matched_items(
    items: DataFrame, products: DataFrame, sellers: DataFrame, **aggs: str
) -> DataFrame:
    """Keep each item's first record with a known product and seller, and add ``total_revenue``.

    ``aggs`` are computed over all of the item's matched records.
    """
    return _with_total_revenue(
        first_per_key(filter_matched_items(items, products, sellers), ITEM_KEY, **aggs)
    )


def join_order_lines(
    items: DataFrame, orders: DataFrame, how: str = "inner", skewed: bool = True
) -> DataFrame:
    """Join items to their delivered orders, keeping the item's ``record_no``."""
    return join_lookup(items, orders.drop("record_no"), "order_id", how, skewed)


def get_first_order_lines(
    items: DataFrame,
    orders: DataFrame,
    key: Keys = ITEM_KEY,
    how: str = "inner",
    skewed: bool = True,
    **aggs: str,
) -> DataFrame:
    """Join matched items to their orders and keep the first record per key.

    ``aggs`` are computed over all of a key's records. The join co-locates each order's records, so
    deduplicating afterwards needs no extra shuffle unless a skewed order had to be split.
    """
    order_columns = (
        name for name in orders.columns if name not in ("order_id", "record_no")
    )
    order_aggs = {name: f"any_value({name})" for name in order_columns}
    joined = join_order_lines(items, orders, how, skewed)
    return _with_total_revenue(first_per_key(joined, key, **order_aggs | aggs))


def with_date_key(df: DataFrame, date_dimension: DataFrame) -> DataFrame:
    """Look up each line's ``date_key`` in the date dimension; unmatched dates get a null key."""
    date_lookup = broadcast(
        project(date_dimension, "date_key", purchase_date="full_date")
    )
    return df.drop("date_key").join(date_lookup, "purchase_date", "left")


def has_dimension_keys(count: int = len(KEY_LOOKUPS)) -> str:
    """Return a SQL predicate checking that the first ``count`` dimension keys are not null."""
    return " AND ".join(
        f"{dimension}_key IS NOT NULL" for dimension in KEY_LOOKUPS[:count]
    )


def lookup_count_aggs() -> dict[str, str]:
    """Return aggregates that count the cleaned lines and those remaining after each key lookup."""
    stages = enumerate(KEY_LOOKUPS, 1)
    return {"cleaned": "count(*)"} | {
        f"with_{dimension}": f"count_if({has_dimension_keys(n)})"
        for n, dimension in stages
    }


def _with_total_revenue(items: DataFrame) -> DataFrame:
    return derive(items, total_revenue="price + freight_value")
