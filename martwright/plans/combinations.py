"""Record weights for the master table's medians, computed without materializing the full join.

The medians are defined over the join of the raw order, customer, item, product and seller records.
Duplicate keys fan out in that join, so a heavily duplicated ID would cause a row explosion.
Instead, each record gets a ``weight`` equal to the number of joined rows it would appear in, so no
step produces more rows than its source.
"""

from pyspark.sql import DataFrame

from martwright.functions.times import whole_days_between
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.joins import join_lookup
from martwright.operators.medians import Medians, compute_exact_medians, impute_medians
from martwright.plans.dimensions import enrich_products
from martwright.plans.lines import counted_ids
from martwright.plans.orders import (
    DELIVERED_AT,
    IS_DELIVERED,
    PURCHASED_AT,
    parse_order_timestamps,
    with_delivery_measures,
)
from martwright.sources.exports import Exports
from martwright.storage import checkpoint

# True for the lines of an order whose records have conflicting delivery days.
HAS_CONFLICTING_DELIVERY_DAYS = "fewest_days < most_days"


def item_weight_agg() -> dict[str, str]:
    """Return the aggregate that counts rows in the join of item, product and seller records."""
    return {
        "item_weight": f"sum({_multiply_counts('product_records', 'seller_records')})"
    }


def order_weight_agg() -> dict[str, str]:
    """Return the aggregate that counts rows in the join of order and customer records."""
    return {"order_weight": "sum(customer_records)"}


def sale_weight_agg() -> dict[str, str]:
    """Return the aggregate that counts the joined rows for each record of a sold product."""
    return {"sale_weight": f"sum({_multiply_counts('order_weight', 'seller_records')})"}


def delivery_range_aggs() -> dict[str, str]:
    """Return min, max and count aggregates of non-null delivery days in an order's joined rows."""
    days = f"if(customer_records > 0, {whole_days_between(PURCHASED_AT, DELIVERED_AT)}, NULL)"
    return {
        "fewest_days": f"min({days})",
        "most_days": f"max({days})",
        "timed_weight": f"sum(if({days} IS NULL, 0, customer_records))",
    }


def build_weighted_orders(exports: Exports) -> DataFrame:
    """Return order records of any status that match in the join, with measures and ``weight``."""
    items = _join_record_counts(exports, exports["order_items"], "product", "seller")
    return build_orders_from_item_weights(
        exports, summarize(items, "order_id", **item_weight_agg())
    )


def build_orders_from_item_weights(
    exports: Exports, item_weights: DataFrame
) -> DataFrame:
    """Build weighted orders from each order's ``item_weight``, keeping any extra columns."""
    return _with_order_weight(_prepare_order_records(exports), item_weights)


def impute_delivery_days(exports: Exports, lines: DataFrame) -> DataFrame:
    """Impute missing delivery days with the median, given materialized order lines for all years.

    The lines must include ``item_weight`` and their order's ``delivery_range_aggs`` columns. The
    median is bounded by the medians of the minimum and maximum days, which are usually equal.
    Orders with conflicting records are reread only if the bounds differ. The IDs in ``lines`` must
    be packed if those in ``exports`` are.
    """
    valid_lines = lines.where("item_weight > 0 AND timed_weight > 0")
    weight = _multiply_counts("timed_weight", "item_weight")
    low, high = compute_exact_medians(
        valid_lines, ["fewest_days", "most_days"], weight
    ).values()
    if low == high:
        return impute_medians(lines, {"delivery_days": low})

    consistent = project(
        valid_lines.where(f"NOT {HAS_CONFLICTING_DELIVERY_DAYS}"),
        delivery_days="most_days",
        weight=weight,
    )
    item_weights = summarize(
        valid_lines.where(HAS_CONFLICTING_DELIVERY_DAYS),
        "order_id",
        item_weight="sum(item_weight)",
    )
    records = _with_order_weight(
        _prepare_order_records(exports).where("is_delivered"), item_weights
    )
    conflicting = checkpoint(records.select("delivery_days", "weight"))
    return impute_medians(
        lines, compute_delivery_median(union_by_name([consistent, conflicting]))
    )


def build_weighted_products(exports: Exports, sales: DataFrame) -> DataFrame:
    """Return the enriched product records that join to a delivered order, with ``weight``.

    ``sales`` must have ``product_id`` and ``sale_weight`` columns.
    """
    product_weights = summarize(
        sales.where("sale_weight > 0"), "product_id", weight="sum(sale_weight)"
    )
    sold_products = join_lookup(exports["products"], product_weights, "product_id")
    return enrich_products(sold_products, exports["category_translation"])


def compute_delivery_median(delivered_orders: DataFrame) -> Medians:
    """Compute the weighted median of ``delivery_days`` for the given delivered orders."""
    return compute_exact_medians(delivered_orders, ["delivery_days"], "weight")


def _prepare_order_records(exports: Exports) -> DataFrame:
    orders = with_delivery_measures(parse_order_timestamps(exports["orders"]))
    return _join_record_counts(
        exports, derive(orders, is_delivered=IS_DELIVERED), "customer"
    )


def _with_order_weight(records: DataFrame, item_weights: DataFrame) -> DataFrame:
    joined = join_lookup(records, item_weights, "order_id")
    return derive(joined, weight=_multiply_counts("customer_records", "item_weight"))


def _join_record_counts(exports: Exports, rows: DataFrame, *entities: str) -> DataFrame:
    """Add the record count for each entity ID, dropping rows with unmatched IDs."""
    for entity in entities:
        rows = join_lookup(rows, counted_ids(exports, entity), f"{entity}_id")
    return rows


def _multiply_counts(left: str, right: str) -> str:
    """Multiply counts as SQL decimals, since several hot keys together can overflow 64 bits."""
    return f"CAST({left} AS decimal(38, 0)) * {right}"
