"""Audits of row counts and rejections in the fact load, and of inconsistencies in the exports."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

from martwright.functions.numbers import cast_money, sum_money
from martwright.functions.times import parse_timestamp
from martwright.operators.frames import (
    derive,
    project,
    combine_totals,
    union_by_name,
    summarize,
)
from martwright.operators.joins import join_lookup
from martwright.operators.picks import first_per_key
from martwright.plans import lines
from martwright.plans.calendar import DEFAULT_YEARS, Years, build_date_dimension
from martwright.plans.combinations import build_weighted_orders
from martwright.plans.dimensions import ENTITIES
from martwright.plans.orders import IS_DELIVERED, PURCHASED_AT
from martwright.sources.exports import Exports
from martwright.sources.schemas import ARRIVAL_COLUMNS, ITEM_KEY, SOURCES


def stage_row_counts(
    exports: Exports,
    years: Years = DEFAULT_YEARS,
    dimensions: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count the rows before and after each cleaning stage and each of the four key lookups.

    Keys are looked up in ``dimensions``, as returned by ``Warehouse.dimensions``. It defaults to
    the dimensions that a full load of the exports would produce.
    """
    id_lookups = {entity: lines.known_ids(exports, entity) for entity in ENTITIES}
    master = lines.join_order_lines(
        lines.deduplicate_matched_items(
            exports["order_items"], id_lookups["product"], id_lookups["seller"]
        ),
        lines.get_delivered_orders(exports["orders"], id_lookups["customer"]),
    )
    dimensions = dimensions or id_lookups | {
        "date": build_date_dimension(exports.spark, years)
    }
    for entity in ENTITIES:
        key_lookup = project(
            dimensions[entity], f"{entity}_id", f"true AS {entity}_key"
        )
        master = join_lookup(master, key_lookup, f"{entity}_id", "left")
    counts = combine_totals(
        summarize(exports["orders"], orders="count(*)"),
        summarize(
            build_weighted_orders(exports),
            combined="sum(weight)",
            delivered="sum(weight) FILTER (WHERE is_delivered)",
        ),
        summarize(
            lines.with_date_key(master, dimensions["date"]), **lines.lookup_count_aggs()
        ),
        *(_count_records_and_ids(exports, entity) for entity in ENTITIES),
    )

    stages = {
        "combine": ("orders", "combined"),
        "delivered_filter": ("combined", "delivered"),
        "item_dedup": ("delivered", "cleaned"),
        **dict(
            zip(
                (f"{dimension}_key" for dimension in lines.KEY_LOOKUPS),
                pairwise(lines.lookup_count_aggs()),
            )
        ),
        **{
            f"{entity}_dedup": (f"{entity}_records", f"{entity}_ids")
            for entity in ENTITIES
        },
    }
    stage_structs = (
        f"""struct('{stage}' AS stage, bigint(coalesce({before}, 0)) AS rows_before,
            bigint(coalesce({after}, 0)) AS rows_after)"""
        for stage, (before, after) in stages.items()
    )
    return counts.selectExpr(f"inline(array({', '.join(stage_structs)}))")


def find_rejected_items(exports: Exports, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Return the order items excluded from the fact table, each with its first rejection reason."""
    valid_condition = f"{IS_DELIVERED} AND customer_known"
    orders = summarize(
        _flag_matched_ids(exports, exports["orders"], "customer"),
        "order_id",
        was_delivered=f"count_if({IS_DELIVERED}) > 0",
        has_customer=f"count_if({valid_condition}) > 0",
        purchased=f"min_by({parse_timestamp(PURCHASED_AT)}, record_no) FILTER (WHERE {valid_condition})",
    )
    items = summarize(
        _flag_matched_ids(exports, exports["order_items"], "product", "seller"),
        ITEM_KEY,
        has_product="count(product_known) > 0",
        has_both="count_if(product_known AND seller_known) > 0",
        record_no="min(record_no)",
        lost_revenue="min_by(price + freight_value, record_no)",
    )
    reason_expr = f"""CASE
        WHEN was_delivered IS NULL THEN 'no_order'
        WHEN NOT was_delivered THEN 'not_delivered'
        WHEN NOT has_customer THEN 'no_customer'
        WHEN NOT has_product THEN 'no_product'
        WHEN NOT has_both THEN 'no_seller'
        WHEN purchased IS NULL THEN 'bad_purchase_time'
        WHEN NOT {years.contain('purchased')} THEN 'outside_calendar'
    END AS reason"""
    joined = join_lookup(items, orders, "order_id", "left")
    classified = project(joined, *ITEM_KEY, reason_expr, "record_no", "lost_revenue")
    return classified.where("reason IS NOT NULL")


def audit_duplicate_keys(exports: Exports) -> DataFrame:
    """Count the duplicate business keys in each source, and how many have conflicting values.

    Values are compared only for keys with multiple records, which keeps nearly all long comment
    text out of the comparison.
    """

    def audit_source(name: str) -> DataFrame:
        df, key = exports[name], SOURCES[name].key
        record_counts = summarize(df, [*key, "record_no"], copies="count(*)")
        key_counts = summarize(
            record_counts, key, copies="sum(copies)", records="count(*)"
        )
        duplicates = join_lookup(df, key_counts.where("records > 1").select(*key), key)
        variant_counts = summarize(
            duplicates.drop(*ARRIVAL_COLUMNS).distinct(), key, variants="count(*)"
        )
        return summarize(
            union_by_name([key_counts, variant_counts]),
            source_name=f"'{name}'",
            row_count="coalesce(sum(copies), 0)",
            key_count="count(copies)",
            exact_repeats="coalesce(sum(copies - records), 0)",
            repeated_keys="count_if(copies > 1)",
            conflicting_keys="count_if(variants > 1)",
            max_rows_per_key="coalesce(max(copies), 0)",
        )

    return union_by_name(
        audit_source(name) for name in exports.names if SOURCES[name].has_arrival
    )


def reconcile_payments(exports: Exports) -> DataFrame:
    """Compare the total billed with the total paid for each order, regardless of order status."""
    items = first_per_key(exports["order_items"], ITEM_KEY)
    payments = first_per_key(exports["payments"], SOURCES["payments"].key)
    entries = union_by_name(
        [
            project(
                items,
                "order_id",
                debit="coalesce(price, 0) + coalesce(freight_value, 0)",
            ),
            project(payments, "order_id", credit="coalesce(payment_value, 0)"),
        ]
    )
    order_totals = summarize(
        entries,
        "order_id",
        item_count="count(debit)",
        payment_count="count(credit)",
        billed=sum_money("debit"),
        paid=sum_money("credit"),
    )
    status_expr = """CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_count = 0 THEN 'no_payment'
        WHEN paid = billed THEN 'matched' WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END"""
    return derive(
        order_totals, difference=cast_money("paid - billed"), status=status_expr
    )


def _count_records_and_ids(exports: Exports, entity: str) -> DataFrame:
    count_aggs = {
        f"{entity}_records": "count(*)",
        f"{entity}_ids": f"count(DISTINCT {entity}_id)",
    }
    return summarize(exports[f"{entity}s"], **count_aggs)


def _flag_matched_ids(exports: Exports, df: DataFrame, *entities: str) -> DataFrame:
    for entity in entities:
        id_lookup = project(
            lines.known_ids(exports, entity), "*", f"true AS {entity}_known"
        )
        df = join_lookup(df, id_lookup, f"{entity}_id", "left")
    return df
