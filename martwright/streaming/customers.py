"""Streaming jobs that maintain the customer dimension and RFM metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.numbers import sum_money
from martwright.operators.frames import derive, union_by_name, summarize
from martwright.operators.joins import filter_to_keys
from martwright.operators.picks import first_per_key
from martwright.operators.ranking import number_rows
from martwright.plans import lines
from martwright.plans.calendar import DEFAULT_YEARS, Years
from martwright.plans.dimensions import ENTITIES, clean_address_exprs
from martwright.reports.measures import REVENUE
from martwright.reports.segments import RFM_MEASURES, with_recency
from martwright.session import run_concurrently
from martwright.sources.exports import Exports
from martwright.storage import checkpoint
from martwright.streaming.feeds import materialize_static_inputs, start
from martwright.warehouse.live_schema import (
    RFM_ORDERS,
    RFM_ORDERS_BY_CUSTOMER,
    CUSTOMER_TOTALS,
    LIVE_CUSTOMERS,
)
from martwright.warehouse.store import Warehouse


def stream_dimension(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the customer feed into the customer dimension.

    A late-arriving record with a lower ``record_no`` corrects the address. The surrogate key is
    assigned when a customer ID is first seen and never changes.
    """
    table = warehouse.table(LIVE_CUSTOMERS)

    def upsert_batch(batch_df: DataFrame, load_no: int) -> None:
        existing_df = table.read(before=load_no, keys=batch_df.select("customer_id"))
        deduplicated_df = first_per_key(batch_df, "customer_id")
        changes_df = table.changes(
            deduplicated_df, existing_df, "record_no < previous.record_no"
        )
        # New customers sort first, so their keys continue from the current maximum without gaps.
        numbered_df = number_rows(
            changes_df, "previous.customer_key", "customer_id"
        ).rows
        max_key = table.highest("customer_key", before=load_no)
        key_expr = f"coalesce(previous.customer_key, position + {max_key})"
        table.merge(
            derive(
                numbered_df, customer_key=key_expr, **clean_address_exprs("customer")
            ),
            load_no,
        )

    return start(feed, warehouse, [table], upsert_batch, every)


def stream_rfm(
    feed: DataFrame,
    exports: Exports,
    warehouse: Warehouse,
    every: str | None = None,
    years: Years = DEFAULT_YEARS,
) -> StreamingQuery:
    """Maintain each customer's last order date, frequency and spend from the order feed.

    A late-arriving record can move an order to another date or customer, which a running maximum
    cannot retract. Totals are therefore recomputed from stored orders for all affected customers,
    including both the old and new customer of a reassigned order.
    """
    orders_table = warehouse.table(RFM_ORDERS)
    by_customer_table = warehouse.table(RFM_ORDERS_BY_CUSTOMER)
    totals_table = warehouse.table(CUSTOMER_TOTALS)
    customers_df, products_df, sellers_df = (
        lines.known_ids(exports, entity) for entity in ENTITIES
    )
    items_df = lines.deduplicate_matched_items(
        exports["order_items"], products_df, sellers_df
    )
    revenue_df = summarize(items_df, "order_id", revenue=REVENUE)
    customers_df, revenue_df = materialize_static_inputs(
        warehouse, CUSTOMER_TOTALS.name, customers=customers_df, billed=revenue_df
    )

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        order_ids_df = batch_df.select("order_id")
        delivered_df = lines.get_delivered_orders(
            batch_df, filter_to_keys(customers_df, batch_df.select("customer_id"))
        )
        # Store excluded orders too, so that a later record cannot cause them to be counted.
        incoming_df = derive(
            delivered_df.join(filter_to_keys(revenue_df, order_ids_df), "order_id"),
            counts=years.contain("purchase_date"),
        ).selectExpr(*RFM_ORDERS.columns)
        existing_df = orders_table.read(before=load_no, keys=order_ids_df)
        changes_df = checkpoint(
            orders_table.changes(
                incoming_df, existing_df, "record_no < previous.record_no"
            )
        )
        reassigned_df = changes_df.where("previous.customer_id != customer_id").select(
            "previous.*"
        )
        customer_changes_df = union_by_name(
            [changes_df.drop("previous"), derive(reassigned_df, counts="false")]
        )
        run_concurrently(
            warehouse.spark,
            lambda: orders_table.merge(changes_df, load_no),
            lambda: by_customer_table.merge(customer_changes_df, load_no),
        )
        affected_ids_df = customer_changes_df.select("customer_id")
        customer_orders_df = by_customer_table.read(
            before=load_no + 1, keys=affected_ids_df
        ).where("counts")
        totals_table.merge(
            _aggregate_customer_totals(
                union_by_name([customer_orders_df, affected_ids_df])
            ),
            load_no,
        )

    return start(
        feed,
        warehouse,
        [totals_table, orders_table, by_customer_table],
        process_batch,
        every,
    )


def live_rfm(warehouse: Warehouse) -> DataFrame:
    """Return streamed customer totals, computing recency on read as it shifts for all customers."""
    totals_df = checkpoint(
        warehouse.table(CUSTOMER_TOTALS).read().where("frequency > 0")
    )
    return with_recency(totals_df).selectExpr(
        "customer_id", "last_order_date", *RFM_MEASURES
    )


def _aggregate_customer_totals(orders_df: DataFrame) -> DataFrame:
    """Aggregate totals per customer. An ID-only row resets a customer with no remaining orders."""
    return summarize(
        orders_df,
        "customer_id",
        last_order_date="max(purchase_date)",
        frequency="count(order_id)",
        monetary=sum_money("revenue"),
    )
