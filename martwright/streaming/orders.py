"""Streaming jobs for the order and payment feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import parse_timestamp
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.plans.orders import PAYMENT_COLUMNS, PURCHASED_AT, PAYMENT_SORT_KEY
from martwright.session import run_concurrently
from martwright.sources.tables import TableSpec
from martwright.storage import checkpoint
from martwright.streaming.feeds import start, deduplicate_stream
from martwright.warehouse.live_schema import (
    FEED_CLOCK,
    HOURLY_ORDERS,
    OPEN_ORDERS,
    ORDER_STATES,
    PAYMENT_MATCHES,
)
from martwright.warehouse.store import Warehouse
from martwright.warehouse.tracking import get_order_changes

# Terminal statuses: these orders are no longer awaiting delivery.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def stream_hourly_orders(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of placed, delivered and canceled orders per purchase hour.

    Structured Streaming does not support exact distinct counts. Instead, each record is exploded
    into up to two order events, which are deduplicated and then counted.
    """
    valid_df = feed.where(f"{parse_timestamp(PURCHASED_AT)} IS NOT NULL")
    outcome_expr = "if(order_status IN ('delivered', 'canceled'), order_status, NULL)"
    events_df = project(
        valid_df,
        "order_id",
        hour_start=f"try_cast(left({PURCHASED_AT}, 13) || ':00:00' AS timestamp_ntz)",
        tally=f"explode(array_compact(array('placed', {outcome_expr})))",
    )
    counts_df = summarize(
        deduplicate_stream(events_df),
        "hour_start",
        order_count="count_if(tally = 'placed')",
        delivered_count="count_if(tally = 'delivered')",
        canceled_count="count_if(tally = 'canceled')",
    )
    return _start_upsert_stream(counts_df, warehouse, HOURLY_ORDERS, every)


def stream_payment_matches(
    orders: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each order's latest status, largest payment and payment count.

    A stream-stream join would keep every record from both feeds in state and emit unmatched rows
    only after the watermark passes. Aggregating their union keeps fixed-size state per order.
    """
    events_df = union_by_name(
        [
            project(orders, "order_id", state="struct(record_no, order_status)"),
            project(payments, "order_id", payment=PAYMENT_SORT_KEY),
            deduplicate_stream(payments.select("order_id", "payment_sequential")),
        ]
    )
    order_summary_df = summarize(
        events_df,
        "order_id",
        state="max(state)",
        payment="min(payment)",
        payment_count="count(payment_sequential)",
    )
    matches_df = project(
        order_summary_df,
        "order_id",
        "state.order_status",
        *(f"payment.{name}" for name in PAYMENT_COLUMNS),
        "payment_count",
        match_status="""CASE WHEN state IS NULL THEN 'no_order'
            WHEN payment IS NULL THEN 'unpaid' ELSE 'matched' END""",
    )
    return _start_upsert_stream(matches_df, warehouse, PAYMENT_MATCHES, every)


def stream_overdue_orders(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track undelivered orders that are past their estimated delivery date.

    The as-of date is the latest ``export_date`` seen. As it advances, orders can become overdue
    without a new record, so each batch recomputes ``days_overdue`` for all open orders. These are
    a small fraction of all orders placed.
    """
    states_table = warehouse.table(ORDER_STATES)
    open_orders_table = warehouse.table(OPEN_ORDERS)
    clock_table = warehouse.table(FEED_CLOCK)

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        dates_df = union_by_name(
            [clock_table.read(before=load_no), project(batch_df, today="export_date")]
        )
        changes_df = checkpoint(
            get_order_changes(batch_df, states_table, load_no).select(
                *ORDER_STATES.columns
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: clock_table.replace(
                summarize(dates_df, today="max(today)"), load_no
            ),
            lambda: states_table.merge(changes_df, load_no),
        )
        unchanged_df = open_orders_table.read(before=load_no).join(
            changes_df, "order_id", "left_anti"
        )
        as_of_date = summarize(
            clock_table.read(before=load_no + 1), today="max(today)"
        ).scalar()
        open_orders_df = union_by_name(
            [unchanged_df, _open_orders(changes_df)]
        ).withColumn("days_overdue", datediff(as_of_date, "estimated_date"))
        open_orders_table.replace(
            derive(open_orders_df, is_overdue="days_overdue > 0"), load_no
        )

    return start(
        feed,
        warehouse,
        [open_orders_table, states_table, clock_table],
        process_batch,
        every,
    )


def overdue_orders(warehouse: Warehouse) -> DataFrame:
    """Return the overdue orders as of the last committed batch."""
    return warehouse.table(OPEN_ORDERS).read().where("is_overdue").drop("is_overdue")


def _open_orders(states_df: DataFrame) -> DataFrame:
    open_orders_df = states_df.where(
        f"""delivered_timestamp IS NULL AND estimated_timestamp IS NOT NULL
        AND (order_status IS NULL OR order_status NOT IN {CLOSED_STATUSES})"""
    )
    return derive(open_orders_df, estimated_date="CAST(estimated_timestamp AS date)")


def _start_upsert_stream(
    updates_df: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None
) -> StreamingQuery:
    table = warehouse.table(spec)

    def upsert_batch(batch_df: DataFrame, load_no: int) -> None:
        if table.has_load(load_no):
            # A replayed batch must still be fully evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, load_no)

    return start(updates_df, warehouse, [table], upsert_batch, every)
