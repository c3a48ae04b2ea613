"""Streaming jobs for the order item feed. All other sources must be complete beforehand.

Each item uses its valid record with the lowest ``record_no``, so a late-arriving record can still
replace a stored one. An item's month comes from its order and never changes, so lookups of existing
lines are pruned to the month partitions that a batch affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import FILTER_KEYS, filter_to_keys
from martwright.plans import lines
from martwright.plans.calendar import DEFAULT_YEARS, Years, month_partition_filter
from martwright.reports.gold import with_monthly_rates
from martwright.reports.measures import REVENUE
from martwright.session import parallel_map, run_concurrently
from martwright.sources.exports import Exports
from martwright.sources.tables import UpsertTable
from martwright.storage import checkpoint
from martwright.streaming.feeds import materialize_static_inputs, start
from martwright.warehouse.live_schema import (
    MONTHLY_REVENUE_LINES,
    LIVE_FACTS,
    LIVE_MONTHLY_REVENUE,
)
from martwright.warehouse.loads import build_keyed_orders, read_dimension_keys
from martwright.warehouse.schema import DIMENSIONS
from martwright.warehouse.store import StoredStar, Warehouse

_EARLIER_RECORD = "record_no < previous.record_no"


def stream_facts(
    feed: DataFrame, exports: Exports, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts facts, looking up surrogate keys in the warehouse dimensions.

    Missing delivery days stay null because a stream has no final median to impute them with.
    """
    warehouse.require(*DIMENSIONS.values())
    table = warehouse.table(LIVE_FACTS)
    keyed_orders_df = build_keyed_orders(exports, warehouse)
    fact_columns = (
        name for name in LIVE_FACTS.columns if name in keyed_orders_df.columns
    )
    (orders_df,) = materialize_static_inputs(
        warehouse, LIVE_FACTS.name, orders=keyed_orders_df.selectExpr(*fact_columns)
    )

    def upsert_batch(batch_df: DataFrame, load_no: int) -> None:
        products_df = read_dimension_keys(warehouse, "product")
        sellers_df = read_dimension_keys(warehouse, "seller")
        lines_df = _build_batch_lines(batch_df, orders_df, products_df, sellers_df)
        incoming_df = checkpoint(lines_df.select(*LIVE_FACTS.columns))
        existing_df = _read_stored_lines(table, incoming_df, load_no)
        table.merge(table.changes(incoming_df, existing_df, _EARLIER_RECORD), load_no)

    return start(feed, warehouse, [table], upsert_batch, every)


def live_star(warehouse: Warehouse) -> StoredStar:
    """Return a star schema view over the streamed facts, usable by any report."""
    return StoredStar(warehouse.table(LIVE_FACTS).read(), warehouse.dimensions())


def stream_monthly_revenue(
    feed: DataFrame,
    exports: Exports,
    warehouse: Warehouse,
    every: str | None = None,
    years: Years = DEFAULT_YEARS,
) -> StreamingQuery:
    """Maintain the monthly gold table by adding each batch's deltas to the stored totals."""
    lines_table = warehouse.table(MONTHLY_REVENUE_LINES)
    monthly_table = warehouse.table(LIVE_MONTHLY_REVENUE)
    delivered_df = lines.get_delivered_orders(
        exports["orders"], lines.known_ids(exports, "customer")
    )
    in_range_df = delivered_df.where(years.contain("purchase_date"))
    with_reviews_df = lines.conform_to_fact_schema(
        lines.with_latest_review(in_range_df, exports["reviews"])
    )
    orders_df, products_df, sellers_df = materialize_static_inputs(
        warehouse,
        LIVE_MONTHLY_REVENUE.name,
        orders=with_reviews_df.select(
            "order_id", "month_key", "review_score", "is_late"
        ),
        products=lines.known_ids(exports, "product"),
        sellers=lines.known_ids(exports, "seller"),
    )

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        lines_df = _build_batch_lines(batch_df, orders_df, products_df, sellers_df)
        incoming_df = checkpoint(
            lines_df.select(*MONTHLY_REVENUE_LINES.columns, "review_score", "is_late")
        )
        existing_df = _read_stored_lines(lines_table, incoming_df, load_no)
        changes_df = lines_table.changes(incoming_df, existing_df, _EARLIER_RECORD)
        totals_df = _aggregate_monthly_totals(
            union_by_name(
                [
                    monthly_table.read(before=load_no),
                    _compute_monthly_deltas(changes_df, existing_df),
                ]
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: lines_table.merge(changes_df, load_no),
            lambda: monthly_table.replace(totals_df, load_no),
        )

    return start(feed, warehouse, [monthly_table, lines_table], process_batch, every)


def live_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the monthly gold table as of the last committed batch."""
    return warehouse.table(LIVE_MONTHLY_REVENUE).read().drop("total_stars")


def _build_batch_lines(
    batch_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    sellers_df: DataFrame,
) -> DataFrame:
    """Build order lines for a batch of items, pre-filtering lookups when few keys are needed."""
    lookups = {
        "order_id": orders_df,
        "product_id": products_df,
        "seller_id": sellers_df,
    }
    key_counts = summarize(
        batch_df, **{key: f"approx_count_distinct({key})" for key in lookups}
    ).first()

    def prepare_lookup(key: str) -> DataFrame:
        has_few_keys = key_counts[key] <= 2 * FILTER_KEYS
        return pack_ids(
            filter_to_keys(lookups[key], batch_df.select(key))
            if has_few_keys
            else lookups[key]
        )

    orders_df, products_df, sellers_df = parallel_map(
        orders_df.sparkSession, prepare_lookup, lookups
    )
    items_df = lines.filter_matched_items(pack_ids(batch_df), products_df, sellers_df)
    return unpack_ids(lines.get_first_order_lines(items_df, orders_df))


def _read_stored_lines(
    table: UpsertTable, incoming_df: DataFrame, load_no: int
) -> DataFrame:
    """Read the lines stored before ``load_no`` for the orders in ``incoming_df``."""
    if load_no == 1:
        return table.read(before=load_no)
    months = (
        month for (month,) in incoming_df.select("month_key").distinct().collect()
    )
    return checkpoint(
        table.read(
            load_no, month_partition_filter(months), keys=incoming_df.select("order_id")
        )
    )


def _compute_monthly_deltas(changes_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute per-order deltas to the monthly totals from new and changed lines."""
    order_deltas_df = summarize(
        derive(changes_df, is_new="previous IS NULL"),
        ["month_key", "order_id"],
        total_revenue="sum(coalesce(total_revenue, 0) - coalesce(previous.total_revenue, 0))",
        total_items="count_if(is_new)",
        total_stars="sum(if(is_new, review_score, 0))",
        late_deliveries="count_if(is_new AND is_late)",
    )
    counted_orders_df = project(
        existing_df.select("order_id").distinct(), "order_id", was_counted="true"
    )
    return derive(
        order_deltas_df.join(counted_orders_df, "order_id", "left"),
        year="int(month_key DIV 100)",
        month="month_key % 100",
        total_orders="if(was_counted, 0, 1)",
    )


def _aggregate_monthly_totals(partial_totals_df: DataFrame) -> DataFrame:
    count_columns = ("total_orders", "total_items", "total_stars", "late_deliveries")
    sum_exprs = {name: f"sum({name})" for name in count_columns}
    return with_monthly_rates(
        summarize(
            partial_totals_df,
            LIVE_MONTHLY_REVENUE.key,
            total_revenue=REVENUE,
            **sum_exprs,
        )
    )
