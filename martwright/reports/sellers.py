"""Seller performance reports: state rankings, trailing metrics and shipping deadline compliance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from martwright.functions.numbers import cast_money, percent, safe_divide
from martwright.functions.times import parse_timestamp, seconds_between
from martwright.operators.frames import derive, project, summarize
from martwright.operators.ranking import number_rows_within_group
from martwright.plans.orders import SHIPPED_AT
from martwright.plans.star import StarView
from martwright.reports.measures import (
    ORDER_COUNT,
    REVENUE,
    REVENUE_OR_NULL,
    VALID_SCORE,
    exact_mean,
)


def seller_rank_in_state(star: StarView) -> DataFrame:
    """Rank sellers by revenue within each state, breaking ties by seller ID."""
    seller_cols = ["seller_id", "seller_state", "seller_city"]
    totals = summarize(
        star.select(
            *seller_cols, "order_id", "total_revenue", "review_score", "delivery_days"
        ),
        seller_cols,
        total_orders=ORDER_COUNT,
        total_revenue=REVENUE_OR_NULL,
        avg_review=exact_mean("review_score", 2),
        avg_delivery_days=exact_mean("delivery_days", 1),
    )
    ranked = number_rows_within_group(
        totals, "seller_state", desc("total_revenue"), "seller_id"
    )
    return project(ranked, *totals.columns, state_rank="int(position)")


def trailing_scorecard(star: StarView, days: int = 90) -> DataFrame:
    """Compute trailing revenue, order, late order and review metrics per seller and sales date.

    Each order has a single purchase date, so distinct order counts are additive across days and
    the window only needs one pre-aggregated row per seller and day.
    """
    daily_keys = ["seller_id", "purchase_date"]
    order_cols = [*daily_keys, "order_id", "is_late", "review_score"]
    orders = summarize(
        star.select(*order_cols, "total_revenue"), order_cols, total_revenue=REVENUE
    )
    daily = summarize(
        derive(orders, score=VALID_SCORE),
        daily_keys,
        revenue=REVENUE,
        orders="count(*)",
        late_orders="count_if(is_late)",
        stars="sum(score)",
        reviews="count(score)",
    )

    def trailing_sum(column: str) -> str:
        return (
            f"sum({column}) OVER (PARTITION BY seller_id ORDER BY unix_date(purchase_date)"
            f" RANGE {days - 1} PRECEDING)"
        )

    measures = {
        "revenue": cast_money(trailing_sum("revenue")),
        "orders": trailing_sum("orders"),
        "late_orders": trailing_sum("late_orders"),
        "avg_review": safe_divide(trailing_sum("stars"), trailing_sum("reviews")),
    }
    return project(
        daily,
        *daily_keys,
        **{f"{name}_{days}d": expr for name, expr in measures.items()},
    )


def dispatch_deadlines(star: StarView) -> DataFrame:
    """Summarize each seller's missed shipping deadlines and late deliveries by deadline outcome.

    A shipment groups an order's items from one seller and uses their earliest deadline. The stored
    fact tables lack deadlines and carrier handover times, so ``star`` must come from the exports.
    """
    shipment_cols = ["seller_id", "order_id", "is_late", SHIPPED_AT]
    deadline_expr = f"min({parse_timestamp('shipping_limit_date')})"
    shipments = summarize(
        star.select(*shipment_cols, "shipping_limit_date"),
        shipment_cols,
        deadline=deadline_expr,
    )
    return summarize(
        derive(shipments, excess=seconds_between("deadline", SHIPPED_AT)),
        "seller_id",
        shipments="count(*)",
        measured_shipments="count(excess)",
        missed_shipments="count_if(excess > 0)",
        missed_pct=percent("count_if(excess > 0)", "count(excess)"),
        avg_hours_over="avg(excess) FILTER (WHERE excess > 0) / 3600",
        late_after_missed="count_if(is_late AND excess > 0)",
        late_after_met="count_if(is_late AND excess <= 0)",
        late_unmeasured="count_if(is_late AND excess IS NULL)",
    )
