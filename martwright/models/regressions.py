"""Least-squares fits computed from grouped sums, so no single task processes a whole group."""

from pyspark.sql import DataFrame

from martwright.functions.numbers import safe_divide
from martwright.functions.times import month_index
from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import broadcast_if_small, join_lookup
from martwright.plans.star import StarView
from martwright.reports.measures import REVENUE, get_shipments
from martwright.storage import checkpoint


def forecast_category_revenue(star: StarView, months: int = 3) -> DataFrame:
    """Forecast each category's monthly revenue by extrapolating a linear trend, floored at 0.

    Each series runs from the category's first month to the latest month across all categories.
    Months without sales count as 0; they do not affect the sums, so no gap filling is needed.
    """
    lines = star.select("product_category", "purchase_date", "total_revenue")
    monthly = summarize(
        derive(lines, month="trunc(purchase_date, 'month')"),
        ["product_category", "month"],
        total_revenue=REVENUE,
    )
    sums = checkpoint(
        summarize(
            monthly,
            "product_category",
            start="min(month)",
            end="max(month)",
            total="sum(total_revenue)",
            moment=f"sum(total_revenue * {month_index('month')})",
        )
    )
    first_month = month_index("start")
    last_month = month_index("end")
    series = derive(
        sums.withColumn("end", summarize(sums, end="max(end)").scalar()),
        n=f"{last_month} - {first_month} + 1",
        covariation=f"double(2 * moment - ({first_month} + {last_month}) * total) / 2",
    )
    slope = f"coalesce({safe_divide('covariation', 'n * (pow(n, 2) - 1) / 12')}, 0)"
    return project(
        derive(series, ahead=f"explode(sequence(1, {months}))"),
        "product_category",
        forecast_month="add_months(end, ahead)",
        history_months="n",
        forecast_revenue=f"greatest(0, double(total) / n + {slope} * ((n - 1) / 2 + ahead))",
    )


def fit_freight_tariffs(star: StarView) -> DataFrame:
    """Fit a base fee and rate per kilogram for each route; both are null if weight is constant."""
    route_keys = ["seller_state", "customer_state"]
    valid_lines = star.select(*route_keys, "freight_value", "product_weight_g").where(
        "freight_value > 0 AND product_weight_g > 0 AND product_weight_g < double('inf')"
    )
    return summarize(
        derive(valid_lines, kg="product_weight_g / 1000"),
        route_keys,
        item_count="count(*)",
        avg_freight=safe_divide("sum(freight_value)", "count(*)"),
        base_fee="if(min(kg) < max(kg), regr_intercept(freight_value, kg), NULL)",
        rate_per_kg="if(min(kg) < max(kg), regr_slope(freight_value, kg), NULL)",
    )


def adjusted_seller_delivery(star: StarView, iterations: int = 10) -> DataFrame:
    """Return each seller's mean delivery days, both raw and adjusted for destination state.

    Seller and state effects are fitted alternately, with state effects initialized to 0. Iterations
    use one row per seller and state, partitioned by seller, so only state totals are shuffled.
    """
    seller_state_totals = checkpoint(
        summarize(
            get_shipments(star, "customer_state"),
            ["seller_id", "customer_state"],
            parcels="count(*)",
            days="sum(delivery_days)",
        )
    )
    by_seller = (
        seller_state_totals.repartition("seller_id")
        .sortWithinPartitions("seller_id")
        .persist()
    )

    def seller_effect_expr(over_clause: str = "") -> str:
        return f"sum(days - parcels * state_effect) {over_clause} / sum(parcels) {over_clause}"

    try:
        # The count also materializes the cache, which the iterations would otherwise race to fill.
        state_count = by_seller.select("customer_state").distinct().count()
        fitted = derive(by_seller, state_effect="0D")
        for _ in range(iterations - 1):
            seller_effects = derive(
                fitted, level=seller_effect_expr("OVER (PARTITION BY seller_id)")
            )
            state_effects = summarize(
                seller_effects,
                "customer_state",
                state_effect="sum(days - parcels * level) / sum(parcels)",
            )
            fitted = join_lookup(
                by_seller,
                broadcast_if_small(state_effects, state_count),
                "customer_state",
            )
        sellers = summarize(
            fitted,
            "seller_id",
            shipments="sum(parcels)",
            avg_days="sum(days) / sum(parcels)",
            adjusted_days=seller_effect_expr(),
        )
        return checkpoint(sellers)
    finally:
        by_seller.unpersist()
