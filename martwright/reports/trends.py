"""Monthly and quarterly trend reports: rankings, running totals, growth and rolling averages.

Window functions run over aggregated rows, one per period or per category and period. Offsets are
row-based, not calendar-based: the previous period is the most recent earlier one with sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from martwright.functions.numbers import growth_pct, cast_money, round_quotient
from martwright.functions.times import month_name
from martwright.operators.frames import derive, project, summarize
from martwright.operators.picks import top_rows
from martwright.plans.star import StarView
from martwright.reports.measures import ORDER_COUNT, REVENUE_OR_NULL

_MONTH_KEY = ["year", "month"]
_CUMULATIVE_WINDOW = "OVER (ORDER BY year, month)"


def category_rank_by_month(star: StarView) -> DataFrame:
    """Rank categories by revenue within each month; ties share a rank."""
    revenue = summarize(
        _lines_with_period(star, "month", "product_category"),
        [*_MONTH_KEY, "product_category"],
        monthly_revenue=REVENUE_OR_NULL,
    )
    return project(
        revenue,
        *_MONTH_KEY,
        f"{month_name('month')} AS month_name",
        "product_category",
        "monthly_revenue",
        revenue_rank="rank() OVER (PARTITION BY year, month ORDER BY monthly_revenue DESC)",
    ).orderBy(*_MONTH_KEY, "revenue_rank", "product_category")


def running_totals(star: StarView) -> DataFrame:
    """Return monthly revenue and order counts with their running totals."""
    return derive(
        _monthly_totals(star),
        running_total_revenue=cast_money(f"sum(monthly_revenue) {_CUMULATIVE_WINDOW}"),
        running_total_orders=f"sum(monthly_orders) {_CUMULATIVE_WINDOW}",
    ).orderBy(*_MONTH_KEY)


def mom_growth(star: StarView) -> DataFrame:
    """Return month-over-month revenue growth with current and previous revenue and order counts."""
    with_previous = derive(
        _monthly_totals(star),
        prev_month_revenue=f"lag(monthly_revenue) {_CUMULATIVE_WINDOW}",
        prev_month_orders=f"lag(monthly_orders) {_CUMULATIVE_WINDOW}",
    )
    return project(
        with_previous,
        *_MONTH_KEY,
        "month_name",
        "monthly_revenue",
        "prev_month_revenue",
        f"{growth_pct('monthly_revenue', 'prev_month_revenue')} AS mom_growth_pct",
        "monthly_orders",
        "prev_month_orders",
    ).orderBy(*_MONTH_KEY)


def category_rolling_avg(star: StarView, months: int = 3) -> DataFrame:
    """Return monthly revenue and order counts per category with their rolling averages."""
    group_keys = ["product_category", *_MONTH_KEY]
    monthly = summarize(
        _lines_with_period(star, "month", "product_category", "order_id"),
        group_keys,
        monthly_revenue=REVENUE_OR_NULL,
        monthly_orders=ORDER_COUNT,
    )
    window = f"(PARTITION BY product_category ORDER BY year, month ROWS {months - 1} PRECEDING)"

    def rolling_avg(column: str, scale: int) -> str:
        total, count = (
            f"{agg_func}({column}) OVER {window}" for agg_func in ("sum", "count")
        )
        return round_quotient(total, count, scale)

    return project(
        monthly,
        *group_keys,
        "monthly_revenue",
        f"{cast_money(rolling_avg('monthly_revenue', 2))} AS rolling_{months}m_avg_revenue",
        "monthly_orders",
        f"double({rolling_avg('monthly_orders', 1)}) AS rolling_{months}m_avg_orders",
    ).orderBy(*group_keys)


def category_qoq_growth(star: StarView) -> DataFrame:
    """Return quarterly revenue and quarter-over-quarter growth per category."""
    quarterly = summarize(
        _lines_with_period(star, "quarter", "product_category"),
        ["product_category", "year", "quarter"],
        q_revenue=REVENUE_OR_NULL,
    )
    lag_expr = (
        "lag(q_revenue) OVER (PARTITION BY product_category ORDER BY year, quarter)"
    )
    with_previous = derive(quarterly, prev_q_revenue=lag_expr)
    return derive(
        with_previous, qoq_growth_pct=growth_pct("q_revenue", "prev_q_revenue")
    )


def top_category_growth(star: StarView, count: int = 20) -> DataFrame:
    """Return the top ``count`` category-quarter pairs by quarter-over-quarter revenue growth."""
    growth = category_qoq_growth(star).where("qoq_growth_pct IS NOT NULL")
    sort_keys = (desc("qoq_growth_pct"), "product_category", "year", "quarter")
    return top_rows(growth, count, *sort_keys).select(*growth.columns, "position")


def _lines_with_period(star: StarView, period: str, *columns: str) -> DataFrame:
    lines = star.select(
        "purchase_year", f"purchase_{period}", "total_revenue", *columns
    )
    return lines.withColumnsRenamed(
        {"purchase_year": "year", f"purchase_{period}": period}
    )


def _monthly_totals(star: StarView) -> DataFrame:
    return summarize(
        _lines_with_period(star, "month", "order_id"),
        _MONTH_KEY,
        month_name=month_name("month"),
        monthly_revenue=REVENUE_OR_NULL,
        monthly_orders=ORDER_COUNT,
    )
