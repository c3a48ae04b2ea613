"""Approximate distinct counts and heavy hitters."""

from pyspark.sql import DataFrame

from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.plans.star import StarView
from martwright.quality.profile import normalized_column_exprs
from martwright.reports.sales import ALL
from martwright.sources.exports import Exports

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
HLL_LG_CONFIG_K = 14

# A frequent-items sketch of this size overestimates a count by at most 0.022% of all rows.
MAX_TRACKED_IDS = 10_000

# Pre-merge per-task sketches in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256
_MERGE_GROUP = f"spark_partition_id() % {MERGE_GROUPS}"


def profile_columns(exports: Exports) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per source column."""

    def sketch_columns(source: str) -> DataFrame:
        column_structs = (
            f"""struct('{source}' AS source_name, '{name}' AS column_name, count(*) AS cells,
                count({value}) AS filled, {_hll_sketch_expr(value)} AS sketch)"""
            for name, value in normalized_column_exprs(exports[source]).items()
        )
        profiles_expr = f"array({', '.join(column_structs)})"
        source_df = derive(exports[source], merge_group=_MERGE_GROUP)
        # Add a zero-row profile so that the columns of an empty source still appear in the result.
        empty_profile = summarize(source_df.limit(0), profiles=profiles_expr)
        return union_by_name(
            [summarize(source_df, "merge_group", profiles=profiles_expr), empty_profile]
        )

    return summarize(
        union_by_name(map(sketch_columns, exports.names)).selectExpr(
            "inline(profiles)"
        ),
        ["source_name", "column_name"],
        row_count="sum(cells)",
        null_count="sum(cells - filled)",
        approx_distinct="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(filled))",
    )


def build_monthly_buyer_sketches(star: StarView) -> DataFrame:
    """Return the line item count and a bounded-size HLL sketch of buyers per category and month."""
    group_cols = [
        "product_category",
        "purchase_year",
        "purchase_quarter",
        "purchase_month",
    ]
    return summarize(
        star.select(*group_cols, "customer_id"),
        group_cols,
        total_items="count(*)",
        buyers=_hll_sketch_expr("customer_id"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up line item counts and approximate distinct buyers by category and period.

    Categories include an '(all)' total. Periods are month, quarter, year and 'all'.
    """
    periods = """format_string('%d-%02d', purchase_year, purchase_month),
        format_string('%d-Q%d', purchase_year, purchase_quarter), string(purchase_year), 'all'"""
    by_period = derive(sketches, period=f"explode(array({periods}))")
    return summarize(
        derive(
            by_period, product_category=f"explode(array(product_category, '{ALL}'))"
        ),
        ["product_category", "period"],
        total_items="sum(total_items)",
        approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def find_heavy_hitters(items: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Estimate counts for product and seller ids in at least ``1 / one_in_n`` of raw item rows.

    The sketch never underestimates, so there are no false negatives, but ids just below the
    threshold may be included.
    """
    ids = project(
        items,
        "stack(2, 'product', product_id, 'seller', seller_id) AS (entity, id)",
        merge_group=_MERGE_GROUP,
    )
    partial_sketches = summarize(
        ids,
        ["entity", "merge_group"],
        total_rows="count(*)",
        sketch=f"approx_top_k_accumulate(id, {MAX_TRACKED_IDS})",
    )
    merged_sketches = summarize(
        partial_sketches,
        "entity",
        total_rows="sum(total_rows)",
        sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_IDS})) AS (entity_id, approx_rows)"
    return project(merged_sketches, "entity", top_k_expr, "total_rows").where(
        f"entity_id IS NOT NULL AND approx_rows * {one_in_n} >= total_rows"
    )


def _hll_sketch_expr(value: str) -> str:
    # Hash first to support any data type and to count empty strings, which the sketch ignores.
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {HLL_LG_CONFIG_K})"
