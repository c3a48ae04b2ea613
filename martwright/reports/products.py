"""Product reports: revenue concentration and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from martwright.functions.numbers import cast_money, percent, safe_divide
from martwright.operators.components import connected_components
from martwright.operators.frames import derive, project, summarize
from martwright.operators.itemsets import find_frequent_itemsets
from martwright.operators.joins import join_lookup
from martwright.operators.pairs import PAIR_COLUMNS, count_shared_pairs
from martwright.operators.ranking import running_total
from martwright.plans.star import StarView
from martwright.reports.measures import REVENUE
from martwright.storage import checkpoint

# Cumulative revenue share cutoff for each ABC class, in percent.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def revenue_concentration(star: StarView) -> DataFrame:
    """Rank all products by revenue, with their cumulative share and ABC class."""
    products = summarize(
        star.select("product_id", "total_revenue"), "product_id", total_revenue=REVENUE
    )
    when_clauses = (
        f"WHEN (running_total - total_revenue) * 100 < grand_total * {threshold} THEN '{abc_class}'"
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return project(
        running_total(products, "total_revenue", desc("total_revenue"), "product_id"),
        *products.columns,
        revenue_rank="position",
        cumulative_revenue=cast_money("running_total"),
        cumulative_share_pct=percent("running_total", "grand_total"),
        abc_class=f"CASE {' '.join(when_clauses)} ELSE 'C' END",
    )


def copurchase_pairs(star: StarView) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    basket_items = _distinct_order_products(star)
    pairs = count_shared_pairs(basket_items)
    order_counts = summarize(basket_items, "item", orders="count(*)")
    for side in "ab":
        pairs = join_lookup(
            pairs, order_counts.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    total_orders = summarize(basket_items, orders="count(DISTINCT basket)").scalar()
    return project(
        pairs.withColumn("all_orders", total_orders),
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS pair_orders",
        "orders_a",
        "orders_b",
        lift="double(baskets) * all_orders / (double(orders_a) * orders_b)",
    )


def copurchase_groups(star: StarView) -> DataFrame:
    """Assign each sold product to its connected component in the ``copurchase_pairs`` graph."""
    basket_items = _distinct_order_products(star)
    components = connected_components(
        count_shared_pairs(basket_items).select(*PAIR_COLUMNS)
    ).toDF("item", "component")
    products = summarize(basket_items, "item", total_revenue=REVENUE).join(
        components, "item", "left"
    )
    members = checkpoint(derive(products, component="coalesce(component, item)"))
    groups = summarize(
        members,
        "component",
        group_id="min(item)",
        group_size="count(*)",
        group_revenue=REVENUE,
    )
    return project(
        join_lookup(members, groups, "component"),
        "item AS product_id",
        *groups.columns[1:],
    )


def frequent_category_sets(
    star: StarView, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find category itemsets of any size that meet both ``min_orders`` and ``min_support``."""
    lines = star.select("order_id", "product_category")
    order_categories = summarize(
        lines, "order_id", items="sort_array(collect_set(product_category))"
    )
    baskets = checkpoint(summarize(order_categories, "items", baskets="count(*)"))
    total_orders = summarize(baskets, orders="coalesce(sum(baskets), 0)").first().orders
    return project(
        find_frequent_itemsets(
            baskets, max(min_orders, math.ceil(total_orders * min_support))
        ),
        categories="array_join(members, '_')",
        set_size="size(members)",
        order_count="baskets",
        support=safe_divide("baskets", str(total_orders)),
    )


def _distinct_order_products(star: StarView) -> DataFrame:
    """Return one row per order and product, checkpointed because pair counting rereads it."""
    lines = star.select("order_id", "product_id", "total_revenue")
    renamed = lines.toDF("basket", "item", "total_revenue")
    return checkpoint(summarize(renamed, ["basket", "item"], total_revenue=REVENUE))
