"""Product recommendations from co-purchase association rules.

A rule estimates the probability that an order containing one product also contains another. A
candidate's score is the greater of its popularity and its best rule score across the products the
customer has purchased.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from martwright.models.quality import save_model_metrics
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import join_lookup
from martwright.operators.pairs import count_shared_pairs
from martwright.operators.ranking import number_rows, number_rows_within_group
from martwright.plans.star import StarView
from martwright.session import parallel_map, run_concurrently
from martwright.storage import COMPRESSION_OPTIONS, checkpoint, save

# Added to the denominator of a rule's confidence to penalize triggers with few orders.
SHRINKAGE = 10

_PURCHASE_KEYS = ["customer_id", "product_id"]

# Sentinel trigger that applies popularity rules to every customer. Product triggers are prefixed.
_GLOBAL_TRIGGER = "'anyone'"


def recommend_products(
    star: StarView, cutoff: date, folder: str, count: int = 10
) -> DataFrame:
    """Save and return the top unpurchased products for each customer seen before ``cutoff``.

    Purchases on or after the cutoff are a holdout set, used only to report hits for the model and
    for a baseline that ranks products by buyer count. Customer and product IDs are encoded as
    integers until the results are final, because candidates far outnumber purchases.
    """
    lines = star.select("order_id", *_PURCHASE_KEYS, "purchase_date")
    flagged = project(
        lines, "order_id", *_PURCHASE_KEYS, known=f"purchase_date < DATE'{cutoff}'"
    )
    purchases = checkpoint(pack_ids(flagged).distinct())
    spark = purchases.sparkSession
    id_indexes = dict(
        zip(
            _PURCHASE_KEYS,
            parallel_map(spark, partial(_build_id_index, purchases), _PURCHASE_KEYS),
        )
    )
    for column, id_index in id_indexes.items():
        purchases = _remap_column(purchases, column, id_index.select("id", "number"))
    purchases = checkpoint(purchases)
    history = purchases.where("known")
    holdout = purchases.where("NOT known")
    owned = checkpoint(history.select(*_PURCHASE_KEYS).distinct())
    owned_by_returning = join_lookup(
        owned, holdout.select("customer_id").distinct(), "customer_id"
    )

    recommendations, baseline_hits = run_concurrently(
        spark,
        lambda: checkpoint(recommend_top_unowned(owned, learn_rules(history), count)),
        lambda: count_hits(
            recommend_top_unowned(
                owned_by_returning, build_popularity_rules(owned), count
            ),
            holdout,
        ),
    )
    metrics = {
        "hits": count_hits(recommendations, holdout),
        "baseline_hits": baseline_hits,
    }
    for column, id_index in reversed(id_indexes.items()):
        recommendations = _remap_column(
            recommendations, column, id_index.select("number", "id")
        )
    saved = save(
        unpack_ids(recommendations), folder, "recommendations", **COMPRESSION_OPTIONS
    )
    save_model_metrics(spark, folder, "recommendations", **metrics)
    return saved


def learn_rules(history: DataFrame) -> DataFrame:
    """Learn (trigger, product_id, score) rules from one row per order and product."""
    basket_items = project(history, basket="order_id", item="product_id")
    order_counts = summarize(basket_items, "item", orders="count(*)")
    both_directions = "stack(2, item_a, item_b, item_b, item_a) AS (item, product_id)"
    pairs = join_lookup(
        project(count_shared_pairs(basket_items), "baskets", both_directions),
        order_counts,
        "item",
    )
    # If every order with the trigger also has the product, all matching customers already own it.
    useful_pairs = pairs.where("baskets < orders")
    total_orders = summarize(basket_items, orders="count(DISTINCT basket)").scalar()
    popularity = order_counts.withColumn("score", col("orders") / total_orders)
    confidence = f"baskets / (orders + {SHRINKAGE})"
    return union_by_name(
        [
            project(
                useful_pairs,
                "product_id",
                trigger=_product_trigger("item"),
                score=confidence,
            ),
            project(popularity, "score", product_id="item", trigger=_GLOBAL_TRIGGER),
        ]
    )


def build_popularity_rules(owned: DataFrame) -> DataFrame:
    """Build baseline rules that score each product by its number of buyers."""
    return summarize(
        owned, "product_id", trigger=_GLOBAL_TRIGGER, score="double(count(*))"
    )


def recommend_top_unowned(owned: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """Return each customer's top-scoring unowned products, breaking ties by ascending ID.

    Only the top rules for each trigger are fetched initially. More are fetched while they could
    still reach the customer's top ``count``, so the result matches evaluating every rule.
    """
    ranked_rules = number_rows_within_group(
        rules, "trigger", desc("score"), "product_id"
    )
    return _select_top_candidates(
        union_by_name(fetch_candidates(owned, ranked_rules, count)), count
    )


def fetch_candidates(
    owned: DataFrame, ranked_rules: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Yield disjoint batches of the rules matching each customer, flagged with ``is_owned``.

    Rules are joined in tiers that double in size, to avoid joining a popular product's buyers to
    all of its rules. A customer who owns k products excludes at most k popular ones, so enough
    popularity rules can be fetched in the first pass.
    """
    tiered_rules = derive(ranked_rules, tier=_tier("position", count))
    tiers_expr = (
        f"explode(sequence({_tier('fetched + 1', count)}, {_tier('depth', count)}))"
    )
    triggers = union_by_name(
        [
            project(
                owned,
                "customer_id",
                trigger=_product_trigger("product_id"),
                depth=f"{2 * count}L",
            ),
            summarize(
                owned,
                "customer_id",
                trigger=_GLOBAL_TRIGGER,
                depth=f"count(*) + {count}",
            ),
        ]
    )
    pending = derive(triggers, fetched="0L")
    batches = []
    while True:
        tier_matches = derive(pending, tier=tiers_expr).join(
            tiered_rules, ["trigger", "tier"]
        )
        candidates = tier_matches.where("position > fetched AND position <= depth")
        flagged = candidates.join(
            derive(owned, is_owned="true"), _PURCHASE_KEYS, "left"
        )
        batches.append(checkpoint(flagged.drop("tier", "fetched")))
        yield batches[-1]
        expandable = _find_expandable_triggers(batches, count)
        pending = checkpoint(
            project(
                expandable, "customer_id", "trigger", fetched="depth", depth="depth * 4"
            )
        )
        if pending.isEmpty():
            return


def count_hits(recommendations: DataFrame, purchases: DataFrame) -> int:
    """Count the customers who bought at least one of their recommendations."""
    hits = recommendations.join(purchases, _PURCHASE_KEYS, "left_semi")
    return hits.select("customer_id").distinct().count()


def _build_id_index(purchases: DataFrame, column: str) -> DataFrame:
    """Map each packed ``id`` to a ``number`` that preserves the sort order of the string IDs."""
    ids = unpack_ids(purchases.select(column).distinct())
    return project(
        pack_ids(number_rows(ids, column).rows), id=column, number="position"
    )


def _remap_column(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column (old, new) ``mapping``."""
    joined = join_lookup(rows, mapping.toDF(column, "translated"), column)
    return derive(joined, **{column: "translated"}).select(*rows.columns)


def _find_expandable_triggers(batches: list[DataFrame], count: int) -> DataFrame:
    """Return each trigger's last fetched rule if later ones could reach the customer's top N."""
    frontier = batches[-1].where("position = depth AND group_size > depth")
    candidates = join_lookup(
        union_by_name(batches), frontier.select("customer_id").distinct(), "customer_id"
    )
    sort_key = "struct(-score AS cost, product_id)"
    thresholds = project(
        _select_top_candidates(candidates, count).where(f"position = {count}"),
        "customer_id",
        to_beat=sort_key,
    )
    with_threshold = join_lookup(frontier, thresholds, "customer_id", "left")
    return with_threshold.where(f"to_beat IS NULL OR {sort_key} < to_beat")


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    best_scores = summarize(
        candidates.where("is_owned IS NULL"), _PURCHASE_KEYS, score="max(score)"
    )
    position = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)"
    )
    ranked = project(
        best_scores, "customer_id", f"{position} AS position", "product_id", "score"
    )
    return ranked.where(f"position <= {count}")


def _product_trigger(product: str) -> str:
    return f"'product ' || {product}"


def _tier(position: str, count: int) -> str:
    return f"greatest(0, ceil(log2(({position}) / {2 * count})))"
