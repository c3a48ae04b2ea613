"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

Items that occur only once are dropped first. Enumerating all pairs is quadratic in basket size, so
it is limited to baskets of bounded size, which keeps the cost linear in the input. Larger baskets
are pruned to the items they could share with another large basket, and are counted by probing for
the candidate pairs, so no basket or pair is missed.
"""

from pyspark.sql import DataFrame

from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.joins import join_lookup
from martwright.storage import checkpoint

SMALL_BASKET_SIZE = 256
PAIR_COLUMNS = ["item_a", "item_b"]


def count_shared_pairs(
    basket_items: DataFrame, small_basket_size: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Count co-occurring pairs as (item_a, item_b, baskets), with item_a < item_b.

    ``basket_items`` has distinct (basket, item) rows. It is rescanned, so materialize it first.
    """
    pruned = _prune_baskets(basket_items)
    small_basket_pairs = _explode_pairs(pruned.where(f"size <= {small_basket_size}"))
    large_baskets = pruned.where(f"size > {small_basket_size}")
    if large_baskets.isEmpty():
        return summarize(small_basket_pairs, PAIR_COLUMNS, baskets="count(*)").where(
            "baskets >= 2"
        )

    # Small baskets contribute candidates and counts; large ones only contribute candidates here.
    all_pairs = union_by_name(
        [
            derive(small_basket_pairs, seen="1"),
            *_generate_candidate_pairs(large_baskets, small_basket_size),
        ]
    )
    pairs = summarize(all_pairs, PAIR_COLUMNS, baskets="count(seen)")
    large_basket_items = summarize(large_baskets, "item", is_in_large="true")
    for side in "ab":
        pairs = join_lookup(
            pairs,
            large_basket_items.toDF(f"item_{side}", f"large_{side}"),
            f"item_{side}",
            "left",
        )
    eligible_pairs = pairs.where("baskets >= 2 OR large_a AND large_b")
    candidates = checkpoint(eligible_pairs.select(*PAIR_COLUMNS, "baskets"))
    partial_counts = union_by_name(
        [
            candidates,
            derive(_match_candidate_pairs(candidates, large_baskets), baskets="1L"),
        ]
    )
    return summarize(partial_counts, PAIR_COLUMNS, baskets="sum(baskets)").where(
        "baskets >= 2"
    )


def _prune_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep the rows that could belong to a shared pair and add the pruned basket ``size``."""
    basket_items = basket_items.select("basket", "item")
    recurring_items = summarize(basket_items, "item", baskets="count(*)").where(
        "baskets >= 2"
    )
    pruned = join_lookup(basket_items, recurring_items.select("item"), "item")
    sizes = summarize(pruned, "basket", size="count(*)").where("size >= 2")
    return checkpoint(join_lookup(pruned, sizes, "basket"))


def _explode_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = summarize(basket_items, "basket", items="sort_array(collect_list(item))")
    exploded = project(baskets, "items", "posexplode(items) AS (place, item_a)")
    return project(
        exploded, "item_a", item_b="explode(slice(items, place + 2, size(items)))"
    )


def _generate_candidate_pairs(
    large_baskets: DataFrame, chunk_size: int
) -> list[DataFrame]:
    """Generate a superset of the pairs shared by any two large baskets.

    Baskets are processed and removed from smallest to largest. A shared pair is never pruned before
    its first basket is processed, while the largest baskets are mostly or fully pruned beforehand.
    """
    candidates, size_limit = [], chunk_size
    while not (large_baskets := _prune_baskets(large_baskets)).isEmpty():
        candidates.append(
            _generate_chunked_pairs(
                large_baskets.where(f"size <= {size_limit}"), chunk_size
            )
        )
        large_baskets = large_baskets.where(f"size > {size_limit}")
        size_limit *= 4
    return candidates


def _generate_chunked_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate pairs with a chunked self-join that distributes each basket across many tasks."""
    with_chunk_count = derive(basket_items, chunks=f"ceil(size / {chunk_size})")
    chunks = summarize(
        derive(with_chunk_count, chunk="pmod(xxhash64(item), chunks)"),
        ["basket", "chunks", "chunk"],
        items="collect_list(item)",
    )
    chunk_ids = "explode(sequence(0, chunks - 1))"
    left = project(
        chunks, "basket", items_a="items", chunk_a="chunk", chunk_b=chunk_ids
    )
    right = project(
        chunks, "basket", items_b="items", chunk_a=chunk_ids, chunk_b="chunk"
    )
    chunk_pairs = left.hint("merge").join(right, ["basket", "chunk_a", "chunk_b"])
    exploded = project(chunk_pairs, "items_b", item_a="explode(items_a)")
    return project(exploded, "item_a", item_b="explode(items_b)").where(
        "item_a < item_b"
    )


def _match_candidate_pairs(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Return one row per candidate pair and matching basket, joining on the rarer item first."""
    item_counts = summarize(basket_items, "item", spread="count(*)")
    pairs = candidates.select(*PAIR_COLUMNS)
    for side in "ab":
        side_counts = item_counts.toDF(f"item_{side}", f"spread_{side}")
        pairs = join_lookup(pairs, side_counts, f"item_{side}")
    pairs = project(
        pairs,
        *PAIR_COLUMNS,
        rarer="if(spread_a <= spread_b, item_a, item_b)",
        other="if(spread_a <= spread_b, item_b, item_a)",
    )
    partial_matches = pairs.join(project(basket_items, "basket", rarer="item"), "rarer")
    matches = join_lookup(
        partial_matches,
        project(basket_items, "basket", other="item"),
        ["basket", "other"],
    )
    return matches.select(*PAIR_COLUMNS)
