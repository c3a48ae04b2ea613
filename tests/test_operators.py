"""Test the distributed operators against plain Python, using data split across many partitions."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import desc

from martwright.operators import ranking
from martwright.operators.components import connected_components
from martwright.operators.itemsets import find_frequent_itemsets
from martwright.operators.medians import (
    compute_exact_medians,
    impute_medians,
    compute_group_medians,
)
from martwright.operators.pairs import count_shared_pairs
from martwright.operators.picks import first_per_key, last_per_key
from tests.samples import INF, NAN
from tests.support import reference_components, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    rows = [("a", 2, "x", None), ("a", 1, None, 7), ("a", 1, None, 7), ("b", 5, "y", 1)]
    df = spark.createDataFrame(
        rows, "key string, record_no int, text string, number int"
    )
    assert sorted(collect_rows(first_per_key(df, "key"))) == [rows[1], rows[3]]
    assert sorted(collect_rows(last_per_key(df, "key"))) == [rows[0], rows[3]]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 = 0 AS hot")
    numbered_df, row_count = ranking.number_rows(df, desc("hot"), "id")
    expected = sorted(range(1000), key=lambda n: (n % 3 != 0, n))
    assert row_count == 1000 and numbered_df.rdd.getNumPartitions() > 1
    assert sorted(collect_rows(numbered_df.select("position", "id"))) == list(
        enumerate(expected, 1)
    )


def test_group_row_numbers_match_window_function(spark):
    df = spark.range(500).selectExpr("id", "if(id % 2 = 0, 0, id % 37) AS team")
    expected_df = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY team ORDER BY id DESC)",
        "count(*) OVER (PARTITION BY team)",
    )
    numbered_df = ranking.number_rows_within_group(df, "team", desc("id"))
    assert set(collect_rows(numbered_df.select("id", "position", "group_size"))) == set(
        collect_rows(expected_df)
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_lag_and_lead_cross_block_boundaries(spark, step):
    df = spark.range(1, 40_001).toDF("position")
    shifted_df = ranking.with_neighbour(df, "position", step)
    assert shifted_df.count() == 40_000
    assert collect_rows(shifted_df.where(f"NOT neighbour <=> position + {step}")) == [
        (1 if step < 0 else 40_000, None)
    ]


def test_running_totals_are_exact_across_partitions(spark):
    amounts = [Decimal(n * n % 97 - 30) / 100 for n in range(300)]
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, amount decimal(18,2)")
    totals = sorted(ranking.running_total(df, "amount", "id").collect())
    assert [row.running_total for row in totals] == list(accumulate(amounts))
    assert [row.position for row in totals] == list(range(1, 301))
    assert {row.grand_total for row in totals} == {sum(amounts)}


@pytest.mark.parametrize("count", [1, 2, 400, 401])
def test_weighted_medians_are_exact_across_distributions(spark, count):
    rng = random.Random(count)
    generators = {
        "whole": lambda: float(rng.randrange(-5, 40)),
        "crowded": lambda: 1e6 + rng.random() * 1e-7,
        "tiny": lambda: rng.uniform(-1, 1) * 10.0 ** rng.randrange(-320, -4),
        "extreme": lambda: rng.choice([-INF, INF, 1.7e308, -0.0, 0.0, 3.0, 4.0]),
        "gaps": lambda: rng.choice([None, NAN, rng.random()]),
        "nothing": lambda: None,
    }
    rows = [
        (rng.randrange(1, 5), *(generate() for generate in generators.values()))
        for _ in range(count)
    ]
    df = spark.createDataFrame(
        rows, f"times int, {' double, '.join(generators)} double"
    )
    expected = {}
    for col_index, name in enumerate(generators, 1):
        valid_rows = [row for row in rows if row[col_index] not in (None, NAN)]
        values = [row[col_index] for row in valid_rows for _ in range(row[0])]
        expected[name] = statistics.median(values) if values else None
    assert compute_exact_medians(df, list(generators), "times") == expected


def test_null_and_nan_are_imputed_with_mean_of_two_middle_values(spark):
    df = spark.createDataFrame(
        [(x,) for x in (1.0, 2.0, 3.0, 10.0, None, NAN)], "x double"
    )
    imputed_df = impute_medians(df, compute_exact_medians(df, ["x"]))
    assert [row.x for row in imputed_df.collect()] == [1, 2, 3, 10, 2.5, 2.5]


@pytest.mark.parametrize(
    ("values", "median"), [([1, 2, 3, 10], 2.5), ([7, 7, 9], 7), ([], None)]
)
def test_median_imputation_only_fills_missing_values(spark, values, median):
    df = spark.createDataFrame([(x,) for x in [*values, None]], "x int")
    imputed_df = impute_medians(df, compute_exact_medians(df, ["x"]))
    assert Counter(row.x for row in imputed_df.collect()) == Counter([*values, median])


def test_group_medians_with_skewed_groups(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(30)]), float(rng.randrange(50)))
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    medians_df = compute_group_medians(
        spark.createDataFrame(rows, "team int, x double"), "team", ["x"]
    )
    assert dict(medians_df.collect()) == {
        g: statistics.median(x) for g, x in groups.items()
    }


@pytest.mark.parametrize("small_basket", [4, 1000])
def test_shared_pair_counts_are_exact_for_all_basket_sizes(spark, small_basket):
    rng = random.Random(5)
    sizes = [rng.randrange(1, 6) for _ in range(80)] + [9, 9, 14, 30, 31, 90]
    baskets = [rng.sample(range(100), size) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = count_shared_pairs(
        spark.createDataFrame(rows, "basket int, item int"), small_basket
    )
    assert sorted(collect_rows(pairs_df)) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= 2
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    # Enumerating all pairs of the large basket's 60,000 items would produce 1.8 billion rows.
    items_df = spark.range(60_000)
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, id DIV 2)) AS basket", "id AS item"
    )
    pairs_df = count_shared_pairs(basket_items_df).selectExpr(
        "item_b - item_a", "item_a % 2", "baskets"
    )
    assert Counter(collect_rows(pairs_df)) == {(1, 0, 2): 30_000}


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(11)
    chain_edges = list(pairwise(rng.sample(range(1000), 1000)))
    hub_edges = [(1000, spoke) for spoke in range(1001, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(80)]
    edges = chain_edges + hub_edges + random_edges
    components = defaultdict(set)
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == set(
        reference_components(edges).values()
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(13)
    baskets = [
        (sorted(rng.sample(range(9), rng.randrange(1, 6))), 1) for _ in range(120)
    ]
    baskets.append(([2, 3, 5, 7, 11, 13], 6))
    counts = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            counts.update(dict.fromkeys(combinations(items, size), weight))
    itemsets_df = find_frequent_itemsets(
        spark.createDataFrame(baskets, "items array<int>, baskets int"), 6
    )
    actual = sorted((tuple(itemset), count) for itemset, count in itemsets_df.collect())
    assert actual == sorted(entry for entry in counts.items() if entry[1] >= 6)
