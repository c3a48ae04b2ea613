"""Test the models on held-out orders or against simple reference implementations."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from martwright.definitions import load_definition
from martwright.models import customers, orders, queries, recommend
from martwright.operators.frames import derive
from martwright.operators.ranking import number_rows_within_group
from martwright.plans.calendar import DEFAULT_YEARS
from martwright.plans.star import STAR_COLUMNS, ExportStar, build_star_view
from martwright.reports.queries import copurchase_groups
from martwright.storage import checkpoint
from tests.support import assert_same_rows, connect_duckdb, query, collect_rows

CUTOFF = DEFAULT_YEARS.last_half_year


@pytest.fixture(scope="module")
def star(spark, large_sample_dir):
    return checkpoint(
        build_star_view(spark, large_sample_dir).select(
            *STAR_COLUMNS, "estimated_timestamp"
        )
    )


@pytest.fixture(scope="module")
def lines(large_sample_dir):
    pdf = connect_duckdb(large_sample_dir).sql(load_definition("star_view")).df()
    return pdf.assign(held_out=pdf.purchase_timestamp >= str(CUTOFF))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def index_by_order_id(pdf, column):
    return dict(zip(pdf.order_id, pdf[column]))


_LATER_DELIVERY = {
    "is_late": "true",
    "delivered_timestamp": "delivered_timestamp + INTERVAL 50 DAY",
}


@pytest.fixture(scope="module")
def small_star(spark, sample_dir):
    return checkpoint(
        build_star_view(spark, sample_dir).select(*STAR_COLUMNS, "estimated_timestamp")
    )


@pytest.mark.parametrize(
    ("model", "outcome", "alterations"),
    [
        (orders.predict_late_delivery, "is_late", _LATER_DELIVERY),
        (orders.predict_delivery_days, "delivery_days", _LATER_DELIVERY),
        (orders.predict_low_review, "is_low", {"review_score": "6 - review_score"}),
        (
            customers.predict_repeat_purchase,
            "bought_again",
            {"customer_id": "'someone new'"},
        ),
        (
            recommend.recommend_products,
            "recommendations",
            {"product_id": "'something new'"},
        ),
    ],
)
def test_held_out_labels_affect_quality_metrics_but_not_predictions(
    spark, small_star, tmp_path, model, outcome, alterations
):
    holdout_condition = f"purchase_date >= DATE'{CUTOFF}'"
    overrides = {
        name: f"if({holdout_condition}, {value}, {name})"
        for name, value in alterations.items()
    }
    stars = {"honest": small_star, "altered": derive(small_star, **overrides)}
    baseline_df, altered_df = (
        model(df, CUTOFF, f"{tmp_path}/{name}") for name, df in stars.items()
    )
    assert_same_rows(
        collect_rows(baseline_df.drop(outcome)), collect_rows(altered_df.drop(outcome))
    )
    metrics = {
        spark.read.parquet(f"{tmp_path}/{name}/{outcome}_quality").first()
        for name in stars
    }
    assert len(metrics) == 2


def test_clusters_are_compact_and_converged(star, folder):
    clusters_pdf = customers.cluster_customers(star, folder).toPandas()
    spend = clusters_pdf.monetary.astype(float).clip(lower=0)
    features = np.c_[
        clusters_pdf.recency_days, np.log(clusters_pdf.frequency), np.log1p(spend)
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clusters_pdf.cluster_id.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.4 * (features**2).sum()


@pytest.mark.parametrize("buyers", [1, 2, 3])
def test_fewer_customers_than_clusters_yields_singleton_clusters(
    worked, folder, buyers
):
    lines_df = ExportStar(worked).select(
        "customer_id", "order_id", "purchase_date", "total_revenue"
    )
    clusters_df = customers.cluster_customers(
        lines_df.where(f"customer_id <= 'c{buyers}'"), folder
    )
    assert sorted(row.cluster_id for row in clusters_df.collect()) == list(
        range(1, buyers + 1)
    )


def test_dense_rules_are_pruned_for_customer_with_many_products(spark):
    owned_df = spark.range(1500).selectExpr(
        "'big' AS customer_id", "string(id) AS product_id"
    )
    rules_df = spark.range(1500 * 300).selectExpr(
        "'product ' || (id DIV 300) AS trigger",
        "string(id * 7 % 6000) AS product_id",
        "hash(id) AS score",
    )
    candidate_dfs = recommend.fetch_candidates(
        owned_df, number_rows_within_group(rules_df, "trigger", "score"), 10
    )
    assert 30_000 <= sum(df.count() for df in candidate_dfs) < 60_000


@pytest.mark.parametrize(("popularity", "met"), [(0.9, 20), (0.1, 200)])
def test_owned_product_rules_are_fetched_once_and_pruned_by_score(
    spark, popularity, met
):
    owned_df = spark.range(200).selectExpr(
        "'big' AS customer_id", "string(id) AS product_id"
    )
    owned_rules_df = spark.range(200 * 200).selectExpr(
        "'product ' || (id DIV 200) AS trigger",
        "string(id % 200) AS product_id",
        "0.5D AS score",
    )
    popularity_rules_df = spark.range(200, 210).selectExpr(
        "'anyone'", "string(id)", f"{popularity}D"
    )
    ranked_df = number_rows_within_group(
        owned_rules_df.union(popularity_rules_df), "trigger", "product_id"
    )
    candidate_dfs = recommend.fetch_candidates(owned_df, ranked_df, 10)
    assert sum(df.count() for df in candidate_dfs) == 200 * met + 10


def test_top_unowned_products_match_brute_force(spark):
    rng = random.Random(3)
    owned = [
        (f"c{size}", f"p{n}")
        for size in (1, 5, 30, 57)
        for n in rng.sample(range(60), size)
    ]
    rules = [
        (f"product p{a}", f"p{b}", float(rng.randrange(500)))
        for a in range(60)
        for b in range(60)
    ]
    expected = []
    for customer in dict(owned):
        purchased = {product for owner, product in owned if owner == customer}
        candidates = sorted(
            (-score, b)
            for a, b, score in rules
            if a[8:] in purchased and b not in purchased
        )
        top_products = list(dict.fromkeys(product for _, product in candidates))[:2]
        expected += [
            (customer, position, product)
            for position, product in enumerate(top_products, 1)
        ]
    actual_df = recommend.recommend_top_unowned(
        spark.createDataFrame(owned, "customer_id string, product_id string"),
        spark.createDataFrame(rules, "trigger string, product_id string, score double"),
        count=2,
    )
    assert_same_rows(collect_rows(actual_df.drop("score")), expected)


def test_recommends_all_unowned_products_when_fewer_than_limit(spark):
    rows = [("big", f"p{n:03}") for n in range(97)] + [
        ("small", f"p{n:03}") for n in (97, 98, 99)
    ]
    owned_df = spark.createDataFrame(rows, "customer_id string, product_id string")
    recommendations = defaultdict(list)
    for row in sorted(
        recommend.recommend_top_unowned(
            owned_df, recommend.build_popularity_rules(owned_df), 10
        ).collect()
    ):
        recommendations[row.customer_id].append(int(row.product_id[1:]))
    assert recommendations == {"big": [97, 98, 99], "small": list(range(10))}


@pytest.mark.parametrize(
    ("model", "cutoff"),
    [
        (orders.predict_late_delivery, CUTOFF),
        (orders.predict_late_delivery, date(2000, 1, 1)),
        (orders.predict_delivery_days, CUTOFF),
        (orders.predict_delivery_days, date(2000, 1, 1)),
        (orders.predict_low_review, CUTOFF),
        (customers.predict_repeat_purchase, date(2016, 3, 1)),
    ],
)
def test_scores_are_finite_with_edge_cases_or_no_training_data(
    spark, awkward_dir, folder, model, cutoff
):
    scored_df = model(build_star_view(spark, awkward_dir), cutoff, folder)
    scores = np.array([row[-1] for row in scored_df.collect()])
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize(
    "job",
    [
        queries.predict_low_review,
        queries.predict_repeat_purchase,
        queries.cluster_customers,
        queries.recommend_products,
        queries.adjusted_seller_delivery,
        copurchase_groups,
    ],
)
def test_empty_exports_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
