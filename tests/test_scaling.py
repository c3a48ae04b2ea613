"""Test the query plan properties required to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest

from martwright.definitions import load_definition
from martwright.operators.joins import has_hot_key, join_lookup
from martwright.operators.picks import first_per_key
from martwright.plans.history import build_address_history
from martwright.plans.star import ExportStar
from martwright.reports import queries as reports
from martwright.session import apply_defaults, parallel_map
from martwright.sources.exports import Exports
from martwright.storage import new_scratch_path, get_shared_dir
from martwright.warehouse.loads import load_facts
from tests.samples import make_order, write_exports
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture
def plan_of(configure, capsys):
    """Return a helper that executes a DataFrame and returns its final physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_uses_skew_join_after_aggregation(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key_expr = "if(id % 3 = 0, 0, id % 999) AS key"
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        skewed_key_expr, "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(3000).selectExpr("id % 999 AS key", "id AS record_no")
    assert "skew=true" in plan_of(
        join_lookup(skewed_df, first_per_key(lookup_df, "key"), "key")
    )
    assert "skew=true" not in plan_of(
        skewed_df.join(first_per_key(lookup_df, "key"), "key")
    )


def test_report_uses_skew_join_for_hot_seller_key(spark, tmp_path, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    source_dir = write_exports(
        tmp_path,
        orders=[make_order(f"o{n}", "c", "2017-01-01 00:00:00") for n in range(1000)],
        order_items=[
            (f"o{n % 1000}", n, f"p{n % 997}", f"s{n % 3 and n % 499}", None, 1, 0)
            for n in range(90_000)
        ],
        customers=[("c", None, None, None, None)],
        products=[(f"p{n}", None, 1, 1, 1, 1) for n in range(997)],
        sellers=[(f"s{n}", None, None, None) for n in range(499)],
    )
    totals_df = reports.running_totals(spark, source_dir)
    assert re.search(r"Join\(skew=true\) \[seller_id", plan_of(totals_df))
    assert totals_df.collect()[0].monthly_revenue == 90_000


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(spark):
    df = spark.range(3_000_000).selectExpr(
        "id % 99 AS even", "if(id % 3 = 0, 0, id) AS skewed"
    )
    assert has_hot_key(df, "skewed") and not has_hot_key(df, "even")


def test_report_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.running_totals(spark, sample_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (\S+)", plan)))
    ) == {
        "order_id",
        "order_item_id",
        "record_no",
        "order_status",
        "order_purchase_timestamp",
        "customer_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    }


def test_duplicate_records_are_weighted_without_join_fanout(spark, make_exports):
    # Joining these records directly would produce 10**20 rows, overflowing a 64-bit count.
    copies = 10_000
    exports = make_exports(
        orders=[make_order("o1", "c", "2017-01-01 00:00:00", "2017-01-08 00:00:00")]
        * copies
        + [make_order("o2", "c", "2017-01-01 00:00:00")],
        order_items=[("o1", 1, "p", "s", None, 1, 1)] * copies
        + [("o2", 1, "p", "s", None, 1, 1)],
        customers=[("c", None, None, None, None)] * copies,
        products=[("p", None, 1, 1, 1, 1)] * copies,
        sellers=[("s", None, None, None)] * copies,
    )
    lines_df = ExportStar(exports).select("order_id", "delivery_days")
    assert sorted(collect_rows(lines_df)) == [("o1", 7), ("o2", 7)]


def test_address_history_matches_sql_for_accounts_over_window_limit(
    spark, awkward_dir, many_partitions
):
    customers_df = Exports.from_parquet(spark, awkward_dir)["customers"]
    history_df = build_address_history(customers_df, window_rows=2)
    assert_matches_sql(
        history_df, load_definition("customer_address_history"), awkward_dir
    )


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "x").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_session_config(spark, configure):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configure({config_key: "false"})
    assert apply_defaults(spark).conf.get(config_key) == "false"


def test_parallel_map_preserves_order_and_propagates_job_tags(spark):
    context = spark.sparkContext
    context.addJobTag("nightly")
    results = parallel_map(spark, lambda n: (n, set(context.getJobTags())), range(12))
    context.removeJobTag("nightly")
    assert results == [(n, {"nightly"}) for n in range(12)]
