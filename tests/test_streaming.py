"""Test that streams match their batch definitions despite batching, duplicates and restarts."""

import random
import shutil
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright.definitions import load_definition
from martwright.operators.frames import union_by_name
from martwright.sources.exports import Exports
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import UpsertTable, Table
from martwright.streaming import customers, items, orders
from martwright.streaming.feeds import read_source_stream
from martwright.warehouse import live_schema
from martwright.warehouse.loads import load_dimensions
from martwright.warehouse.store import Warehouse
from tests.samples import make_edge_case_sources, write_table
from tests.support import assert_valid_surrogate_keys, assert_matches_sql


@pytest.fixture
def exports(spark, awkward_dir):
    return Exports.from_parquet(spark, awkward_dir)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Stream each source from three shuffled, overlapping files, failing in the second batch.

    Every micro-batch compacts its tables. The failure is injected right after the second batch
    commits its first table, so the restarted stream replays a partially or fully committed batch.
    """
    original_commit = Table._commit
    second_load_counter = count()
    monkeypatch.setattr(UpsertTable, "max_parts", 1)

    def commit_and_fail_once(table, previous, *args, **kwargs):
        original_commit(table, previous, *args, **kwargs)
        if previous.load_no == 1 and next(second_load_counter) == 0:
            raise ConnectionError("made-up crash")

    def run(start_query, *sources):
        for source in sources:
            rows = make_edge_case_sources()[source]
            random.Random(1).shuffle(rows)
            Path(tmp_path / source).mkdir()
            for part in range(3):
                batch_rows = rows[part::3] + rows[:20]
                write_table(
                    tmp_path / source / f"{part}.parquet",
                    SOURCES[source].ddl,
                    batch_rows,
                )

        def read_streams():
            return [
                read_source_stream(spark, f"{tmp_path}/{name}", name, batch_bytes=1)
                for name in sources
            ]

        monkeypatch.setattr(Table, "_commit", commit_and_fail_once)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(*read_streams()).awaitTermination()
        restarted_query = start_query(*read_streams())
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


def test_customer_dimension_updates_addresses_and_preserves_surrogate_keys(
    run_roughly, warehouse, awkward_dir
):
    run_roughly(
        lambda stream_df: customers.stream_dimension(stream_df, warehouse), "customers"
    )
    table = warehouse.table(live_schema.LIVE_CUSTOMERS)
    assert_matches_sql(
        table.read().drop("customer_key"),
        load_definition("live_customers"),
        awkward_dir,
    )
    assert_valid_surrogate_keys(table.read(), "customer_key")
    key_history_df = union_by_name(table.read(before) for before in (2, 3, 4)).select(
        "customer_id", "customer_key"
    )
    assert (
        key_history_df.count()
        > key_history_df.distinct().count()
        == table.read().count()
    )


@pytest.mark.parametrize("left_behind", ["streams", "load_no=1"])
def test_stream_fails_when_table_and_checkpoint_are_out_of_sync(
    spark, warehouse, tmp_path, left_behind
):
    def ingest_customer(customer_id, destination):
        record = customer_id, None, None, None, None, 1, date(2017, 1, 1)
        write_table(
            tmp_path / "inbox" / f"{customer_id}.parquet",
            SOURCES["customers"].ddl,
            [record],
        )
        stream_df = read_source_stream(spark, f"{tmp_path}/inbox", "customers")
        customers.stream_dimension(stream_df, destination).awaitTermination()

    (tmp_path / "inbox").mkdir()
    ingest_customer("old", warehouse)
    shutil.copytree(
        warehouse.location,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(left_behind),
    )
    with pytest.raises(StreamingQueryException, match="Restore the stream's tables"):
        ingest_customer("new", Warehouse(spark, f"{tmp_path}/copy"))


def test_hourly_orders(run_roughly, warehouse, awkward_dir):
    run_roughly(
        lambda stream_df: orders.stream_hourly_orders(stream_df, warehouse), "orders"
    )
    hourly_df = warehouse.table(live_schema.HOURLY_ORDERS).read()
    assert_matches_sql(hourly_df, load_definition("hourly_orders"), awkward_dir)


def test_payment_matches(run_roughly, warehouse, awkward_dir):
    run_roughly(
        lambda *stream_dfs: orders.stream_payment_matches(*stream_dfs, warehouse),
        "orders",
        "payments",
    )
    matches_df = warehouse.table(live_schema.PAYMENT_MATCHES).read()
    assert_matches_sql(matches_df, load_definition("payment_matches"), awkward_dir)


def test_overdue_orders(run_roughly, warehouse, awkward_dir):
    run_roughly(
        lambda stream_df: orders.stream_overdue_orders(stream_df, warehouse), "orders"
    )
    assert_matches_sql(
        orders.overdue_orders(warehouse), load_definition("overdue_orders"), awkward_dir
    )
