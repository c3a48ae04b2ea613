"""Test warehouse reloads, resumed loads, refreshes, validation and publishing."""

import uuid
from dataclasses import replace
from datetime import date

import pytest
from martwright.plans.calendar import Years
from martwright.plans.star import ExportStar
from martwright.sources.tables import MergeCounts
from martwright.warehouse import loads, schema, tracking
from tests.samples import EXAMPLE_SOURCES, make_order
from tests.support import assert_valid_surrogate_keys, collect_rows


def test_dimension_load_preserves_existing_rows_and_inserts_new_ids(
    make_exports, warehouse
):
    first = make_exports(sellers=[("b", "1", "old", "x"), ("c", "1", "old", "x")])
    second = make_exports(sellers=[("b", "1", "new", "x"), ("a", "1", "new", "x")])
    insert_counts = [
        loads.load_dimension(e, warehouse, "seller") for e in (first, second, second)
    ]
    sellers_df = warehouse.read(schema.DIM_SELLERS).select(
        "seller_key", "seller_id", "seller_city"
    )
    assert insert_counts == [2, 1, 0]
    assert sorted(collect_rows(sellers_df)) == [
        (1, "b", "Old"),
        (2, "c", "Old"),
        (3, "a", "New"),
    ]


def test_duplicate_translations_do_not_duplicate_products(make_exports, warehouse):
    duplicate_translations = EXAMPLE_SOURCES["category_translation"] * 2
    exports = make_exports(
        products=EXAMPLE_SOURCES["products"],
        category_translation=duplicate_translations,
    )
    assert loads.load_dimension(exports, warehouse, "product") == 3


def test_calendar_can_be_extended(warehouse):
    assert loads.load_calendar(warehouse, Years(2016, 2016)) == 366
    assert loads.load_calendar(warehouse, Years(2016, 2017)) == 365


@pytest.mark.parametrize(
    ("reported_days", "median"), [((2, 4, 20), 4), ((2, 4, 6, 20, None), 6)]
)
def test_median_includes_all_records_of_previously_loaded_orders(
    make_exports, warehouse, reported_days, median
):
    def make_delivered_order(order_id, days):
        delivered_at = days and f"2017-01-{days + 1:02} 00:00:00"
        return make_order(order_id, "c", "2017-01-01 00:00:00", delivered_at)

    def build_exports(*item_order_ids):
        conflicting_records = [
            make_delivered_order("disputed", days) for days in reported_days
        ]
        return make_exports(
            orders=[
                *conflicting_records,
                make_delivered_order("agreed", 9),
                make_delivered_order("untimed", None),
            ],
            order_items=[
                (order_id, n, "p", "s", None, 1, 1)
                for n, order_id in enumerate(item_order_ids)
            ],
            customers=[("c", None, None, None, None)],
            products=[("p", None, 1, 1, 1, 1)],
            sellers=[("s", None, None, None)],
        )

    assert (
        loads.load_facts(build_exports("disputed", "disputed", "agreed"), warehouse)
        == 3
    )
    updated_exports = build_exports("disputed", "disputed", "agreed", "untimed")
    assert loads.load_facts(updated_exports, warehouse) == 1
    for star in (warehouse.star(), ExportStar(updated_exports)):
        days_by_order = dict(star.select("order_id", "delivery_days").collect())
        assert days_by_order == {"disputed": 2, "agreed": 9, "untimed": median}


def test_interrupted_load_resumes_and_preserves_committed_rows(worked, warehouse):
    committed_count = next(loads.load_facts_in_chunks(worked, warehouse, portions=3))
    committed_rows = set(collect_rows(warehouse.read(schema.FACT_ORDERS)))
    assert 0 < committed_count == len(committed_rows) < 5

    assert (
        sum(loads.load_facts_in_chunks(worked, warehouse, portions=2))
        == 5 - committed_count
    )
    facts_df = warehouse.read(schema.FACT_ORDERS)
    assert committed_rows < set(collect_rows(facts_df)) and facts_df.count() == 5
    assert_valid_surrogate_keys(facts_df, "order_item_key")


def test_upsert_updates_order_only_from_newer_record(make_exports, warehouse):
    def upsert(*records):
        rows = [
            (*make_order(order_id, customer_id, None), record_no, date(2017, 1, 1))
            for order_id, customer_id, record_no in records
        ]
        return tracking.upsert_orders(make_exports(orders=rows)["orders"], warehouse)

    assert upsert(("a", "first", 5), ("b", "first", 6)) == MergeCounts(2, 0)
    batch = [("a", "stale", 1), ("b", None, 9), ("c", "first", 2)]
    assert [upsert(*batch), upsert(*batch)] == [MergeCounts(1, 1), MergeCounts(0, 0)]
    current_df = (
        warehouse.table(schema.CURRENT_ORDERS).read().select("order_id", "customer_id")
    )
    assert dict(current_df.collect()) == {"a": "first", "b": None, "c": "first"}
