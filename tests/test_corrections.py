"""Tests for warehouse audits and corrections, using exports with hand-computed results."""

import shutil
from pathlib import Path

from martwright.plans.calendar import Years
from martwright.quality.audits import stage_row_counts
from martwright.warehouse import corrections, loads, schema
from tests.samples import EXAMPLE_SOURCES, make_order
from tests.support import collect_rows


def list_warehouse_files(warehouse):
    return set(Path(warehouse.location).rglob("*"))


def test_load_warns_of_out_of_range_years_and_backfill_adds_them(
    make_exports, warehouse, caplog
):
    extra_orders = [
        make_order("o7", "c1", "2019-02-01 00:00:00"),
        make_order("o8", "c1", "unknown"),
    ]
    extra_items = [("o7", 1, "p1", "s1", None, 7, 1), ("o8", 1, "p1", "s1", None, 8, 1)]
    overrides = {
        "orders": EXAMPLE_SOURCES["orders"] + extra_orders,
        "order_items": EXAMPLE_SOURCES["order_items"] + extra_items,
    }
    exports = make_exports(**EXAMPLE_SOURCES | overrides)
    initial_load = loads.run_fact_load(exports, warehouse)
    assert "Left out 1 items of purchase year 2019, worth 8.00" in caplog.text
    backfill = corrections.backfill_years(exports, warehouse, Years(2016, 2019))
    summary_df = corrections.summarize_loads_by_year(
        warehouse, first=initial_load, backfill=backfill
    )
    assert sorted(collect_rows(summary_df)) == [
        (0, 1, 0, 1, 0, 1, 9, 0, 0),
        (2017, 5, 5, 0, 0, 0, 0, 365, 462),
        (2019, 1, 0, 1, 1, 0, 0, 365, 8),
    ]
