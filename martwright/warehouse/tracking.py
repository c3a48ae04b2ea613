"""Track the order and address changes that the insert-only star schema ignores."""

import logging

from pyspark.sql import DataFrame

from martwright.operators.frames import derive, project
from martwright.plans.history import build_address_history
from martwright.plans.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    get_current_orders,
)
from martwright.sources.tables import MergeCounts, UpsertTable
from martwright.warehouse.schema import ADDRESS_HISTORY, CURRENT_ORDERS
from martwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def get_order_changes(
    records: DataFrame, table: UpsertTable, load_no: int
) -> DataFrame:
    """Return orders that are new or have a later record than the one stored before this load."""
    latest = derive(
        get_current_orders(records),
        purchase_timestamp=PURCHASED_AT,
        delivered_timestamp=DELIVERED_AT,
        estimated_timestamp=ESTIMATED_DELIVERY_AT,
    )
    existing = table.read(before=load_no, keys=records.select("order_id"))
    return table.changes(latest, existing, "record_no > previous.record_no")


def upsert_orders(records: DataFrame, warehouse: Warehouse) -> MergeCounts:
    """Upsert a batch of order records into the current orders table.

    Keeps the highest ``record_no`` per order, so batches can be replayed or arrive out of order.
    """
    table = warehouse.table(CURRENT_ORDERS)
    load_no = table.next_load()
    counts = table.merge(get_order_changes(records, table, load_no), load_no)
    log.info("Inserted %d orders and updated %d.", counts.inserted, counts.updated)
    return counts


def backfill_orders(records: DataFrame, warehouse: Warehouse) -> dict[int, MergeCounts]:
    """Upsert historical order records in one batch per export year."""
    year_rows = project(records, year="year(export_date)").distinct().collect()
    counts = {}
    for year in sorted(row.year for row in year_rows):
        year_filter = (
            f"export_date BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
        )
        counts[year] = upsert_orders(records.where(year_filter), warehouse)
    return counts


def refresh_address_history(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored address history from all customer records, and return it."""
    table = warehouse.table(ADDRESS_HISTORY)
    table.replace(build_address_history(customers))
    return table.read()
