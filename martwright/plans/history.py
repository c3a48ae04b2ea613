"""SCD Type 2 history of the address changes that the insert-only customer dimension discards."""

from pyspark.sql import DataFrame

from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.joins import broadcast_if_small
from martwright.operators.ranking import (
    number_rows,
    number_rows_within_group,
    with_neighbour,
)
from martwright.plans.dimensions import clean_address_exprs
from martwright.storage import checkpoint

# Skew threshold: the maximum number of records per customer to process in a single window task.
WINDOW_ROWS = 10_000

_ADDRESS_EXPRS = clean_address_exprs("customer")
_ARRIVAL_ORDER = ("export_date", "record_no")
_CUSTOMER_ADDRESS_STRUCT = f"struct(customer_id, {', '.join(_ADDRESS_EXPRS)})"
_ADDRESS_CHANGED = f"NOT neighbour <=> {_CUSTOMER_ADDRESS_STRUCT}"


def build_address_history(
    customers: DataFrame, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Build one version per customer and run of identical cleaned addresses, in arrival order.

    ``valid_to`` is exclusive, and null for the current version.
    """
    records = project(customers, "customer_id", *_ARRIVAL_ORDER, **_ADDRESS_EXPRS)
    record_counts = summarize(customers, "customer_id", records="count(*)")
    skewed_keys = checkpoint(record_counts.where(f"records > {window_rows}"))
    if skewed_count := skewed_keys.count():
        skewed_keys = broadcast_if_small(skewed_keys, skewed_count)
        versions = union_by_name(
            [
                _versions_by_window(
                    records.join(skewed_keys, "customer_id", "left_anti")
                ),
                _versions_by_range_sort(
                    records.join(skewed_keys, "customer_id", "left_semi")
                ),
            ]
        )
    else:
        versions = _versions_by_window(records)
    return project(
        versions,
        "customer_id",
        "int(position) AS version_no",
        *_ADDRESS_EXPRS,
        valid_from="export_date",
        valid_to="neighbour",
        is_current="neighbour IS NULL",
    )


def _versions_by_window(records: DataFrame) -> DataFrame:
    """Return each version's first record, with its ``position`` and the next version's date."""
    over_clause = (
        f"OVER (PARTITION BY customer_id ORDER BY {', '.join(_ARRIVAL_ORDER)})"
    )
    changes = derive(
        records, neighbour=f"lag({_CUSTOMER_ADDRESS_STRUCT}) {over_clause}"
    ).where(_ADDRESS_CHANGED)
    return derive(
        changes,
        position=f"row_number() {over_clause}",
        neighbour=f"lead(export_date) {over_clause}",
    )


def _versions_by_range_sort(records: DataFrame) -> DataFrame:
    """Like ``_versions_by_window``, but use two range sorts to spread a skewed key across tasks."""
    numbered = number_rows(records.distinct(), "customer_id", *_ARRIVAL_ORDER).rows
    changes = (
        with_neighbour(numbered, _CUSTOMER_ADDRESS_STRUCT, -1)
        .where(_ADDRESS_CHANGED)
        .drop("neighbour", "position")
    )
    versions = number_rows_within_group(changes, "customer_id", *_ARRIVAL_ORDER).drop(
        "group_size"
    )
    return with_neighbour(versions, "export_date", 1, within="customer_id")
