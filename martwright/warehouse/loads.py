"""Dimension and fact table loads.

Loads are insert-only: they add rows with new business keys and never update existing rows.
Rerunning a load after a failure at any point, or on exports with additional records, therefore
never loses rows, creates duplicates or changes a key.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martwright.functions.numbers import sum_money
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import broadcast_if_small, has_hot_key
from martwright.operators.medians import impute_medians
from martwright.operators.picks import first_per_key
from martwright.operators.ranking import number_rows
from martwright.plans import lines
from martwright.plans.calendar import DEFAULT_YEARS, Years, build_date_dimension
from martwright.plans.combinations import (
    HAS_CONFLICTING_DELIVERY_DAYS,
    delivery_range_aggs,
    item_weight_agg,
    impute_delivery_days,
)
from martwright.plans.dimensions import (
    clean_address_exprs,
    format_product_attributes,
    compute_product_medians,
)
from martwright.session import parallel_map, run_concurrently
from martwright.sources.exports import Exports
from martwright.sources.schemas import ITEM_KEY
from martwright.sources.tables import InsertOnlyTable
from martwright.storage import COMPRESSION_OPTIONS, checkpoint, save, temporary_folder
from martwright.warehouse.live_schema import LIVE_FACTS
from martwright.warehouse.schema import (
    DIM_DATE,
    DIMENSIONS,
    ENTITY_DIMENSIONS,
    FACT_ORDERS,
)
from martwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DIMENSION_SOURCES = ("customers", "products", "sellers", "category_translation")

# Nothing references a fact's surrogate key, so the table can assign it with gaps and avoid a sort.
_FACT_INPUT_COLUMNS = tuple(
    name for name in FACT_ORDERS.columns if name != FACT_ORDERS.surrogate
)

# Order line columns needed to compute load metrics.
_LOAD_METRIC_COLUMNS = (*FACT_ORDERS.key_columns, "total_revenue")

# Assign facts to chunks in contiguous runs, since an order's lines only compress well together.
_MAX_RUN_LENGTH = 256
_RUNS_PER_CHUNK = 128


class FactLoadResult(NamedTuple):
    """Fact load result. ``by_year`` holds ``lines.lookup_count_aggs`` and ``left_out_revenue``."""

    load_no: int
    inserted: int
    by_year: DataFrame


def load_calendar(warehouse: Warehouse, years: Years = DEFAULT_YEARS) -> int:
    """Add missing dates in ``years`` to the date dimension and return the inserted row count."""
    table = warehouse.table(DIM_DATE)
    return _append(table, table.absent(build_date_dimension(warehouse.spark, years)))


def load_dimension(exports: Exports, warehouse: Warehouse, entity: str) -> int:
    """Insert new ids into the 'customer', 'product' or 'seller' dimension and return the count.

    Only new rows are cleaned, but missing product measures are imputed with the medians of all
    exported products.
    """
    table = warehouse.table(ENTITY_DIMENSIONS[entity])
    records = exports[f"{entity}s"].drop("customer_unique_id", "export_date")
    deduplicated = first_per_key(pack_ids(records), table.spec.key)
    if entity != "product":
        new_rows = _assign_new_surrogate_keys(deduplicated, table, warehouse)
        return _append(table, derive(new_rows, **clean_address_exprs(entity)))
    new_rows, medians = run_concurrently(
        warehouse.spark,
        lambda: _assign_new_surrogate_keys(deduplicated, table, warehouse),
        lambda: compute_product_medians(deduplicated),
    )
    return _append(
        table,
        impute_medians(
            format_product_attributes(new_rows, exports["category_translation"]),
            medians,
        ),
    )


def load_dimensions(
    exports: Exports, warehouse: Warehouse, years: Years = DEFAULT_YEARS
) -> dict[str, int]:
    """Load all four dimensions concurrently and return the inserted row count per table."""

    def load(dimension: str) -> tuple[str, int]:
        if dimension == "date":
            return DIM_DATE.name, load_calendar(warehouse, years)
        return DIMENSIONS[dimension].name, load_dimension(exports, warehouse, dimension)

    return dict(parallel_map(warehouse.spark, load, DIMENSIONS))


def load_facts(
    exports: Exports, warehouse: Warehouse, years: Years = DEFAULT_YEARS
) -> int:
    """Load the dimensions, then atomically insert the new facts and return their count."""
    return run_fact_load(exports, warehouse, years).inserted


def run_fact_load(
    exports: Exports, warehouse: Warehouse, years: Years = DEFAULT_YEARS
) -> FactLoadResult:
    """Run the same load as ``load_facts``, also returning metrics on excluded rows."""
    with cleaned_lines(exports, warehouse, years, stored_in_full=False) as cleaned:
        return insert_facts(cleaned, warehouse)


def load_facts_in_chunks(
    exports: Exports, warehouse: Warehouse, portions: int, years: Years = DEFAULT_YEARS
) -> Iterator[int]:
    """Like ``load_facts``, but commit in chunks, yielding each row count after its commit.

    Use this for loads too long to risk in one commit: after an interruption, the next run keeps
    the committed chunks.
    """
    spark = warehouse.spark
    table = warehouse.table(FACT_ORDERS)
    with temporary_folder(spark, "facts") as staging_dir:
        with cleaned_lines(exports, warehouse, years, stored_in_full=False) as cleaned:
            _count_lookups(cleaned)
            new_facts = _filter_new_facts(cleaned, table)
            run_length = min(
                _MAX_RUN_LENGTH, 1 + new_facts.count() // (portions * _RUNS_PER_CHUNK)
            )
            new_facts = derive(
                new_facts,
                portion=f"(monotonically_increasing_id() DIV {run_length}) % {portions}",
            )
            new_facts.write.partitionBy("portion").parquet(
                staging_dir, **COMPRESSION_OPTIONS
            )
        staged = spark.read.schema(new_facts.schema).parquet(staging_dir)
        for chunk_id in range(portions):
            yield _append(table, staged.where(f"portion = {chunk_id}"))


@contextmanager
def cleaned_lines(
    exports: Exports, warehouse: Warehouse, years: Years, stored_in_full: bool = True
) -> Iterator[DataFrame]:
    """Load the dimensions, then yield cleaned order lines for all years with their dimension keys.

    Items are joined once. The lines stay materialized until the context exits and are reused for
    the delivery median, load metrics and facts. Their ``order_id`` is packed. If ``stored_in_full``
    is false, lines flagged ``is_stored`` retain only the values needed for the median and metrics.
    """
    load_dimensions(exports, warehouse, years)
    flagged_lines = _build_flagged_lines(exports, warehouse)
    if not stored_in_full:
        detail_cols = (
            name for name in _FACT_INPUT_COLUMNS if name not in _LOAD_METRIC_COLUMNS
        )
        nullify_exprs = {name: f"if(is_stored, NULL, {name})" for name in detail_cols}
        nullify_exprs["order_id"] = (
            f"if(NOT is_stored OR {HAS_CONFLICTING_DELIVERY_DAYS}, order_id, NULL)"
        )
        flagged_lines = derive(flagged_lines, **nullify_exprs)
    with temporary_folder(warehouse.spark, "lines") as temp_dir:
        yield impute_delivery_days(
            exports.packed(),
            save(flagged_lines, temp_dir, "lines", **COMPRESSION_OPTIONS),
        )


def to_fact_rows(cleaned: DataFrame) -> DataFrame:
    """Select the fact columns from cleaned lines that have all their dimension keys."""
    return unpack_ids(
        cleaned.where(lines.has_dimension_keys()).select(*_FACT_INPUT_COLUMNS)
    )


def insert_facts(cleaned: DataFrame, warehouse: Warehouse) -> FactLoadResult:
    """Insert new facts from the cleaned lines and warn about lines missing a dimension key."""
    table = warehouse.table(FACT_ORDERS)
    load_no = table.next_load()
    inserted, by_year = run_concurrently(
        warehouse.spark,
        lambda: _append(table, _filter_new_facts(cleaned, table)),
        lambda: _count_lookups(cleaned),
    )
    return FactLoadResult(load_no, inserted, by_year)


def read_dimension_keys(warehouse: Warehouse, entity: str) -> DataFrame:
    """Read a dimension's mapping of business keys to surrogate keys."""
    dimension = warehouse.table(ENTITY_DIMENSIONS[entity]).read()
    return dimension.selectExpr(f"{entity}_id", f"{entity}_key")


def build_keyed_orders(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Build order-level fact columns for delivered orders purchased on a date in ``dim_date``."""
    calendar = broadcast(warehouse.table(DIM_DATE).read())
    orders = _orders(
        exports.packed(), pack_ids(read_dimension_keys(warehouse, "customer"))
    )
    return unpack_ids(orders.join(calendar, "date_key", "semi"))


def build_keyed_lines(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Return lines matching a stored customer, product and seller, with keys and packed ids."""
    packed = exports.packed()
    customers, products, sellers = (
        pack_ids(read_dimension_keys(warehouse, entity)) for entity in ENTITY_DIMENSIONS
    )
    items = lines.filter_matched_items(packed["order_items"], products, sellers)
    return lines.get_first_order_lines(
        items, lines.get_delivered_orders(packed["orders"], customers)
    )


def _build_flagged_lines(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Build order lines with dimension keys and weights, before imputing missing delivery days.

    Existing fact keys are unioned with the items before the final join, so ``is_stored`` is
    computed without an extra shuffle.
    """
    spark = warehouse.spark
    packed = exports.packed()
    delivery_aggs = delivery_range_aggs()
    build_lookup = partial(_build_id_lookup, exports, warehouse)
    customers, products, sellers = parallel_map(spark, build_lookup, ENTITY_DIMENSIONS)
    # Spark greatly overestimates the size of packed ids. Use the max key to bound the seller count.
    max_sellers = warehouse.table(ENTITY_DIMENSIONS["seller"]).highest("seller_key")
    records = packed["order_items"]
    calendar = warehouse.read(DIM_DATE)
    existing_keys = pack_ids(
        project(warehouse.table(FACT_ORDERS).read(), *ITEM_KEY, is_fact="true")
    )
    items, orders, skewed = run_concurrently(
        spark,
        lambda: lines.filter_matched_items(
            records, products, broadcast_if_small(sellers, max_sellers)
        ),
        lambda: lines.with_date_key(
            _orders(packed, customers, **delivery_aggs), calendar
        ),
        lambda: has_hot_key(union_by_name([records, existing_keys]), "order_id"),
    )
    flagged_lines = lines.get_first_order_lines(
        union_by_name([items, existing_keys]),
        orders,
        skewed=skewed,
        **item_weight_agg(),
        is_stored="bool_or(is_fact IS NOT NULL)",
        is_exported="bool_or(is_fact IS NULL)",
    )
    output_cols = (
        *_FACT_INPUT_COLUMNS,
        "purchase_year",
        "item_weight",
        *delivery_aggs,
        "is_stored",
    )
    return flagged_lines.where("is_exported").selectExpr(*output_cols)


def _build_id_lookup(exports: Exports, warehouse: Warehouse, entity: str) -> DataFrame:
    """Map each exported or stored id (packed) to its export record count and any surrogate key."""
    exported_ids = project(exports[f"{entity}s"], f"{entity}_id", is_delivered="true")
    aggs = {
        f"{entity}_key": f"max({entity}_key)",
        f"{entity}_records": "count(is_delivered)",
    }
    all_ids = pack_ids(
        union_by_name([exported_ids, read_dimension_keys(warehouse, entity)])
    )
    return summarize(all_ids, f"{entity}_id", **aggs)


def _filter_new_facts(cleaned: DataFrame, table: InsertOnlyTable) -> DataFrame:
    if "is_stored" in cleaned.columns:
        return to_fact_rows(cleaned.where("NOT is_stored"))
    return table.absent(to_fact_rows(cleaned))


def _orders(exports: Exports, customers: DataFrame, **aggs: str) -> DataFrame:
    orders = lines.get_delivered_orders(exports["orders"], customers, **aggs)
    orders = lines.with_largest_payment(
        lines.with_latest_review(orders, exports["reviews"]), exports["payments"]
    )
    return lines.conform_to_fact_schema(orders)


def _assign_new_surrogate_keys(
    df: DataFrame, table: InsertOnlyTable, warehouse: Warehouse
) -> DataFrame:
    """Assign surrogate keys to new rows in id order, so the same exports always give the same keys.

    A dimension restored from an older backup may lack keys that facts still reference, so new keys
    start above those too. Input ids are packed; they are sorted and returned as strings.
    """
    key_col = table.spec.surrogate
    fact_tables = map(warehouse.table, (FACT_ORDERS, LIVE_FACTS))
    max_key = max(tbl.highest(key_col) for tbl in (table, *fact_tables))
    new_rows = df.join(pack_ids(table.read()), list(table.spec.key), "left_anti")
    numbered = number_rows(unpack_ids(new_rows), *table.spec.key).rows
    return derive(numbered, **{key_col: f"position + {max_key}"})


def _count_lookups(cleaned: DataFrame) -> DataFrame:
    count_aggs = lines.lookup_count_aggs()
    by_year = checkpoint(
        summarize(
            derive(cleaned, purchase_year="coalesce(purchase_year, 0)"),
            "purchase_year",
            **count_aggs,
            left_out_revenue=sum_money(
                f"if({lines.has_dimension_keys()}, NULL, total_revenue)"
            ),
        )
    )
    year_rows = by_year.collect()
    totals = [sum(row[name] for row in year_rows) for name in count_aggs]
    for dimension, (before, after) in zip(lines.KEY_LOOKUPS, pairwise(totals)):
        log.info("The %s_key lookup keeps %d of %d rows.", dimension, after, before)
    for row in sorted(year_rows):
        if excluded_count := row.cleaned - row.with_date:
            log.warning(
                "Left out %d items of purchase year %s, worth %s, as a dimension lacks their row.",
                excluded_count,
                row.purchase_year or "unknown",
                row.left_out_revenue,
            )
    return by_year


def _append(table: InsertOnlyTable, df: DataFrame) -> int:
    inserted = table.append(df)
    log.info("Inserted %d rows into %s.", inserted, table.spec.name)
    return inserted
