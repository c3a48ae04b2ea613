"""Correction jobs for a loaded warehouse: backfills, recovery after a restore, and restatements.

Each job updates the fact table in a single atomic load and is idempotent.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from martwright.functions.numbers import sum_money
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import join_lookup
from martwright.operators.picks import last_per_key
from martwright.plans.calendar import DEFAULT_YEARS, Years
from martwright.sources.exports import Exports
from martwright.sources.schemas import ITEM_KEY, SOURCES, WAREHOUSE_SOURCES
from martwright.storage import checkpoint
from martwright.warehouse import loads
from martwright.warehouse.refresh import refresh_gold
from martwright.warehouse.schema import (
    DIM_DATE,
    ENTITY_DIMENSIONS,
    FACT_ORDERS,
    GOLD_MONTHLY_REVENUE,
    INTERNAL_COLUMNS,
)
from martwright.warehouse.store import Warehouse
from martwright.warehouse.verify import orphan_counts, with_key_checks

log = logging.getLogger(__name__)


def backfill_years(
    exports: Exports, warehouse: Warehouse, years: Years
) -> loads.FactLoadResult:
    """Extend the date dimension, load previously excluded sales, and refresh the gold tables."""
    load_result = loads.run_fact_load(exports, warehouse, years)
    refresh_gold(warehouse)
    return load_result


def summarize_loads_by_year(
    warehouse: Warehouse, **named_loads: loads.FactLoadResult
) -> DataFrame:
    """Count the rows each successive load inserted and excluded, by purchase year (0 if unknown).

    The item count and excluded revenue come from the last load. Calendar days and gold revenue
    are read from the current warehouse state.
    """
    facts = warehouse.table(FACT_ORDERS).read()
    year_expr = "int(month_key DIV 100) AS purchase_year"
    *_, last_load = named_loads.values()
    metric_dfs = [
        project(
            last_load.by_year, "purchase_year", "left_out_revenue", item_count="cleaned"
        ),
        project(warehouse.read(DIM_DATE), purchase_year="year", calendar_days="1"),
        project(
            warehouse.read(GOLD_MONTHLY_REVENUE), "total_revenue", purchase_year="year"
        ),
    ]
    count_aggs = {}
    for name, load in named_loads.items():
        inserted_col, excluded_col = f"inserted_{name}", f"left_out_{name}"
        metric_dfs.append(
            project(
                facts.where(f"load_no = {load.load_no}"),
                year_expr,
                f"1 AS {inserted_col}",
            )
        )
        metric_dfs.append(
            project(
                load.by_year, "purchase_year", f"cleaned - with_date AS {excluded_col}"
            )
        )
        count_aggs |= {
            column: f"coalesce(sum({column}), 0)"
            for column in (inserted_col, excluded_col)
        }
    return summarize(
        union_by_name(metric_dfs),
        "purchase_year",
        item_count="sum(item_count)",
        **count_aggs,
        left_out_revenue=sum_money("left_out_revenue"),
        calendar_days="count(calendar_days)",
        gold_revenue=sum_money("total_revenue"),
    ).where("item_count > 0")


def recover_dimensions(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Repair orphan facts whose customer, product or seller row was lost in a restore.

    Missing ids are reloaded with surrogate keys that no fact uses. Each orphan key is then replaced
    with the key of that fact's id in the exports. Returns the repaired facts with their
    ``repaired_keys`` count. Raises ``LookupError`` if orphans remain, for example when their items
    are missing from the exports.
    """
    star = warehouse.star()
    facts = pack_ids(star.facts)
    key_flags = {f"{entity}_key": f"has_{entity}" for entity in ENTITY_DIMENSIONS}
    orphan_count_expr = " + ".join(
        f"int({flag} IS NULL)" for flag in key_flags.values()
    )
    # Check only the keys, so the other fact columns are shuffled once, when joined to the result.
    checked = with_key_checks(replace(star, facts=facts))
    key_checks = project(
        checked, *ITEM_KEY, *key_flags.values(), repaired_keys=orphan_count_expr
    )
    for entity, spec in ENTITY_DIMENSIONS.items():
        if not warehouse.table(spec).absent(exports[f"{entity}s"]).isEmpty():
            loads.load_dimension(exports, warehouse, entity)

    keyed_lines = loads.build_keyed_lines(exports, warehouse)
    expected_keys = project(
        keyed_lines, *ITEM_KEY, due=f"struct({', '.join(key_flags)})"
    )
    orphan_facts = facts.join(key_checks.where("repaired_keys > 0"), list(ITEM_KEY))
    repair_exprs = (
        (
            f"if({key_flags[name]}, {name}, due.{name}) AS {name}"
            if name in key_flags
            else name
        )
        for name in FACT_ORDERS.columns
    )
    changes = checkpoint(
        project(
            unpack_ids(join_lookup(orphan_facts, expected_keys, ITEM_KEY)),
            *ITEM_KEY,
            "repaired_keys",
            before=f"struct({', '.join(FACT_ORDERS.columns)})",
            after=f"struct({', '.join(repair_exprs)})",
        )
    )
    warehouse.table(FACT_ORDERS).correct(changes)
    if remaining := orphan_counts(warehouse.star()).first().orphan_facts:
        raise LookupError(
            f"{remaining} facts have orphan keys that these exports cannot repair."
        )
    return changes.drop("before", "after")


def restate_facts(
    exports: Exports, warehouse: Warehouse, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Restate the facts from the latest record of each order and item in the complete ``exports``.

    Deletes cancelled orders and applies corrections and late reviews, preserving the surrogate keys
    of the remaining facts. Before and after images of changed facts are logged with the load.
    Returns every order item stored before or after the restatement, with its ``change_type`` and
    its analyst-facing ``changed_columns``.
    """
    latest_sources = {name: exports[name] for name in WAREHOUSE_SOURCES}
    latest_sources |= {
        name: last_per_key(pack_ids(latest_sources[name]), SOURCES[name].key)
        for name in ("orders", "order_items")
    }
    table = warehouse.table(FACT_ORDERS)
    corrected_exports = Exports.from_frames(exports.spark, latest_sources)
    with loads.cleaned_lines(corrected_exports, warehouse, years) as cleaned:
        expected = _key_facts_by_item(loads.to_fact_rows(cleaned), "due")
        existing = _key_facts_by_item(table.read().drop("load_no"), "was")
        compared = unpack_ids(
            checkpoint(existing.join(expected, list(ITEM_KEY), "full"))
        )

    public_cols = sorted(set(FACT_ORDERS.columns).difference(INTERNAL_COLUMNS))
    diff_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')" for name in public_cols
    )
    compared = project(
        compared,
        *ITEM_KEY,
        before=_fact_struct_expr("was"),
        after=_fact_struct_expr("due"),
    )
    compared = derive(compared, changed_columns=f"concat_ws(',', {diff_exprs})")
    change_type = """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
        WHEN changed_columns = '' THEN 'unchanged' ELSE 'updated' END"""
    classified = derive(
        compared,
        change_type=change_type,
        changed_columns=f"if({change_type} = 'updated', changed_columns, NULL)",
    )
    table.correct(classified.where("NOT before <=> after"))
    log.info(
        "Restated the facts: %s.",
        dict(summarize(classified, "change_type", n="count(*)").collect()),
    )
    return project(
        classified,
        *ITEM_KEY,
        "change_type",
        "changed_columns",
        old_revenue="before.total_revenue",
        new_revenue="after.total_revenue",
        review_score="after.review_score",
        delivery_days="after.delivery_days",
    )


def _key_facts_by_item(facts: DataFrame, struct_col: str) -> DataFrame:
    """Select each fact's packed business key and nest its other columns in ``struct_col``."""
    non_key_cols = ", ".join(name for name in facts.columns if name not in ITEM_KEY)
    return project(
        pack_ids(facts), *ITEM_KEY, **{struct_col: f"struct({non_key_cols})"}
    )


def _fact_struct_expr(struct_col: str) -> str:
    """Return SQL that rebuilds a fact from ``struct_col``, with the surrogate key from ``was``."""
    surrogate = FACT_ORDERS.surrogate
    key_exprs = {name: name for name in ITEM_KEY} | {surrogate: f"was.{surrogate}"}
    fields = (
        f"{key_exprs.get(name, f'{struct_col}.{name}')} AS {name}"
        for name in FACT_ORDERS.columns
    )
    return f"if({struct_col} IS NULL, NULL, struct({', '.join(fields)}))"
