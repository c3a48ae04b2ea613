"""Deduplication by key and top-N selection.

Deduplication uses aggregates, so partial aggregation reduces a hot key to one row per task before
the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from martwright.operators.frames import Keys, as_list, summarize


def first_per_key(
    rows: DataFrame, key: Keys, order_by: str = "record_no", **aggregates: str
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, plus ``aggregates`` over all its rows.

    Rows that tie on ``order_by`` must be exact duplicates.
    """
    return _select_per_key(rows, key, "min_by", order_by, **aggregates)


def last_per_key(rows: DataFrame, key: Keys, order_by: str = "record_no") -> DataFrame:
    """Return each key's row with the highest ``order_by``; tied rows must be exact duplicates."""
    return _select_per_key(rows, key, "max_by", order_by)


def _select_per_key(
    rows: DataFrame, key: Keys, agg_func: str, order_by: str, **aggregates: str
) -> DataFrame:
    # Aggregate each column separately, not as a struct, to allow column pruning at the scan.
    value_columns = [name for name in rows.columns if name not in as_list(key)]
    value_aggs = {name: f"{agg_func}(`{name}`, {order_by})" for name in value_columns}
    return summarize(rows, key, **value_aggs | aggregates)


def top_rows(rows: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows in a total order, prepending a 1-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return rows.orderBy(*order_by).limit(count).select(position, "*")
