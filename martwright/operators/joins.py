"""Skew-tolerant many-to-one joins, shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martwright.operators.frames import Keys, as_list

BROADCAST_ROWS = 1_000_000
FILTER_KEYS = 500
HOT_KEY_ROWS = 500_000

# Parquet predicate pushdown reduces longer IN lists to a min/max range check.
_KEYS_PER_LIST = 10
_ALL_PARTITIONS = 2**31 - 1
_HOT_KEY_SAMPLE_HITS = 200


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Keys,
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, tolerating skew in ``rows``.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits a
    hot key's rows across tasks, but only if both sides come directly from a shuffle. A lookup just
    grouped by the join key would reuse its partitioning and prevent that split. A no-op
    ``coalesce`` hides the partitioning from Spark, at the cost of reshuffling the smaller side.
    Pass ``skewed=False`` to skip that shuffle when ``rows`` is known not to be skewed.
    """
    keys = as_list(key)
    if how == "inner" and len(lookup.columns) == len(keys):
        how = "left_semi"
    return rows.join(lookup.coalesce(_ALL_PARTITIONS) if skewed else lookup, keys, how)


def has_hot_key(rows: DataFrame, key: Keys) -> bool:
    """Estimate by sampling whether any key has ``HOT_KEY_ROWS`` rows or more, to choose a plan."""
    min_hits = min(_HOT_KEY_SAMPLE_HITS, HOT_KEY_ROWS)
    sample = rows.select(*as_list(key)).sample(min_hits / HOT_KEY_ROWS, seed=0)
    return (
        not sample.groupBy(*sample.columns)
        .count()
        .where(f"count >= {min_hits}")
        .isEmpty()
    )


def filter_to_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose string key appears in the single-column DataFrame ``keys``.

    Up to ``FILTER_KEYS`` keys are pushed down as a filter, so scans of sorted Parquet files can
    skip non-matching pages. Larger key sets fall back to a join.
    """
    (column,) = keys.columns
    keys = keys.dropna().distinct()
    hex_keys = keys.limit(FILTER_KEYS + 1).selectExpr(f"hex({column})").collect()
    if len(hex_keys) > FILTER_KEYS:
        return join_lookup(rows, keys, column)
    literals = [f"string(X'{key}')" for (key,) in hex_keys] or ["NULL"]
    chunks = (
        literals[i : i + _KEYS_PER_LIST]
        for i in range(0, len(literals), _KEYS_PER_LIST)
    )
    row_filter, *page_filters = (
        f"{column} IN ({', '.join(values)})" for values in (literals, *chunks)
    )
    return rows.where(row_filter).where(" OR ".join(page_filters))


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return broadcast(table) if row_count <= BROADCAST_ROWS else table
