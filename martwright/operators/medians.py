"""Exact medians in bounded memory.

Spark's built-in ``median`` collects every distinct value of a group in one task. These operators
avoid that, so they scale to continuous measures and to a group containing a third of all rows.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from martwright.functions.numbers import nan_to_null
from martwright.operators.frames import Keys, as_list, derive, project, summarize
from martwright.operators.ranking import number_rows_within_group

NUM_BUCKETS = 4096

# The log of the smallest positive double exceeds -745, so this bucketing preserves sort order.
_LOG_BUCKET_EXPR = (
    f"if(value = 0, 0, floor(sign(value) * (ln(abs(value)) + 745) * {NUM_BUCKETS}))"
)

Medians = dict[str, float | None]


def compute_exact_medians(
    rows: DataFrame, columns: Sequence[str], weight: str = "1"
) -> Medians:
    """Compute each column's median with a positive ``weight`` per row, ignoring nulls and NaNs.

    Each pass builds a histogram and narrows the search to the median's bucket, until it contains a
    single value. The first pass uses a log scale, which needs no bounds and resolves small integers
    immediately. Other values usually take two passes over ``rows``, and at most five.
    """
    values = _unpivot_values(rows, columns, weight=weight)
    medians: Medians = dict.fromkeys(columns)
    pending = dict.fromkeys(range(len(columns)), _LOG_BUCKET_EXPR)
    while pending:
        median_buckets = sorted(_find_median_buckets(values, pending).collect())
        pending = {}
        for measure, (lower, *upper) in groupby(
            median_buckets, lambda bucket: bucket.measure
        ):
            if upper:
                medians[columns[measure]] = lower.high / 2 + upper[0].low / 2
            elif lower.low == lower.high:
                medians[columns[measure]] = lower.low
            else:
                pending[measure] = _linear_bucket_expr(lower.low, lower.high)
    return medians


def impute_medians(rows: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Cast each named column to double and replace its nulls and NaNs with the given median."""
    imputed = {
        name: f"coalesce({nan_to_null(f'double({name})')}, {double_literal(median)})"
        for name, median in medians.items()
    }
    return derive(rows, **imputed)


def compute_group_medians(
    rows: DataFrame, group_by: Keys, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median per group, omitting groups with null keys or no values."""
    keys = as_list(group_by)
    # The tie-breaker spreads equal values across tasks; their order does not affect the median.
    values = _unpivot_values(rows, columns, *keys, tie_break="xxhash64(*)")
    median_rows = number_rows_within_group(
        values, [*keys, "measure"], "value", "tie_break"
    ).where("position IN ((group_size + 1) DIV 2, group_size DIV 2 + 1)")
    medians = {
        name: f"avg(value) FILTER (WHERE measure = {i})"
        for i, name in enumerate(columns)
    }
    return summarize(median_rows, keys, **medians)


def double_literal(value: float | None) -> str:
    """Format a Python float or None as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _unpivot_values(
    rows: DataFrame, columns: Sequence[str], *id_columns: str, **derived: str
) -> DataFrame:
    values = ", ".join(f"double({name})" for name in columns)
    exploded = project(
        rows, *id_columns, f"posexplode(array({values})) AS (measure, value)", **derived
    )
    return exploded.where("value IS NOT NULL AND NOT isnan(value)")


def _linear_bucket_expr(low: float, high: float) -> str:
    start = double_literal(low)
    end = double_literal(high)
    return (
        f"CASE WHEN value < {start} THEN -1 WHEN value > {end} THEN {NUM_BUCKETS + 1}"
        f" ELSE floor((value - {start}) / ({end} - {start}) * {NUM_BUCKETS}) END"
    )


def _find_median_buckets(
    values: DataFrame, bucket_exprs: Mapping[int, str]
) -> DataFrame:
    """Return the value ranges of the one or two buckets containing each measure's middle ranks."""
    cases = " ".join(
        f"WHEN {measure} THEN {expr}" for measure, expr in bucket_exprs.items()
    )
    bucketed = derive(values, bucket=f"CASE measure {cases} END").where(
        f"measure IN ({', '.join(map(str, bucket_exprs))})"
    )
    histogram = summarize(
        bucketed,
        ["measure", "bucket"],
        weight="sum(weight)",
        low="min(value)",
        high="max(value)",
    )
    median_buckets = derive(
        histogram,
        through="sum(weight) OVER (PARTITION BY measure ORDER BY bucket)",
        total="sum(weight) OVER (PARTITION BY measure)",
    ).where("total BETWEEN 2 * (through - weight) AND 2 * through")
    return median_buckets.select("measure", "bucket", "low", "high")
