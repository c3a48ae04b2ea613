"""Helpers for aliasing SQL expressions in projections and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Keys = str | Sequence[str]


def as_list(keys: Keys) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def alias_expressions(**columns: str) -> list[str]:
    """Alias each SQL expression with its keyword name."""
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Expressions reference the input columns, not each other."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the listed columns, followed by the named expressions."""
    return rows.selectExpr(*kept, *alias_expressions(**columns))


def summarize(rows: DataFrame, keys: Keys = (), /, **aggregates: str) -> DataFrame:
    """Compute the named aggregates per key, or as a single row if no keys are given."""
    return rows.groupBy(*as_list(keys)).agg(*map(expr, alias_expressions(**aggregates)))


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Return the rows and an Observation that collects metrics on write, without an extra pass."""
    observation = Observation()
    return (
        rows.observe(observation, *map(expr, alias_expressions(**metrics))),
        observation,
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them in one query."""
    unioned = union_by_name(totals)
    return summarize(unioned, **{name: f"max({name})" for name in unioned.columns})


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))").where(
        "false"
    )


def count_lookup_expr(counts: Mapping[str, int], key_column: str) -> str:
    """Return a SQL expression that looks up the string value of ``key_column`` in ``counts``."""
    return f"map({', '.join(f'{key!r}, {count}L' for key, count in counts.items())})[{key_column}]"
