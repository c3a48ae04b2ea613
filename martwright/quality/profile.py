"""Data profiling for the raw sources, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from martwright.functions.numbers import nan_to_null
from martwright.operators.frames import (
    create_empty_df,
    project,
    union_by_name,
    summarize,
)
from martwright.sources.exports import Exports
from martwright.sources.schemas import ARRIVAL_COLUMNS, SOURCES


def profile_sources(exports: Exports) -> DataFrame:
    """Report which of the nine sources exist, with their row, column, null and character counts."""

    def profile_source(name: str) -> DataFrame:
        if name not in exports.names:
            return exports.spark.sql(f"SELECT '{name}' AS source_name, false AS found")
        df = exports[name]
        string_columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        return summarize(
            df,
            source_name=f"'{name}'",
            found="true",
            row_count="count(*)",
            column_count=str(len(df.columns)),
            null_cells=" + ".join(
                f"count_if({column} IS NULL)" for column in df.columns
            ),
            text_chars=" + ".join(
                f"coalesce(sum(length({column})), 0)" for column in string_columns
            ),
        )

    schema = """source_name string, found boolean, row_count bigint, column_count int,
        null_cells bigint, text_chars bigint"""
    return union_by_name(
        [create_empty_df(exports.spark, schema), *map(profile_source, SOURCES)]
    )


def normalized_column_exprs(df: DataFrame) -> dict[str, str]:
    """Return column expressions mapping NaN to null and -0.0 to 0.0, excluding arrival metadata."""

    def normalize_field(field: StructField) -> str:
        is_double = isinstance(field.dataType, DoubleType)
        return nan_to_null(f"{field.name} + 0") if is_double else field.name

    return {
        field.name: normalize_field(field)
        for field in df.schema
        if field.name not in ARRIVAL_COLUMNS
    }


def profile_columns(exports: Exports) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every source column.

    All columns of all sources share one scan and one pre-aggregated shuffle of (column, value).
    """
    name_structs, unpivoted = [], []
    for source in exports.names:
        column_exprs = normalized_column_exprs(exports[source])
        string_casts = ", ".join(f"string({expr})" for expr in column_exprs.values())
        exploded = project(
            exports[source], f"posexplode(array({string_casts})) AS (place, value)"
        )
        unpivoted.append(
            project(exploded, "value", column_no=f"place + {len(name_structs)}")
        )
        name_structs += [f"struct('{source}', '{column}')" for column in column_exprs]

    value_counts = summarize(
        union_by_name(unpivoted), ["column_no", "value"], cells="count(*)"
    )
    # Add a zero-count placeholder per column so that columns of empty sources stay in the result.
    placeholders = project(
        exports.spark.range(0, len(name_structs), 1, 1), column_no="int(id)", cells="0L"
    )
    name_expr = f"array({', '.join(name_structs)})[column_no]"
    return summarize(
        union_by_name([value_counts, placeholders]),
        "column_no",
        source_name=f"{name_expr}.col1",
        column_name=f"{name_expr}.col2",
        row_count="sum(cells)",
        null_count="sum(cells) FILTER (WHERE value IS NULL)",
        distinct_count="count(value)",
    ).drop("column_no")
