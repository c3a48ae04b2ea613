"""Access a warehouse by table, through the star view, or with SQL."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from martwright.operators.frames import project
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.plans.star import DIMENSION_ATTRIBUTES, CALENDAR_COLUMNS
from martwright.session import apply_defaults
from martwright.sources.tables import Kind, TableSpec
from martwright.storage import new_scratch_path
from martwright.warehouse.live_schema import LIVE_TABLES, STREAM_STATE_TABLES
from martwright.warehouse.schema import (
    DIMENSIONS,
    FACT_ORDERS,
    GOLD_TABLES,
    STAR_TABLES,
    TRACKING_TABLES,
    INTERNAL_COLUMNS,
)

_PUBLIC_TABLES = (*STAR_TABLES, *GOLD_TABLES, *TRACKING_TABLES, *LIVE_TABLES)


@dataclass(frozen=True)
class StoredStar:
    """Star view over a snapshot of the fact and dimension tables."""

    facts: DataFrame
    dimensions: Mapping[str, DataFrame]

    def select(self, *columns: str) -> DataFrame:
        """Select star view columns, joining only the dimensions they require."""
        df = self.facts
        if date_cols := {
            name: field for name, field in CALENDAR_COLUMNS.items() if name in columns
        }:
            calendar = project(self.dimensions["date"], "date_key", **date_cols)
            df = df.join(broadcast(calendar), "date_key")
        for entity, attributes in DIMENSION_ATTRIBUTES.items():
            if dimension_cols := [
                name for name in (f"{entity}_id", *attributes) if name in columns
            ]:
                join_key = f"{entity}_key"
                dimension = self.dimensions[entity].selectExpr(
                    join_key, *dimension_cols
                )
                df = pack_ids(df).join(pack_ids(dimension), join_key)
        return unpack_ids(df).selectExpr(*columns)

    def where(self, condition: str) -> Self:
        """Return a star view filtered by a condition on the fact table's columns."""
        return replace(self, facts=self.facts.where(condition))


class Warehouse:
    """Tables stored under one directory, which defaults to a new path in shared scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = apply_defaults(spark)
        self.location = location or new_scratch_path(spark, "warehouse")
        self.reports_dir = f"{self.location}/reports"

    def table(self, spec: TableSpec[Kind]) -> Kind:
        """Return the table handle that jobs use for reads and writes."""
        return spec.kind(self.spark, self.location, spec)

    def read(self, spec: TableSpec, *extra_cols: str) -> DataFrame:
        """Read an existing table's analyst-facing columns, plus the internal ``extra_cols``."""
        self.require(spec)
        df = self.table(spec).read()
        return (
            df.drop(*set(INTERNAL_COLUMNS).difference(extra_cols))
            if spec in STAR_TABLES
            else df
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the existing public tables by name.

        The fact table also includes ``month_key`` (yyyyMM); filter on it for partition pruning.
        """
        existing_specs = (spec for spec in _PUBLIC_TABLES if self.table(spec).exists())
        return {spec.name: self.read(spec, "month_key") for spec in existing_specs}

    def expired_folders(self) -> list[str]:
        """List superseded table directories that are past retention and no longer read."""
        tables = map(self.table, (*_PUBLIC_TABLES, *STREAM_STATE_TABLES))
        return [folder for table in tables for folder in table.expired_folders()]

    def require(self, *specs: TableSpec) -> None:
        """Raise if a table does not exist, so a wrong location is not mistaken for zero sales."""
        if missing := [spec.name for spec in specs if not self.table(spec).exists()]:
            raise LookupError(
                f"The warehouse at {self.location} has no {', '.join(missing)}."
            )

    def dimensions(self) -> dict[str, DataFrame]:
        """Return current snapshots of the four dimensions, by key column prefix."""
        return {name: self.table(spec).read() for name, spec in DIMENSIONS.items()}

    def star(self) -> StoredStar:
        """Return a snapshot of the star view. Loads committed later are not visible in it."""
        self.require(FACT_ORDERS)
        # Loads write dimensions before facts, so reading the facts first prevents orphan keys.
        return StoredStar(self.table(FACT_ORDERS).read(), self.dimensions())

    def register_views(self) -> None:
        """Register each existing public table as a temporary view of the same name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sql(self, query: str, parameters: dict | None = None) -> DataFrame:
        """Run a SQL query against the current tables, binding ``:name`` parameters."""
        self.register_views()
        return self.spark.sql(query, parameters)
