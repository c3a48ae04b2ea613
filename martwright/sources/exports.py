"""Access a batch of raw exports by source name."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.ids import pack_ids
from martwright.session import apply_defaults, parallel_map
from martwright.sources.csv_files import locate_source, read_source
from martwright.sources.schemas import SOURCES
from martwright.storage import COMPRESSION_OPTIONS

log = logging.getLogger(__name__)


class MissingSourceError(LookupError):
    """Raised when a required source is missing from the exports."""


class Exports:
    """The raw sources of one export batch. Each is loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        names: Iterable[str],
        load_source: Callable[[str], DataFrame],
    ):
        self.spark = spark
        self.names = tuple(names)
        self._open = cache(load_source)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Load sources from ``raw_<name>.parquet`` files or folders."""

        def read(name: str) -> DataFrame:
            return spark.read.schema(SOURCES[name].ddl).parquet(
                parquet_path(folder, name)
            )

        return cls(apply_defaults(spark), SOURCES, read)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, names: Collection[str] = SOURCES
    ) -> Self:
        """Load the named CSV sources from a folder, skipping missing ones with a warning."""

        def read(name: str) -> DataFrame | None:
            if paths := locate_source(spark, folder, SOURCES[name]):
                return read_source(spark, paths, SOURCES[name])
            log.warning("Source '%s' is missing from %s.", name, folder)
            return None

        loaded = zip(names, parallel_map(apply_defaults(spark), read, names))
        return cls.from_frames(
            spark, {name: df for name, df in loaded if df is not None}
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Self:
        """Wrap existing DataFrames, each of which must have its source's declared columns."""
        return cls(apply_defaults(spark), frames, frames.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return self._open(name)

    def require(self, *names: str) -> None:
        """Raise ``MissingSourceError`` listing any of the given sources that are missing."""
        if missing := [name for name in names if name not in self.names]:
            raise MissingSourceError(f"Missing source: {', '.join(missing)}.")

    def arrived(self, since: date | None = None, before: date | None = None) -> Self:
        """Filter to ``since <= export_date < before``. Sources without that date are unfiltered."""
        lower_bound = f"export_date >= DATE'{since}'" if since else "true"
        date_filter = (
            f"{lower_bound} AND export_date < DATE'{before}'" if before else lower_bound
        )
        return self._filtered(
            lambda name: date_filter if SOURCES[name].has_arrival else "true"
        )

    def identified(self) -> Self:
        """Filter out records with a null in any business key column."""
        return self._filtered(
            lambda name: " AND ".join(f"{key} IS NOT NULL" for key in SOURCES[name].key)
            or "true"
        )

    def packed(self) -> Self:
        """Return the sources with packed IDs, which can only be joined to other packed IDs."""
        return type(self)(
            self.spark, self.names, lambda name: pack_ids(self._open(name))
        )

    def staged(self, folder: str, names: Collection[str]) -> Self:
        """Stage the named sources as Parquet, so text is parsed once and later scans can prune."""

        def write(name: str) -> None:
            self[name].write.parquet(parquet_path(folder, name), **COMPRESSION_OPTIONS)

        self.require(*names)
        parallel_map(self.spark, write, names)
        return type(self)(
            self.spark, names, self.from_parquet(self.spark, folder).__getitem__
        )

    def register_views(self) -> None:
        """Register each source as the temporary view ``raw_<name>``."""
        for name in self.names:
            self[name].createOrReplaceTempView(f"raw_{name}")

    def _filtered(self, condition: Callable[[str], str]) -> Self:
        return type(self)(
            self.spark, self.names, lambda name: self[name].where(condition(name))
        )


def parquet_path(folder: str, name: str) -> str:
    """Return the path of the named source's Parquet export in ``folder``."""
    return f"{folder}/raw_{name}.parquet"
