"""The date dimension. Purchases outside its year range are excluded from the fact table."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import times
from martwright.operators.frames import project


class Years(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int

    @property
    def last_half_year(self) -> date:
        """The start date of the last six months of the range."""
        return date(self.last, 7, 1)

    def contain(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether a date or timestamp is in the range."""
        return f"year({date_expr}) BETWEEN {self.first} AND {self.last}"


DEFAULT_YEARS = Years(2016, 2018)
YEARS_SETTING = "spark.martwright.years"


def get_session_years(spark: SparkSession) -> Years:
    """Read ``YEARS_SETTING`` (e.g. '2016-2018') for queries that take only a folder argument."""
    setting = spark.conf.get(YEARS_SETTING, None)
    return Years(*map(int, setting.split("-"))) if setting else DEFAULT_YEARS


def month_partition_filter(months: Iterable[int]) -> str:
    """Return a SQL predicate that prunes the scan to the given yyyyMM partitions."""
    return f"month_key IN ({', '.join(map(str, months)) or 'NULL'})"


def date_dimension_columns(date_expr: str) -> dict[str, str]:
    """Return the date dimension's columns as SQL expressions over ``date_expr``."""
    return {
        "date_key": times.date_key(date_expr),
        "full_date": date_expr,
        "year": f"year({date_expr})",
        "month": f"month({date_expr})",
        "month_name": times.month_name(f"month({date_expr})"),
        "quarter": f"quarter({date_expr})",
        "week_of_year": times.week_of_year(date_expr),
        "day_of_month": f"day({date_expr})",
        "day_of_week": times.day_of_week(date_expr),
        "weekday_name": times.weekday_name(date_expr),
        "is_weekend": f"{times.day_of_week(date_expr)} >= 6",
    }


def build_date_dimension(
    spark: SparkSession, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Build the date dimension, with one row per day in ``years``."""
    start_date = date(years.first, 1, 1)
    end_date = date(years.last, 12, 31)
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return project(
        offsets, **date_dimension_columns(f"date_add(DATE'{start_date}', int(id))")
    )
