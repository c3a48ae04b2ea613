"""Global row numbers and running totals without shuffling the table to a single partition.

Rows are range-partitioned and sorted. A row's global position is its index within its partition
plus the sizes of the preceding partitions, and only those sizes are collected to the driver.
"""

from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from martwright.operators.frames import Keys, as_list, derive, project, summarize
from martwright.operators.joins import join_lookup
from martwright.storage import checkpoint

# monotonically_increasing_id() stores the row index within the partition in its low 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"

_BLOCK_ROWS = 16384


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    size: int


def number_rows(
    rows: DataFrame, *order_by: Column | str, output_column: str = "position"
) -> NumberedRows:
    """Assign global 1-based row numbers. The sort order should not have large groups of ties."""
    partitioned = _sort_into_partitions(rows, order_by)
    sizes = dict(summarize(partitioned, "_slice", size="count(*)").collect())
    numbered = derive(
        partitioned,
        **{output_column: f"{_partition_offset_expr(sizes, 'bigint')} + _place + 1"},
    )
    return NumberedRows(numbered.drop("_slice", "_place"), sum(sizes.values()))


def number_rows_within_group(
    rows: DataFrame, group_by: Keys, *order_by: Column | str
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Unlike a window partitioned by the group, this distributes a large group across many tasks.
    """
    numbered = number_rows(rows, *as_list(group_by), *order_by).rows
    groups = summarize(
        numbered, group_by, _start="min(position)", group_size="count(*)"
    )
    ranked = derive(
        join_lookup(numbered, groups, group_by), position="position - _start + 1"
    )
    return ranked.drop("_start")


def with_neighbour(
    numbered: DataFrame, value: str, offset: int, within: Keys = ()
) -> DataFrame:
    """Add ``neighbour``, the ``value`` at ``position + offset``, like ``lag`` or ``lead``.

    The window is partitioned into blocks of positions. Boundary rows are replicated to the block
    that needs them, so window partitions stay bounded regardless of group size.
    """
    source_block, target_block = (
        f"(position - ({shift})) DIV {_BLOCK_ROWS}" for shift in (0, offset)
    )
    blocks = project(
        numbered,
        "*",
        _block=f"explode(array_distinct(array({source_block}, {target_block})))",
    )
    window = f"PARTITION BY {', '.join([*as_list(within), '_block'])} ORDER BY position"
    shifted = derive(blocks, neighbour=f"lead({value}, {offset}) OVER ({window})")
    return shifted.where(f"_block = {source_block}").drop("_block")


def running_total(rows: DataFrame, value: str, *order_by: Column | str) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total`` for a non-null decimal ``value``."""
    partitioned = _sort_into_partitions(rows, order_by)
    partition_stats = summarize(
        partitioned, "_slice", size="count(*)", total=f"sum({value})"
    )
    total_type = partition_stats.schema["total"].dataType.simpleString()
    stats_rows = partition_stats.collect()
    sizes = {row["_slice"]: row["size"] for row in stats_rows}
    totals = {row["_slice"]: row["total"] for row in stats_rows}
    local_running_total = f"sum({value}) OVER (PARTITION BY _slice ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return derive(
        partitioned,
        position=f"{_partition_offset_expr(sizes, 'bigint')} + _place + 1",
        running_total=f"{_partition_offset_expr(totals, total_type)} + {local_running_total}",
        grand_total=f"CAST('{sum(totals.values())}' AS {total_type})",
    ).drop("_slice", "_place")


def _sort_into_partitions(
    rows: DataFrame, order_by: Iterable[Column | str]
) -> DataFrame:
    # Range boundaries are sampled. Checkpointing keeps them stable, even across task retries.
    ordered = rows.orderBy(*order_by)
    return checkpoint(
        derive(ordered, _slice="spark_partition_id()", _place=_ROW_INDEX_IN_PARTITION)
    )


def _partition_offset_expr(partition_totals: dict, data_type: str) -> str:
    """Return a SQL expression for the sum of ``partition_totals`` before a row's partition."""
    totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    offsets = ",".join(map(str, accumulate(totals, initial=0)))
    return f"CAST(split('{offsets}', ',') AS array<{data_type}>)[_slice]"
