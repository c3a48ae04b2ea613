"""Consistent hashing with bounded loads, using only DataFrame functions.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (2018). Each
shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise from its
key's hash whose shard has spare capacity. Rows are processed in ring order, so assignments follow
from the row count of each arc between two nodes. Only those counts are collected to the driver, and
their number does not grow with the data.
"""

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from martwright.llm.frames import workspace
from martwright.operators.frames import derive, project, summarize
from martwright.operators.ranking import number_rows

_RING_BITS = 62
# The ring is bucketed into 2**_CELL_BITS equal cells, which turns the arc lookup into an equi-join.
_CELL_BITS = 13
_CELL_SHIFT = _RING_BITS - _CELL_BITS


def assign_shards(
    df: DataFrame,
    key: str,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive ``slot`` number within that shard.

    Without ``slack``, shard row counts differ by at most one. Otherwise each shard holds at most
    ``ceil(mean * (1 + slack))`` rows, and fewer rows move when the number of shards changes.

    Null is treated as a regular key. Rows with equal keys are ordered by the ``tie_break`` columns
    and overflow individually, so even a hot key cannot skew the shards. Duplicate rows get separate
    slots, and existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    spark = df.sparkSession
    ring = build_hash_ring(spark, shards, virtual_nodes)
    hashed = df.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(key), 64 - _RING_BITS).alias("place"),
        struct(*tie_break, monotonically_increasing_id()).alias("turn"),
    )
    with workspace(spark, "ring") as store:
        with_arcs = store(_assign_arcs(hashed, [position for position, _ in ring]))
        arc_counts = dict(summarize(with_arcs, "arc", rows="count(*)").collect())
        numbered = number_rows(with_arcs, "place", "turn").rows

    node_shards = [shard for _, shard in ring]
    capacities = _compute_shard_capacities(sum(arc_counts.values()), shards, slack)
    allocations = _create_literal_df(
        spark,
        _allocate_slots(arc_counts, node_shards, capacities),
        "arc int, first long, last long, shard int, slot long",
    )
    assigned = numbered.join(broadcast(allocations), "arc").where(
        "position BETWEEN first AND last"
    )
    passthrough_names = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    passthrough_cols = (col("row")[name].alias(name) for name in passthrough_names)
    return assigned.select(
        *passthrough_cols, "shard", expr("slot + position - first").alias("slot")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows to a new directory as Parquet, partitioned by shard and in slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return (position, shard) per virtual node, clockwise. A shard's positions never change."""
    nodes = project(
        spark.range(shards * virtual_nodes, numPartitions=1),
        shard=f"int(id DIV {virtual_nodes})",
        replica=f"id % {virtual_nodes}",
    )
    position_expr = (
        f"shiftrightunsigned(xxhash64('ring', shard, replica), {64 - _RING_BITS})"
    )
    return sorted(map(tuple, project(nodes, position_expr, "shard").collect()))


def _assign_arcs(hashed: DataFrame, node_positions: list[int]) -> DataFrame:
    """Add the index of the ``arc`` containing each row's hash. The last arc closes the ring."""
    bounds = zip([-1, *node_positions], [*node_positions, 2**_RING_BITS - 1])
    arc_rows = ((arc, prev_end + 1, end) for arc, (prev_end, end) in enumerate(bounds))
    arcs = _create_literal_df(
        hashed.sparkSession, arc_rows, "arc int, low long, high long"
    )
    cell_sql = f"shiftright({{}}, {_CELL_SHIFT})".format
    cells = derive(
        arcs, cell=f"explode(sequence({cell_sql('low')}, {cell_sql('high')}))"
    )
    candidates = derive(hashed, cell=cell_sql("place")).join(broadcast(cells), "cell")
    return candidates.where("place BETWEEN low AND high").select(*hashed.columns, "arc")


def _compute_shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(total_rows * (1 + slack) / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def _allocate_slots(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple]:
    """Yield (arc, first position, last position, shard, first slot) per allocated row range."""
    loads = [0] * len(capacities)
    position = 1
    node_idx = 0
    for arc, remaining in sorted(arc_counts.items()):
        node_idx = max(node_idx, arc)
        while remaining:
            shard = node_shards[node_idx % len(node_shards)]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield arc, position, position + allocated - 1, shard, loads[shard]
                loads[shard] += allocated
                position += allocated
                remaining -= allocated
            else:
                node_idx += 1


def _create_literal_df(
    spark: SparkSession, rows: Iterator[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame of integer rows from a literal, so reading it needs no Python worker."""
    rows_array = from_json(
        lit(json.dumps(list(rows), separators=",:")), "array<array<long>>"
    )
    values = spark.range(1, numPartitions=1).select(explode(rows_array).alias("values"))
    fields = enumerate(field.split() for field in schema.split(","))
    return project(
        values, **{name: f"CAST(values[{i}] AS {dtype})" for i, (name, dtype) in fields}
    )
