"""Build duplicate classes from similar pairs without materializing the pairs as rows.

Exact duplicates are first collapsed into one *node*, which holds their count and smallest id.
A task that compares nodes emits only each node's link count and connected component, so the output
for a group of near-duplicates is linear in its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.frames import NULL_ID_SENTINEL
from martwright.operators.components import connected_components
from martwright.operators.frames import Keys, as_list, derive, project, summarize
from martwright.operators.joins import join_lookup

LINK_COUNT_SCHEMA = (
    "node long, n_links long, leader long, class_id long, is_final boolean"
)


def collapse_exact_duplicates(
    df: DataFrame, content_keys: Keys, id_col: str, **aggregations: str
) -> DataFrame:
    """Return one ``node`` per distinct content key. Node ids are stable only once materialized."""
    first_id = f"coalesce(bigint(min({id_col})), {NULL_ID_SENTINEL})"
    deduplicated = summarize(
        df, content_keys, first_id=first_id, copies="count(*)", **aggregations
    )
    return derive(deduplicated, node="monotonically_increasing_id()")


def assign_blocks(
    members: DataFrame, group_keys: Keys, block_size: int, weight_expr: str = "1"
) -> DataFrame:
    """Partition each group by the hash ``draw`` into blocks with a weight of about ``block_size``.

    Adds each row's ``block`` and its group's number of ``blocks``. Members marked ``is_core`` are
    known to link to each other; they go in separate blocks, numbered after the ``open_blocks`` that
    hold the non-core members.
    """
    block_count_expr = f"least(count_if({{0}}), ceil(sum(if({{0}}, {weight_expr}, 0)) / {block_size}))".format
    non_core_blocks = block_count_expr("NOT is_core")
    core_blocks = block_count_expr("is_core")
    counts = summarize(
        members,
        group_keys,
        open_blocks=non_core_blocks,
        blocks=f"{non_core_blocks} + {core_blocks}",
    )
    block_expr = "if(is_core, open_blocks + pmod(draw, blocks - open_blocks), pmod(draw, open_blocks))"
    return derive(join_lookup(members, counts, group_keys), block=block_expr)


def assign_tiles(members: DataFrame, group_keys: Keys) -> DataFrame:
    """Pair each non-core block with itself and every other block in its group, one ``tile`` each.

    A tile holds at most two blocks regardless of group size; a row's ``partner`` is the other block.
    """
    partner_expr = "explode(sequence(0L, if(is_core, open_blocks, blocks) - 1))"
    paired = derive(members.where("open_blocks > 0"), partner=partner_expr)
    tile_keys = [
        *as_list(group_keys),
        "least(block, partner)",
        "greatest(block, partner)",
    ]
    return derive(paired, tile=f"xxhash64({', '.join(tile_keys)})")


def count_core_links(members: DataFrame, group_keys: Keys) -> DataFrame:
    """Return ``LINK_COUNT_SCHEMA`` rows for each group's core, without enumerating its pairs."""
    core = members.where("is_core")
    totals = summarize(
        core, group_keys, everyone="sum(copies)", best="min(struct(first_id, node))"
    )
    return project(
        join_lookup(core, totals, group_keys),
        "node",
        n_links="everyone - copies",
        leader="best.node",
        class_id="best.first_id",
        is_final="false",
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked sets (union-find). ``roots`` maps each element to the smallest in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class Tally:
    """Counts links among rows with ``node``, ``first_id``, ``copies`` and ``blocks`` columns."""

    def __init__(self, members: pa.RecordBatch | pa.Table):
        columns = "node", "first_id", "copies", "blocks"
        self._nodes, self._ids, self._copies, self._blocks = (
            members[c].to_numpy() for c in columns
        )
        self._links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between row indices. Each pair must be given once, in either order."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._roots = union_sets(self._roots, left, right)

    def report(self) -> pa.RecordBatch:
        """Return a ``LINK_COUNT_SCHEMA`` row per linked member. A set's leader has its lowest id."""
        id_order = np.lexsort((self._nodes, self._ids))
        min_ranks = np.full(len(id_order), len(id_order))
        np.minimum.at(min_ranks, self._roots[id_order], np.arange(len(id_order)))
        leaders = id_order[min_ranks[self._roots]]
        columns = {
            "node": self._nodes,
            "n_links": self._links,
            "leader": self._nodes[leaders],
            "class_id": self._ids[leaders],
            "is_final": self._blocks == 1,
        }
        return pa.record_batch(columns).filter(self._links > 0)


def assign_duplicate_classes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``class_id``, ``n_links`` and the ``leads`` flag from materialized ``link_counts``."""
    # A single-block group was fully processed by one task. Only the other groups need merging.
    linked = link_counts.where("is_final").drop("is_final")
    partial_counts = link_counts.where("NOT is_final")
    if not partial_counts.isEmpty():
        node_totals = summarize(
            partial_counts,
            "node",
            n_links="sum(n_links)",
            own="min(struct(class_id, leader))",
        )
        members = join_lookup(
            node_totals,
            connected_components(partial_counts.select("node", "leader")),
            "node",
        )
        with_leaders = join_lookup(
            members, summarize(members, "component", best="min(own)"), "component"
        )
        linked = linked.unionByName(with_leaders.select("node", "n_links", "best.*"))
    return project(
        join_lookup(nodes, linked, "node", "left"),
        *nodes.columns,
        class_id=f"nullif(coalesce(class_id, first_id), {NULL_ID_SENTINEL})",
        n_links="coalesce(n_links, 0) + copies - 1",
        leads="coalesce(leader, node) = node",
    )
