"""Connected components by local contraction.

Implements the algorithm of Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions" (2018). Each iteration rehashes the nodes and merges each into the lowest-hash node
within two hops. This removes a constant fraction of the nodes and collapses a hub's neighbours at
once, so the iteration count is at most logarithmic in component size and the edge count never grows.
"""

from itertools import count

from pyspark.sql import DataFrame

from martwright.operators.frames import project, summarize
from martwright.operators.joins import join_lookup
from martwright.storage import checkpoint, save, temporary_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (a, b) edges, using a member as the component ID."""
    # Write each iteration to a table. A checkpoint would retain Spark's size estimate, which the
    # joins multiply on every iteration until planning takes longer than execution.
    with temporary_folder(input_edges.sparkSession, "components") as folder:
        edges, merges = save(input_edges.toDF("a", "b"), folder, "links"), []
        for seed in count():
            merges.append(
                save(_min_hash_within_two_hops(edges, seed), folder, f"merges-{seed}")
            )
            edges = save(_contract_edges(edges, merges[-1]), folder, f"edges-{seed}")
            if edges.isEmpty():
                return checkpoint(_resolve_merges(merges))


def _min_hash_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = project(edges, "stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
    one_hop = summarize(adjacency, "node", best=f"min_by(near, xxhash64({seed}, near))")
    two_hop = join_lookup(adjacency, one_hop.toDF("near", "best"), "near")
    return summarize(two_hop, "node", component=f"min_by(best, xxhash64({seed}, best))")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_lookup(
            edges, mapping.toDF(endpoint, f"merged_{endpoint}"), endpoint
        )
    cross_edges = edges.where("merged_a != merged_b")
    endpoints = "merged_a, merged_b"
    return project(
        cross_edges, a=f"least({endpoints})", b=f"greatest({endpoints})"
    ).distinct()


def _resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve each node's final component, in reverse so large early merges are joined once."""
    labels = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = join_lookup(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = project(joined, "node", component="coalesce(final, component)")
    return labels
