"""Near-duplicate embedding detection using one HNSW index per shard.

Identical vectors are deduplicated into one node. Each label's nodes are partitioned into shards of
bounded size, and each shard is indexed. Every shard is then queried with its own vectors and those
of each later shard of the label, so every pair of vectors is covered by exactly one task. That
task first measures recall against brute force and widens the beam until it meets the target.
Search results are verified in double precision, and the links are merged into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.arrays import to_list_array
from martwright.llm.frames import materialize, workspace
from martwright.llm.hnsw import BATCH_SIZE, MAX_DEGREE, NO_NODE, Graph, layer_sizes
from martwright.llm.links import (
    LINK_COUNT_SCHEMA,
    Tally,
    assign_duplicate_classes,
    collapse_exact_duplicates,
    assign_blocks,
    assign_tiles,
)
from martwright.operators.frames import derive, project
from martwright.operators.joins import join_lookup

INITIAL_BEAM_WIDTH = 16
AUDIT_SAMPLE_SIZE = 256
_NEAR_THRESHOLD_FACTOR = 0.85

_IS_COMPARABLE = """coalesce(
    label IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(vector, x -> x != 0),
    false)"""
_VECTOR_SPACE_KEYS = ["label", "dimensions"]


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    shard_rows: int = 8192,
) -> DataFrame:
    """Assign each row of ``vectors`` (vec_id, embedding, label) to a duplicate component.

    Two vectors are linked if they have the same label and dimension and a cosine similarity of at
    least ``threshold``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the rows with that id. Each search is
    validated against the target ``recall``. A label with k shards of about ``shard_rows`` rows
    requires k(k+1)/2 tasks.

    A row has no links if its label is null or its vector is null, empty or zero, or contains a
    null or non-finite element. Null ids sort last. Duplicate rows link to each other and get
    identical results. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError("threshold must be in (0, 1), and recall in (0, 1]")
    df = project(
        vectors, "vec_id", "label", vector="embedding", dimensions="size(embedding)"
    )
    valid = df.where(_IS_COMPARABLE)
    with workspace(vectors.sparkSession, "vector-dedup") as store:
        nodes = store(
            collapse_exact_duplicates(valid, [*_VECTOR_SPACE_KEYS, "vector"], "vec_id")
        )
        hashed_nodes = derive(nodes, draw="xxhash64(vector)", is_core="false")
        shards = assign_blocks(hashed_nodes, _VECTOR_SPACE_KEYS, shard_rows)
        index_schema = derive(shards, neighbours="array(0)").schema.toNullable()
        graphs = store(
            shards.groupBy(*_VECTOR_SPACE_KEYS, "block").applyInArrow(
                _build_shard_index, index_schema
            )
        )

        def search(tile: pa.Table) -> pa.Table:
            return pa.table(_search_tile(tile, threshold, recall))

        link_counts = store(
            assign_tiles(graphs, _VECTOR_SPACE_KEYS)
            .groupBy("tile")
            .applyInArrow(search, LINK_COUNT_SCHEMA)
        )
        clustered = join_lookup(
            valid,
            assign_duplicate_classes(nodes, link_counts),
            [*_VECTOR_SPACE_KEYS, "vector"],
        )
        linked = project(clustered, "vec_id", "n_links", component_id="class_id")
        invalid = df.where(f"NOT {_IS_COMPARABLE}")
        singletons = project(
            invalid, "vec_id", n_links="0L", component_id="bigint(vec_id)"
        )
        return materialize(
            derive(linked.union(singletons), kept="vec_id <=> component_id"),
            "vector-classes",
        )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, recall: float
) -> int | None:
    """Double the beam width until both recall checks pass; return None if a full scan is needed.

    One check compares a sample of the queries against brute force. Duplicates may be too rare to
    appear in a sample, so the other uses synthetic probes whose similarity to randomly chosen
    nodes is exactly the threshold.
    """
    sample = queries[:AUDIT_SAMPLE_SIZE].astype(np.float32)
    sample_truth = sample @ graph.vectors.T >= threshold
    rng = np.random.default_rng(0)
    targets = rng.integers(len(graph.vectors), size=AUDIT_SAMPLE_SIZE)
    target_vectors = graph.vectors[targets]
    orthogonal = rng.standard_normal(target_vectors.shape)
    orthogonal -= target_vectors * (orthogonal * target_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-30)
    probes = threshold * target_vectors + np.sqrt(1 - threshold**2) * orthogonal
    probe_truth = probes.astype(np.float32) @ graph.vectors.T >= threshold
    probe_truth[np.arange(len(targets)), targets] = True

    def meets_recall(
        query_vectors: np.ndarray, expected: np.ndarray, beam_width: int
    ) -> bool:
        neighbours = graph.search(query_vectors, beam_width)
        hits = (
            np.take_along_axis(expected, neighbours, axis=1) & (neighbours != NO_NODE)
        ).sum(axis=1)
        is_unsaturated = ~_is_beam_saturated(
            graph.cosines(query_vectors, neighbours), threshold
        )
        return hits[is_unsaturated].sum() >= recall * expected[is_unsaturated].sum()

    beam_width = INITIAL_BEAM_WIDTH
    while not (
        meets_recall(probes, probe_truth, beam_width)
        and meets_recall(sample, sample_truth, beam_width)
    ):
        beam_width *= 2
        if beam_width * 4 > len(graph.vectors):
            return None
    return beam_width


def _is_beam_saturated(cosines: np.ndarray, threshold: float) -> np.ndarray:
    """Return whether at least half of each beam is near or above the threshold.

    This indicates a dense cluster, where similarity gives the search little guidance and there may
    be more matches than fit in a beam. Such queries fall back to a full scan of the shard, so
    results are not truncated for large clusters.
    """
    return (cosines >= _NEAR_THRESHOLD_FACTOR * threshold).mean(axis=1) >= 0.5


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat.astype(np.float64).reshape(len(table), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _adjacency_row_nodes(num_nodes: int) -> np.ndarray:
    """Return the node index of each adjacency row, with layers stacked bottom first."""
    return np.concatenate([np.arange(size) for size in layer_sizes(num_nodes)])


def _build_shard_index(shard: pa.Table) -> pa.Table:
    """Build the shard's HNSW graph and append each node's ``neighbours`` across all layers."""
    shard = shard.sort_by([("draw", "ascending"), ("node", "ascending")])
    row_nodes = _adjacency_row_nodes(len(shard))
    order = np.argsort(row_nodes, kind="stable")
    adjacency = np.vstack(Graph.build(_normalize_vectors(shard)).layers)[order]
    neighbours = to_list_array(
        adjacency.ravel(), np.repeat(row_nodes[order], MAX_DEGREE), len(shard)
    )
    return shard.append_column("neighbours", neighbours)


def _load_graph(shard: pa.Table, vectors: np.ndarray) -> Graph:
    neighbours = (
        shard["neighbours"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, MAX_DEGREE)
    )
    adjacency = np.empty_like(neighbours)
    adjacency[np.argsort(_adjacency_row_nodes(len(shard)), kind="stable")] = neighbours
    return Graph(vectors, np.split(adjacency, np.cumsum(layer_sizes(len(shard)))[:-1]))


def _search_tile(tile: pa.Table, threshold: float, recall: float) -> pa.RecordBatch:
    """Query the first shard's graph with the tile's second shard, or with itself in a self-join."""
    tile = tile.sort_by([(name, "ascending") for name in ("block", "draw", "node")])
    tally = Tally(tile)
    vectors = _normalize_vectors(tile)
    side = tile["block"].to_numpy() - tile["partner"].to_numpy()
    index_size = int((side <= 0).sum())
    query_rows = np.flatnonzero(side >= 0)
    if not (index_size and len(query_rows)):
        return tally.report()

    graph = _load_graph(tile[:index_size], vectors[:index_size])
    needs_scan = np.zeros(len(tile), bool)
    if beam_width := tune_beam_width(graph, vectors[query_rows], threshold, recall):
        pairs = []
        for batch in _split_into_batches(query_rows):
            neighbours = graph.search(vectors[batch], beam_width)
            cosines = np.einsum("qkd,qd->qk", vectors[neighbours], vectors[batch])
            is_match = (neighbours != NO_NODE) & (cosines >= threshold)
            needs_scan[batch] = _is_beam_saturated(
                cosines * (neighbours != NO_NODE), threshold
            )
            pairs.append(
                np.column_stack([batch[np.nonzero(is_match)[0]], neighbours[is_match]])
            )
        low, high = np.unique(np.sort(np.vstack(pairs), axis=1), axis=0).T
        is_final = (low != high) & ~needs_scan[low] & ~needs_scan[high]
        tally.add(low[is_final], high[is_final])
    else:
        needs_scan[query_rows] = True

    for batch in _split_into_batches(np.flatnonzero(needs_scan)):
        # If both nodes are scanned, only the later one emits the pair, to avoid double counting.
        owns_pair = ~needs_scan[:index_size] | (np.arange(index_size) < batch[:, None])
        query_indices, node_indices = np.nonzero(
            owns_pair & (vectors[batch] @ vectors[:index_size].T >= threshold)
        )
        tally.add(batch[query_indices], node_indices)
    return tally.report()


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + BATCH_SIZE] for start in range(0, len(rows), BATCH_SIZE)
    ]
