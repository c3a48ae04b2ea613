"""Compare embedding deduplication with brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from martwright.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    link_similar_vectors,
)
from martwright.llm.hnsw import NO_NODE, Graph
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import assert_same_rows, reference_components, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors, labels):
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(np.argwhere(np.triu(adjacency)).tolist())
    return [
        (
            vec_id,
            int(row.sum()) - 1,
            min(components[vec_id]),
            vec_id == min(components[vec_id]),
        )
        for vec_id, row in enumerate(adjacency)
    ]


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_links_and_components_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((500, 32)))
    noise = rng.uniform(0.02, 0.09, (200, 1)) * rng.standard_normal((200, 32))
    near_threshold = originals[:200] + noise
    dense_cluster = originals[0] + 0.04 * rng.standard_normal((120, 32))
    vectors = np.vstack(
        [originals, near_threshold, dense_cluster, *[originals[:10]] * 2], dtype="f4"
    )
    labels = (np.arange(len(vectors)) % 10 == 3).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = link_similar_vectors(
        make_df(spark, rows, EMBEDDING_SCHEMA), shard_rows=shard_rows
    )
    assert_same_rows(collect_rows(result_df), brute_force(vectors, labels))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [-1.0, 0.0], 1),
    ]
    linked_rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [3e38, 1e37], 1),
        (7, [1e-44, 0.0], 1),
    ]
    vectors_df = make_df(
        spark, [*isolated_rows, *linked_rows, (None, [1.0], 2)], EMBEDDING_SCHEMA
    )
    result_df = link_similar_vectors(
        with_conflicting_columns(vectors_df, "vector", "node", "kept", "n_links")
    )
    expected = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (7, 3, 5, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        collect_rows(result_df),
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows],
    )


def test_empty_table(spark):
    result_df = link_similar_vectors(make_df(spark, [], EMBEDDING_SCHEMA))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.fixture(scope="module")
def graph():
    return Graph.build(
        l2_normalize(np.random.default_rng(2).standard_normal((3000, 48)))
    )


def test_graph_has_expected_layers_and_finds_nearest_neighbours(graph):
    queries = l2_normalize(np.random.default_rng(3).standard_normal((200, 48)))
    nearest = (queries @ graph.vectors.T).argmax(axis=1)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert (graph.search(queries, 64)[:, 0] == nearest).mean() >= 0.9


def test_tuning_increases_beam_width_for_low_threshold_and_high_recall(graph):
    assert tune_beam_width(graph, graph.vectors, 0.5, 0.995) > INITIAL_BEAM_WIDTH


def test_tuning_returns_none_for_graph_without_edges(graph):
    edgeless_graph = Graph(
        graph.vectors, [np.full_like(layer, NO_NODE) for layer in graph.layers]
    )
    assert tune_beam_width(edgeless_graph, graph.vectors, 0.93, 0.9) is None
