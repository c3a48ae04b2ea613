"""Compare the Chosen Path join with brute-force pairwise Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import jaccard_join
from martwright.llm.chosen_path import MIN_DEPTH, NUM_MINHASHES, ChosenPathSearch
from martwright.llm.jaccard_join import deduplicate_by_class, link_similar_texts
from martwright.llm.links import union_sets
from tests.llm.support import (
    replace_random_words,
    make_df,
    random_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, reference_components, collect_rows


def brute_force(texts):
    shingle_sets = [get_shingles(text, 5) for text in texts]
    adjacency = [
        [i for i, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    components = reference_components(
        [(a, b) for a, neighbours in enumerate(adjacency) for b in neighbours]
    )
    return [
        (
            doc_id,
            min(components[doc_id]),
            len(neighbours) - 1,
            doc_id == min(components[doc_id]),
        )
        for doc_id, neighbours in enumerate(adjacency)
    ]


def corpus():
    originals = [random_text(seed, 120) for seed in range(60)]
    near_threshold = [
        replace_random_words(text, i, 1 + i % 4) for i, text in enumerate(originals)
    ]
    dense_cluster = [
        replace_random_words(originals[0], 100 + i, 1 + i % 3) for i in range(70)
    ]
    shared_prefix_texts = [
        f"{random_text(500, 90)} {random_text(600 + i, 30)}" for i in range(60)
    ]
    sliding_windows = [
        " ".join(random_text(700, 400).split()[i : i + 100]) for i in range(0, 300, 8)
    ]
    exactly_at_threshold = [random_text(800, 44), random_text(800, 54)]
    distinct_texts = (
        originals
        + near_threshold
        + dense_cluster
        + shared_prefix_texts
        + sliding_windows
    )
    return distinct_texts + exactly_at_threshold + originals[:5] * 3


@pytest.mark.parametrize(
    "limits", [{}, {"bucket_rows": 30, "block_bytes": 80_000}], ids=["whole", "split"]
)
def test_links_and_classes_match_brute_force(spark, limits):
    texts = corpus()
    linked_df = link_similar_texts(make_df(spark, list(enumerate(texts))), **limits)
    assert_same_rows(collect_rows(linked_df.drop("digest")), brute_force(texts))


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    # Each text has 200 shared words and one unique word.
    near_duplicates_df = spark.range(5000).selectExpr(
        "id AS doc_id", f"'{random_text(0, 200)} ' || id AS text"
    )
    monkeypatch.setattr(
        jaccard_join, "Tally", lambda tile: pytest.fail("compared a tile")
    )
    linked_df = link_similar_texts(near_duplicates_df, bucket_rows=500)
    assert collect_rows(linked_df.groupBy("class_id", "n_links").count()) == [
        (0, 4999, 5000)
    ]


def test_handles_edge_case_rows_and_keeps_one_row_per_class(spark):
    long_text = random_text(1, 60_000)
    text = random_text(2, 200)
    expected = {
        (1, None): (1, 1),
        (2, ""): (1, 1),
        (3, "?!"): (3, 0),
        (4, "Two words"): (4, 1),
        (5, "two, WORDS."): (4, 1),
        (6, "two words more"): (6, 0),
        (None, long_text): (8, 1),
        (8, replace_random_words(long_text, 0, 50)): (8, 1),
        (None, "no id"): (None, 0),
        (9, text): (9, 2),
        (9, replace_random_words(text, 0, 1)): (9, 2),
        (9, "same id"): (9, 0),
    }
    rows = [*expected, (9, text)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "digest", "node", "kept", "class_id"
    )
    linked_df = link_similar_texts(docs_df)
    classes = collect_rows(linked_df.select("doc_id", "class_id", "n_links"))
    assert_same_rows(classes, [(row[0], *expected[row]) for row in rows])
    deduplicated_df = deduplicate_by_class(docs_df, linked_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "kept")),
        [(doc_id, "extra") for doc_id in (1, 3, 4, 6, 8, None, 9, 9)],
    )


def test_empty_table(spark):
    docs_df = make_df(spark, [])
    assert deduplicate_by_class(docs_df, link_similar_texts(docs_df)).isEmpty()


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathSearch(0.8, 0.9).runs
        < ChosenPathSearch(0.8, 0.99).runs
        < ChosenPathSearch(0.8, 0.9999).runs
    )


def test_pairs_at_threshold_share_an_initial_bucket():
    texts = pa.array(
        [random_text(seed, num_words) for seed in range(500) for num_words in (84, 104)]
    )
    paths = ChosenPathSearch(0.8, 0.999).embed(texts, 5).field("paths").to_pylist()
    assert all(set(a) & set(b) for a, b in zip(paths[::2], paths[1::2]))


def test_recursive_search_finds_similar_pairs_in_large_low_similarity_buckets():
    search = ChosenPathSearch(0.8, 0.999)
    rng = np.random.default_rng(0)

    def perturb(sketches, fraction):
        return np.where(
            rng.random(sketches.shape) < fraction,
            rng.integers(256, size=sketches.shape),
            sketches,
        )

    base_sketches = perturb(np.zeros((400, NUM_MINHASHES)), 0.4)
    sketches = np.vstack([base_sketches, perturb(base_sketches, 0.2)]).astype(np.uint8)
    row_indices = np.tile(np.arange(800), search.runs)
    paths = np.repeat(rng.integers(2**63, size=search.runs, dtype=np.uint64), 800)
    roots = np.arange(800)
    for left, right in search.candidates(
        sketches[row_indices], paths, np.full(len(row_indices), MIN_DEPTH)
    ):
        roots = union_sets(roots, row_indices[left], row_indices[right])
    assert roots.tolist() == list(range(400)) * 2
