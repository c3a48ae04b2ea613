"""Compare best-fit packing with an exhaustive bin search and check invariants on edge cases."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_documents,
    pack_sequences,
)
from tests.llm.support import make_df, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LABEL = st.none() | st.integers(0, 5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), LABEL, LABEL), min_size=1, max_size=60),
    st.integers(1, 3),
)
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks, max_per_source):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidate_bins = [
            i
            for i, (used_tokens, sources, clusters) in enumerate(bins)
            if used_tokens + size <= 20
            and (source is None or sources.count(source) < max_per_source)
            and (cluster is None or cluster not in clusters)
        ]
        if not candidate_bins:
            bins.append((0, [], []))
        best_bin = max(candidate_bins, key=lambda i: bins[i][0], default=len(bins) - 1)
        used_tokens, sources, clusters = bins[best_bin]
        expected.append((best_bin, used_tokens))
        bins[best_bin] = used_tokens + size, [*sources, source], [*clusters, cluster]
    assert pack_best_fit(*zip(*chunks), 20, max_per_source) == expected


def test_packing_is_efficient_valid_and_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [
        (i, rng.randint(1, 180), rng.choice(["hot"] * 5 + list("abcdefghij")), i // 3)
        for i in range(1500)
    ]
    rows += [(None, 5, None, None)] * 4
    rows += [(-1, 2550, "a", -1), (-2, 0, "a", 1), (-3, None, "a", 1), rows[0]]
    items_df = with_conflicting_columns(
        make_df(spark, rows, ITEM_SCHEMA), "start", "position", "bin_id"
    )
    chunks = pack_sequences(items_df, capacity=100, batch_rows=800).collect()

    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(other.n_tokens for other in bins[chunk.bin_id])
        assert chunk.offset + chunk.n_tokens <= 100
        for column in ("source", "cluster"):
            assert chunk[column] is None or chunk[column] not in [
                other[column] for other in bins[chunk.bin_id]
            ]
        bins[chunk.bin_id].append(chunk)
    expected_chunks = [
        (row[0], start, min(100, row[1] - start))
        for row in rows
        for start in range(0, row[1] or 0, 100)
    ]
    assert Counter(chunk[:3] for chunk in chunks) == Counter(expected_chunks)
    assert sum(chunk.n_tokens for chunk in chunks) > 0.95 * 100 * len(bins)
    repacked_df = pack_sequences(items_df.repartition(5), capacity=100, batch_rows=800)
    assert_same_rows(collect_rows(repacked_df), list(map(tuple, chunks)))


def test_packs_by_token_count_and_puts_duplicates_in_separate_bins(
    spark, encoder, tokenizer
):
    texts = {1: None, 2: "", 3: "A copy.", 4: "A copy.", 5: random_text(1, 3000)}
    rows = [(doc_id, text, f"source {doc_id}") for doc_id, text in texts.items()]
    docs_df = make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    chunks = pack_documents(docs_df, encoder).collect()
    for doc_id, text in texts.items():
        expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (
            sum(chunk.n_tokens for chunk in chunks if chunk.doc_id == doc_id)
            == expected
        )
    assert len({chunk.bin_id for chunk in chunks if chunk.doc_id in (3, 4)}) == 2


def test_sequences_concatenate_chunk_tokens(spark, encoder, tokenizer):
    texts = {
        None: "No id.",
        1: None,
        2: "",
        3: random_text(3, 900),
        4: random_text(4, 9),
        5: random_text(4, 9),
    }
    rows = [(doc_id, text, None) for doc_id, text in texts.items()] + [
        (4, texts[4], "again")
    ] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), "ids", "cluster", "piece"
    )
    expected = defaultdict(lambda: ([], [], []))
    for chunk in (
        pack_documents(docs_df, encoder, capacity=64).orderBy("offset").collect()
    ):
        doc_tokens = [
            *tokenizer.encode(texts[chunk.doc_id] or "", add_special_tokens=False).ids,
            1,
        ]
        token_ids, doc_ids, lengths = expected[chunk.bin_id]
        token_ids += doc_tokens[chunk.start : chunk.start + chunk.n_tokens]
        doc_ids.append(chunk.doc_id)
        lengths.append(chunk.n_tokens)
    actual = {
        row.bin_id: (
            np.frombuffer(row.ids, encoder.id_type).tolist(),
            row.doc_ids,
            row.lengths,
        )
        for row in build_sequences(docs_df, encoder, end_id=1, capacity=64).collect()
    }
    assert actual == expected


def test_empty_table(spark, encoder):
    assert pack_sequences(make_df(spark, [], ITEM_SCHEMA)).isEmpty()
    assert build_sequences(
        make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), encoder, end_id=1
    ).isEmpty()
