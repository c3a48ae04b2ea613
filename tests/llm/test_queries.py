"""Compare job outputs on the sample corpus with plain Python reference implementations."""

from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from martwright.llm.__main__ import main
from tests.llm import test_embedding_dedup, test_repeats, test_secrets
from tests.llm.support import get_shingles, split_words
from tests.support import assert_same_rows, collect_rows


def table(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return [
        (doc_id, text or "")
        for doc_id, text in table(sample_dir, "documents", "doc_id", "text")
    ]


def test_near_duplicate_vectors(spark, sample_dir):
    _, vectors, labels = zip(
        *table(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    expected = test_embedding_dedup.brute_force(np.array(vectors), np.array(labels))
    assert_same_rows(
        collect_rows(queries.near_duplicate_vectors(spark, sample_dir)), expected
    )


def test_near_duplicate_texts(spark, sample_dir, docs):
    shingles_by_doc = {doc_id: get_shingles(text, 5) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for row in queries.near_duplicate_texts(spark, sample_dir).collect():
        doc_shingles = shingles_by_doc[row.doc_id]
        overlap_counts = Counter(
            other_id
            for shingle in doc_shingles
            for other_id in inverted_index[shingle]
            if other_id != row.doc_id
        )
        assert row.n_links == sum(
            9 * n >= 4 * (len(doc_shingles) + len(shingles_by_doc[other_id]))
            for other_id, n in overlap_counts.items()
        )


def test_secret_findings_via_cli(spark, sample_dir, docs, tmp_path):
    main(["secret_findings", sample_dir, f"{tmp_path}/found"])
    expected = []
    for doc_id, text in docs:
        findings = test_secrets.brute_force(text)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in findings]
        kind_counts = Counter(kind for kind, _, _ in findings)
        pattern_digest = digest(
            span for span in spans if not span.startswith("entropy")
        )
        pattern_counts = (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        expected.append(
            (
                doc_id,
                *pattern_counts,
                pattern_digest,
                ",".join(spans),
                kind_counts["entropy"],
            )
        )
    assert_same_rows(collect_rows(spark.read.parquet(f"{tmp_path}/found")), expected)


def test_license_findings(spark, sample_dir, docs):
    texts = dict(docs)
    for row in queries.license_findings(spark, sample_dir).collect():
        assert bool(row.n_matches) == any(
            keyword in texts[row.doc_id] for keyword in ("icense", "rights reserved")
        )


def test_repeated_passages(spark, sample_dir, docs):
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (retained_bytes, spans) in test_repeats.brute_force(docs).items()
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, sample_dir)), expected
    )


def test_token_stream(spark, sample_dir, docs, tokenizer):
    expected, start = [], 0
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(collect_rows(queries.token_stream(spark, sample_dir)), expected)


def test_benchmark_contamination(spark, sample_dir, docs):
    item_ids_by_window = defaultdict(set)
    expected = []
    for item_id, text in table(sample_dir, "benchmark", "item_id", "text"):
        for window in get_shingles(text, 10):
            item_ids_by_window[window].add(str(item_id))
    window_sizes = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest(sorted(item_ids)),
                bool(hit_positions),
            )
        )
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, sample_dir)), expected
    )


def test_document_shards(spark, sample_dir, docs):
    rows = queries.document_shards(spark, sample_dir).collect()
    expected_metadata = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode())) for doc_id, text in docs
    ]
    assert sorted(row[:3] for row in rows) == expected_metadata
    assert sorted(row.slot * queries.NUM_SHARDS + row.shard for row in rows) == list(
        range(len(docs))
    )
