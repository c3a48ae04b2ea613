"""Near-duplicate text detection: a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one node, which is sketched once.
2. The chosen-path recursion splits the nodes into buckets. Spark splits a bucket until it fits in
   one task, which keeps splitting until the sketches can be compared by brute force.
3. Candidate pairs are grouped into connected components. Only their texts are fetched, once.
4. Links are verified by exact similarity within each component, in tiles of bounded size.

There are no false positives. A link is missed only if every run misses it and no other text
connects the pair.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    octet_length,
    xxhash64,
)

from martwright.llm.arrays import as_bytes, flatten_bytes, runs
from martwright.llm.chosen_path import (
    EMBEDDING_TYPE,
    MIN_DEPTH,
    MAX_DEPTH,
    NUM_MINHASHES,
    ChosenPathSearch,
)
from martwright.llm.frames import (
    NULL_ID_SENTINEL,
    Materializer,
    map_groups,
    filter_by_keys,
    apply_text_udf,
    unused_column_name,
    materialize,
    text_digest,
    workspace,
)
from martwright.llm.links import (
    LINK_COUNT_SCHEMA,
    Tally,
    assign_duplicate_classes,
    count_core_links,
    collapse_exact_duplicates,
    assign_blocks,
    assign_tiles,
    union_sets,
)
from martwright.llm.words import Words
from martwright.operators.components import connected_components
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.joins import join_lookup

# Minimum size counted per text, so that a block's byte limit also bounds its row count.
_MIN_BYTES = 4096
_MAX_MATRIX_CELLS = 1 << 22
# Number of texts sampled from a large component to compute its consensus shingles.
_CONSENSUS_SAMPLE_SIZE = 7


def link_similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_rows: int = 20_000,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per row of ``docs`` (doc_id, text), with its duplicate class.

    ``n_links`` counts the other rows with a similarity of at least ``threshold``, ``class_id`` is
    the smallest id reachable through links, ``kept`` marks the row with that id, and ``digest``
    identifies the text. A task receives at most about two blocks, each of ``bucket_rows`` sketches
    or ``block_bytes`` of text.

    A text shorter than a shingle counts as one shingle. A text without words links only to
    identical texts, and null text is treated as empty. Null ids sort last. Duplicate rows link to
    each other and get identical results. If linked texts share the smallest id, exactly one is
    kept. Other columns are ignored.
    """
    search = ChosenPathSearch(threshold, recall)
    texts = docs.select("doc_id", "text", text_digest().alias("digest"))
    embedding = apply_text_udf(
        lambda batch: search.embed(batch, shingle_words), EMBEDDING_TYPE
    )
    with workspace(docs.sparkSession, "jaccard-join") as store:
        feature_columns = {"embedding": embedding, "bytes": octet_length("text")}
        embedded = store(texts.withColumns(feature_columns).drop("text"))
        nodes = store(
            collapse_exact_duplicates(
                embedded,
                "digest",
                "doc_id",
                embedding="first(embedding)",
                bytes="max(bytes)",
            )
        )
        components = connected_components(
            _find_candidate_links(nodes, search, bucket_rows, store)
        )
        nodes = nodes.drop("embedding")
        verifier = _ExactCheck(shingle_words, threshold)
        link_counts = _count_exact_links(
            join_lookup(components, nodes, "node"), texts, verifier, block_bytes, store
        )
        node_classes = assign_duplicate_classes(nodes, store(link_counts))
        result = project(
            join_lookup(embedded.select("doc_id", "digest"), node_classes, "digest"),
            "doc_id",
            "class_id",
            "n_links",
            kept="leads AND doc_id <=> class_id",
            digest="digest",
        )
        return materialize(result, "text-classes")


def deduplicate_by_class(docs: DataFrame, linked: DataFrame) -> DataFrame:
    """Return the row of ``docs`` that ``link_similar_texts`` keeps per class, with all columns.

    If several rows share that id and text, only one of them is returned.
    """
    duplicates = linked.where("n_links > 0")
    unique_docs = filter_by_keys(
        docs, text_digest(), duplicates.select("digest"), "left_anti"
    )
    canonical_keys = duplicates.where("kept").select(_row_key(col("digest"), "doc_id"))
    canonical_docs = filter_by_keys(
        docs, _row_key(text_digest(), "doc_id"), canonical_keys, "left_semi"
    )
    digest_col = unused_column_name(docs)
    deduplicated = canonical_docs.withColumn(digest_col, text_digest()).dropDuplicates(
        [digest_col]
    )
    return unique_docs.union(deduplicated.drop(digest_col))


def _row_key(digest: Column, id_col: str) -> Column:
    return concat(
        digest, coalesce(id_col, lit(NULL_ID_SENTINEL)).cast("string").cast("binary")
    )


def _find_candidate_links(
    nodes: DataFrame, search: ChosenPathSearch, max_rows: int, store: Materializer
) -> DataFrame:
    """Return edges that connect any two nodes that share a bucket and have similar sketches."""
    sketches = nodes.select("node", "embedding.sketch")

    def split_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        paths = batch["path"].to_numpy().view(np.uint64)
        parents, paths = search.split(
            _sketches_to_matrix(batch["sketch"]), np.arange(len(batch)), paths
        )
        return pa.record_batch(
            {"node": batch["node"].take(parents), "path": paths.view(np.int64)}
        )

    def link_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        paths = batch["tile"].to_numpy().view(np.uint64)
        depths = batch["depth"].to_numpy()
        node_ids, node_indices = np.unique(
            batch["node"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(node_ids))
        for left, right in search.candidates(
            _sketches_to_matrix(batch["sketch"]), paths, depths
        ):
            roots = union_sets(roots, node_indices[left], node_indices[right])
        yield pa.record_batch({"a": node_ids, "b": node_ids[roots]}).filter(
            node_ids != node_ids[roots]
        )

    @arrow_udf("boolean")
    def sketches_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            search.agree(_sketches_to_matrix(left), _sketches_to_matrix(right))
        )

    members = project(nodes, "node", path="explode(embedding.paths)")
    task_inputs, links = [], []
    for depth in count(MIN_DEPTH):
        bucket_sizes = store(
            summarize(members, "path", size="count(*)").where("size > 1")
        )
        bucketed = derive(
            join_lookup(join_lookup(members, bucket_sizes, "path"), sketches, "node"),
            depth=str(depth),
        )
        task_inputs.append(derive(bucketed.where(f"size <= {max_rows}"), tile="path"))
        if bucket_sizes.where(f"size > {max_rows}").isEmpty():
            break
        # As within a task, rows similar to a pivot are connected through it. Further splits would
        # not separate them, so a bucket is done as soon as its remaining rows fit in one task.
        oversized = store(bucketed.where(f"size > {max_rows}"))
        oversized = join_lookup(
            oversized,
            summarize(oversized, "path", pivot="min(struct(sketch, node))"),
            "path",
        )
        oversized = store(
            oversized.withColumn("is_core", sketches_match("sketch", "pivot.sketch"))
        )
        links.append(project(oversized.where("is_core"), a="node", b="pivot.node"))
        blocks = assign_blocks(
            derive(oversized, draw="xxhash64(node)"), "path", max_rows
        )
        is_done = f"open_blocks <= 1 OR depth = {MAX_DEPTH}"
        task_inputs.append(assign_tiles(blocks.where(is_done), "path"))
        to_split = blocks.where(f"NOT ({is_done})").select("node", "path", "sketch")
        members = store(
            to_split.mapInArrow(
                lambda batches: map(split_buckets, batches), "node long, path long"
            )
        )

    buckets = union_by_name(
        df.select("tile", "depth", "node", "sketch") for df in task_inputs
    )
    return union_by_name(
        [*links, map_groups(buckets, "tile", link_candidates, "a long, b long")]
    ).distinct()


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(as_bytes(sketches))[0].reshape(-1, NUM_MINHASHES)


def _count_exact_links(
    members: DataFrame,
    texts: DataFrame,
    verifier: "_ExactCheck",
    block_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Count the links within each component using exact Jaccard similarity.

    In a component too large for one task, the texts close to its consensus form a core whose links
    need no pairwise comparison. A tight group of near-duplicates thus takes linear time at any size.
    """
    weight_expr = f"greatest(bytes, {_MIN_BYTES})"
    component_fits = summarize(
        members, "component", fits=f"sum({weight_expr}) <= {block_bytes}"
    )
    members = store(
        derive(
            join_lookup(members, component_fits, "component"), draw="xxhash64(digest)"
        )
    )
    candidate_texts = filter_by_keys(
        texts, col("digest"), members.select("digest"), "left_semi"
    )
    with_text = members.join(
        summarize(candidate_texts, "digest", text="first(text)"), "digest"
    )
    single_tile_exprs = {
        "tile": "xxhash64(component)",
        "block": "0L",
        "partner": "0L",
        "blocks": "1L",
    }
    if members.where("NOT fits").isEmpty():
        return map_groups(
            derive(with_text, **single_tile_exprs),
            "tile",
            verifier.tally,
            LINK_COUNT_SCHEMA,
        )

    @arrow_udf("array<long>")
    def compute_consensus(samples: pa.Array) -> pa.Array:
        return pa.array(
            [verifier.consensus(sample.values) for sample in samples],
            pa.list_(pa.int64()),
        )

    @arrow_udf("boolean")
    def is_core(member_texts: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            [
                verifier.is_core(member_texts[i : i + 1], c.values)
                for i, c in enumerate(centres)
            ]
        )

    with_text = store(with_text)
    oversized = with_text.where("NOT fits")
    sample = array(
        *(
            min_by("text", xxhash64("draw", lit(seed)))
            for seed in range(_CONSENSUS_SAMPLE_SIZE)
        )
    )
    centres = store(
        oversized.groupBy("component").agg(compute_consensus(sample).alias("centre"))
    )
    flagged = join_lookup(oversized, centres, "component").withColumn(
        "is_core", is_core("text", "centre")
    )
    flagged = store(flagged.drop("centre"))
    tiled = assign_tiles(
        assign_blocks(flagged, "component", block_bytes, weight_expr), "component"
    )
    all_tiles = union_by_name(
        [derive(with_text.where("fits"), **single_tile_exprs), tiled]
    )
    link_counts = map_groups(all_tiles, "tile", verifier.tally, LINK_COUNT_SCHEMA)
    return link_counts.unionByName(count_core_links(flagged, "component"))


class _ExactCheck(NamedTuple):
    """Exact Jaccard comparison of texts, using shingles of ``width`` words."""

    width: int
    threshold: float

    def tally(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield link counts for the pairs in each tile that meet the similarity threshold."""
        counter = Tally(batch)
        block_diffs = batch["block"].to_numpy() - batch["partner"].to_numpy()
        for start, size in zip(*runs(batch["tile"].to_numpy())):
            tile_diffs = block_diffs[start : start + size]
            left = np.flatnonzero(tile_diffs <= 0)
            right = np.flatnonzero(tile_diffs >= 0)
            similarity = self._similarities(
                batch["text"].slice(start, size), left, right
            )
            is_linked = similarity >= self.threshold
            rows, columns = np.nonzero(
                is_linked if tile_diffs.any() else np.triu(is_linked, 1)
            )
            counter.add(start + left[rows], start + right[columns])
        yield counter.report()

    def consensus(self, texts: pa.Array) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts."""
        shingle_sets = [self._shingles(texts[i : i + 1]) for i in range(len(texts))]
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        return shingles[2 * doc_freqs > len(texts)]

    def is_core(self, text: pa.Array, centre: pa.Array) -> bool:
        """Return whether a text is close enough to ``centre`` to link to every other core text.

        If the centre has c shingles, two texts with a total of d missing and a extra shingles have
        a similarity of at least (c - d) / (c + a). Each may use half of the deviation that the
        threshold allows.
        """
        shingles = self._shingles(text)
        overlap = len(np.intersect1d(shingles, centre.to_numpy(), assume_unique=True))
        deviation = len(centre) - overlap + self.threshold * (len(shingles) - overlap)
        return 2 * deviation + 1e-6 < (1 - self.threshold) * len(centre)

    def _shingles(self, text: pa.Array) -> np.ndarray:
        return np.unique(Words(text).shingles_by_text(self.width)[1].view(np.int64))

    def _similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute Jaccard similarities of two lists of texts by multiplying incidence matrices."""
        text_ids, shingles = Words(texts).shingles_by_text(self.width)
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        cells = np.sort(shingle_ids * len(texts) + text_ids)
        shingle_ids, text_ids = np.divmod(cells[runs(cells)[0]], len(texts))
        set_sizes = np.bincount(text_ids, minlength=len(texts))

        doc_freqs = runs(shingle_ids)[1]
        text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        overlap = np.zeros((len(left), len(right)))
        chunk_size = max(1, _MAX_MATRIX_CELLS // len(texts))
        for start in range(0, len(doc_freqs), chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (len(texts), min(chunk_size, len(doc_freqs) - start)), np.float32
            )
            incidence[text_ids[chunk], columns[chunk] - start] = 1
            overlap += incidence[left] @ incidence[right].T
        return overlap / (set_sizes[left, None] + set_sizes[right] - overlap)
