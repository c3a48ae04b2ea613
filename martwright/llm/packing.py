"""Best-fit packing of documents into training sequences, with source and duplicate constraints.

A document is split into chunks only if it is longer than a sequence. Chunks are assigned by hash to
fixed-size batches, each an unbiased sample of the corpus. Every batch is packed independently,
longest chunk first. See Ding et al., "Fewer truncations improve language modeling" (2024).
"""

from bisect import bisect_left, insort
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.frames import materialize, workspace
from martwright.llm.tokens import Encoder
from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import join_lookup
from martwright.operators.ranking import number_rows

_CLUSTER_KEY = "xxhash64(coalesce(text, ''))"


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, per_source: int = 1
) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source), treating identical texts as a duplicate cluster.

    A document's length includes one end token, so a null or empty text has length one. See
    ``pack_sequences`` for the output columns.
    """
    token_count = encoder.lengths(docs.sparkSession) + 1
    items = project(docs, "doc_id", "text", "source", cluster=_CLUSTER_KEY)
    return pack_sequences(
        items.withColumn("n_tokens", token_count).drop("text"), capacity, per_source
    )


def build_sequences(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 2048,
    per_source: int = 1,
) -> DataFrame:
    """Build tokenized training sequences with the same layout as ``pack_documents``.

    Each row has a ``bin_id``, its unpadded token ``ids`` packed as the encoder's ``id_type``, and
    its chunks' ``doc_ids`` and ``lengths``, which let a trainer mask attention between chunks. Each
    document ends in ``end_id``. Nulls and other edge cases are handled as in ``pack_documents``.
    """
    spark = docs.sparkSession
    id_bytes = encoder.id_type.itemsize
    texts = project(docs, "doc_id", "text", "source", cluster=_CLUSTER_KEY)
    # Null struct fields compare equal, so this join key also matches rows with a null id.
    chunk_key = "struct(doc_id, cluster, start)"
    with workspace(spark, "sequence-tokens") as store:
        tokenized = store(
            texts.withColumn("ids", encoder.ids(spark, end_id)).drop("text")
        )
        items = derive(tokenized, n_tokens=f"length(ids) DIV {id_bytes}")
        placements = derive(
            pack_sequences(items, capacity, per_source), piece=chunk_key
        )
        ids_expr = f"substring(ids, int(start) * {id_bytes} + 1, {capacity * id_bytes})"
        chunk_tokens = project(
            _explode_chunk_starts(items, capacity), piece=chunk_key, ids=ids_expr
        ).distinct()
        sorted_chunks = (
            "sort_array(collect_list(struct(offset, doc_id, n_tokens, ids)))"
        )
        sequences = project(
            summarize(
                join_lookup(placements, chunk_tokens, "piece"),
                "bin_id",
                pieces=sorted_chunks,
            ),
            "bin_id",
            ids="aggregate(pieces.ids, binary(''), (head, tail) -> concat(head, tail))",
            doc_ids="pieces.doc_id",
            lengths="pieces.n_tokens",
        )
        return materialize(sequences, "sequences")


def pack_sequences(
    items: DataFrame, capacity: int = 2048, per_source: int = 1, batch_rows: int = 4096
) -> DataFrame:
    """Pack ``items`` (doc_id, n_tokens, source, cluster) into bins of ``capacity`` tokens.

    A bin holds at most one chunk per duplicate cluster and ``per_source`` chunks per source. Raise
    ``per_source`` if short texts from a few sources leave bins underfilled. The result has one row
    per chunk: ``doc_id``, its ``start`` in the document, ``n_tokens``, ``source``, ``cluster``,
    ``bin_id`` (unique per bin but not consecutive), and the chunk's ``offset`` in that bin.

    A null source or cluster never conflicts. Items without a positive length are dropped. Null ids
    and duplicate rows are packed like any others. Ties are broken by a hash of the row, so the
    result does not depend on how the input is partitioned. Other columns are ignored.
    """
    if min(capacity, per_source, batch_rows) < 1:
        raise ValueError("capacity, per_source and batch_rows must be positive")
    non_empty = items.select("doc_id", "n_tokens", "source", "cluster").where(
        "n_tokens > 0"
    )
    chunk_starts = _explode_chunk_starts(non_empty, capacity)
    length_expr = f"least(n_tokens - start, {capacity}) AS n_tokens"
    chunks = project(chunk_starts, "doc_id", "start", length_expr, "source", "cluster")
    with workspace(items.sparkSession, "pieces") as store:
        hashed = store(
            derive(chunks, draw="xxhash64(*)", repeat="monotonically_increasing_id()")
        )
        numbered = number_rows(hashed, "draw", "repeat").rows.drop("draw", "repeat")

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("n_tokens", "descending"), ("position", "ascending")])
        columns = (
            batch[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bin_ids, offsets = np.array(pack_best_fit(*columns, capacity, per_source)).T
        bin_ids += batch["batch"][0].as_py() * batch_rows
        result = batch.drop_columns(["position", "batch"])
        return result.append_column("bin_id", [bin_ids]).append_column(
            "offset", [offsets]
        )

    schema = derive(chunks, bin_id="0L", offset="0L").schema.toNullable()
    batches = derive(numbered, batch=f"(position - 1) DIV {batch_rows}")
    return batches.groupBy("batch").applyInArrow(pack_batch, schema)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    per_source: int = 1,
) -> list[tuple[int, int]]:
    """Assign each chunk in order to the tightest compatible bin and return (bin, offset) pairs.

    Open bins are sorted by remaining capacity and track their sources and clusters in two bitmasks.
    Each cluster has one bit and each source ``per_source`` bits; a chunk needs a free bit in both.
    The search starts at the first bin with enough capacity and skips bins that conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    placements, bin_count = [], 0
    for size, source_mask, cluster_mask in zip(
        sizes, _assign_bitmasks(sources, per_source), _assign_bitmasks(clusters, 1)
    ):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, used_sources, used_clusters = open_bins[i]
            if source_mask & ~used_sources and not cluster_mask & used_clusters:
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = bin_count
            used_sources = 0
            used_clusters = 0
            bin_count += 1
        placements.append((bin_id, capacity - remaining))
        if remaining > size:
            free_bits = source_mask & ~used_sources
            used_sources |= free_bits & -free_bits
            insort(
                open_bins,
                (remaining - size, bin_id, used_sources, used_clusters | cluster_mask),
            )
    return placements


def _explode_chunk_starts(items: DataFrame, capacity: int) -> DataFrame:
    """Explode each item into one row per chunk, with the chunk's ``start`` offset."""
    return derive(items, start=f"explode(sequence(0L, n_tokens - 1L, {capacity}L))")


def _assign_bitmasks(values: Sequence[Hashable], width: int) -> list[int]:
    """Assign each distinct value a disjoint mask of ``width`` bits. Every null is distinct."""
    key_indices, base_mask = {}, (1 << width) - 1
    keys = (object() if value is None else value for value in values)
    return [
        base_mask << width * key_indices.setdefault(key, len(key_indices))
        for key in keys
    ]
