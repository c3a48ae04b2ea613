"""Exact substring deduplication that keeps only the first occurrence of each passage.

1. Split texts into segments and extract those whose anchor occurs more than once in the corpus.
2. Deduplicate identical segments, keeping the earliest regardless of the number of copies.
3. Build a suffix array over each anchor's distinct segments. Its LCP interval tree yields the
   maximal repeats and all their occurrences. Remove all but the earliest occurrence of each.

Hashes are only used to partition the segments; removal is decided by comparing bytes.

Texts are treated as UTF-8 bytes, and null as empty. Occurrences are ordered by id (nulls last),
then by position. Different texts with the same id are ordered by hash. Rows with the same id and
text count as one document and get the same result. Empty input produces an empty result.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from martwright.llm.arrays import (
    as_bytes,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    portions,
    runs,
    split_batches,
)
from martwright.llm.frames import (
    NULL_ID_SENTINEL,
    Materializer,
    map_groups,
    unused_column_name,
    materialize,
    expand_struct,
    workspace,
)
from martwright.llm.suffix_arrays import (
    RepeatGroups,
    Segments,
    split_into_segments,
    find_maximal_repeats,
)
from martwright.operators.frames import derive, project, union_by_name, summarize
from martwright.operators.joins import broadcast_if_small, join_lookup

_DOCUMENT_KEY = "xxhash64(doc_id, text)"
_POSITION_COLUMNS = ["document", "start"]
_SEGMENT_SCHEMA = "anchor long, doc_id long, document long, start long, bytes binary"
_OCCURRENCE_SCHEMA = (
    "repeat_id long, length long, document long, start long, shift long"
)
_REMOVAL_RESULT_TYPE = (
    "struct<kept binary, removed array<struct<start long, end long>>>"
)
# Matches Spark's xxhash64 seed so that Python workers and SQL compute the same repeat ids.
_SQL_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_COPY_BATCH_SIZE = 1 << 22


class _RepeatCandidates(NamedTuple):
    """Segments with a recurring anchor, both as per-document ``spans`` and as rows with bytes.

    ``distinct`` holds the first occurrence of each segment. Each is either ``sortable`` in a single
    task or has a hot anchor, in which case its ``windows`` are grouped individually so that SQL can
    distribute the work across many tasks.
    """

    spans: DataFrame
    segments: DataFrame
    distinct: DataFrame
    sortable: DataFrame
    windows: DataFrame


def remove_repeats(
    docs: DataFrame, min_length: int = 100, anchor_rows: int = 10_000
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte spans (start, end), and ``kept``, the remainder.

    A byte is removed if it lies in a ``min_length``-byte window that also starts earlier in
    ``docs`` (doc_id, text). A span may split a character, so ``kept`` is binary. All rows are
    preserved, and existing columns with either name are replaced. A task sorts at most
    ``anchor_rows`` segments per anchor.
    """
    with workspace(docs.sparkSession, "repeats") as store:
        candidates = _find_repeat_candidates(docs, min_length, anchor_rows, store)
        tagged_spans = union_by_name(
            [
                project(
                    candidates.distinct,
                    "document",
                    first=_pack_span("start", "length(bytes)"),
                ),
                _scan_repeats(
                    candidates.sortable,
                    min_length,
                    _emit_duplicate_spans,
                    "document long, later long",
                ),
                project(
                    candidates.windows.where("is_later"),
                    "document",
                    later=_pack_span("start + shift", "length"),
                ),
            ]
        )
        spans_by_doc = summarize(
            tagged_spans,
            "document",
            first="collect_set(first)",
            later="collect_set(later)",
        )
        # Remove duplicate segments entirely; from first occurrences, remove only repeated spans.
        removal_expr = "coalesce(concat(array_except(spans, first), later), spans)"
        annotated = candidates.spans.join(spans_by_doc, "document", "left")
        removals = materialize(
            project(annotated, "document", spans=f"sort_array({removal_expr})"),
            "repeated-spans",
        )

    removal_col = unused_column_name(docs)
    removals = removals.select(struct("*").alias(removal_col))
    joined = docs.join(
        removals, expr(_DOCUMENT_KEY) == col(removal_col)["document"], "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, _REMOVAL_RESULT_TYPE
    ).asNondeterministic()
    return expand_struct(
        joined, remove_spans_udf("text", col(removal_col)["spans"])
    ).drop(removal_col)


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, anchor_rows: int = 10_000
) -> DataFrame:
    """Return (repeat_id, length, doc_id, start) for every occurrence of every repeated passage.

    Lengths and offsets are in bytes. A passage extends as far as all its occurrences match. If it
    spans several segments, it is split where part of it has additional occurrences.
    ``remove_repeats`` removes exactly the bytes of all but the first occurrence in each group.
    """
    with workspace(docs.sparkSession, "repeats") as store:
        candidates = _find_repeat_candidates(docs, min_length, anchor_rows, store)
        inner_repeats = union_by_name(
            [
                _scan_repeats(
                    candidates.sortable,
                    min_length,
                    _emit_occurrences,
                    _OCCURRENCE_SCHEMA,
                ),
                candidates.windows,
            ]
        )
        full_segment_exprs = {
            "repeat_id": "xxhash64(bytes)",
            "length": "length(bytes)",
            "shift": "0",
        }
        by_segment = union_by_name(
            [
                join_lookup(
                    inner_repeats,
                    candidates.distinct.select(*_POSITION_COLUMNS, "bytes"),
                    _POSITION_COLUMNS,
                ),
                project(
                    candidates.distinct.where("copied"), "bytes", **full_segment_exprs
                ),
            ]
        )
        repeats = summarize(
            by_segment,
            "bytes",
            repeats=f"collect_set(struct({', '.join(full_segment_exprs)}))",
        )
        matched_segments = join_lookup(
            candidates.segments.dropDuplicates(_POSITION_COLUMNS), repeats, "bytes"
        )
        occurrences = project(
            matched_segments, "inline(repeats)", "doc_id", *_POSITION_COLUMNS
        )
        passages = _merge_adjacent_repeats(
            store(derive(occurrences, start="start + shift"))
        )
        return materialize(
            derive(passages, doc_id=f"nullif(doc_id, {NULL_ID_SENTINEL})"),
            "repeat-groups",
        )


def _find_repeat_candidates(
    docs: DataFrame, min_length: int, anchor_rows: int, store: Materializer
) -> _RepeatCandidates:
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    texts = project(
        docs,
        "text",
        document=_DOCUMENT_KEY,
        doc_id=f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL})",
    )

    def emit_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COPY_BATCH_SIZE):
            yield _extract_segments(batch, min_length)

    spans = _find_recurring_spans(texts, min_length, store)
    segments = join_lookup(texts, spans, "document").mapInArrow(
        emit_segments, _SEGMENT_SCHEMA
    )
    distinct = store(_keep_first_occurrences(segments, ["anchor", "bytes"]))
    anchor_counts = summarize(distinct, "anchor", size="count(*)")
    hot_anchors = store(anchor_counts.where(f"size > {anchor_rows}").select("anchor"))
    sortable = distinct
    skewed = distinct.where("false")
    if count := hot_anchors.count():
        hot_anchors = broadcast_if_small(hot_anchors, count)
        sortable, skewed = (
            join_lookup(distinct, hot_anchors, "anchor", how)
            for how in ("anti", "semi")
        )
    return _RepeatCandidates(
        spans, segments, distinct, sortable, _find_repeated_windows(skewed, min_length)
    )


def _find_recurring_spans(
    texts: DataFrame, min_length: int, store: Materializer
) -> DataFrame:
    """Return per-document ``spans`` of segments whose anchor recurs anywhere in the corpus."""

    def emit_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COPY_BATCH_SIZE):
            segments = _segment_texts(batch["text"], min_length)
            yield pa.record_batch(
                {
                    "anchor": segments.anchor,
                    "document": batch["document"].take(segments.text),
                    "span": (segments.start << 32) + segments.start + segments.length,
                }
            )

    with workspace(texts.sparkSession, "anchors") as store_temp:
        anchors = store_temp(
            texts.mapInArrow(emit_anchors, "anchor long, document long, span long")
        )
        anchor_counts = summarize(anchors, "anchor", size="count(*)")
        recurring = join_lookup(
            anchors,
            store_temp(anchor_counts.where("size > 1").select("anchor")),
            "anchor",
        )
        return store(summarize(recurring, "document", spans="collect_set(span)"))


def _pack_span(start: str, length: str) -> str:
    """Return SQL that packs a span's start and end into one integer that sorts by start."""
    return f"shiftleft({start}, 32) + {start} + {length}"


def _keep_first_occurrences(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the earliest position for each key, setting ``copied`` if it had duplicates."""
    first_position = "min(struct(doc_id, document, start))"
    deduplicated = summarize(
        df, key_columns, place=first_position, copied="count(*) > 1"
    )
    return deduplicated.select(*key_columns, "place.*", "copied")


def _find_repeated_windows(segments: DataFrame, min_length: int) -> DataFrame:
    """Return repeated windows as ``_OCCURRENCE_SCHEMA`` rows, with ``is_later`` on duplicates."""
    shifted = derive(
        segments, shift=f"explode(sequence(0, length(bytes) - {min_length}))"
    )
    window_expr = f"substring(bytes, shift + 1, {min_length})"
    windows = derive(shifted, bytes=window_expr, start="start + shift")
    first_occurrences = _keep_first_occurrences(windows, ["bytes"]).where("copied")
    return project(
        join_lookup(
            windows,
            project(first_occurrences, "bytes", first="struct(document, start)"),
            "bytes",
        ),
        "document",
        "shift",
        repeat_id="xxhash64(bytes)",
        length="length(bytes)",
        is_later="first != struct(document, start)",
        start="start - shift",
    )


def _merge_adjacent_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge repeats from adjacent segments that are contiguous in every occurrence."""
    aggregations = {"first": "min(struct(document, start))", "size": "count(*)"}
    repeats = summarize(occurrences, ["repeat_id", "length"], **aggregations).where(
        "size > 1"
    )
    with_lag = derive(
        join_lookup(occurrences.drop("length"), repeats, "repeat_id"),
        lag="start - first.start",
    )
    fingerprints = summarize(
        with_lag, repeats.columns, shape="bit_xor(xxhash64(document, lag))"
    )
    window_spec = "PARTITION BY first.document, shape ORDER BY first.start, length"
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prev_max_end = f"max(first.start + length) OVER ({window_spec} {preceding_rows})"
    flagged = derive(
        fingerprints, opens=f"coalesce(first.start > {prev_max_end}, true)"
    )
    passages = summarize(
        derive(flagged, passage=f"count_if(opens) OVER ({window_spec})"),
        ["first.document", "shape", "passage"],
        repeat_id="max(repeat_id) FILTER (WHERE opens)",
        length="max(first.start + length) - min(first.start)",
    )
    merged = join_lookup(
        occurrences.drop("length"), passages.select("repeat_id", "length"), "repeat_id"
    )
    return merged.select("repeat_id", "length", "doc_id", "start")


def _segment_texts(texts: pa.Array, min_length: int) -> Segments:
    """Split texts into segments, chunking long texts with a ``min_length - 1`` byte overlap."""
    data, offsets = flatten_bytes(as_bytes(texts))
    results = []
    for chunk in portions(np.diff(offsets), _HASH_BATCH_SIZE):
        bounds = offsets[chunk.start : chunk.stop + 1]
        for start in range(bounds[0], max(bounds[-1], bounds[0] + 1), _HASH_BATCH_SIZE):
            end = min(start + _HASH_BATCH_SIZE + min_length - 1, bounds[-1])
            segments = split_into_segments(
                data[start:end], bounds.clip(start, end) - start, min_length
            )
            results.append(
                segments._replace(
                    text=segments.text + chunk.start,
                    start=segments.start + start - bounds[0],
                )
            )
    return Segments(*map(np.concatenate, zip(*results)))


def _extract_segments(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Extract the bytes of the segments listed in each row's ``spans``."""
    segments = _segment_texts(batch["text"], min_length)
    texts = as_bytes(batch["text"]).to_pylist()
    row_idx, spans = _flatten_lists(batch["spans"])
    selected = np.sort(
        np.searchsorted(
            (segments.text << 32) + segments.start, (row_idx << 32) + (spans >> 32)
        )
    )
    text_idx, start, length, anchor = (column[selected] for column in segments)
    bounds = zip(text_idx.tolist(), start.tolist(), (start + length).tolist())
    return pa.record_batch(
        {
            "anchor": anchor,
            "doc_id": batch["doc_id"].take(text_idx),
            "document": batch["document"].take(text_idx),
            "start": start,
            "bytes": pa.array(
                [texts[row][begin:end] for row, begin, end in bounds], pa.binary()
            ),
        }
    )


def _scan_repeats(
    segments: DataFrame, min_length: int, emit: Callable, schema: str
) -> DataFrame:
    """Find the maximal repeats in each anchor's segments and convert them to rows with ``emit``."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_sizes = runs(batch["anchor"].to_numpy())[1]
        sort_keys = [(name, "ascending") for name in ("doc_id", *_POSITION_COLUMNS)]
        batch = batch.filter(np.repeat(group_sizes > 1, group_sizes)).sort_by(sort_keys)
        data, offsets = flatten_bytes(as_bytes(batch["bytes"]))
        return emit(
            batch, data, offsets, find_maximal_repeats(data, offsets, min_length)
        )

    return map_groups(segments, "anchor", scan, schema)


def _emit_occurrences(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    repeats: Iterable[RepeatGroups],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per repeat occurrence, with its segment and offset (``shift``) within it."""
    for length, earliest, group, position in repeats:
        repeat_ids = [
            xxhash.xxh64_intdigest(data[i : i + n], _SQL_SEED)
            for i, n in zip(earliest, length)
        ]
        segment_idx = np.searchsorted(offsets, position, "right") - 1
        yield pa.record_batch(
            {
                "repeat_id": np.array(repeat_ids, np.uint64).view(np.int64)[group],
                "length": length[group],
                "document": batch["document"].take(segment_idx),
                "start": batch["start"].take(segment_idx),
                "shift": position - offsets[segment_idx],
            }
        )


def _emit_duplicate_spans(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    repeats: Iterable[RepeatGroups],
) -> Iterator[pa.RecordBatch]:
    """Emit merged spans of all but the first occurrences. Repeats nest, so this saves many rows."""
    max_lengths = np.zeros(len(data), np.int64)
    for length, earliest, group, position in repeats:
        np.maximum.at(
            max_lengths, position, length[group] * (position != earliest[group])
        )
    position = np.flatnonzero(max_lengths)
    segment_idx = np.searchsorted(offsets, position, "right") - 1
    starts = position - offsets[segment_idx] + batch["start"].to_numpy()[segment_idx]
    segment_idx, starts, ends = _merge_spans(
        segment_idx, starts, starts + max_lengths[position]
    )
    yield pa.record_batch(
        {
            "document": batch["document"].take(segment_idx),
            "later": (starts << 32) + ends,
        }
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()


def _merge_spans(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. The input must be sorted."""
    max_ends = np.maximum.accumulate((row_idx << 32) + ends)
    first_idx = np.flatnonzero((row_idx << 32) + starts > np.append(-1, max_ends)[:-1])
    return row_idx[first_idx], starts[first_idx], np.maximum.reduceat(ends, first_idx)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(as_bytes(texts))
    row_idx, packed = _flatten_lists(spans)
    row_idx, starts, ends = _merge_spans(row_idx, packed >> 32, packed & 0xFFFFFFFF)
    bounds = np.column_stack([starts, ends]) + offsets[row_idx, None]
    run_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_sizes = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            to_binary_array(kept_bytes, offsets - sizes_to_offsets(removed_sizes)),
            to_list_array(removed, row_idx, len(texts)),
        ],
        ["kept", "removed"],
    )
