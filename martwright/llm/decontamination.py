"""Benchmark contamination detection using a prefix-filtered set-containment join.

Each window of a benchmark item is a set of word shingles at fixed offsets. If a document span must
contain all but k of them, it contains at least one of any k + 1, so only the k + 1 that are rarest
in the corpus are indexed: the window's *prefix*. A document shingle that matches the index gives a
candidate position for the window. Candidates are filtered by length and position, then verified
against the actual words. See Xiao et al., "Efficient similarity joins for near duplicate
detection" (2008).

A small benchmark is broadcast, so the corpus is read twice and never shuffled. A larger one stays
distributed and uses shuffle joins, in four passes regardless of its size. Both strategies return
the same result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.arrays import split_batches
from martwright.llm.frames import (
    Materializer,
    broadcast,
    filter_by_keys,
    apply_text_udf,
    materialize,
    text_digest,
    workspace,
)
from martwright.llm.windows import (
    HITS_TYPE,
    WINDOW_SCHEMA,
    WindowRule,
    BenchmarkWindows,
)
from martwright.llm.words import Words
from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import join_lookup

# Number of 64-bit cells (16 MiB) in the bitmap that drops most corpus shingles before a shuffle.
_PREFILTER_SIZE = 1 << 21
_WINDOW_ID = "unhex(md5(array_join(CAST(words AS array<string>), ' ')))"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Find overlaps with ``benchmark`` (item_id, text) in each row of ``docs`` (doc_id, text).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    It matches where a document has at least a ``containment`` fraction of its shingles at the same
    offsets; 1.0 requires a word-for-word match. The result contains ``doc_id``, the text's
    ``digest`` and ``n_words``, ``hit_words`` (zero-based positions of the words in any match) and
    ``item_ids`` (distinct ids of the matched items, as sorted strings). Benchmarks of up to
    ``broadcast_bytes`` are broadcast.

    Null or empty text in either input has no words. An item with a null id contributes to
    ``hit_words`` but not ``item_ids``. Null document ids and duplicate rows are scanned normally,
    and other columns are ignored. An empty benchmark produces no hits, and an empty corpus produces
    an empty result.
    """
    if not (0 < shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError("a shingle must fit a window, and containment be in (0, 1]")
    rule = WindowRule(window_words, shingle_words, containment)
    texts = docs.select("doc_id", "text", text_digest().alias("digest"))
    items = project(benchmark, item_id="string(item_id)", text="binary(text)")
    items = items.where("length(text) > 0")
    (benchmark_bytes,) = summarize(
        items, size="sum(length(text) + nvl(octet_length(item_id), 0))"
    ).first()
    find_hits = (
        _find_hits_by_broadcast
        if (benchmark_bytes or 0) <= broadcast_bytes
        else _find_hits_by_shuffle
    )
    hits = find_hits(texts, items, rule)
    return derive(hits, item_ids="sort_array(array_distinct(array_compact(item_ids)))")


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` hits, preserving all columns."""
    contaminated_digests = materialize(
        hits.where("size(hit_words) > 0").select("digest").distinct(), "contaminated"
    )
    return filter_by_keys(docs, text_digest(), contaminated_digests, "left_anti")


def _find_hits_by_broadcast(
    texts: DataFrame, items: DataFrame, rule: WindowRule
) -> DataFrame:
    windows = BenchmarkWindows(items.toArrow(), rule)
    windows_bc = broadcast(texts.sparkSession, windows)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(len(windows_bc.value.shingles.hashes), np.int64)
        for batch in split_batches(batches):
            windows_bc.value.count(batch["text"], local_counts)
        yield pa.record_batch(
            {
                "shingle": np.flatnonzero(local_counts),
                "seen": local_counts[local_counts > 0],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, seen long"
    )
    totals = summarize(partial_counts, "shingle", seen="sum(seen)").toArrow()
    counts = np.zeros(len(windows.shingles.hashes), np.int64)
    counts[totals["shingle"].to_numpy()] = totals["seen"].to_numpy()
    prefixes_bc = broadcast(texts.sparkSession, windows.prefixes(counts))
    hits = apply_text_udf(
        lambda chunk: windows_bc.value.hits(chunk, prefixes_bc.value), HITS_TYPE
    )
    return texts.select("doc_id", "digest", hits.alias("hits")).select(
        "doc_id", "digest", "hits.*"
    )


def _find_hits_by_shuffle(
    texts: DataFrame, items: DataFrame, rule: WindowRule
) -> DataFrame:
    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            BenchmarkWindows(batch, rule).rows() for batch in split_batches(batches)
        )

    with workspace(texts.sparkSession, "benchmark-join") as store:
        item_windows = store(
            derive(
                items.mapInArrow(extract_windows, WINDOW_SCHEMA), window_id=_WINDOW_ID
            )
        )
        windows = store(item_windows.drop("item_id").distinct())
        candidates = store(
            _candidates(texts, store(_select_prefix_shingles(texts, windows)))
        )
        matches = store(_verified(candidates, texts, windows, rule.size, store))
        word_positions = project(
            matches, "digest", word="explode(sequence(start, start + size - 1))"
        )
        hit_words = summarize(
            word_positions, "digest", hit_words="sort_array(collect_set(word))"
        )
        matched_items = (
            matches.select("digest", "window_id")
            .distinct()
            .join(item_windows, "window_id")
        )
        item_ids = summarize(matched_items, "digest", item_ids="collect_set(item_id)")
        hits = materialize(hit_words.join(item_ids, "digest"), "benchmark-hits")

    n_words = apply_text_udf(lambda chunk: pa.array(Words(chunk).counts), "long")
    word_counts = texts.select("doc_id", "digest", n_words.alias("n_words"))
    array_exprs = {
        name: f"coalesce({name}, array())" for name in ("hit_words", "item_ids")
    }
    return project(
        join_lookup(word_counts, hits, "digest", "left"),
        *word_counts.columns,
        **array_exprs,
    )


def _select_prefix_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles (k may be missing), keeping those in the corpus."""
    shingles = project(
        windows,
        "window_id",
        "width",
        "posexplode(shingles) AS (offset, shingle)",
        size="size(words)",
        may_lack="size(shingles) - needed",
    )
    frequencies = summarize(
        _prefilter_shingles(texts, shingles), "shingle", seen="count(*)"
    )
    rank = (
        "row_number() OVER (PARTITION BY window_id ORDER BY seen NULLS FIRST, offset)"
    )
    ranked = derive(join_lookup(shingles, frequencies, "shingle", "left"), rank=rank)
    return ranked.where("rank <= may_lack + 1 AND seen > 0")


def _candidates(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return (digest, start, window_id) for prefix matches whose window fits within the text."""
    prefix_matches = (
        _prefilter_shingles(texts, prefixes)
        .join(prefixes, "shingle")
        .where("n_words >= size")
    )
    in_bounds = derive(prefix_matches, start="position - offset").where(
        "start BETWEEN 0 AND n_words - size"
    )
    return in_bounds.select("digest", "start", "window_id").distinct()


def _verified(
    candidates: DataFrame,
    texts: DataFrame,
    windows: DataFrame,
    window_words: int,
    store: Materializer,
) -> DataFrame:
    """Return candidates with enough exact shingle matches, fetching each text only once."""
    starts = store(summarize(candidates, "digest", starts="collect_set(start)"))
    candidate_texts = filter_by_keys(
        texts, col("digest"), starts.select("digest"), "left_semi"
    )
    unique_texts = summarize(candidate_texts, "digest", text="first(text)").join(
        starts, "digest"
    )
    words = apply_text_udf(
        lambda chunk: Words(chunk).spelled_by_text(), "array<binary>"
    )
    spans_expr = f"transform(starts, start -> struct(start, slice(words, int(start) + 1, {window_words})))"
    spans = project(
        unique_texts.withColumn("words", words),
        "digest",
        f"inline({spans_expr}) AS (start, stretch)",
    )
    pairs = join_lookup(
        join_lookup(candidates, spans, ["digest", "start"]), windows, "window_id"
    )
    is_exact_match = "slice(words, at + 1, width) = slice(stretch, at + 1, width)"
    matches = pairs.where(
        f"size(filter(shingles, (shingle, at) -> {is_exact_match})) >= needed"
    )
    return project(matches, *candidates.columns, size="size(words)")


def _prefilter_shingles(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Locate the shingles in ``targets`` (shingle, width) in the texts, allowing false positives."""
    widths = [width for (width,) in targets.select("width").distinct().collect()]
    target_cells = derive(
        targets, cell=f"pmod(shiftright(shingle, 6), {_PREFILTER_SIZE})"
    )
    cells = summarize(
        target_cells, "cell", bits="bit_or(shiftleft(1L, int(shingle & 63)))"
    ).toArrow()
    bitmap = np.zeros(_PREFILTER_SIZE, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    bitmap_bc = broadcast(texts.sparkSession, bitmap)

    def filter_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"])
            for width in widths:
                shingles = words.shingles(width).view(np.int64)
                bits = bitmap_bc.value[(shingles >> 6) % _PREFILTER_SIZE]
                positions = np.flatnonzero((bits >> (shingles & 63)) & 1)
                text_indices = words.text_of(positions)
                yield pa.record_batch(
                    {
                        "digest": batch["digest"].take(text_indices),
                        "n_words": words.counts[text_indices],
                        "position": positions - words.first[text_indices],
                        "shingle": shingles[positions],
                    }
                ).filter(positions + width <= words.first[text_indices + 1])

    schema = "digest binary, n_words long, position long, shingle long"
    return texts.select("digest", "text").mapInArrow(filter_shingles, schema)
