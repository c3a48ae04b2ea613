"""Store a corpus as a stream of token ids in independently decodable Huffman-coded blocks.

A token folder contains three Parquet tables:

- ``code``: each distinct ``token_id`` with its corpus-wide ``count`` and code length in ``bits``.
  The Huffman code is canonical, so it can be rebuilt from the lengths alone.
- ``blocks``: whole documents sorted by id. Each block has the encoded token ids (``payload``), the
  bit offset of every ``interval``-th token (``checkpoints``), its ``doc_ids`` and their
  ``lengths``, and its token ``offset`` within its partition (``part``).
- ``parts``: each partition's start offset in the stream. Written last, as the completion marker.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from martwright.llm.arrays import (
    as_bytes,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    portions,
    iter_text_chunks,
)
from martwright.llm.frames import broadcast, workspace
from martwright.llm.huffman import HuffmanCode, compute_code_lengths
from martwright.llm.tokens import Encoder
from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import broadcast_if_small

_CODEBOOK_SCHEMA = "token_id long, count long, bits long"
_BLOCK_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "interval long, checkpoints array<long>, payload binary"
)
_PARTITION_SCHEMA = "part int, part_start long"

# The payloads are large and already compressed.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 1 << 18,
    interval: int = 256,
) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each, and write them to a new folder.

    Documents are sorted by ascending id, with nulls last and ties broken by a hash of their tokens.
    Duplicate rows are preserved, and null or empty text produces only ``end_id``. A document longer
    than ``block_tokens`` gets its own block. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = encoder.id_type
    with workspace(spark, "token-ids") as materialize:
        ids = encoder.ids(spark, end_id).alias("ids")
        tokenized = docs.select(col("doc_id").cast("long"), ids)
        # The tiebreakers avoid skew by spreading heavily duplicated ids or rows across tasks.
        tiebreakers = {
            "content": "xxhash64(ids)",
            "repeat": "monotonically_increasing_id()",
        }
        tokenized = materialize(derive(tokenized, **tiebreakers))
        counts = _count_token_ids(tokenized, id_type, encoder.vocabulary_size)
        codebook = counts.append_column(
            "bits", [compute_code_lengths(counts["count"].to_numpy(), max_bits)]
        )
        spark.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/code"
        )
        code_bc = broadcast(spark, _to_huffman_code(codebook))

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _encode_partition(
                batches, code_bc.value, id_type, block_tokens, interval
            )

        ordered = tokenized.orderBy(asc_nulls_last("doc_id"), *tiebreakers)
        partitioned = project(ordered, "doc_id", "ids", part="spark_partition_id()")
        blocks = partitioned.mapInArrow(encode, _BLOCK_SCHEMA)
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{folder}/blocks")

    sizes = summarize(
        _read(spark, folder, "blocks", _BLOCK_SCHEMA), "part", size="sum(n_tokens)"
    )
    sizes = sizes.toArrow().sort_by("part")
    partition_offsets = pa.table(
        {
            "part": sizes["part"],
            "part_start": sizes_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(partition_offsets, _PARTITION_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    The token ids are packed as little-endian unsigned 32-bit integers.
    """
    code_bc = broadcast(
        spark,
        _to_huffman_code(_read(spark, folder, "code", _CODEBOOK_SCHEMA).toArrow()),
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            offsets = sizes_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        _decode_block(block, code_bc.value, 0, block["n_tokens"]),
                        offsets,
                    ),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_blocks_with_offsets(spark, folder).mapInArrow(decode, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as one (start, ids) row per overlapping block.

    Only the range between the nearest enclosing checkpoints is decoded.
    """
    code_bc = broadcast(
        spark,
        _to_huffman_code(_read(spark, folder, "code", _CODEBOOK_SCHEMA).toArrow()),
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            local_start = max(start - block["start"], 0)
            local_stop = min(stop - block["start"], block["n_tokens"])
            ids = _decode_block(block, code_bc.value, local_start, local_stop).tobytes()
            yield pa.record_batch(
                {"start": [block["start"] + local_start], "ids": [ids]}
            )

    overlaps_range = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    return (
        _read_blocks_with_offsets(spark, folder)
        .where(overlaps_range)
        .mapInArrow(decode, "start long, ids binary")
    )


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> pa.Table:
    """Count each token id in the corpus. The result has at most ``vocabulary_size`` rows."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["ids"]):
                counts += np.bincount(
                    flatten_bytes(chunk)[0].view(id_type), minlength=vocabulary_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    return (
        summarize(partial_counts, "token_id", count="sum(count)")
        .toArrow()
        .sort_by("token_id")
    )


def _to_huffman_code(codebook: pa.Table) -> HuffmanCode:
    return HuffmanCode(codebook["token_id"].to_numpy(), codebook["bits"].to_numpy())


def _encode_partition(
    batches: Iterable[pa.RecordBatch],
    code: HuffmanCode,
    id_type: np.dtype,
    block_tokens: int,
    interval: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        data, byte_offsets = flatten_bytes(as_bytes(batch["ids"]))
        lengths = np.diff(byte_offsets) // id_type.itemsize
        for doc_slice in portions(lengths, block_tokens):
            ids = data[
                byte_offsets[doc_slice.start] : byte_offsets[doc_slice.stop]
            ].view(id_type)
            payload, checkpoints = code.encode(ids, interval)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array(
                        [batch["doc_id"][doc_slice].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [lengths[doc_slice]],
                    "interval": [interval],
                    "checkpoints": [checkpoints],
                    "payload": [payload],
                }
            )
            offset += len(ids)


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def _read_blocks_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    partition_offsets = _read(spark, folder, "parts", _PARTITION_SCHEMA)
    blocks = _read(spark, folder, "blocks", _BLOCK_SCHEMA).join(
        broadcast_if_small(partition_offsets, partition_offsets.count()), "part"
    )
    return derive(blocks, start="part_start + offset")


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_block(block: dict, code: HuffmanCode, start: int, stop: int) -> np.ndarray:
    interval = block["interval"]
    checkpoints = np.array(
        block["checkpoints"][start // interval : -(-stop // interval)]
    )
    ids = code.decode(block["payload"], checkpoints, interval)
    return ids[start % interval :][: stop - start].astype("<u4", copy=False)
