"""Helpers for reading export files as streams and running a job on each micro-batch."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.frames import derive
from martwright.session import parallel_map
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import Table
from martwright.storage import read_text, save
from martwright.warehouse.store import Warehouse

BATCH_BYTES = 64 * 2**30
SALT_BUCKETS = 256

BatchJob = Callable[[DataFrame, int], object]


def read_source_stream(
    spark: SparkSession, path: str, source: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a source's Parquet files, splitting any backlog into size-limited micro-batches."""
    reader = spark.readStream.schema(SOURCES[source].ddl)
    # The default maxFileAge would silently skip files with a week-old modification time.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        path
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream, using salting to avoid skew.

    Streaming ``dropDuplicates`` does no map-side aggregation, so all copies of a row would be
    shuffled to one task. A salted first pass reduces them to at most ``SALT_BUCKETS`` copies.
    """
    salted_df = derive(stream, salt=f"spark_partition_id() % {SALT_BUCKETS}")
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()


def materialize_static_inputs(
    warehouse: Warehouse, stream_name: str, **inputs: DataFrame
) -> list[DataFrame]:
    """Materialize a stream's static inputs once for all batches, overwriting the previous run's.

    Each is sorted within partitions by its first column, so small batches can look up rows by it.
    """

    def save_input(input_name: str) -> DataFrame:
        sorted_df = inputs[input_name].sortWithinPartitions(
            inputs[input_name].columns[0]
        )
        return save(
            sorted_df, f"{_stream_dir(warehouse, stream_name)}/static", input_name
        )

    return parallel_map(warehouse.spark, save_input, inputs)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    job: BatchJob,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``job`` with each micro-batch and load number to write ``tables``.

    With a trigger interval such as '5 minutes', the query runs until stopped; without one, it
    processes all available data and exits. The checkpoint is stored in the warehouse under the
    first table's name. If it does not match the tables, the query fails before writing to them.
    """
    checkpoint_dir = f"{_stream_dir(warehouse, tables[0].spec.name)}/progress"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            read_text(warehouse.spark, f"{checkpoint_dir}/metadata")
        )["id"]
        for table in tables:
            table.claim(stream_id, batch_id + 1)
        job(batch_df, batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def _stream_dir(warehouse: Warehouse, stream_name: str) -> str:
    return f"{warehouse.location}/streams/{stream_name}"
