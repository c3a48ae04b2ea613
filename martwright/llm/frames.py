"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, md5, unhex

from martwright.llm.arrays import CHUNK_BYTES, iter_text_chunks
from martwright.operators.joins import broadcast_if_small
from martwright.storage import save, new_scratch_path, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# Replaces null ids in comparisons so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and write it to shared storage so that it survives executor loss."""
    return _write(df, new_scratch_path(df.sparkSession, purpose), "rows")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes intermediate tables to shared storage; delete them on exit."""
    step_ids = count()
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _write(df, folder, f"step-{next(step_ids)}")


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    # Upstream shuffle files are no longer needed once the table is written.
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return save(df, folder, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def apply_text_udf(
    func: Callable[[pa.LargeBinaryArray], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column, passing it chunks of non-null binary values."""

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter.
    return text_udf.asNondeterministic()("text")


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in fields}).drop(temp_col)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of ``text``, treating null as an empty string."""
    return unhex(md5(coalesce("text", lit(""))))


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``docs`` with the materialized, single-column ``keys``.

    Small key sets are broadcast to avoid shuffling the documents.
    """
    temp_col = unused_column_name(docs)
    return docs.join(
        broadcast_if_small(keys.toDF(temp_col), keys.count()), key == col(temp_col), how
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Flat-map ``func`` over batches of complete groups, grouped by a non-null integer key.

    Unlike ``applyInArrow``, one call handles thousands of small groups. Callers must limit the
    group size.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(func, _rebatch_by_group(batches, key)))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and keys[-1] != last_key):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
