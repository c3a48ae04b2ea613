"""Parquet tables with atomic commits and retry-safe writes.

Every write is a *load* with its own ``load_no=<n>`` directory, and data files are immutable. A load
is committed by writing its ``_SUCCESS`` marker last, which lists the directories in the new table
snapshot. Commits are therefore atomic, even on object stores, and readers get snapshot isolation.
Each table supports only one writer at a time.
"""

import json
import re
import time
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import cached_property
from itertools import groupby
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from martwright import storage
from martwright.operators.frames import (
    derive,
    create_empty_df,
    observe_metrics,
    project,
    union_by_name,
)
from martwright.operators.joins import filter_to_keys
from martwright.operators.picks import last_per_key

# How long a superseded directory is retained for readers of older snapshots.
RETENTION = timedelta(days=1)

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Kind = TypeVar("Kind", bound="Table")


@dataclass(frozen=True)
class TableSpec(Generic[Kind]):
    """A table's name, write strategy and schema. The ``surrogate`` key is generated on load."""

    name: str
    kind: type[Kind]
    schema: str
    key: tuple[str, ...]
    surrogate: str | None = None
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> tuple[str, ...]:
        """The column names, in schema order."""
        return tuple(re.findall(r"(?:^|,\s)\s*(\w+) ", self.schema))

    @property
    def key_columns(self) -> list[str]:
        """The integer key columns: the table's own key and any dimension foreign keys."""
        return [name for name in self.columns if name.endswith("_key")]


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


class TablePart(NamedTuple):
    """One load's output for one partition, such as ``month_key=201701``, with its size in bytes."""

    partition: str
    load_no: int
    size: int


@dataclass(frozen=True)
class TableSnapshot:
    """A table's active parts as of a load, plus metadata (``notes``) carried across loads."""

    load_no: int = 0
    written_at: float = 0
    parts: tuple[TablePart, ...] = ()
    notes: dict = field(default_factory=dict)


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match its target table."""


class Table:
    """A table with a declared schema, stored as numbered loads in a directory named after it."""

    retention = RETENTION

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{location}/{spec.name}"
        self._stream: str | None = None
        self._own_parts: set[TablePart] = set()
        self._own_replaced: dict[TablePart, float] = {}

    def state(self, before: int | None = None) -> TableSnapshot:
        """Return the latest committed snapshot, or the latest one ``before`` a given load."""
        if before is None:
            load_dirs = storage.find(self.spark, self.path, "load_no=*")
            before = (
                max((int(path.rpartition("=")[2]) for path in load_dirs), default=0) + 1
            )
        return next(
            filter(None, map(self._state_after, range(before - 1, 0, -1))),
            TableSnapshot(),
        )

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self.state().load_no > 0

    def next_load(self) -> int:
        """Return the next load number."""
        return self.state().load_no + 1

    def has_load(self, load_no: int) -> bool:
        """Return whether the given load has been committed."""
        return self._state_after(load_no) is not None

    def highest(self, column: str, before: int | None = None) -> int:
        """Return the high-water mark of a ``*_key`` column without a scan, or 0 if it has none."""
        return self.state(before).notes.get(column, 0)

    def claim(self, stream_id: str, load_no: int) -> None:
        """Register a stream as the writer from ``load_no`` on, if its checkpoint matches the table.

        A mismatched stream would lose rows by treating another writer's loads as its own or by
        leaving a gap in the load sequence.
        """
        if self._stream == stream_id:
            return
        snapshot = self.state()
        if snapshot.load_no not in (load_no - 1, load_no) or (
            snapshot.load_no and snapshot.notes.get("stream") != stream_id
        ):
            raise CheckpointMismatchError(
                f"{self.path} is at load {snapshot.load_no} of stream {snapshot.notes.get('stream')}, but"
                f" stream {stream_id} is at load {load_no}. Restore the stream's tables together with"
                " its folder under streams/, or start afresh without any of them."
            )
        self._stream = stream_id

    def expired_folders(self) -> list[str]:
        """List superseded directories that are past the retention period and safe to delete.

        A job that outlives the retention period deletes its own. Directories from earlier runs are
        left for their owner to clean up.
        """
        snapshot, cutoff = self.state(), time.time() - self.retention.total_seconds()
        while snapshot.written_at > cutoff:
            snapshot = self.state(before=snapshot.load_no)
        old_parts = {
            part
            for load_no in range(1, snapshot.load_no)
            for part in self._parts_of(load_no)
        }
        return sorted(map(self._folder, old_parts.difference(snapshot.parts)))

    @property
    def _partition_by(self) -> tuple[str, ...]:
        return self.spec.partition_by or ("bucket",)

    def _folder(self, part: TablePart) -> str:
        return f"{self.path}/load_no={part.load_no}/{part.partition}"

    def _parts_of(self, load_no: int) -> list[TablePart]:
        pattern = "/".join(f"{column}=*" for column in self._partition_by)
        partition_dirs = storage.find(
            self.spark, f"{self.path}/load_no={load_no}", pattern
        )
        return [
            TablePart(path.rpartition(f"/load_no={load_no}/")[2], load_no, size)
            for path, size in zip(
                partition_dirs, storage.get_dir_sizes(self.spark, partition_dirs)
            )
        ]

    def _state_after(self, load_no: int) -> TableSnapshot | None:
        marker = f"{self.path}/load_no={load_no}/_SUCCESS"
        if (text := storage.read_text(self.spark, marker)) is None:
            return None
        if not text:
            raise ValueError(
                f"{marker} lists no folders; build the warehouse in a new location."
            )
        manifest = json.loads(text)
        return TableSnapshot(
            **manifest
            | {"parts": tuple(TablePart(*part) for part in manifest["parts"])}
        )

    def _read(self, parts: Collection[TablePart]) -> DataFrame:
        """Read the given parts, including the ``load_no`` column."""
        schema = f"{self.spec.schema}, load_no int"
        if not parts:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, parts)).selectExpr(
            *self.spec.columns, "load_no"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition for well-sized files, or use one bucket if unpartitioned."""
        if self.spec.partition_by:
            return df.hint("rebalance", *self.spec.partition_by)
        return derive(df, bucket="0")

    def _write(
        self, df: DataFrame, load_no: int, **count_exprs: str
    ) -> tuple[list[TablePart], dict]:
        """Write a load's data files without committing, overwriting any failed attempt's output."""
        max_key_exprs = {name: f"max({name})" for name in self.spec.key_columns}
        observed_df, observation = observe_metrics(
            df, written="count(*)", **max_key_exprs, **count_exprs
        )
        columns = dict.fromkeys([*self.spec.columns, *self._partition_by])
        writer = observed_df.selectExpr(*columns).write.partitionBy(*self._partition_by)
        writer = writer.options(
            **{_SUCCESS_MARKER_CONF: False, "partitionOverwriteMode": "static"}
        )
        writer.parquet(
            f"{self.path}/load_no={load_no}",
            mode="overwrite",
            **storage.COMPRESSION_OPTIONS,
        )
        return self._parts_of(load_no), observation.get

    def _commit(
        self, previous: TableSnapshot, parts: Collection[TablePart], seen: dict, **notes
    ) -> None:
        """Commit ``parts`` as the snapshot after ``previous``. ``seen`` holds the write metrics."""
        load_no, now = previous.load_no + 1, time.time()
        notes = previous.notes | notes | {"stream": self._stream}
        notes |= {
            name: max(notes.get(name, 0), seen[name] or 0)
            for name in self.spec.key_columns
        }
        text = json.dumps(
            asdict(TableSnapshot(load_no, now, tuple(sorted(parts)), notes))
        )
        storage.write_text_atomic(
            self.spark, f"{self.path}/load_no={load_no}/_SUCCESS", text
        )

        self._own_replaced |= dict.fromkeys(self._own_parts.difference(parts), now)
        self._own_parts = {
            p for p in parts if p.load_no == load_no or p in self._own_parts
        }
        for part, replaced_at in list(self._own_replaced.items()):
            if now - replaced_at > self.retention.total_seconds():
                storage.remove_owned_dir(self.spark, self._folder(part))
                del self._own_replaced[part]


class OverwriteTable(Table):
    """A derived table that is overwritten on load. A failed write leaves the old rows in place."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one ``before`` a given load."""
        return self._read(self.state(before).parts).drop("load_no")

    def replace(self, df: DataFrame, load_no: int | None = None, **notes) -> None:
        """Overwrite the table as ``load_no`` (default: the next load), unless already committed."""
        if load_no is None or not self.has_load(load_no):
            snapshot = self.state(load_no)
            self._commit(
                snapshot,
                *self._write(self._arranged(df), snapshot.load_no + 1),
                **notes,
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched."""
        snapshot = self.state()
        new_parts, metrics = self._write(self._arranged(df), snapshot.load_no + 1)
        latest_parts = {part.partition: part for part in (*snapshot.parts, *new_parts)}
        self._commit(snapshot, latest_parts.values(), metrics)


class InsertOnlyTable(Table):
    """An append-only table. Existing rows change only through explicit, logged corrections."""

    def read(self) -> DataFrame:
        """Read the current snapshot, including ``load_no``. The result excludes later loads."""
        return self._read(self.state().parts)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not (parts := self.state().parts):
            return df
        return df.join(self._read(parts), list(self.spec.key), "left_anti")

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as the next load and return the number of rows written."""
        snapshot = self.state()
        new_parts, metrics = self._write(
            self._keyed(df, snapshot), snapshot.load_no + 1
        )
        self._commit(snapshot, [*snapshot.parts, *new_parts], metrics)
        return metrics["written"]

    def correct(self, changes_df: DataFrame) -> None:
        """Apply materialized changes with ``before`` and ``after`` structs (one may be null).

        Affected partitions are rewritten in a single load, which also stores the change log.
        """
        (column,) = self.spec.partition_by
        partition_expr = f"explode(array('{column}=' || before.{column}, '{column}=' || after.{column}))"
        affected_partitions = {
            row[0] for row in changes_df.selectExpr(partition_expr).distinct().collect()
        }
        if not affected_partitions:
            return
        snapshot = self.state()
        load_no = snapshot.load_no + 1
        replaced_parts = {
            part for part in snapshot.parts if part.partition in affected_partitions
        }
        unchanged_df = self._read(replaced_parts).join(
            changes_df.select("before.*"), list(self.spec.key), "anti"
        )
        corrected_df = union_by_name(
            [unchanged_df, changes_df.where("after IS NOT NULL").select("after.*")]
        )
        new_parts, metrics = self._write(self._keyed(corrected_df, snapshot), load_no)
        changes_df.write.parquet(
            f"{self.path}/load_no={load_no}/changes", **storage.COMPRESSION_OPTIONS
        )
        parts = {*snapshot.parts, *new_parts} - replaced_parts
        self._commit(
            snapshot, parts, metrics, corrections=[*self.corrections(), load_no]
        )

    def corrections(self) -> list[int]:
        """Return the numbers of the loads that applied corrections."""
        return self.state().notes.get("corrections", [])

    def change_log(self, load_no: int) -> DataFrame:
        """Read the change log of a load listed in ``corrections``."""
        return self.spark.read.parquet(f"{self.path}/load_no={load_no}/changes")

    def _keyed(self, df: DataFrame, snapshot: TableSnapshot) -> DataFrame:
        """Prepare rows for writing and assign missing surrogate keys above the high-water mark.

        Each write task generates keys from its own range, which leaves gaps but avoids a sort.
        No shuffle follows, so a retried task cannot produce duplicate keys.
        """
        df = self._arranged(df)
        surrogate = self.spec.surrogate
        if not surrogate:
            return df
        existing_key = surrogate if surrogate in df.columns else "NULL"
        new_key = (
            f"monotonically_increasing_id() + {snapshot.notes.get(surrogate, 0) + 1}"
        )
        return derive(df, **{surrogate: f"coalesce({existing_key}, {new_key})"})


class UpsertTable(Table):
    """A merge-on-read table in which a key's row in a later load supersedes earlier versions.

    An unpartitioned table is hash-bucketed on its first key column, and the bucket count grows
    with the table. Files are sorted by key, so a small batch reads only the partitions it affects
    and, within those, only the Parquet pages that may contain its keys.

    Each load stores the changed rows. Once a partition has ``max_parts`` parts, the next load also
    compacts its newest ones. Large older parts are compacted only when the changes reach a
    comparable size.
    """

    max_parts = 8
    least_buckets = 8
    bucket_bytes = 1 << 30

    def read(
        self,
        before: int | None = None,
        where: str = "true",
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, optionally from the loads ``before`` a given one.

        ``where`` filters the scan before deduplication, so it may only reference columns that
        never change for a key. ``keys`` holds the values of the first key column to look up.
        """
        snapshot = self.state(before)
        parts = snapshot.parts
        if keys is not None and parts and not self.spec.partition_by:
            buckets = (
                project(keys, self._bucket(snapshot.notes["buckets"]))
                .distinct()
                .collect()
            )
            matching_partitions = {f"bucket={bucket}" for (bucket,) in buckets}
            parts = [part for part in parts if part.partition in matching_partitions]
        df = self._read(parts).where(where)
        if keys is not None and parts:
            df = filter_to_keys(df, keys)
        if len({part.partition for part in parts}) < len(parts):
            df = last_per_key(df, self.spec.key, "load_no")
        return df.selectExpr(*self.spec.columns)

    def changes(
        self, batch_df: DataFrame, existing_df: DataFrame, update_condition: str
    ) -> DataFrame:
        """Return the batch rows, one per key, that are new or satisfy ``update_condition``.

        The existing row is available to the condition and in the result as the ``previous`` struct.
        """
        previous_df = project(existing_df, *self.spec.key, previous="struct(*)")
        joined_df = batch_df.join(previous_df, list(self.spec.key), "left")
        return joined_df.where(f"previous IS NULL OR {update_condition}")

    def merge(self, changes_df: DataFrame, load_no: int) -> MergeCounts:
        """Upsert new and changed rows as the given load, unless it is already committed.

        Rows without a ``previous`` struct count as inserts.
        """
        if self.has_load(load_no):
            return MergeCounts(0, 0)
        snapshot = self.state(load_no)
        num_buckets, parts_to_compact = self._upkeep(snapshot)
        is_new = "previous IS NULL" if "previous" in changes_df.columns else "true"
        df = project(changes_df, *self.spec.columns, is_new=is_new)
        if parts_to_compact:
            all_versions_df = union_by_name(
                [derive(df, load_no=str(load_no)), self._read(parts_to_compact)]
            )
            df = last_per_key(all_versions_df, self.spec.key, "load_no")
        rebalanced_df = derive(df, bucket=self._bucket(num_buckets)).hint(
            "rebalance", *self._partition_by
        )
        new_parts, metrics = self._write(
            rebalanced_df.sortWithinPartitions(*self._partition_by, *self.spec.key),
            snapshot.load_no + 1,
            inserted="count_if(is_new)",
            updated="count_if(NOT is_new)",
        )
        self._commit(
            snapshot,
            {*snapshot.parts, *new_parts}.difference(parts_to_compact),
            metrics,
            buckets=num_buckets,
        )
        return MergeCounts(metrics["inserted"], metrics["updated"])

    def _bucket(self, num_buckets: int) -> str:
        return f"int(pmod(xxhash64({self.spec.key[0]}), {num_buckets}))"

    def _upkeep(self, snapshot: TableSnapshot) -> tuple[int, list[TablePart]]:
        """Return the bucket count for the next load and the parts it should compact."""
        num_buckets = snapshot.notes.get("buckets", self.least_buckets)
        required_buckets = (
            sum(part.size for part in snapshot.parts) // self.bucket_bytes
        )
        if required_buckets > num_buckets and not self.spec.partition_by:
            return 4 * required_buckets, list(snapshot.parts)
        parts_to_compact = []
        for _, group in groupby(snapshot.parts, lambda part: part.partition):
            parts, compaction_bytes = list(group), 0
            if len(parts) >= self.max_parts:
                while parts and (
                    not compaction_bytes or parts[-1].size <= 2 * compaction_bytes
                ):
                    parts_to_compact.append(parts.pop())
                    compaction_bytes += parts_to_compact[-1].size
        return num_buckets, parts_to_compact
