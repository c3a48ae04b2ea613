"""Shared storage utilities for scratch directories, checkpoints and saved results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local_mode

# Parquet options for ID-heavy tables, which compress poorly with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="martwright-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/martwright-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save(
    rows: DataFrame, directory: str, name: str, mode: str = "overwrite", **options: str
) -> DataFrame:
    """Write a Parquet table to ``directory/name``, overwriting by default, and read it back."""
    rows.write.mode(mode).options(**options).parquet(f"{directory}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/{name}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        remove_owned_dir(spark, scratch_dir)


def remove_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller wrote during this run."""
    fs, path = _resolve_fs_and_path(spark, directory)
    fs.delete(path, True)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return sorted Hadoop glob matches under ``directory``, or an empty list if it is missing."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    fs, glob = _resolve_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or ())


def get_dir_sizes(spark: SparkSession, directories: list[str]) -> list[int]:
    """Return the size in bytes of each directory. All must be on the same file system."""
    if not directories:
        return []
    fs = _resolve_fs_and_path(spark, directories[0])[0]
    path_cls = _path_class(spark)
    return [
        fs.getContentSummary(path_cls(directory)).getLength()
        for directory in directories
    ]


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, path = _resolve_fs_and_path(spark, location)
    temp_path = path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, path):
        raise OSError(f"Could not write {location}.")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = _resolve_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _path_class(spark: SparkSession) -> Callable:
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")


def _resolve_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = _path_class(spark)(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
