"""Ingest CSV files, storing well-formed records and quarantining malformed ones."""

import logging

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import (
    derive,
    create_empty_df,
    project,
    union_by_name,
    summarize,
)
from martwright.operators.joins import join_lookup
from martwright.session import apply_defaults, run_concurrently
from martwright.sources.csv_files import locate_source, read_records
from martwright.sources.schemas import ARRIVAL_COLUMNS, SOURCES
from martwright.storage import checkpoint, find, save

log = logging.getLogger(__name__)

_RECORD_LOCATION_COLUMNS = ("file_name", "position")


def ingest_files(
    spark: SparkSession, name: str, csv_dir: str, output_dir: str
) -> DataFrame:
    """Ingest a source's files into ``output_dir``, falling back to all CSV files in ``csv_dir``.

    Writes well-formed records to ``raw_<name>.parquet`` in the standard Parquet export layout, the
    raw text of malformed records to ``<name>_quarantine``, and per-file counts to ``<name>_files``.
    Fails if any of these already exist, so an earlier load is never overwritten. If no input files
    are found, logs a warning and writes nothing.

    Returns each record's location, values and ``status``: 'malformed', 'first', or 'duplicate' if a
    well-formed record with the same business key precedes it by file name and position.
    """
    source = SOURCES[name]
    paths = locate_source(spark, csv_dir, source) or find(
        spark, csv_dir, "*.{csv,csv.*}"
    )
    if not paths:
        log.warning("There are no files of source '%s' in %s.", name, csv_dir)
        return create_empty_df(
            spark, f"file_name string, position bigint, status string, {source.columns}"
        )
    records = checkpoint(
        derive(
            read_records(apply_defaults(spark), paths, source),
            file_name="substring_index(file, '/', -1)",
            record="if(is_well_formed, NULL, record)",
        ).drop("file")
    )
    valid = records.where("is_well_formed").select(
        *_RECORD_LOCATION_COLUMNS, *source.schema.names
    )
    malformed = project(
        records.where("NOT is_well_formed"),
        *_RECORD_LOCATION_COLUMNS,
        record_text="record",
    )
    file_counts = summarize(
        records,
        "file_name",
        records_read="count(*)",
        stored="count_if(is_well_formed)",
        quarantined="count_if(NOT is_well_formed)",
    )
    stored, quarantined, file_counts = run_concurrently(
        spark,
        lambda: save(valid, output_dir, f"raw_{name}.parquet", "error"),
        lambda: save(malformed, output_dir, f"{name}_quarantine", "error"),
        lambda: save(file_counts, output_dir, f"{name}_files", "error"),
    )
    for row in file_counts.toLocalIterator():
        level = logging.WARNING if row.quarantined else logging.INFO
        log.log(level, "%s: read %d records, stored %d and quarantined %d.", *row)

    data_cols = [
        column for column in source.schema.names if column not in ARRIVAL_COLUMNS
    ]
    location = f"struct({', '.join(_RECORD_LOCATION_COLUMNS)})"
    keyed = derive(stored, key=f"struct({', '.join(source.key or data_cols)})")
    with_earliest = join_lookup(
        keyed, summarize(keyed, "key", earliest=f"min({location})"), "key"
    )
    status_expr = f"if({location} = earliest, 'first', 'duplicate') AS status"
    return union_by_name(
        [
            project(with_earliest, *_RECORD_LOCATION_COLUMNS, status_expr, *data_cols),
            project(quarantined, *_RECORD_LOCATION_COLUMNS, status="'malformed'"),
        ]
    )
