"""Test table read consistency and I/O cost for successful, replayed and failed writes."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from martwright.operators import joins
from martwright.sources.tables import (
    InsertOnlyTable,
    MergeCounts,
    UpsertTable,
    OverwriteTable,
    TableSpec,
)
from tests.support import collect_rows

SCHEMA = "id string, version int, shelf int"


def spec(table_cls):
    return TableSpec("things", table_cls, SCHEMA, key=("id",), partition_by=("shelf",))


def make_versioned_rows(spark, id_range, version=1):
    columns = "string(id) AS id", f"{version} AS version", "int(id % 2) AS shelf"
    return spark.range(*id_range).selectExpr(*columns)


def get_input_dirs(df):
    return {Path(file).parts[-3:-1] for file in df.inputFiles()}


@pytest.fixture
def bucketed(warehouse):
    table = warehouse.table(TableSpec("things", UpsertTable, SCHEMA, key=("id",)))
    table.max_parts = 3
    return table


def test_load_without_commit_marker_is_ignored_and_overwritten(spark, warehouse):
    table = warehouse.table(spec(InsertOnlyTable))
    assert table.append(make_versioned_rows(spark, (0, 2))) == 2
    writer = make_versioned_rows(spark, (50, 60)).write.partitionBy("shelf")
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{table.path}/load_no=2")
    assert table.read().count() == 2

    assert table.append(table.absent(make_versioned_rows(spark, (0, 3)))) == 1
    assert sorted(collect_rows(table.read().select("id", "load_no"))) == [
        ("0", 1),
        ("1", 1),
        ("2", 2),
    ]


def test_failed_append_commits_no_rows(spark, warehouse):
    table = warehouse.table(spec(InsertOnlyTable))
    failing_df = make_versioned_rows(
        spark, (0, 100), version="if(id = 99, raise_error('lost'), 1)"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_df)
    assert not table.exists() and table.read().count() == 0


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(TableSpec("things", OverwriteTable, SCHEMA, key=("id",)))
    table.replace(make_versioned_rows(spark, (0, 28)))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            make_versioned_rows(
                spark, (0, 100), version="if(id = 99, raise_error('lost'), 1)"
            )
        )
    assert table.read().count() == 28


def test_append_rejects_externally_written_directory(spark, warehouse):
    table = warehouse.table(spec(InsertOnlyTable))
    make_versioned_rows(spark, (0, 2)).write.parquet(f"{table.path}/load_no=1")
    with pytest.raises(ValueError, match="lists no folders"):
        table.append(make_versioned_rows(spark, (2, 3)))


def test_read_returns_snapshot_unaffected_by_later_loads(spark, warehouse):
    table = warehouse.table(spec(InsertOnlyTable))
    table.append(make_versioned_rows(spark, (0, 2)))
    snapshot_df = table.read()
    table.append(make_versioned_rows(spark, (2, 5)))
    assert (snapshot_df.count(), table.read().count()) == (2, 5)
    shutil.rmtree(f"{table.path}/load_no=2")
    assert table.read().count() == 2


def test_merge_upserts_rows_ignores_replays_and_survives_compaction(spark, warehouse):
    table = warehouse.table(spec(UpsertTable))
    table.max_parts = 2

    def merge(load_no, id_range, version):
        batch_df = make_versioned_rows(spark, id_range, version)
        existing_df = table.read(before=load_no)
        return table.merge(
            table.changes(batch_df, existing_df, "version > previous.version"), load_no
        )

    assert merge(1, (0, 3), version=1) == MergeCounts(inserted=3, updated=0)
    assert merge(2, (2, 4), version=5) == MergeCounts(inserted=1, updated=1)
    assert merge(2, (2, 4), version=5) == MergeCounts(inserted=0, updated=0)
    assert merge(3, (1, 3), version=2) == MergeCounts(inserted=0, updated=1)
    assert merge(4, (4, 5), version=1) == MergeCounts(inserted=1, updated=0)
    assert [row.version for row in sorted(table.read().collect())] == [1, 2, 5, 5, 1]
    assert {load for load, _ in get_input_dirs(table.read())} == {
        "load_no=3",
        "load_no=4",
    }


def test_small_batches_avoid_full_table_scan_and_rewrite(
    spark, bucketed, monkeypatch, capsys
):
    bucketed.merge(make_versioned_rows(spark, (0, 50_000)), 1)
    for load_no in range(2, 7):
        bucketed.merge(make_versioned_rows(spark, (7, 8), load_no), load_no)
    reader = spark.read.option("basePath", bucketed.path)
    assert reader.parquet(f"{bucketed.path}/load_no=[2-6]").count() == 5
    assert len(get_input_dirs(bucketed.read())) == bucketed.least_buckets + 1

    keys_df = make_versioned_rows(spark, (7, 8)).select("id")
    matched_df = bucketed.read(keys=keys_df)
    matched_df.explain()
    assert len({bucket for _, bucket in get_input_dirs(matched_df)}) == 1
    assert "EqualTo(id,7)" in capsys.readouterr().out
    monkeypatch.setattr(joins, "FILTER_KEYS", 0)
    assert (
        collect_rows(matched_df)
        == collect_rows(bucketed.read(keys=keys_df))
        == [("7", 6, 1)]
    )


def test_key_filter_reads_only_matching_parquet_pages(spark, tmp_path):
    sorted_df = (
        make_versioned_rows(spark, (0, 100_000)).coalesce(1).sortWithinPartitions("id")
    )
    sorted_df.write.option("parquet.page.row.count.limit", 100).parquet(
        f"{tmp_path}/sorted"
    )
    keys_df = make_versioned_rows(spark, (0, 100_000, 1000)).select("id")
    matched_df = joins.filter_to_keys(spark.read.parquet(f"{tmp_path}/sorted"), keys_df)
    assert len(matched_df.collect()) == 100
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100 * 100


def test_bucket_count_grows_with_table_size(spark, bucketed):
    bucketed.merge(make_versioned_rows(spark, (0, 1000)), 1)
    bucketed.bucket_bytes = sum(part.size for part in bucketed.state().parts) // 9
    bucketed.merge(make_versioned_rows(spark, (990, 1010), version=2), 2)
    assert (
        len(get_input_dirs(bucketed.read())) == 36 and bucketed.read().count() == 1010
    )
    matched_df = bucketed.read(keys=make_versioned_rows(spark, (989, 991)).select("id"))
    assert sorted(collect_rows(matched_df)) == [("989", 1, 1), ("990", 2, 0)]


def test_retention_deletes_only_expired_directories_from_current_run(spark, warehouse):
    warehouse.table(spec(OverwriteTable)).replace(make_versioned_rows(spark, (0, 1)))
    table = warehouse.table(spec(OverwriteTable))
    table.replace(make_versioned_rows(spark, (2, 3)))
    snapshot_df = table.read()
    table.replace(make_versioned_rows(spark, (4, 5)))
    assert table.expired_folders() == [] and snapshot_df.first().id == "2"

    table.retention = timedelta(0)
    table.replace(make_versioned_rows(spark, (6, 7)))
    expired_loads = [Path(folder).parent.name for folder in table.expired_folders()]
    assert expired_loads == ["load_no=1", "load_no=3"]
    assert table.read().first().id == "6"


def test_replace_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = warehouse.table(spec(OverwriteTable))
    table.replace(make_versioned_rows(spark, (0, 2)))
    table.replace_partitions(make_versioned_rows(spark, (3, 4)))
    assert sorted(row.id for row in table.read().collect()) == ["0", "3"]
    table.replace(make_versioned_rows(spark, (5, 6)))
    assert [row.id for row in table.read().collect()] == ["5"]
