"""Compare shard assignment with a sequential reference for bounded-load consistent hashing."""

from bisect import bisect_left
from collections import Counter

import pytest

from martwright.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import make_df, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("slack", "room"), [(0.0, [143] * 6 + [142]), (0.1, [158] * 7)]
)
def test_assigns_rows_to_next_shard_on_ring_with_capacity(
    spark, many_partitions, slack, room
):
    df = spark.range(1000)
    ring = build_hash_ring(spark, 7, 4)
    loads, expected = Counter(), []
    for key_hash, key in sorted(
        collect_rows(df.selectExpr("shiftrightunsigned(xxhash64(id), 2)", "id"))
    ):
        ring_index = bisect_left(ring, (key_hash,))
        shard = next(
            shard for _, shard in ring[ring_index:] + ring if loads[shard] < room[shard]
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assert_same_rows(
        collect_rows(assign_shards(df, "id", 7, slack, virtual_nodes=4)), expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(collect_rows(assign_shards(spark.range(20_000), "id", n).drop("slot")))
        for n in (40, 41)
    )
    assert sum(before[key] != after[key] for key in before) < 0.1 * len(before)


def test_shards_stay_balanced_with_skewed_null_and_duplicate_keys(spark, tmp_path):
    rows = (
        [(7, "same")] * 50
        + [(None, None)] * 20
        + [(1, ""), (2, random_text(0, 50_000))]
    )
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "shard", "row", "place", "position", "a.b"
    )
    assigned_df = assign_shards(docs_df, "doc_id", 5)
    assert assigned_df.columns == [
        "doc_id",
        "text",
        "row",
        "place",
        "position",
        "a.b",
        "shard",
        "slot",
    ]
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_rows(written_df.select("doc_id", "text")), rows)
    expected_slots = [
        (shard, slot)
        for shard, size in enumerate([15, 15, 14, 14, 14])
        for slot in range(size)
    ]
    assert sorted(collect_rows(written_df.select("shard", "slot"))) == expected_slots


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assigned_df = assign_shards(spark.range(count), "id", 40)
    assert [row.slot for row in assigned_df.collect()] == [0] * count
