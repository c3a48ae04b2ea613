"""Tests for the jobs' shuffle volume and storage footprint. All ids and records are synthetic."""

from datetime import date
from hashlib import md5
from typing import NamedTuple

import pytest

from martwright.models.recommend import recommend_products
from martwright.operators import joins
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.plans.calendar import DEFAULT_YEARS
from martwright.plans.star import ExportStar
from martwright.sources.exports import Exports
from martwright.sources.schemas import WAREHOUSE_SOURCES
from martwright.streaming.feeds import read_source_stream
from martwright.streaming.items import live_star, stream_facts
from martwright.warehouse import corrections, loads, reporting, schema
from martwright.warehouse.store import Warehouse
from tests.samples import make_order, write_exports
from tests.support import collect_rows

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
ORDERS, ITEMS = 2000, 20_000


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def hex_id(*parts):
    return md5(repr(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return exports in which order items far outnumber all other records."""
    purchased_at = "2017-01-01 00:00:00"
    delivered_at = "2017-01-09 00:00:00"
    source_dir = write_exports(
        tmp_path_factory.mktemp("shop"),
        orders=[
            make_order(hex_id(n), hex_id("c", n % 200), purchased_at, delivered_at)
            for n in range(ORDERS)
        ],
        order_items=[
            (
                hex_id(n % ORDERS),
                n,
                hex_id("p", n % 97),
                hex_id("s", n % 53),
                None,
                1,
                1,
            )
            for n in range(ITEMS)
        ],
        customers=[(hex_id("c", n), None, None, None, None) for n in range(200)],
        products=[(hex_id("p", n), None, 1, 1, 1, 1) for n in range(97)],
        sellers=[(hex_id("s", n), None, None, None) for n in range(53)],
    )
    return Exports.from_parquet(spark, source_dir)


@pytest.fixture(scope="module")
def loaded(spark, shop, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    assert loads.load_facts(shop, warehouse) == ITEMS
    return warehouse


@pytest.fixture
def shuffled(spark, configure):
    """Disable auto-broadcast and return a function measuring a job's shuffle rows and bytes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        stage_id = jvm_context.dagScheduler().nextStageId()
        return stage_id if isinstance(stage_id, int) else stage_id.get()

    def measure_shuffle(job):
        first_stage_id = get_next_stage_id()
        job()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo,
            range(first_stage_id, get_next_stage_id()),
        )
        stages = [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]
        return ShuffleMetrics(
            sum(stage.shuffleWriteRecords() for stage in stages),
            sum(stage.shuffleWriteBytes() for stage in stages),
        )

    return measure_shuffle


def test_csv_header_lookup_does_not_shuffle_lines(spark, tmp_path, shuffled):
    records = ['s,1,"two\nlines",x', *(f"s{n},1,town,x" for n in range(2000))]
    (tmp_path / "sellers.csv").write_text("\n".join([SELLER_HEADER, *records]))
    metrics = shuffled(
        lambda: Exports.from_csv(spark, str(tmp_path))["sellers"].collect()
    )
    assert 0 < metrics.rows < 2100


def test_packed_ids_round_trip_without_collisions(spark):
    texts = [
        None,
        "",
        "a",
        "0a",
        "0A",
        "61",
        "6100",
        "6101",
        "a\x00",
        "\x01",
        " ab",
        "é😀",
        "ab\n",
    ]
    ids = [(text,) for text in (*texts, hex_id())]
    packed_df = pack_ids(spark.createDataFrame(ids, "order_id string"))
    assert collect_rows(unpack_ids(packed_df)) == ids
    assert (
        packed_df.distinct().count() == len(ids)
        and len(packed_df.collect()[-1].order_id) == 17
    )


def test_reload_shuffles_items_once_per_join_and_stored_keys_once(
    shop, loaded, shuffled
):
    assert shuffled(lambda: loads.load_facts(shop, loaded)).rows < 5 * ITEMS
    assert loaded.star().facts.count() == ITEMS


def test_recovery_checks_keys_without_shuffling_full_fact_rows(
    shop, loaded, warehouse, shuffled
):
    for spec in schema.STAR_TABLES:
        predicate = "seller_key > 1" if spec == schema.DIM_SELLERS else "true"
        warehouse.table(spec).append(loaded.table(spec).read().where(predicate))
    assert (
        shuffled(lambda: corrections.recover_dimensions(shop, warehouse)).size
        < 440 * ITEMS
    )
    assert warehouse.star().select("seller_id").count() == ITEMS


def test_loads_items_with_already_packed_ids(spark, worked, warehouse):
    sources = {name: worked[name] for name in WAREHOUSE_SOURCES}
    sources["order_items"] = pack_ids(sources["order_items"].where("order_id = 'o3'"))
    assert loads.load_facts(Exports.from_frames(spark, sources), warehouse) == 2
    assert collect_rows(warehouse.star().select("order_id")) == [("o3",)] * 2


def test_chunked_load_keeps_most_orders_in_a_single_chunk(shop, warehouse):
    committed_rows = next(loads.load_facts_in_chunks(shop, warehouse, portions=3))
    assert ITEMS / 4 < committed_rows < ITEMS / 2
    assert warehouse.star().select("order_id").distinct().count() < ORDERS / 2


def test_restatement_compares_facts_on_single_packed_key(shop, loaded, shuffled):
    assert shuffled(lambda: corrections.restate_facts(shop, loaded)).size < 360 * ITEMS
    assert not loaded.table(schema.FACT_ORDERS).corrections()


def test_recommendations_are_shuffled_without_string_ids(shop, tmp_path, shuffled):
    metrics = shuffled(
        lambda: recommend_products(ExportStar(shop), date(2018, 1, 1), str(tmp_path))
    )
    assert metrics.size < 700 * ITEMS


def test_large_micro_batch_shuffles_once_per_join_and_once_by_month(
    shop, loaded, tmp_path, shuffled
):
    shop["order_items"].write.parquet(f"{tmp_path}/inbox")
    stream_df = read_source_stream(shop.spark, f"{tmp_path}/inbox", "order_items")
    assert (
        shuffled(lambda: stream_facts(stream_df, shop, loaded).awaitTermination()).rows
        < 5 * ITEMS
    )
    assert live_star(loaded).facts.count() == ITEMS


def test_single_line_csv_records_are_not_shuffled(spark, tmp_path, configure, shuffled):
    configure({"spark.sql.files.maxPartitionBytes": "9000"})
    records = [f's{n},1,"a, b",x' for n in range(2000)]
    (tmp_path / "sellers.csv").write_text("\n".join([SELLER_HEADER, *records]))

    def read_sellers():
        sellers_df = Exports.from_csv(spark, str(tmp_path))["sellers"].select(
            "seller_id", "record_no"
        )
        assert dict(sellers_df.collect()) == {f"s{n}": n + 1 for n in range(2000)}

    assert shuffled(read_sellers).rows < 100


def test_facts_and_reports_use_zstd_compression(loaded, tmp_path):
    stored_dfs = [
        loaded.star().facts,
        *reporting.run_sql_analytics(loaded, str(tmp_path)).values(),
    ]
    assert {file.split(".")[-2] for df in stored_dfs for file in df.inputFiles()} == {
        "zstd"
    }


@pytest.mark.parametrize(
    ("broadcast_rows", "item_moves"), [(0, 3), (joins.BROADCAST_ROWS, 2)]
)
def test_reload_shuffles_orders_only_for_customer_and_item_joins(
    shop, loaded, shuffled, monkeypatch, broadcast_rows, item_moves
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    shuffled_rows = shuffled(lambda: loads.load_facts(shop, loaded)).rows
    item_and_stored_key_rows = (item_moves + 1) * ITEMS
    expected_and_stored_date_rows = 2 * 1096
    assert (
        2 * ORDERS
        < shuffled_rows - item_and_stored_key_rows - expected_and_stored_date_rows
        < 3.5 * ORDERS
    )


def test_reload_does_not_retain_copy_of_stored_facts(shop, loaded):
    with loads.cleaned_lines(
        shop, loaded, DEFAULT_YEARS, stored_in_full=False
    ) as cleaned_df:
        counts_df = cleaned_df.groupBy(
            "order_id", "purchase_timestamp", "price", "purchase_year"
        ).count()
        assert collect_rows(counts_df) == [(None, None, None, 2017, ITEMS)]


def test_analyses_look_up_ids_per_customer_not_per_line_item(
    loaded, tmp_path, shuffled
):
    assert (
        shuffled(lambda: reporting.run_business_analyses(loaded, str(tmp_path))).rows
        < 3 * ITEMS
    )
    repeat_customers_df = loaded.spark.read.parquet(f"{tmp_path}/top_repeat_customers")
    expected_ids = sorted(hex_id("c", n) for n in range(200))[:10]
    assert sorted(collect_rows(repeat_customers_df)) == [
        (n, id_, 10) for n, id_ in enumerate(expected_ids, 1)
    ]
