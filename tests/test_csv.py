"""Tests for CSV file I/O and single-record parsing. All malformed input is synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from martwright.definitions import load_definition
from martwright.quality.profile import profile_sources
from martwright.sources import queries
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.csv_records import RECORD_SCHEMA
from martwright.sources.exports import Exports, MissingSourceError, parquet_path
from martwright.sources.landing import ingest_files
from tests.samples import INF, write_table
from tests.support import assert_matches_sql, collect_rows

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_columns_by_header_name_and_preserves_text(spark, tmp_path, line_end):
    lines = [
        '\ufeffseller_state,unused,seller_zip_code_prefix,seller_id,"seller_city"',
        ' sp ,x,01037,s1,"a, ""b""\r\nc\n"',
        '"NA",,"",s2,back\\',
        "N/A,,null,s2,na",
    ]
    (tmp_path / "sellers.csv").write_bytes(line_end.join(lines).encode())
    sellers_df = Exports.from_csv(spark, str(tmp_path))["sellers"].orderBy("record_no")
    assert [row[:4] for row in sellers_df.collect()] == [
        ("s1", "01037", 'a, "b"\r\nc\n', " sp "),
        ("s2", None, "back\\", None),
        ("s2", None, "na", None),
    ]


def test_discovers_gzipped_file_by_export_name(spark, tmp_path):
    compressed = gzip.compress(f"{SELLER_HEADER}\ns1,1,x,y\n".encode())
    (tmp_path / "shop_sellers_dataset.csv.gz").write_bytes(compressed)
    exports = Exports.from_csv(spark, str(tmp_path))
    exports.register_views()
    assert collect_rows(
        spark.sql("SELECT seller_id, seller_state FROM raw_sellers")
    ) == [("s1", "y")]


def read_in_order(spark, source_dir, *columns, source="sellers"):
    return collect_rows(
        Exports.from_csv(spark, str(source_dir))[source]
        .orderBy("record_no")
        .select(*columns)
    )


@pytest.mark.parametrize("split_bytes", [190, 2**27])
def test_records_are_independent_of_split_size_and_line_endings(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    variants = ["plain", 'a, "b"', "a\nb", '\r\n\n"\n', "s9,1,x,y\r\n"]
    cities = [variants[n % 5] for n in range(99)] + ["long\n" * 150]
    escaped = (city.replace('"', '""') for city in cities)
    records = [f's{n},1,"{city}",x,{n}' for n, city in enumerate(escaped)]
    text = "\r\n".join(records[:50]) + "\r\n\r\n" + "\n".join(records[50:])
    (tmp_path / "sellers.csv").write_bytes(
        f"\n{SELLER_HEADER},record_no\n{text}".encode()
    )
    num_splits = spark.read.text(f"{tmp_path}/sellers.csv").rdd.getNumPartitions()
    assert (num_splits > 10) == (split_bytes == 190)
    assert read_in_order(spark, tmp_path, "record_no", "seller_city") == list(
        enumerate(cities)
    )


def test_orders_records_by_file_name_regardless_of_size_or_header(spark, tmp_path):
    (tmp_path / "sellers").mkdir()
    (tmp_path / "sellers/part-0.csv").write_text(f"{SELLER_HEADER}\ns,1,first,x\n")
    reordered_header = "seller_city,seller_state,seller_id,seller_zip_code_prefix\n"
    (tmp_path / "sellers/part-1.csv").write_text(
        reordered_header + "later,x,s,1\n" * 500
    )
    assert (
        read_in_order(spark, tmp_path, "seller_city")
        == [("first",)] + [("later",)] * 500
    )


@pytest.mark.parametrize(
    "record", ['s11,1,"open,x', "s11,1,rio, centro,rj", "s11,1", 's11,1,a"b"c,x']
)
def test_malformed_record_error_reports_file_and_position(spark, tmp_path, record):
    records = [record if n == 11 else f"s{n},1,town,x" for n in range(1, 101)]
    (tmp_path / "sellers.csv").write_text("\n".join([SELLER_HEADER, *records]))
    with pytest.raises(
        (ValueError, PySparkException), match=r"Record 11 of \S+/sellers.csv"
    ):
        Exports.from_csv(spark, str(tmp_path))["sellers"].count()


def test_integer_columns_accept_zero_fractional_part(spark, tmp_path):
    scores = {
        "5.0": 5,
        "4": 4,
        " -3.00 ": -3,
        "10.0": 10,
        "5.5": None,
        "5.": None,
        ".0": None,
    }
    records = "".join(f"r,o,{score},\n" for score in scores)
    header = "review_id,order_id,review_score,review_creation_date"
    (tmp_path / "reviews.csv").write_text(f"{header}\n{records}")
    rows = read_in_order(spark, tmp_path, "review_score", source="reviews")
    assert [score for (score,) in rows] == list(scores.values())


def test_ingestion_stores_valid_records_and_quarantines_malformed(
    spark, tmp_path, caplog
):
    (tmp_path / "b+ c.csv").write_text(
        f'{SELLER_HEADER}\ns1,1,again,x\ns2,"2\n",a,b,c\n,3,no id,x\n'
    )
    (tmp_path / "a.csv").write_text(f"{SELLER_HEADER}\ns1,1,first,x\nNA,3,no id,x\n")
    output_dir = f"{tmp_path}/landed"
    records_df = ingest_files(spark, "sellers", str(tmp_path), output_dir)
    assert sorted(row[:3] for row in records_df.collect()) == [
        ("a.csv", 1, "first"),
        ("a.csv", 2, "first"),
        ("b+ c.csv", 1, "duplicate"),
        ("b+ c.csv", 2, "malformed"),
        ("b+ c.csv", 3, "duplicate"),
    ]
    assert Exports.from_parquet(spark, output_dir)["sellers"].count() == 4
    assert collect_rows(spark.read.parquet(f"{output_dir}/sellers_quarantine")) == [
        ("b+ c.csv", 2, 's2,"2\n",a,b,c')
    ]
    assert "b+ c.csv: read 3 records, stored 2 and quarantined 1" in caplog.text


def test_missing_source_is_reported_and_raises_only_on_access(spark, tmp_path, caplog):
    (tmp_path / "sellers.csv").write_text(
        f"{SELLER_HEADER}\ns1,,é😀,NaN\n", encoding="utf-8"
    )
    (tmp_path / "orders.csv").write_text("")
    exports = Exports.from_csv(spark, str(tmp_path))
    profiles = {row[0]: row[1:] for row in profile_sources(exports).collect()}
    assert "'geolocation' is missing" in caplog.text
    assert profiles["sellers"] == (True, 1, 6, 3, 4)
    assert profiles["orders"] == (True, 0, 10, 0, 0)
    assert profiles["geolocation"] == (False, None, None, None, None)
    with pytest.raises(MissingSourceError, match="reviews"):
        exports["reviews"]


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_city,seller_state\ns1,x,y\n"
    )
    with pytest.raises(ValueError, match="seller_zip_code_prefix"):
        Exports.from_csv(spark, str(tmp_path))


def test_values_round_trip_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "NA",
        "#b",
        '"',
        '\\"',
        "x\r\ny",
        "\r",
        "\n",
        "\x00",
        "\ufeffz",
        "😀",
    ]
    schema = "a string, x double, t timestamp_ntz, d date, m decimal(12,2), b string"
    rows = [
        (
            text,
            x,
            datetime(1582, 10, 10, 0, 0, 1),
            date(1, 1, 1),
            Decimal("-0.10"),
            text,
        )
        for text in texts
        for x in (0.1 + 0.2, -INF, None)
    ]
    location = (str(tmp_path), "values")
    write_csv(spark.createDataFrame([("old",)], "a string"), *location)
    assert write_csv(spark.createDataFrame(rows, schema), *location) == len(rows)
    assert sorted(
        map(repr, collect_rows(read_csv(spark, *location, schema)))
    ) == sorted(map(repr, rows))


NULL_FIELDS = (None,) * 6
ITEM_CASES = {
    'o,1,"p,""q""", s ,1.005,-1.005': ("ok", "o", 1, 'p,"q"', " s ", "1.01", "-1.01"),
    'o," +007 ",NA,"null",9999999999.994,9999999999.995': (
        "ok",
        "o",
        7,
        None,
        None,
        "9999999999.99",
        None,
    ),
    f"o,{'0' * 60}2,p,s,{'0' * 60}3.004{'9' * 60},1e3": (
        "ok",
        "o",
        2,
        "p",
        "s",
        "3.00",
        None,
    ),
    "o,-9223372036854775808,p,s,.5,5.": ("ok", "o", -(2**63), "p", "s", None, None),
    "o,9223372036854775808,p,s,\t1,\u0661": ("no_key", "o", None, "p", "s", None, None),
    "o,1.0,,,,": ("no_key", "o", *NULL_FIELDS[1:]),
    ",,,,,": ("no_key", *NULL_FIELDS),
    '\ufeff"order_id",b,c,d,e,f': ("header", *NULL_FIELDS),
    "order_id,b": ("malformed", *NULL_FIELDS),
    "o,1,p,s,1,2,": ("malformed", *NULL_FIELDS),
    "o,1,p,s,1,2\n": ("malformed", *NULL_FIELDS),
    'o,1,p"q,s,1,2': ("malformed", *NULL_FIELDS),
    'o,1,"p" ,s,1,2': ("malformed", *NULL_FIELDS),
    'o,1,"p,s,1,2': ("malformed", *NULL_FIELDS),
    "": ("malformed", *NULL_FIELDS),
    None: ("malformed", *NULL_FIELDS),
}


def write_records(output_dir, source_name, texts):
    rows = [(record_no, source_name, text) for record_no, text in enumerate(texts)]
    write_table(
        parquet_path(output_dir, "csv_records"),
        RECORD_SCHEMA,
        [*rows, (-1, "other", "")],
    )
    return str(output_dir)


def test_item_records_are_parsed_then_stored_or_quarantined(spark, tmp_path):
    source_dir = write_records(tmp_path, "order_items", ITEM_CASES)
    parsed = sorted(
        queries.parse_item_csv(spark, source_dir, f"{tmp_path}/out").collect()
    )
    actual = [
        tuple(str(x) if isinstance(x, Decimal) else x for x in row[1:])
        for row in parsed
    ]
    assert actual == list(ITEM_CASES.values())

    assert spark.read.parquet(f"{tmp_path}/out/order_items").count() == 4
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/order_items_quarantine")
    rejected = {
        t: case[0]
        for t, case in ITEM_CASES.items()
        if case[0] in ("malformed", "no_key")
    }
    assert dict(quarantine_df.select("record_text", "status").collect()) == rejected


def test_preserves_very_long_review_comment(spark, tmp_path):
    comment = ' "x",\r\n\\😀 ' * 50_000
    escaped = comment.replace('"', '""')
    source_dir = write_records(
        tmp_path, "reviews", [f'r,o,2147483648,"{escaped}",31/01/2016']
    )
    parsed_df = queries.parse_review_csv(spark, source_dir)
    assert collect_rows(parsed_df) == [(0, "ok", "r", "o", None, comment, "31/01/2016")]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.parse_item_csv, "parsed_item_records"),
        (queries.parse_review_csv, "parsed_review_records"),
    ],
)
def test_parsed_sample_records_match_sql_definition(spark, sample_dir, job, name):
    assert_matches_sql(job(spark, sample_dir), load_definition(name), sample_dir)
