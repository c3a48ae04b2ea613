"""Small synthetic exports: an example with hand-computed results and an edge-case dataset."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.exports import parquet_path
from martwright.sources.schemas import SOURCES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "decimal": pa.decimal128(12, 2),
}

NAN, INF = float("nan"), float("inf")


def write_table(path: str | Path, ddl: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file; decimal values may be numbers or strings."""
    fields = re.findall(r"(\w+) ([a-z]+)", ddl)
    columns = {}
    for index, (name, data_type) in enumerate(fields):
        values = [row[index] for row in rows]
        if data_type == "decimal":
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    pq.write_table(pa.table(columns), path)


def write_exports(output_dir: Path, **sources: list[tuple]) -> str:
    """Write all nine sources. Rows without ingestion metadata are numbered in input order."""
    for name, source in SOURCES.items():
        num_columns = len(re.findall(r"\w+ [a-z]+", source.ddl))
        rows = [
            row if len(row) == num_columns else (*row, record_no, date(2017, 6, 1))
            for record_no, row in enumerate(sources.get(name, []), 1)
        ]
        write_table(parquet_path(str(output_dir), name), source.ddl, rows)
    return str(output_dir)


def make_order(
    order_id: str,
    customer_id: str | None,
    purchased_at: str | None,
    delivered_at: str | None = None,
    estimated_delivery: str | None = None,
    status: str | None = "delivered",
) -> tuple:
    """Build an order record with null approval and carrier timestamps."""
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


EXAMPLE_SOURCES = {
    "orders": [
        make_order(
            "o1",
            "c1",
            "2017-01-01 23:00:00",
            "2017-01-04 01:00:00",
            "2017-01-05 00:00:00",
        ),
        make_order(
            "o2",
            "c2",
            "2017-01-15 10:00:00",
            "2017-01-25 18:00:00",
            "2017-01-25 00:00:00",
        ),
        make_order(
            "o3",
            "c1",
            "2017-04-03 10:30:00",
            "2017-04-24 09:00:00",
            "2017-04-20 00:00:00",
        ),
        make_order(
            "o4", "c3", "2017-04-10 08:00:00", "not a date", "2017-04-30 00:00:00"
        ),
        make_order(
            "o5", "c4", "2017-05-01 12:00:00", None, "2017-05-20 00:00:00", "canceled"
        ),
        make_order(
            "o6",
            "c4",
            "2017-05-02 12:00:00",
            "2017-05-06 12:00:00",
            "2017-05-20 00:00:00",
        ),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o2", 1, "p2", "s1", None, 50, 5),
        ("o3", 1, "p1", "s2", None, 200, 20),
        ("o3", 2, "p3", "s2", None, 30, 3),
        ("o4", 1, "p3", "s1", None, 40, 4),
        ("o4", 2, "p9", "s1", None, 70, 7),
        ("o5", 1, "p1", "s1", None, 999, 9),
    ],
    "payments": [
        ("o1", 1, "voucher", 1, 10),
        ("o1", 2, "credit_card", 3, 100),
        ("o2", 1, "boleto", 1, 55),
        ("o3", 1, "credit_card", 6, 253),
    ],
    "reviews": [
        ("r1", "o1", 2, None, "2017-01-05 00:00:00"),
        ("r2", "o1", 5, 'fine,\n"really"', "2017-01-07 00:00:00"),
        ("r3", "o3", 1, None, "2017-04-25 00:00:00"),
        ("r4", "o4", 4, None, "2017-05-01 00:00:00"),
    ],
    "customers": [
        ("c1", "u1", "01037", " são paulo ", "sp"),
        ("c2", "u2", "13450", "santa barbara d'oeste", "sp"),
        ("c3", None, None, None, None),
        ("c4", "u1", "13840", "mogi-guacu", "SP"),
    ],
    "sellers": [("s1", "80010", "curitiba", "pr"), ("s2", "50030", "recife", "pe")],
    "products": [
        ("p1", "beleza_saude", 100, 10, 10, 10),
        ("p2", "sem_traducao", 300, 20, 10, 10),
        ("p3", None, None, None, 4, 4),
    ],
    "category_translation": [("beleza_saude", "health_beauty")],
}

_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NA",
    "2017-02-30 10:15:00",
    "2017-03-01",
    "2017-03-01T10:00:00",
    "2017-3-1 1:02:03",
    "2017-03-01 24:00:00",
    "2017-03-01 10:00:60",
    "2017-03-01 10:00:00\n",
    " 2017-03-01 10:00:00",
    "2017-03-01 10:00:00.5",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "1582-10-10 00:00:00",
    "2017-10-15 00:30:00",
    "2018-12-31 23:59:59",
]
_CITIES = [
    None,
    "",
    " ",
    "NULL",
    "vila-nova",
    "VILA-NOVA\u00a0",
    "\td'alva 2a",
    "sa\u0303o jose\u0301",
    'the "x", y',
    "two\r\nlines",
    "\u3000émile\u2003",
    "back\\slash",
    "#1 北京 city",
    "\U00010428\U00010428",
]
_STATES = [
    None,
    "",
    "aa",
    " AA\t",
    "bb",
    "bb",
    "cc",
    "Unknown",
    "(all)",
    "😀",
    "\uffee",
]
_ZIPS = [
    None,
    "",
    "01037",
    "1037",
    " 1037\u00a0",
    "20000",
    "30000",
    "123456",
    "1e3",
    "\u0661",
]
_CATEGORIES = [
    None,
    "",
    "a_b",
    "A_B",
    " a_b",
    "c",
    "d",
    "e",
    "3d_chef's",
    "no_name",
    "😀",
    "\uffee",
]
_AMOUNTS = [
    None,
    "0",
    "-5.00",
    "0.01",
    "10.00",
    "10.00",
    "20.00",
    "33.33",
    "9999999999.99",
]
_MEASURES = [
    None,
    NAN,
    0.0,
    -0.0,
    -3.0,
    0.125,
    1.015,
    7.0,
    7.0000001,
    7.0000002,
    250.0,
    1e9,
]
_STATUSES = ["delivered"] * 12 + [
    None,
    "Delivered",
    "delivered ",
    "canceled",
    "shipped",
]


def make_edge_case_sources(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate sources with conflicting duplicates, ties, nulls, extreme values and unusual text."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)] + ["", "NA", "é", "😀", "\uffee"]

    def sample_foreign_key(known_ids: list[str]) -> str | None:
        hot_keys = known_ids[:1] * (len(known_ids) // 2)
        return rng.choice([*known_ids, *hot_keys, None, "nobody"])

    def make_records(count: int, make_row) -> list[tuple]:
        record_numbers = rng.sample(range(-50, 10 * count), count)
        days = (
            date(2016, 1, 1) + timedelta(rng.randrange(13) * 95) for _ in record_numbers
        )
        rows = [
            (*make_row(), record_no, day)
            for record_no, day in zip(record_numbers, days)
        ]
        return rows + rng.choices(rows, k=count // 10)

    def make_order_record() -> tuple:
        base_time = datetime(2015, 12, 1) + timedelta(minutes=rng.randrange(1_680_000))
        times = [
            base_time + timedelta(hours=rng.randrange(-20, 150 * step + 1))
            for step in range(5)
        ]
        raw_times = [
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.12 else str(time)
            for time in times
        ]
        return (
            rng.choice(order_ids),
            sample_foreign_key(customer_ids),
            rng.choice(_STATUSES),
            *raw_times,
        )

    def make_address() -> tuple:
        return rng.choice(_ZIPS), rng.choice(_CITIES), rng.choice(_STATES)

    def make_geolocation() -> tuple:
        edge_cases = [None, NAN, INF, 0.0, -0.0, 90.0, -120.0, 181.0]
        lat, lng = (rng.choice([*edge_cases, *range(-8, 8)]) for _ in "xy")
        return rng.choice(_ZIPS[:6] + _ZIPS[7:]), lat, lng, rng.choice(_CITIES), "aa"

    order_ids = make_ids("o", 220)
    customer_ids = make_ids("c", 50)
    product_ids = make_ids("p", 30)
    seller_ids = make_ids("s", 9)
    dates = [None, "", "2017-01-01 00:00:00", "2018-01-01 00:00:00", "31/01/2016"]
    return {
        "orders": make_records(330, make_order_record),
        "order_items": make_records(
            900,
            lambda: (
                rng.choice([*order_ids, *order_ids[:1] * 20]),
                rng.choice([1, 2, 3, 4, 5, -1, 2**40]),
                sample_foreign_key(product_ids),
                sample_foreign_key(seller_ids),
                rng.choice(dates),
                *rng.choices(_AMOUNTS, k=2),
            ),
        ),
        "payments": make_records(
            400,
            lambda: (
                rng.choice([*order_ids, "lost"]),
                rng.randrange(3),
                rng.choice([None, "", "card", "Card", "voucher"]),
                rng.choice([None, 0, 1, 6]),
                rng.choice(_AMOUNTS[:6]),
            ),
        ),
        "reviews": make_records(
            300,
            lambda: (
                rng.choice(["r1", "r2", "NA"]),
                rng.choice(order_ids),
                rng.choice([None, -1, 0, 1, 2, 3, 4, 5, 5, 2**31 - 1]),
                rng.choice(_CITIES),
                rng.choice(dates),
            ),
        ),
        "customers": make_records(
            130,
            lambda: (
                rng.choice(customer_ids),
                rng.choice([None, None, *customer_ids]),
                *make_address(),
            ),
        ),
        "sellers": make_records(30, lambda: (rng.choice(seller_ids), *make_address())),
        "products": make_records(
            80,
            lambda: (
                rng.choice(product_ids),
                rng.choice(_CATEGORIES),
                rng.choice([*_MEASURES, INF]),
                *rng.choices(_MEASURES, k=3),
            ),
        ),
        "geolocation": [make_geolocation() for _ in range(200)],
        "category_translation": [
            ("a_b", "x_y"),
            ("c", "x_y"),
            ("no_name", None),
            ("idle", "z"),
        ],
    }
