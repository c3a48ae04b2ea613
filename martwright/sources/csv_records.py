"""Parse CSV records that arrive one per row, for example from a queue or a landing table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.fields import (
    split_record,
    parse_field,
    unquote,
    strip_byte_order_mark,
)
from martwright.operators.frames import derive, project
from martwright.session import run_concurrently
from martwright.sources.exports import parquet_path
from martwright.sources.schemas import ITEM_KEY
from martwright.storage import checkpoint, save

RECORD_SCHEMA = "record_no bigint, source_name string, record_text string"


@dataclass(frozen=True)
class RecordLayout:
    """A source's record schema, in field order, and the fields that must be non-null."""

    source_name: str
    fields: str
    required: tuple[str, ...]


ITEM_LAYOUT = RecordLayout(
    "order_items",
    """order_id string, order_item_id bigint, product_id string, seller_id string,
    price decimal(12,2), freight_value decimal(12,2)""",
    required=ITEM_KEY,
)
REVIEW_LAYOUT = RecordLayout(
    "reviews",
    """review_id string, order_id string, review_score int, review_comment_message string,
    review_creation_date string""",
    required=("order_id",),
)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unparsed CSV records stored alongside the Parquet exports."""
    return spark.read.schema(RECORD_SCHEMA).parquet(parquet_path(folder, "csv_records"))


def parse_records(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse one source's records into typed fields and a ``status``.

    The status is 'malformed' if the text is not a single RFC 4180 record with the expected field
    count, 'header' if the first field equals its column name, 'no_key' if a required field is null,
    and 'ok' otherwise. All fields are null for malformed records and headers.
    """
    schema = StructType.fromDDL(layout.fields)
    source_records = records.where(f"source_name = '{layout.source_name}'")
    tokenized = derive(
        source_records,
        parts=split_record(strip_byte_order_mark("record_text"), len(schema)),
    )
    unquoted = derive(
        tokenized,
        **{name: unquote(f"parts[{i}]") for i, name in enumerate(schema.names)},
    )

    is_header = f"{schema.names[0]} = '{schema.names[0]}'"
    typed_exprs = {
        f.name: f"if({is_header}, NULL, {parse_field(f.name, f.dataType)})"
        for f in schema
    }
    is_missing_key = " OR ".join(f"{name} IS NULL" for name in layout.required)
    status_expr = f"""CASE WHEN parts IS NULL THEN 'malformed' WHEN is_header THEN 'header'
        WHEN {is_missing_key} THEN 'no_key' ELSE 'ok' END AS status"""
    parsed = derive(unquoted, is_header=is_header, **typed_exprs)
    return project(parsed, "record_no", status_expr, *schema.names, "record_text")


def ingest_records(
    records: DataFrame, layout: RecordLayout, output_dir: str
) -> DataFrame:
    """Write valid records to a typed table and quarantine invalid ones with their raw text.

    Returns every record's status and fields.
    """
    # Keep raw text only for rejected records, which halves the checkpoint shared by the two writes.
    text_if_rejected = "if(status IN ('malformed', 'no_key'), record_text, NULL)"
    parsed = checkpoint(
        derive(parse_records(records, layout), record_text=text_if_rejected)
    )
    valid = parsed.where("status = 'ok'").drop("status", "record_text")
    rejected = parsed.where("status IN ('malformed', 'no_key')")
    quarantine = rejected.select("record_no", "status", "record_text")
    run_concurrently(
        records.sparkSession,
        lambda: save(valid, output_dir, layout.source_name),
        lambda: save(quarantine, output_dir, f"{layout.source_name}_quarantine"),
    )
    return parsed.drop("record_text")
