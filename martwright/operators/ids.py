"""Compact binary encoding of business IDs to reduce shuffle size.

IDs make up most of the data shuffled by joins, and Spark's shuffle compression does not shrink hex
strings. Hex IDs are packed into half as many bytes, other IDs keep their bytes, and a trailing tag
byte identifies the encoding. Packing preserves equality but not sort order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.operators.frames import derive

ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")


def packed(column: str) -> str:
    """Return a SQL expression that encodes an ID as binary, preserving nulls."""
    text = f"string({column})"
    is_hex = f"lower(hex(unhex({text}))) = {text}"
    return f"if({is_hex}, unhex({text}) || X'00', binary({text}) || X'01')"


def unpacked(column: str) -> str:
    """Return a SQL expression that decodes a ``packed`` ID to its original string."""
    payload = f"substr({column}, 1, length({column}) - 1)"
    return f"if(substr({column}, -1) = X'00', lower(hex({payload})), string({payload}))"


def pack_ids(rows: DataFrame) -> DataFrame:
    """Pack any string-typed ``ID_COLUMNS`` into binary."""
    return _convert_id_columns(rows, "string", packed)


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Unpack any binary-typed ``ID_COLUMNS`` into strings."""
    return _convert_id_columns(rows, "binary", unpacked)


def _convert_id_columns(
    rows: DataFrame, source_type: str, convert: Callable[[str], str]
) -> DataFrame:
    names = [
        name
        for name, dtype in rows.dtypes
        if name in ID_COLUMNS and dtype == source_type
    ]
    return derive(rows, **{name: convert(name) for name in names}) if names else rows
