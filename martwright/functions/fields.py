"""CSV parsing expressions: field splitting, null tokens and lenient type casting."""

from pyspark.sql.types import DataType, DecimalType, IntegralType

# Strings that source systems use to represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers match a field of any length without backtracking or deep recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"r'\A *+[+-]?[0-9]++ *+\z'"
_AMOUNT_PATTERN = r"r'\A *+[+-]?[0-9]++(\.[0-9]++)? *+\z'"


def strip_byte_order_mark(text: str) -> str:
    """Remove one leading byte-order mark, if present."""
    return f"if(startswith({text}, '\ufeff'), substr({text}, 2), {text})"


def split_fields(record: str) -> str:
    """Split an RFC 4180 record into fields, preserving quotes; null if the record is malformed.

    ``from_csv`` repairs broken quoting and pads short records, so it cannot detect these errors.
    """
    is_plain = " AND ".join(
        f"NOT contains({record}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    record_pattern = rf"r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"
    fields = rf"regexp_extract_all({record} || ',', r'\G({_FIELD_PATTERN}),', 1)"
    return f"""CASE WHEN {is_plain} THEN split({record}, ',')
        WHEN {record} RLIKE {record_pattern} THEN {fields} END"""


def split_record(record: str, field_count: int) -> str:
    """Split a record with ``split_fields``; null unless it has exactly ``field_count`` fields."""
    fields = split_fields(record)
    return f"if(size({fields}) = {field_count}, {fields}, NULL)"


def strip_zero_fraction(text: str) -> str:
    """Normalise '5.0' to '5'. Tools without nullable integers export whole numbers as floats."""
    return rf"regexp_replace({text}, r'\.0++(?= *+\z)', '')"


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_field(text: str, data_type: DataType) -> str:
    """Cast a field to ``data_type``; null for null tokens, invalid text or out-of-range values.

    Integers and decimals must use plain ASCII notation, so 1e3 and 12,50 become null. Decimals are
    rounded to the type's scale, with ties away from zero. Strings are never trimmed.
    """
    if isinstance(data_type, IntegralType):
        is_valid = f"{text} RLIKE {_INTEGER_PATTERN}"
    elif isinstance(data_type, DecimalType):
        is_valid = f"{text} RLIKE {_AMOUNT_PATTERN}"
    else:
        is_valid = f"{text} NOT IN {NULL_TOKENS}"
    return f"if({is_valid}, try_cast({text} AS {data_type.simpleString()}), NULL)"
