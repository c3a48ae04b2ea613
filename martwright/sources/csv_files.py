"""Read and write CSV files with a header and RFC 4180 quoting.

Spark's built-in reader either splits records at quoted line breaks or reads each file in a single
task, and it silently repairs malformed records. Sources are therefore read as text lines, which can
be processed in parallel. A line continues a record if an odd number of quotes precede it in its
file, which only requires a quote count per input split. Per-split and per-file metadata is
broadcast, since it is no larger than the list of splits that Spark already holds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType, StructField, StructType

from martwright.functions.fields import (
    split_fields,
    parse_field,
    unquote,
    strip_byte_order_mark,
    strip_zero_fraction,
)
from martwright.operators.frames import (
    derive,
    observe_metrics,
    project,
    union_by_name,
    summarize,
)
from martwright.sources.schemas import ARRIVAL_COLUMNS, Source
from martwright.storage import checkpoint, find

# A longer record is almost certainly text between two stray quotes; treat it as an unclosed quote.
MAX_RECORD_BYTES = 64 * 2**20

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark reads "" as null unless nullValue is set. These Unicode noncharacters do not occur in text.
_UNUSED_NULL_TOKEN = "\ufdd0null\ufdd1"

_POSITION_BITS = 40


def locate_source(spark: SparkSession, folder: str, source: Source) -> list[str]:
    """Find a source's files or folders by source name, falling back to its export file pattern."""
    paths = find(
        spark, folder, f"{source.name}{{,.csv,.csv.*,_[0-9]*.csv,_[0-9]*.csv.*}}"
    )
    return paths or find(spark, folder, f"{source.csv_pattern}{{,.*}}")


def read_source(spark: SparkSession, paths: list[str], source: Source) -> DataFrame:
    """Read a source's declared columns. A malformed record raises an error naming its file."""
    error_msg = "'Record ' || position || ' of ' || file || ' is malformed: ' || left(record, 200)"
    records = read_records(spark, paths, source)
    validated = records.where(f"if(is_well_formed, true, raise_error({error_msg}))")
    return validated.select(*source.schema.names)


def read_records(spark: SparkSession, paths: list[str], source: Source) -> DataFrame:
    """Read each record's ``file``, 1-based ``position``, text, ``is_well_formed`` and typed values.

    Columns are matched by name using each file's header. Records may end in LF or CRLF, and blank
    lines are skipped. A record with stray quotes or the wrong field count has null columns. Without
    a ``record_no`` column, records are numbered by file path and position. A missing required
    column or an unclosed quote raises a ``ValueError`` naming the file.
    """
    records = _assemble_records(_read_numbered_lines(spark, paths))
    headers = _parse_headers(records.where("position = 0"), source)
    tokenized = derive(records.where("position > 0"), fields=split_fields("record"))
    with_headers = tokenized.join(broadcast(headers), "file")
    flagged = derive(with_headers, is_well_formed="size(fields) <=> width")
    text_exprs = {
        name: unquote(f"if(is_well_formed, get(fields, {name}), NULL)")
        for name in source.schema.names
    }
    typed_exprs = {field.name: _value(field) for field in source.schema}
    return project(
        derive(flagged, **text_exprs),
        "file",
        "position",
        "record",
        "is_well_formed",
        **typed_exprs,
    )


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text lines and tag each with its record's ``position`` (0 for the header)."""
    lines = project(
        spark.read.text(paths, lineSep="\n"),
        "value",
        file="url_decode(replace(_metadata.file_path, '+', '%2B'))",
        split="_metadata.file_block_start",
        line="monotonically_increasing_id()",
        quotes="""octet_length(value) - octet_length(replace(value, '"'))""",
        is_blank=r"value IN ('', '\r')",
    )
    lines = _with_split_counts(checkpoint(lines))
    record_counts = {name: f"max({name})" for name in ("starts_0", "starts_1")}
    splits = summarize(lines, ["file", "split"], quotes="sum(quotes)", **record_counts)
    window = "OVER (PARTITION BY file ORDER BY split)"
    starts = "if(carry = 0, starts_0, starts_1)"
    splits = derive(splits, carry=f"(sum(quotes) {window} - quotes) % 2")
    splits = project(
        splits, "file", "split", "carry", earlier=f"sum({starts}) {window} - {starts}"
    )
    numbered_lines = derive(
        lines.join(broadcast(checkpoint(splits)), ["file", "split"]),
        position=f"earlier + {starts} - 1",
        is_whole="parity = carry AND quotes % 2 = 0",
    )
    return numbered_lines.where("NOT (is_whole AND is_blank)")


def _with_split_counts(lines: DataFrame) -> DataFrame:
    """Add the ``parity`` of preceding quotes and running counts of record starts in each split.

    It is not yet known whether a split starts inside quotes, so both cases are counted. Splits with
    no blank lines and an even quote count on every line use line numbers instead, avoiding a sort.
    """
    needs_window = "bool_or(is_blank OR quotes % 2 = 1)"
    splits = summarize(
        lines, ["file", "split"], first_line="min(line)", is_uneven=needs_window
    )
    flagged = lines.join(broadcast(checkpoint(splits)), ["file", "split"])
    fast_path_lines = derive(
        flagged.where("NOT is_uneven"),
        parity="0L",
        starts_0="line - first_line + 1",
        starts_1="0L",
    )
    window = "OVER (PARTITION BY file, split ORDER BY line ROWS UNBOUNDED PRECEDING)"
    slow_path_lines = derive(
        flagged.where("is_uneven"), parity=f"(sum(quotes) {window} - quotes) % 2"
    )
    counts = {
        f"starts_{n}": f"count_if(parity = {n} AND NOT is_blank) {window}"
        for n in (0, 1)
    }
    return union_by_name(
        [fast_path_lines, checkpoint(derive(slow_path_lines, **counts))]
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one ``record`` per file and position, stripping the final line ending."""
    record_key = ["file", "position"]
    fragments = checkpoint(
        lines.where("NOT is_whole").select(
            *record_key, "split", "line", "value", "quotes"
        )
    )
    stats = summarize(
        fragments, record_key, quotes="sum(quotes)", size="sum(octet_length(value) + 1)"
    )
    if unclosed := stats.where(f"quotes % 2 = 1 OR size > {MAX_RECORD_BYTES}").head():
        raise ValueError(
            f"Record {unclosed.position} of {unclosed.file} has an unclosed quote."
        )
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n')"
    )
    single_line_records = lines.where("is_whole").select(*record_key, "value")
    return project(
        union_by_name(
            [single_line_records, summarize(fragments, record_key, value=concat_expr)]
        ),
        *record_key,
        record=r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
    )


def _parse_headers(header_records: DataFrame, source: Source) -> DataFrame:
    """Validate headers and return each file's ``file_no``, ``width`` and column indexes by name."""
    names_expr = f"transform({split_fields(strip_byte_order_mark('record'))}, x -> {unquote('x')})"
    columns = source.schema.names
    headers = checkpoint(
        project(
            derive(header_records, names=f"coalesce({names_expr}, array())"),
            "file",
            file_no="row_number() OVER (ORDER BY file)",
            width="size(names)",
            is_numbered="array_contains(names, 'record_no')",
            **{name: f"int(array_position(names, '{name}')) - 1" for name in columns},
        )
    )
    required = [
        name for name in columns if name not in (*source.optional, *ARRIVAL_COLUMNS)
    ]
    if header := headers.where(" OR ".join(f"{name} < 0" for name in required)).head():
        missing = [name for name in required if header[name] < 0]
        raise ValueError(
            f"The header of {header.file} lacks {missing} of source '{source.name}'."
        )
    return headers


def _value(field: StructField) -> str:
    is_integer = isinstance(field.dataType, IntegralType)
    expr = parse_field(
        strip_zero_fraction(field.name) if is_integer else field.name, field.dataType
    )
    if field.name != "record_no":
        return expr
    return (
        f"if(is_numbered, {expr}, shiftleft(file_no - 1L, {_POSITION_BITS}) + position)"
    )


def write_csv(df: DataFrame, folder: str, name: str) -> int:
    """Write or overwrite the named CSV table in ``folder`` and return its row count.

    Nulls are written as empty fields, and empty strings as quoted empty fields.
    """
    observed_df, observation = observe_metrics(df, written="count(*)")
    observed_df.write.mode("overwrite").options(**_DIALECT, lineSep="\n").csv(
        f"{folder}/{name}"
    )
    return observation.get["written"]


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by ``write_csv``, preserving all values."""
    reader = spark.read.options(
        **_DIALECT, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{name}", schema, nullValue=_UNUSED_NULL_TOKEN)
