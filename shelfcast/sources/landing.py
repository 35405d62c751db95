"""Parsing of raw CSV files from the landing directory, each with its own header and possibly malformed lines.

Unlike in `typed_csv`, a malformed line does not fail the job: it is kept with its location and error reason.
Lines are repartitioned in chunks before parsing, so that one large file does not cause skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    floor,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)


@dataclass(frozen=True)
class FieldSpec:
    """A column's data type, the regex its raw value must match, and whether a value is required."""

    data_type: str
    pattern: str
    required: bool = False


@dataclass(frozen=True)
class FileLayout:
    """The layout of one kind of file: its fields in validation order, and whether they may be quoted."""

    kind: str
    fields: Mapping[str, FieldSpec]
    quoting: bool = False


KEY_FIELD = FieldSpec("bigint", r"[0-9]{1,18}", required=True)
DATE_FIELD = FieldSpec("date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", required=True)
UNITS_FIELD = FieldSpec("float", r"-?[0-9]{1,18}(\.[0-9]+)?")
FLAG_FIELD = FieldSpec("boolean", r"(?i:true|false)")

SALES_LAYOUT = FileLayout(
    "sales",
    {
        "date": DATE_FIELD,
        "store_nbr": KEY_FIELD,
        "item_nbr": KEY_FIELD,
        "unit_sales": UNITS_FIELD,
        "onpromotion": FLAG_FIELD,
    },
)
REQUESTS_LAYOUT = FileLayout("requests", {"id": KEY_FIELD, **SALES_LAYOUT.fields})
PRODUCTS_LAYOUT = FileLayout(
    "products",
    {
        "item_nbr": KEY_FIELD,
        "family": FieldSpec("string", r"(?s:.+)"),
        "class": FieldSpec("smallint", r"[0-9]{1,4}"),
        "perishable": FieldSpec("boolean", r"(?i:true|false|1|0)"),
    },
    quoting=True,
)

LINES_PER_CHUNK = 10_000

# Matches one field and its trailing comma: either quoted, with inner quotes doubled, or containing no quotes.
# Matches must be contiguous, so matching stops at the first malformed quote.
QUOTABLE_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^",]*+),'


def parse_lines(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse and validate every non-empty data line in the files matching `layout.kind`.

    Returns `file_id`, `line_no`, the typed fields, `fault`, and the raw `text` of invalid lines. `fault` is null,
    'quoting', 'field_count' or the name of the first invalid field; all fields of an invalid line are null.
    """
    header = _split_fields(
        regexp_extract("content", r"\A([^\n]*?)(\r?\n|\z)", 1), layout
    )
    files_with_positions = (
        files.filter(col("kind") == layout.kind)
        .withColumn("header", header)
        .select(
            "file_id",
            "content",
            array_size("header").alias("width"),
            *[
                array_position("header", name).cast("int").alias(f"{name}_at")
                for name in layout.fields
            ],
        )
    )
    lines = (
        files_with_positions.select(
            "*", posexplode(split("content", r"\r?\n")).alias("offset", "text")
        )
        .filter((col("offset") > 0) & (col("text") != ""))
        .drop("content")
        .repartition("file_id", floor(col("offset") / LINES_PER_CHUNK))
        .withColumn("cells", _split_fields(col("text"), layout))
        .withColumns(
            {
                name: nullif(get("cells", col(f"{name}_at") - 1), lit(""))
                for name in layout.fields
            }
        )
    )
    error_reason = coalesce(
        when(col("cells").isNull() | col("width").isNull(), "quoting"),
        when(array_size("cells") != col("width"), "field_count"),
        *[
            when(~_is_valid_field(col(name), field), name)
            for name, field in layout.fields.items()
        ],
    )
    is_valid = col("fault").isNull()
    return lines.withColumn("fault", error_reason).select(
        "file_id",
        (col("offset") + 1).alias("line_no"),
        *[
            when(is_valid, col(name).try_cast(field.data_type)).alias(name)
            for name, field in layout.fields.items()
        ],
        "fault",
        when(~is_valid, col("text")).alias("text"),
    )


def _split_fields(line: Column, layout: FileLayout) -> Column:
    """Split a line into unquoted fields; return null if its quoting is malformed."""
    if not layout.quoting:
        return split(line, ",")
    cells = regexp_extract_all(concat(line, lit(",")), lit(QUOTABLE_FIELD_PATTERN))
    return when(array_join(cells, ",") == line, transform(cells, _unquote))


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def _is_valid_field(raw_value: Column, field: FieldSpec) -> Column:
    is_well_formed = (
        raw_value.rlike(rf"\A(?:{field.pattern})\z")
        & raw_value.try_cast(field.data_type).isNotNull()
    )
    return when(raw_value.isNull(), not field.required).otherwise(is_well_formed)


def get_latest_valid_lines(lines: DataFrame, layout: FileLayout, key: str) -> DataFrame:
    """Return the fields and `file_id` of the latest valid line per `key`, by `file_id` and then `line_no`."""
    value_columns = [name for name in layout.fields if name != key]
    latest_line = F.max(struct("file_id", "line_no", *value_columns)).alias("newest")
    latest_df = lines.filter(col("fault").isNull()).groupBy(key).agg(latest_line)
    return latest_df.select(key, "newest.*").select(*layout.fields, "file_id")
