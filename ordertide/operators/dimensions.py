"""Line-by-line parsing of the customer and product CSV exports against their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ordertide.functions.numbers import is_finite, parse_decimal, parse_whole_part
from ordertide.operators.keyed import first_per_key
from ordertide.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, make_schema

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
# Quotes are doubled and nothing else is escaped; the default `charToEscapeQuoteEscaping` would drop NUL characters.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": "\n",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Spark fails the whole job on a line with more fields than this.
_MAX_CSV_FIELDS = 20_480


def parse_records(
    lines: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Add the typed fields of each CSV line, and a rejection `reason` if the line is invalid.

    Header lines and empty lines are skipped. Empty fields become null; strings are otherwise unchanged.
    """
    string_schema = make_schema(
        **dict.fromkeys([*schema.names, _CORRUPT_RECORD_COLUMN], StringType())
    )
    data_lines = lines.filter(~col("line").isin("", ",".join(schema.names)))
    parsed = from_csv(
        _cap_field_count(col("line"), len(schema)),
        string_schema.simpleString(),
        _CSV_OPTIONS,
    )
    records = data_lines.select("*", inline(array(parsed)))
    records = records.withColumns(
        {name: nullif(name, lit("")) for name in schema.names}
    )

    typed_columns = {
        field.name: _cast_field(field)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    reason = when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "field_count")
    for name in required:
        reason = reason.when(col(name).isNull(), f"no_{name}")
    for name, value in typed_columns.items():
        reason = reason.when(col(name).isNotNull() & value.isNull(), f"bad_{name}")
    return records.withColumns({**typed_columns, "reason": reason}).drop(
        _CORRUPT_RECORD_COLUMN
    )


def parse_customers(lines: DataFrame) -> DataFrame:
    """Parse the customer export with `parse_records`. `customer_id` may be null."""
    return parse_records(lines, CUSTOMER_SCHEMA)


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse the product export with `parse_records`. Prices are truncated to integers."""
    return parse_records(lines, PRODUCT_SCHEMA, required=["product_id"])


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed records with their `line_no`."""
    return parsed.filter(col("reason").isNull()).drop("file_name", "line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number, raw text and reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def deduplicate_dimension(dimension: DataFrame, key: str) -> DataFrame:
    """Keep the first record per key in file order, as lookups do. Null keys are dropped."""
    return first_per_key(dimension.filter(col(key).isNotNull()), [key], ["line_no"])


def _cap_field_count(line: Column, field_count: int) -> Column:
    """Replace a line over Spark's field limit with `field_count` + 1 empty fields, so that it is safely rejected."""
    delimiter_count = regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(","))
    exceeds_limit = (octet_length(line) >= _MAX_CSV_FIELDS) & (
        delimiter_count >= _MAX_CSV_FIELDS
    )
    return when(exceeds_limit, "," * field_count).otherwise(line)


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        number = parse_decimal(col(field.name), exponent=True)
        return when(is_finite(number), number)
    if isinstance(field.dataType, LongType):
        return parse_whole_part(col(field.name))
    raise TypeError(
        f"cannot read {field.name} from CSV as {field.dataType.simpleString()}"
    )
