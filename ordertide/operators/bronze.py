"""Bronze layer: one row per message, including malformed and duplicate ones. Supports batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    inline,
    is_valid_utf8,
    make_valid_utf8,
    rint,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, VariantType

from ordertide.functions.payloads import coerce_to_double, parse_object, decode_utf8
from ordertide.operators.silver import all_not_null
from ordertide.schemas import (
    ARRIVAL_SORT_COLUMNS,
    LOCATION_COLUMNS,
    ORDER_SCHEMA,
    ORDER_FIELDS,
    field_types,
    make_schema,
)

_LENIENT_ORDER_SCHEMA = make_schema(
    **field_types(ORDER_SCHEMA) | {"price": VariantType(), "quantity": VariantType()}
)
_NESTED_LOCATION_SCHEMA = make_schema(
    location=make_schema(
        **{name: ORDER_SCHEMA[name].dataType for name in LOCATION_COLUMNS}
    )
)


def parse_order_fields(payload: Column) -> Column:
    """Parse a JSON payload into the 14 order columns, all null if it is not a JSON object."""
    # Unlike `struct.*`, a generator keeps the optimizer from duplicating the parse in downstream filters.
    return inline(array(parse_object(payload, ORDER_SCHEMA, exact_text=True)))


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse topic messages into bronze rows with ingestion metadata and uncleaned order fields."""
    return messages.select(
        *_arrival(), parse_order_fields(decode_utf8(col("msg_value")))
    )


def to_raw_bronze(messages: DataFrame) -> DataFrame:
    """Return messages as unparsed text with broker metadata, so they can be reparsed when the rules change.

    Invalid UTF-8 bytes are replaced with U+FFFD, in which case `intact` is false.
    """
    text = col("msg_value").cast("string")
    return messages.select(
        "msg_partition",
        "msg_offset",
        "topic",
        "broker_time",
        make_valid_utf8(text).alias("payload"),
        is_valid_utf8(text).alias("intact"),
    )


def parse_raw_orders(raw: DataFrame) -> DataFrame:
    """Parse raw bronze into bronze rows, accepting two payload variations that `parse_orders` does not.

    Price and quantity may be quoted, and a quantity may be written like 2.0. Location fields
    missing at the top level fall back to a nested `location` object.
    """
    payload = when(col("intact"), col("payload"))
    parsed = raw.select(
        "*",
        *_arrival(),
        inline(array(parse_object(payload, _LENIENT_ORDER_SCHEMA, exact_text=True))),
    )
    nested_location = when(
        ~all_not_null(LOCATION_COLUMNS), parse_object(payload, _NESTED_LOCATION_SCHEMA)
    )
    with_location = parsed.select("*", inline(array(nested_location)))
    coerced = with_location.withColumns(
        {name: coerce_to_double(col(name)) for name in ("price", "quantity")}
    )
    quantity = when(
        col("quantity") == rint("quantity"), col("quantity").try_cast("int")
    )
    location_columns = {
        name: coalesce(name, f"location.{name}") for name in LOCATION_COLUMNS
    }
    return coerced.withColumns({"quantity": quantity, **location_columns}).select(
        "ingest_seq", "ingested_at", *ORDER_FIELDS
    )


def arrival_bucket(df: DataFrame, bits: int = 10) -> Column:
    """Return a bucket id shared by at most 2^`bits` consecutively ingested rows of a layer."""
    seq_type = df.schema["ingest_seq"].dataType
    if not isinstance(seq_type, StructType):
        return shiftright("ingest_seq", bits)
    # The struct's last two fields are the source partition or file, and an offset that is unique within it.
    source, offset = (col("ingest_seq")[name] for name in seq_type.names[-2:])
    return xxhash64(source, shiftright(offset, bits))


def _arrival() -> Sequence[Column]:
    return [
        struct(*ARRIVAL_SORT_COLUMNS).alias("ingest_seq"),
        current_timestamp().alias("ingested_at"),
    ]
