"""Validate topic messages against the order schema. Supports streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    octet_length,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StringType, StructField

from ordertide.functions.payloads import (
    is_json,
    is_number,
    is_string,
    marked_fields,
    marked_members,
    unmark,
    decode_utf8,
)
from ordertide.functions.text import concat_matching_names
from ordertide.functions.times import parse_iso_time
from ordertide.operators.silver import all_not_null
from ordertide.schemas import (
    LOCATION_COLUMNS,
    ORDER_SCHEMA,
    ORDER_FIELDS,
    PROVINCE_COLUMNS,
)


def validate_messages(messages: DataFrame, forgiving: bool = False) -> DataFrame:
    """Add `reason`, the first failed check (null if valid), and `bad_fields`, the fields with type mismatches.

    If `forgiving`, unquote numeric price and quantity values and flatten nested geography before validating.
    """
    payload = decode_utf8(col("msg_value"))
    fields = array(
        marked_fields(
            payload, (*ORDER_FIELDS, "location") if forgiving else ORDER_FIELDS
        )
    )
    parsed = messages.withColumn(
        "_order", explode(transform(fields, _normalize_order) if forgiving else fields)
    )
    checked = parsed.withColumn(
        "bad_fields",
        nullif(
            concat_matching_names(
                {f.name: _has_type_mismatch(f) for f in ORDER_SCHEMA}
            ),
            lit(""),
        ),
    )
    reason = (
        when(zeroifnull(octet_length("msg_value")) == 0, "empty")
        .when(
            col("_order").isNull(),
            when(is_json(payload), "not_object").otherwise("malformed"),
        )
        .when(col("bad_fields").isNotNull(), "wrong_type")
        .when(col("_order.order_id").isNull(), "no_order_id")
        .when(parse_iso_time(unmark(col("_order.timestamp"))).isNull(), "bad_timestamp")
        .when(
            ~all_not_null([f"_order.{name}" for name in PROVINCE_COLUMNS]),
            "no_geography",
        )
    )
    return checked.select(*messages.columns, reason.alias("reason"), "bad_fields")


def _normalize_order(order: Column) -> Column:
    normalized = order
    for name in ("price", "quantity"):
        is_quoted = unmark(order[name]).rlike(r"\A-?\d+(?:\.\d+)?\z")
        normalized = normalized.withField(
            name, when(is_quoted, unmark(order[name])).otherwise(order[name])
        )
    for name in LOCATION_COLUMNS:
        normalized = normalized.withField(
            name,
            coalesce(
                order[name], marked_members(order["location"], LOCATION_COLUMNS)[name]
            ),
        )
    return normalized


def _has_type_mismatch(field: StructField) -> Column:
    """Return whether the field has the wrong JSON type, or null if it is null or missing."""
    value = col(f"_order.{field.name}")
    if isinstance(field.dataType, StringType):
        return ~is_string(value)
    if isinstance(field.dataType, IntegerType):
        return ~is_number(value) | (value.isNotNull() & value.try_cast("int").isNull())
    return ~is_number(value)
