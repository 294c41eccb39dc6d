"""Order enrichment and serialization to producer messages. Supports batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json, try_multiply
from pyspark.sql.types import LongType

from ordertide.functions.times import format_iso_time
from ordertide.operators.joins import lookup
from ordertide.schemas import (
    LOCATION_COLUMNS,
    ORDER_SCHEMA,
    ORDER_FIELDS,
    field_types,
    make_schema,
)

# Published amounts are integers.
_PUBLISHED_ORDER_SCHEMA = make_schema(
    **field_types(ORDER_SCHEMA) | {"price": LongType(), "total_amount": LongType()}
)


def with_customer(
    orders: DataFrame, customers: DataFrame, sample_orders: DataFrame | None = None
) -> DataFrame:
    """Add the location from the customer's first record, never their name or contact details.

    Unmatched customers get a null location. For a stream, `sample_orders` is a static DataFrame used
    to detect hot customer keys, which are salted if the dimension is too large to broadcast.
    """
    locations = customers.select("line_no", "customer_id", *LOCATION_COLUMNS)
    return lookup(
        orders,
        locations,
        ["customer_id"],
        first_by="line_no",
        typical_rows=sample_orders,
    )


def with_product(
    orders: DataFrame, products: DataFrame, sample_orders: DataFrame | None = None
) -> DataFrame:
    """Add category and price from the product's first record, using the same join as `with_customer`."""
    product_attributes = products.select("line_no", "product_id", "category", "price")
    return lookup(
        orders,
        product_attributes,
        ["product_id"],
        first_by="line_no",
        typical_rows=sample_orders,
    )


def to_order_events(enriched: DataFrame) -> DataFrame:
    """Convert enriched orders to the 14-field wire format. Totals that are unknown or overflow 64 bits are null."""
    price = col("price").try_cast("long")
    event_columns = {
        "timestamp": format_iso_time("timestamp"),
        "price": price,
        "total_amount": try_multiply(price, "quantity"),
        "latitude": col("latitude").cast("double"),
        "longitude": col("longitude").cast("double"),
    }
    return enriched.withColumns(event_columns).select(*ORDER_FIELDS)


def encode_orders(events: DataFrame) -> DataFrame:
    """Serialize each event as UTF-8 JSON in a binary `value` column, keeping null fields."""
    payload = to_json(struct(*ORDER_FIELDS), {"ignoreNullFields": "false"})
    return events.select(payload.cast("binary").alias("value"))


def decode_orders(messages: DataFrame) -> DataFrame:
    """Deserialize messages produced by `encode_orders` into events."""
    return messages.select(
        from_json(col("msg_value").cast("string"), _PUBLISHED_ORDER_SCHEMA).alias(
            "event"
        )
    ).select("event.*")
