"""Schemas for all input records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def field_types(schema: StructType) -> dict[str, DataType]:
    """Map field names to data types, for extending or overriding a schema."""
    return {field.name: field.dataType for field in schema}


# Order payload as sent by producers, with fields in wire order.
ORDER_SCHEMA = make_schema(
    order_id=StringType(),
    timestamp=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    category=StringType(),
    price=DoubleType(),
    quantity=IntegerType(),
    total_amount=DoubleType(),
    payment_method=StringType(),
    region=StringType(),
    city_province=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    delivery_status=StringType(),
)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)


@dataclass(frozen=True)
class StatusLabels:
    """Feed-specific labels for each delivery status. Matching ignores case and leading or trailing spaces."""

    pending: Sequence[str] = ("pending",)
    shipping: Sequence[str] = ("shipping",)
    delivered: Sequence[str] = ("delivered",)
    cancelled: Sequence[str] = ("cancelled",)
    returned: Sequence[str] = ("returned",)

    @property
    def open(self) -> Sequence[str]:
        """Labels for orders still in progress."""
        return (*self.pending, *self.shipping)

    @property
    def failed(self) -> Sequence[str]:
        """Labels for orders that generated no revenue."""
        return (*self.cancelled, *self.returned)

    @property
    def settled(self) -> Sequence[str]:
        """Labels for orders in a terminal status."""
        return (*self.delivered, *self.failed)


ENGLISH_STATUSES = StatusLabels()

# Province names are only unique within a region.
PROVINCE_COLUMNS = ("region", "city_province")
LOCATION_COLUMNS = (*PROVINCE_COLUMNS, "latitude", "longitude")

# Persisted layers record each row's ingestion time. `ingest_seq` is unique and sorts in arrival order;
# it is either a number or a struct ending in (partition, offset) or (file, line).
INGEST_METADATA_SCHEMA = make_schema(ingest_seq=LongType(), ingested_at=TimestampType())
BRONZE_SCHEMA = make_schema(
    **field_types(INGEST_METADATA_SCHEMA), **field_types(ORDER_SCHEMA)
)
SILVER_SCHEMA = make_schema(
    **field_types(BRONZE_SCHEMA) | {"timestamp": TimestampType()}
)
GOLD_KEY = ("window_start", *PROVINCE_COLUMNS)

MESSAGE_SCHEMA = make_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    broker_time=TimestampType(),
    timestamp_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
ARRIVAL_SORT_COLUMNS = ("broker_time", "msg_partition", "msg_offset")

# Order request before enrichment with customer and product data.
ORDER_REQUEST_SCHEMA = make_schema(
    order_id=StringType(),
    timestamp=TimestampType(),
    customer_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    payment_method=StringType(),
    delivery_status=StringType(),
)

# Schemas of the two dimension files, with columns in file order.
CUSTOMER_SCHEMA = make_schema(
    customer_id=StringType(),
    name=StringType(),
    email=StringType(),
    phone=StringType(),
    region=StringType(),
    city_province=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
PRODUCT_SCHEMA = make_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    price=LongType(),
)

# Dimensions include the source line number because deduplication keeps the first record per ID.
CUSTOMER_DIMENSION_SCHEMA = make_schema(
    line_no=LongType(), **field_types(CUSTOMER_SCHEMA)
)
PRODUCT_DIMENSION_SCHEMA = make_schema(
    line_no=LongType(), **field_types(PRODUCT_SCHEMA)
)

TEXT_LINE_SCHEMA = make_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)
