"""Silver layer: one typed row per order, with the geography columns used in sales reports."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    struct,
    unix_micros,
    when,
)

from ordertide.functions.numbers import is_finite
from ordertide.functions.times import parse_iso_time, utc_date
from ordertide.operators.joins import lookup, prefilter
from ordertide.operators.keyed import first_per_key, first_per_new_key
from ordertide.schemas import PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize

# Default values for null fields.
DEFAULTS = {"price": 0.0, "quantity": 1}


def parse_event_time(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the `timestamp` string column. Invalid values become null, or raise an error if `strict`."""
    raw_time = col("timestamp")
    event_time = parse_iso_time(raw_time)
    if strict:
        parse_error = raise_error(concat(lit("unreadable order time: "), raw_time))
        event_time = coalesce(event_time, when(raw_time.isNotNull(), parse_error))
    return orders.withColumn("timestamp", event_time)


def apply_defaults(
    orders: DataFrame, defaults: Mapping[str, object] = DEFAULTS
) -> DataFrame:
    """Fill nulls with defaults. Avoids `fillna`, which would also replace NaN."""
    return orders.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def recompute_total(orders: DataFrame) -> DataFrame:
    """Set `total_amount` to price times quantity, overwriting the producer's value."""
    return orders.withColumn("total_amount", col("price") * col("quantity"))


def conform_to_silver(orders: DataFrame) -> DataFrame:
    """Parse event times, apply defaults and recompute totals, without dropping any rows."""
    return recompute_total(apply_defaults(parse_event_time(orders)))


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add `order_date`, the UTC date on which each order was placed."""
    return orders.withColumn("order_date", utc_date("timestamp"))


def is_future_dated(max_lead: timedelta) -> Column:
    """Return whether event time is more than `max_lead` after ingestion time. Never null."""
    lead_micros = unix_micros("timestamp") - unix_micros("ingested_at")
    return coalesce(lead_micros > max_lead // timedelta(microseconds=1), lit(False))


def all_not_null(columns: Sequence[str] = PROVINCE_COLUMNS) -> Column:
    """Return whether all `columns` are non-null. Empty strings and NaN count as non-null."""
    return reduce(
        lambda left, right: left & right, (col(name).isNotNull() for name in columns)
    )


def drop_incomplete_rows(
    orders: DataFrame, columns: Sequence[str] = PROVINCE_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return orders.filter(all_not_null(columns))


def to_silver(deduplicated: DataFrame) -> DataFrame:
    """Convert already deduplicated bronze rows to silver, dropping those with missing geography."""
    return conform_to_silver(drop_incomplete_rows(deduplicated))


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Build silver from a bronze table, keeping the first record for each order.

    Deduplication runs before the geography filter, so an order with an invalid first record is dropped
    even if a later one is valid. All rows with a null id are treated as duplicates of one order.
    """
    return to_silver(first_per_key(bronze, ["order_id"], ["ingest_seq"]))


def clean_new_orders(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Like `clean_orders`, for orders not yet in silver. A small batch needs only one scan of silver's ids."""
    existing_ids = prefilter(silver.select("order_id"), bronze.select("order_id"))
    return to_silver(
        first_per_new_key(bronze, existing_ids, ["order_id"], ["ingest_seq"])
    )


def find_duplicate_ids(bronze: DataFrame) -> DataFrame:
    """The order ids that occur more than once, with their `copies`, `first_seq` and `last_seq`."""
    id_stats = bronze.groupBy("order_id").agg(
        count("*").alias("copies"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
    )
    return id_stats.filter(col("copies") > 1)


def with_first_seq(bronze: DataFrame) -> DataFrame:
    """Add `first_seq`, the earliest `ingest_seq` for each row's order id."""
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("order_id").alias("_id")
    first_seqs = materialize(find_duplicate_ids(bronze).select(join_key, "first_seq"))
    joined = lookup(bronze.select("*", join_key), first_seqs, ["_id"])
    return joined.select(
        *bronze.columns, coalesce("first_seq", "ingest_seq").alias("first_seq")
    )


def split_valid_and_rejected(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `clean_orders` result, and the original rejected rows with `first_seq` and `reason` added."""
    reason = (
        when(col("ingest_seq") != col("first_seq"), "duplicate")
        .when(col("region").isNull(), "no_region")
        .when(col("city_province").isNull(), "no_province")
    )
    validated = with_first_seq(bronze).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    return conform_to_silver(
        validated.filter(is_valid).select(*bronze.columns)
    ), validated.filter(~is_valid)


def filter_timestamped_orders(
    silver: DataFrame, *required: str, finite: bool = False
) -> DataFrame:
    """Keep orders with non-null `timestamp` and `required` columns. If `finite`, also require a finite amount."""
    orders = drop_incomplete_rows(silver, ["timestamp", *required])
    return orders.filter(is_finite("total_amount")) if finite else orders
