"""Data quality reports for bronze and silver, and reconciliation of row counts and sales across layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ordertide.functions.numbers import is_finite, order_count
from ordertide.functions.payloads import string_field
from ordertide.functions.text import (
    normalize_nfc,
    normalize_text,
    concat_matching_names,
)
from ordertide.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    parse_iso_time,
)
from ordertide.operators.frequent import find_frequent_values
from ordertide.operators.joins import lookup, salted_join
from ordertide.operators.silver import (
    all_not_null,
    conform_to_silver,
    find_duplicate_ids,
    drop_incomplete_rows,
    with_first_seq,
)
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import ORDER_FIELDS, PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize

ROW_OUTCOMES = ("duplicate", "no_geography", "no_time", "open_window", "in_gold")
_TOTAL_TOLERANCE = 0.01


def bronze_quality(bronze: DataFrame) -> DataFrame:
    """Count the rows failing each quality check per ingestion hour, including issues silver does not fix or drop."""
    price = col("price")
    quantity = col("quantity")
    has_total_mismatch = (
        F.abs(col("total_amount") - price * quantity) > _TOTAL_TOLERANCE
    )
    violations = {
        "null_ids": col("order_id").isNull(),
        "null_prices": price.isNull(),
        "null_quantities": quantity.isNull(),
        "no_geography": ~all_not_null(PROVINCE_COLUMNS),
        "bad_timestamps": parse_iso_time(col("timestamp")).isNull(),
        "wrong_totals": is_finite(price)
        & is_finite("total_amount")
        & has_total_mismatch,
        "odd_amounts": (price < 0) | ~is_finite(price) | (quantity < 1),
    }
    violation_counts = (
        count_if(condition).alias(name) for name, condition in violations.items()
    )
    by_hour = bronze.groupBy(floor_time("ingested_at", HOUR).alias("ingest_hour"))
    return by_hour.agg(count("*").alias("row_count"), *violation_counts)


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Aggregate bronze row counts, items and finite sales into one row per pipeline outcome in `ROW_OUTCOMES`."""
    projected = bronze.select(
        "ingest_seq", "order_id", "timestamp", "price", "quantity", *PROVINCE_COLUMNS
    )
    orders = conform_to_silver(with_first_seq(projected))
    drop_reason = (
        when(col("ingest_seq") != col("first_seq"), "duplicate")
        .when(~all_not_null(PROVINCE_COLUMNS), "no_geography")
        .when(col("timestamp").isNull(), "no_time")
    )
    minute = when(col("fate").isNull(), floor_time("timestamp", MINUTE)).alias("minute")
    minute_totals = materialize(
        orders.withColumn("fate", drop_reason)
        .groupBy("fate", minute)
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("total_items"),
            F.sum(when(is_finite("total_amount"), col("total_amount"))).alias(
                "total_sales"
            ),
        )
    )
    # With a one-minute watermark delay, a window closes once the max event time is two minutes past its start.
    is_closed = add_seconds("minute", 2 * MINUTE) <= global_aggregate(
        minute_totals, F.max("minute")
    )
    outcomes = minute_totals.withColumn(
        "fate", coalesce("fate", when(is_closed, "in_gold").otherwise("open_window"))
    )
    all_outcomes = bronze.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(ROW_OUTCOMES))).alias("fate")
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "total_items", "total_sales")
    )
    return (
        outcomes.unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("fate")
        .agg(*sum_exprs)
    )


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Return each duplicated order ID with its record count, distinct version count and conflicting fields."""
    fields = [name for name in ORDER_FIELDS if name != "order_id"]
    duplicate_ids = materialize(
        find_duplicate_ids(drop_incomplete_rows(bronze, ["order_id"]))
    )
    duplicates = lookup(
        bronze.select(*ORDER_FIELDS),
        duplicate_ids.select("order_id"),
        ["order_id"],
        "left_semi",
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    differing_fields = concat_matching_names(
        {name: has_conflict(name) for name in fields}
    ).alias("differing_fields")
    versions = (
        duplicates.distinct()
        .groupBy("order_id")
        .agg(count("*").alias("versions"), differing_fields)
    )
    conflicts = duplicate_ids.join(versions, "order_id")
    return conflicts.select(
        "order_id", "copies", "versions", "differing_fields", "first_seq", "last_seq"
    )


def compute_archive_coverage(archive: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the lines in each archive file that have no order ID, are in bronze, or are missing from bronze."""
    archive_ids = materialize(
        archive.select(
            "file_name", string_field(col("line"), "order_id").alias("order_id")
        )
    )
    bronze_ids = (
        drop_incomplete_rows(bronze, ["order_id"])
        .select("order_id")
        .distinct()
        .withColumn("known", lit(True))
    )
    has_id = col("order_id").isNotNull()
    is_in_bronze = col("known").isNotNull()
    file_stats = (
        salted_join(archive_ids, bronze_ids, ["order_id"])
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(~has_id).alias("no_id"),
            count_if(is_in_bronze).alias("in_bronze"),
            count_if(has_id & ~is_in_bronze).alias("missing"),
        )
    )
    return file_stats.withColumn("complete", col("missing") == 0)


def dimension_mismatches(
    silver: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order and `issue`: an unknown customer or product, or a mismatched denormalized field."""
    dimensions = {
        "customer": (customers, PROVINCE_COLUMNS),
        "product": (products, ("category", "price")),
    }
    orders = silver.select(
        "ingest_seq",
        "order_id",
        "customer_id",
        *PROVINCE_COLUMNS,
        "product_id",
        "category",
        "price",
    )
    issues = []
    for entity, (dimension, fields) in dimensions.items():
        attributes = dimension.select(
            "line_no", f"{entity}_id", struct(*fields).alias(entity)
        )
        orders = lookup(
            orders,
            attributes,
            [f"{entity}_id"],
            first_by="line_no",
            typical_rows=silver,
        )
        is_matched = col(entity).isNotNull()
        issues.append(when(~is_matched, f"unknown_{entity}"))
        issues.extend(
            when(is_matched & ~col(name).eqNullSafe(col(entity)[name]), name)
            for name in fields
        )
    order_issues = orders.select(
        "ingest_seq", explode(array(*issues)).alias("issue"), "order_id"
    )
    return order_issues.filter(col("issue").isNotNull())


def province_spellings(silver: DataFrame) -> DataFrame:
    """Map each province spelling to its most common variant, ignoring case, surrounding spaces and Unicode form."""
    order_counts = silver.groupBy("city_province").agg(order_count())
    spellings = materialize(
        order_counts.withColumn(
            "folded", normalize_text(normalize_nfc("city_province"))
        )
    )
    canonical_names = spellings.groupBy("folded").agg(
        min_by("city_province", struct(-col("order_count"), "city_province")).alias(
            "canonical_name"
        ),
        F.sum("order_count").alias("group_orders"),
    )
    mapped = lookup(spellings, canonical_names, ["folded"])
    return mapped.select(
        "city_province", "canonical_name", "order_count", "group_orders"
    )


def heavy_hitters(silver: DataFrame, share: float = 0.0015) -> DataFrame:
    """Find customers and products with approximately `share` or more of all orders, in a single pass."""
    keys = {"customer": col("customer_id"), "product": col("product_id")}
    frequent_values = find_frequent_values(silver, keys, share).filter(
        col("value").isNotNull()
    )
    return frequent_values.select("name", "value", "approx_count").toDF(
        "key_type", "key_value", "approx_orders"
    )
