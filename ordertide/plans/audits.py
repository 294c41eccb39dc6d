"""Data quality audits for the topic, medallion layers, archive and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.reports import lateness, products, quality, topic
from ordertide.sources.shop import Shop


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which ingestion skips without failing."""
    return topic.offset_gaps(Shop(spark, data_dir).topic.read())


def topic_throughput_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message count, bytes and producer-to-broker latency per partition and minute."""
    return topic.throughput_and_lag(Shop(spark, data_dir).topic.read())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads, including those not in the schema."""
    return topic.schema_drift(Shop(spark, data_dir).topic.read())


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each silver cleaning rule is triggered, per ingestion hour."""
    return quality.bronze_quality(Shop(spark, data_dir).bronze.read())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts from bronze to gold, by processing outcome."""
    return quality.reconcile_layers(Shop(spark, data_dir).bronze.read())


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders, distinguishing harmless retries from conflicting records."""
    return quality.duplicate_conflicts(Shop(spark, data_dir).bronze.read())


def archive_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archive file's orders are present in bronze."""
    shop = Shop(spark, data_dir)
    return quality.compute_archive_coverage(shop.archive.read(), shop.bronze.read())


def dimension_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with an unknown customer or product, or denormalized fields that differ from the dimensions."""
    shop = Shop(spark, data_dir)
    return quality.dimension_mismatches(
        shop.silver.read(), shop.customers.read(), shop.products.read()
    )


def product_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts and updates that the newer product export would apply."""
    shop = Shop(spark, data_dir)
    return products.find_catalog_changes(
        shop.products.read(), shop.product_export.read()
    )


def province_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that split a province's gold aggregates to a canonical name."""
    return quality.province_spellings(Shop(spark, data_dir).silver.read())


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that gold drops as late with 60-second batches and a one-minute watermark delay."""
    return lateness.late_orders(Shop(spark, data_dir).silver.read())


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the orders and revenue that gold would drop under several watermark delays."""
    return lateness.delay_tradeoff(Shop(spark, data_dir).silver.read())


def gold_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publication latency of gold's one-minute sales windows, by hour."""
    return lateness.gold_freshness(Shop(spark, data_dir).silver.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customers and products in the feed using bounded memory."""
    return quality.heavy_hitters(Shop(spark, data_dir).silver.read())
