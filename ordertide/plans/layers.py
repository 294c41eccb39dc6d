"""End-to-end order pipelines: publishing, the three medallion layers and the archive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ordertide.functions.payloads import string_field
from ordertide.functions.times import MINUTE, add_seconds
from ordertide.jobs import publish
from ordertide.jobs.archive import replay_archive
from ordertide.operators.bronze import parse_raw_orders
from ordertide.operators.enrich import decode_orders
from ordertide.operators.gold import windowed_sales
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import ORDER_FIELDS
from ordertide.sources.archive import HIGH_VOLUME_MAX_RECORDS, Archive
from ordertide.sources.lake import Lake
from ordertide.sources.shop import Shop
from ordertide.sources.topic import FolderTopic
from ordertide.streaming import layers
from ordertide.streaming.archive import archive_jsonl
from ordertide.streaming.corrections import follow_corrections
from ordertide.streaming.dead_letters import reprocess_dead_letters, route_messages
from ordertide.streaming.guarded import run_with_future_quarantine
from ordertide.streaming.handover import (
    hand_over_to_streaming,
    count_late_orders_since_cutover,
)
from ordertide.streaming.replay import Deliveries, simulate_restart
from ordertide.streaming.runner import TRIGGER_IMMEDIATE, TRIGGER_DRAIN, StreamGroup

log = logging.getLogger(__name__)


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order requests, publish them as JSON to a file-based topic, and read the messages back."""
    shop = Shop(spark, data_dir)
    topic = FolderTopic(spark, Lake.scratch(spark).folder("orders"))
    publish.publish_orders(
        shop.requests.read(), shop.customers.read(), shop.products.read(), topic
    )
    return decode_orders(topic.read())


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze, extracting the order fields of every message without cleaning."""
    bronze = Lake.scratch(spark).bronze
    layers.ingest_bronze(
        Shop(spark, data_dir).topic.read_stream(), bronze
    ).awaitTermination()
    return bronze.read().select(*ORDER_FIELDS)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, keeping each order's first record if it has geography and applying types and defaults."""
    silver = Lake.scratch(spark).silver
    layers.refine_silver(
        Shop(spark, data_dir).bronze.read_stream(), silver
    ).awaitTermination()
    return silver.read().select(*ORDER_FIELDS)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into gold, aggregating sales and items per province and finalized one-minute window."""
    gold = Lake.scratch(spark).gold
    layers.aggregate_gold(
        Shop(spark, data_dir).silver.read_stream(), gold
    ).awaitTermination()
    return gold.read()


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through stored bronze and silver tables into gold."""
    lake = Lake.scratch(spark)
    layers.drain_layers(Shop(spark, data_dir).topic.read_stream(), lake)
    return lake.gold.read()


def requests_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: stream order requests through the producer to a topic, then into gold."""
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    topic = FolderTopic(spark, lake.folder("orders"))
    dimensions = (shop.customers.read(), shop.products.read())
    producer = publish.publish_order_stream(
        shop.requests.read_stream(),
        *dimensions,
        topic,
        lake.folder("producer"),
        typical_requests=shop.requests.read()
    )
    producer.awaitTermination()
    layers.drain_layers(topic.read_stream(), lake)
    return lake.gold.read()


def layers_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's size after three runs, restarting midway through the input and again at the end."""
    return simulate_restart(Shop(spark, data_dir).topic.read(), Lake.scratch(spark))


def live_layers_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers concurrently until the topic's messages are processed, then return gold."""
    lake = Lake.scratch(spark)
    messages = Shop(spark, data_dir).topic.read_stream()
    # The recorded input is bounded, so the service's usual one-minute trigger interval is unnecessary.
    with layers.start_layers(messages, lake, interval="200 milliseconds") as service:
        service.catch_up()
    return lake.gold.read()


def backfill_to_live_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver and gold as a backfill would, cut over to streaming, and process all available bronze rows."""
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    history = shop.silver.read()
    watermark = add_seconds(global_aggregate(history, F.max("timestamp")), -MINUTE)
    lake.silver.replace(history)
    lake.gold.replace(windowed_sales(history).filter(col("window_end") <= watermark))
    hand_over_to_streaming(lake.silver, lake.gold)
    StreamGroup.chain(
        layers.start_from_bronze(shop.bronze.read_stream(), lake), TRIGGER_DRAIN
    )
    log.info(
        "%d orders came too late for gold",
        count_late_orders_since_cutover(lake.silver, lake.gold),
    )
    return lake.gold.read()


def future_order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weekly batches through silver and gold, quarantining future-dated orders, and report on each batch."""
    batches = Deliveries.weekly(Shop(spark, data_dir).updates.read())
    return run_with_future_quarantine(
        batches.stream, map(date.fromisoformat, batches), Lake.scratch(spark)
    )


def order_corrections_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from weekly batches of updates, using each order's latest version and excluding failed orders."""
    batches = Deliveries.weekly(Shop(spark, data_dir).updates.read())
    lake = Lake.scratch(spark)
    with StreamGroup(
        follow_corrections(batches.stream, lake.silver, lake.gold, TRIGGER_IMMEDIATE)
    ) as stream:
        for _ in batches:
            stream.catch_up()
    return lake.gold.read()


def topic_to_raw_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into raw bronze, storing every payload as text with its broker metadata."""
    raw_bronze = Lake.scratch(spark).table("raw_bronze")
    layers.ingest_raw_bronze(
        Shop(spark, data_dir).topic.read_stream(), raw_bronze
    ).awaitTermination()
    return raw_bronze.read().drop("intact")


def raw_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through raw bronze into silver, accepting quoted numbers and nested geography."""
    lake = Lake.scratch(spark)
    raw_bronze = lake.table("raw_bronze")
    layers.ingest_raw_bronze(
        Shop(spark, data_dir).topic.read_stream(), raw_bronze
    ).awaitTermination()
    layers.refine_silver(
        parse_raw_orders(raw_bronze.read_stream()), lake.silver
    ).awaitTermination()
    return lake.silver.read().select(*ORDER_FIELDS)


def topic_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into JSON Lines files, and read back every line with its order id."""
    archive = Archive(spark, Lake.scratch(spark).folder("archive"))
    archive_jsonl(Shop(spark, data_dir).topic.read_stream(), archive).awaitTermination()
    order_id = when(col("valid"), string_field(col("line"), "order_id"))
    return archive.read().select("valid", order_id.alias("order_id"), "line")


def archive_message_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into JSON Lines files, and return the index mapping each message to its file and line."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, lake.folder("archive"), index=lake.table("archive_index"))
    archive_jsonl(Shop(spark, data_dir).topic.read_stream(), archive).awaitTermination()
    return archive.index.read().drop("batch")


def topic_archive_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate disaster recovery: archive the topic as JSON Lines files, then rebuild gold from those files alone."""
    lake = Lake.scratch(spark)
    archive = Archive(
        spark,
        lake.folder("archive"),
        max_records=HIGH_VOLUME_MAX_RECORDS,
        in_arrival_order=True,
    )
    archive_jsonl(Shop(spark, data_dir).topic.read_stream(), archive).awaitTermination()
    replay_archive(archive.lines(), lake, archive.gaps())
    return lake.gold.read()


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route topic messages to accepted and dead-letter tables, and return the invalid messages."""
    lake = Lake.scratch(spark)
    dead_letters = lake.table("dead_letters")
    route_messages(
        Shop(spark, data_dir).topic.read_stream(), lake.table("accepted"), dead_letters
    ).awaitTermination()
    return dead_letters.read().select(
        "msg_partition", "msg_offset", "reason", "bad_fields"
    )


def dead_letter_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid messages to a dead-letter table, then recover those that pass lenient validation."""
    lake = Lake.scratch(spark)
    dead_letters = lake.table("dead_letters")
    recovered = lake.table("rescued_orders")
    route_messages(
        Shop(spark, data_dir).topic.read_stream(), lake.table("accepted"), dead_letters
    ).awaitTermination()
    reprocess_dead_letters(dead_letters.read_stream(), recovered).awaitTermination()
    return recovered.read().select(
        "ingest_seq.msg_partition", "ingest_seq.msg_offset", *ORDER_FIELDS
    )
