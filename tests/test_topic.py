"""Tests for publishing and Kafka connector options. Addresses and credentials are dummy values."""

import json

from ordertide.jobs.publish import publish_orders
from ordertide.schemas import (
    CUSTOMER_DIMENSION_SCHEMA,
    ORDER_FIELDS,
    ORDER_REQUEST_SCHEMA,
    PRODUCT_DIMENSION_SCHEMA,
)
from ordertide.sources.tables import Load
from ordertide.sources.topic import Credentials, FolderTopic, KafkaTopic
from ordertide.streaming.layers import ingest_bronze, start_layers
from tests.builders import at, make_df, make_order, collect_dicts, unreadable, values
from tests.file_broker import FileBroker


def test_kafka_topic_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    assert KafkaTopic(spark, "broker:9093", "orders").read_options() == {
        "kafka.bootstrap.servers": "broker:9093",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
    }


def test_credentials_are_escaped_sent_over_tls_and_hidden_from_repr(spark):
    topic = KafkaTopic(spark, "broker:9093", "orders", Credentials("shop", 'made"up\\'))
    options = topic.write_options()
    assert (options["topic"], options["kafka.security.protocol"]) == (
        "orders",
        "SASL_SSL",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        ' required username="shop" password="made\\"up\\\\";'
    )
    assert "made" not in repr(topic)


def test_published_messages_match_order_fields_and_exclude_personal_details(
    spark, tmp_path
):
    matched_request = {
        "order_id": "a",
        "timestamp": at(0.12),
        "customer_id": "c",
        "product_id": "p",
        "quantity": 2,
    }
    requests_df = make_df(
        spark,
        ORDER_REQUEST_SCHEMA,
        [matched_request, {"order_id": "b", "timestamp": at(1)}],
    )
    customers = [
        {"line_no": 2, "region": "south"},
        {"line_no": 1, "name": "An", "city_province": "Huế"},
    ]
    customers = make_df(
        spark,
        CUSTOMER_DIMENSION_SCHEMA,
        [{"customer_id": "c"} | attributes for attributes in customers],
    )
    products_df = make_df(
        spark, PRODUCT_DIMENSION_SCHEMA, [(1, "p", "Phone", "phones", 30_000_000)]
    )
    topic = FolderTopic(spark, str(tmp_path / "orders"))
    for _ in range(2):
        publish_orders(requests_df, customers, products_df, topic)

    messages = collect_dicts(topic.read())
    assert (
        len({(message["msg_partition"], message["msg_offset"]) for message in messages})
        == 4
    )
    assert {message["msg_key"] for message in messages} == {None}
    enriched_json, unmatched_json = sorted(
        {message["msg_value"].decode() for message in messages}
    )
    assert (
        tuple(json.loads(enriched_json))
        == tuple(json.loads(unmatched_json))
        == ORDER_FIELDS
    )
    assert '"timestamp":"2024-01-01T00:00:00.120000+00:00"' in enriched_json
    assert '"price":30000000,"quantity":2,"total_amount":60000000,' in enriched_json
    assert '"region":null,"city_province":"Huế"' in enriched_json


def test_bronze_ingests_only_messages_published_after_first_run(spark, lake, tmp_path):
    spark.dataSource.register(FileBroker)
    topic = KafkaTopic(spark, str(tmp_path), "orders", connector=FileBroker.name())
    for order_ids in (["before"], ["a", "b"]):
        messages_df = make_df(
            spark,
            "value binary",
            [(json.dumps(make_order(order_id)).encode(),) for order_id in order_ids],
        )
        topic.publish(messages_df.coalesce(1))
        ingest_bronze(topic.read_stream(), lake.bronze).awaitTermination()
    assert values(lake.bronze.read(), "ingest_seq.msg_offset", "order_id") == [
        (1, "a"),
        (2, "b"),
    ]
    assert values(topic.read(), "topic", "msg_offset", "msg_key") == [
        ("orders", offset, None) for offset in range(3)
    ]


def test_service_starts_at_latest_offsets(spark, lake, tmp_path):
    spark.dataSource.register(FileBroker)
    topic = KafkaTopic(spark, str(tmp_path), "orders", connector=FileBroker.name())

    def publish(*orders):
        topic.publish(
            make_df(
                spark,
                "value binary",
                [(json.dumps(order).encode(),) for order in orders],
            ).coalesce(1)
        )

    publish(make_order("before", 5, price=7))
    with start_layers(topic.read_stream(), lake, "200 milliseconds") as service:
        service.catch_up()
        publish(make_order("a", 10), make_order("b", 130))
        service.catch_up()
    assert values(lake.gold.read(), "window_start", "total_sales") == [(at(0), 100)]


def test_folder_topic_publish_is_idempotent_without_reading_earlier_loads(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "orders"))
    topic.publish(make_df(spark, "value binary", [(b"first",)]), Load("producer", 0))
    with unreadable(topic.path):
        for _ in range(2):
            topic.publish(
                make_df(spark, "value binary", [(b"second",)]), Load("producer", 1)
            )
    assert [value for _, value in values(topic.read(), "msg_offset", "msg_value")] == [
        b"first",
        b"second",
    ]
    assert len(set(values(topic.read(), "msg_offset"))) == 2
