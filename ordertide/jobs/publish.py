"""Producer jobs that enrich the shop's raw orders and publish them to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.enrich import (
    encode_orders,
    to_order_events,
    with_customer,
    with_product,
)
from ordertide.sources.topic import Topic
from ordertide.streaming.runner import TRIGGER_DRAIN, start_foreach_batch


def publish_orders(
    requests: DataFrame, customers: DataFrame, products: DataFrame, topic: Topic
) -> None:
    """Publish one JSON message per order, including orders with an unknown customer or product."""
    topic.publish(_build_order_messages(requests, customers, products, requests))


def publish_order_stream(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: str = TRIGGER_DRAIN,
    typical_requests: DataFrame | None = None,
) -> StreamingQuery:
    """Publish orders as they arrive. Replayed batches are resent to the broker and deduplicated in silver."""
    messages = _build_order_messages(requests, customers, products, typical_requests)
    return start_foreach_batch(messages, topic.publish, checkpoint, trigger)


def _build_order_messages(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    typical_requests: DataFrame | None,
) -> DataFrame:
    return encode_orders(
        to_order_events(
            with_product(
                with_customer(requests, customers, typical_requests),
                products,
                typical_requests,
            )
        )
    )
