"""Delivery status history, derived from the repeated order messages that silver drops as duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertide.operators.keyed import last_per_key
from ordertide.operators.ordered import number_changes
from ordertide.operators.silver import drop_incomplete_rows


def filter_status_events(bronze: DataFrame) -> DataFrame:
    """Keep bronze rows with an order id and a delivery status, even if other fields are invalid."""
    events = drop_incomplete_rows(bronze, ["order_id", "delivery_status"])
    return events.select("ingest_seq", "ingested_at", "order_id", "delivery_status")


def get_latest_statuses(bronze: DataFrame) -> DataFrame:
    """Return the latest `delivery_status` for each order."""
    return last_per_key(
        filter_status_events(bronze).drop("ingested_at"), ["order_id"], ["ingest_seq"]
    ).drop("ingest_seq")


def status_log(events: DataFrame) -> DataFrame:
    """Return one row for each order's initial status (`change_no` 0) and one for each later change."""
    entries = events.withColumnsRenamed(
        {"delivery_status": "to_status", "ingested_at": "changed_at"}
    )
    numbered = number_changes(entries, ["order_id"], ["ingest_seq"], "to_status")
    return numbered.filter(~col("previous").eqNullSafe(col("to_status"))).select(
        "ingest_seq",
        "order_id",
        "change_no",
        col("previous").alias("from_status"),
        "to_status",
        "changed_at",
    )


def filter_status_changes(status_log: DataFrame) -> DataFrame:
    """Keep only status transitions, excluding each order's initial status."""
    return status_log.filter(col("change_no") > 0)
