"""Topic health reports: offset gaps, throughput, lag and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lead,
    octet_length,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from ordertide.functions.payloads import (
    json_type,
    marked_entries,
    string_field,
    unmark,
    decode_utf8,
)
from ordertide.functions.times import MINUTE, floor_time, parse_iso_time
from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.schemas import ORDER_FIELDS


def offset_gaps(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find missing offset ranges in each partition, with the broker times of the adjacent messages.

    Offsets are unique, so a block of 2^`block_bits` offsets has a bounded size regardless of partition size.
    Gaps are detected within each block, then between blocks using their first and last offsets.
    """
    offsets_df = messages.select(
        "msg_partition",
        shiftright("msg_offset", block_bits).alias("block"),
        struct("msg_offset", "broker_time").alias("message"),
    )
    block_window = Window.partitionBy("msg_partition", "block").orderBy(
        "message.msg_offset"
    )
    within_block_df = offsets_df.select(
        "msg_partition", "message", lead("message").over(block_window).alias("next")
    )

    boundary_aggs = F.min("message").alias("first"), F.max("message").alias("last")
    blocks_df = offsets_df.groupBy("msg_partition", "block").agg(*boundary_aggs)
    next_block_start = lead("first").over(
        Window.partitionBy("msg_partition").orderBy("block")
    )
    cross_block_df = blocks_df.select(
        "msg_partition", col("last").alias("message"), next_block_start.alias("next")
    )

    offset = col("message.msg_offset")
    next_offset = col("next.msg_offset")
    return (
        within_block_df.unionByName(cross_block_df)
        .filter(next_offset - offset > 1)
        .select(
            "msg_partition",
            (offset + 1).alias("gap_start"),
            (next_offset - 1).alias("gap_end"),
            (next_offset - offset - 1).alias("missing_count"),
            col("message.broker_time").alias("time_before"),
            col("next.broker_time").alias("time_after"),
        )
    )


def throughput_and_lag(messages: DataFrame) -> DataFrame:
    """Compute message and byte counts and the exact median and maximum order-to-broker lag per partition and minute.

    Spark's `median` would hold all of a group's values in one task's memory. Instead, a distributed
    cumulative count over the distinct lag values identifies the one or two middle values.
    """
    group_cols = ["msg_partition", "minute_start"]
    order_time_text = explode(
        array(string_field(decode_utf8(col("msg_value")), "timestamp"))
    )
    lag_micros = unix_micros("broker_time") - unix_micros(parse_iso_time(col("placed")))
    lag_counts_df = (
        messages.withColumn("placed", order_time_text)
        .groupBy(
            "msg_partition",
            floor_time("broker_time", MINUTE).alias("minute_start"),
            lag_micros.alias("lag"),
        )
        .agg(
            count("*").alias("messages"),
            zeroifnull(F.sum(octet_length("msg_value"))).alias("bytes"),
        )
        .withColumn("timed", when(col("lag").isNotNull(), col("messages")).otherwise(0))
    )
    cumulative_df = running(
        lag_counts_df, group_cols, ["lag"], sums={"timed_so_far": col("timed")}
    )
    group_counts_df = cumulative_df.groupBy(*group_cols).agg(
        F.sum("timed").alias("timed_count")
    )

    midpoint = col("timed_count") / 2
    spans_midpoint = (col("timed_so_far") >= midpoint) & (
        col("timed_so_far") - col("timed") <= midpoint
    )
    return (
        lookup(cumulative_df, group_counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("bytes").alias("byte_count"),
            F.sum("timed").alias("timed_count"),
            (avg(when(spans_midpoint, col("lag"))) / 1e6).alias("median_lag_seconds"),
            (F.max("lag") / 1e6).alias("max_lag_seconds"),
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times for each top-level field and JSON type."""
    entries = marked_entries(decode_utf8(col("msg_value")))
    fields_df = messages.select("broker_time", inline(entries))
    stats_df = fields_df.groupBy(
        unmark(col("key")).alias("field_name"),
        json_type(col("value")).alias("json_type"),
    ).agg(
        count("*").alias("message_count"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    return stats_df.withColumn("in_schema", col("field_name").isin(*ORDER_FIELDS))
