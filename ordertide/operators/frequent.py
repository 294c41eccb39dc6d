"""Single-pass, bounded-memory detection of frequent values (heavy hitters)."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

# Per-task sketches are first merged in this many groups, so that no single task reads them all.
_MERGE_GROUPS = 256
_MIN_HOT_KEY_SHARE = 0.0002


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Return values found in at least `min_share` of the rows: `name`, `value`, `approx_count`, `approx_share`.

    `columns` maps names to one or more expressions of the same type; null is reported like any value.
    A Misra-Gries sketch never undercounts and, at this size, overcounts by less than a third of
    `min_share`, so no value at the threshold is missed and none below two thirds of it is reported.
    """
    max_items_tracked = lit(math.ceil(8 / min_share))
    top_k = lit(math.ceil(1.5 / min_share))
    named_values = array(
        *(
            struct(lit(name).alias("name"), value.alias("value"))
            for name, value in columns.items()
        )
    )
    partial_sketches = (
        df.select(inline(named_values))
        .groupBy("name", pmod(spark_partition_id(), _MERGE_GROUPS))
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("name").agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    estimates = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return (
        merged.select("name", "rows", estimates.alias("value", "approx_count"))
        .select(
            "name",
            "value",
            "approx_count",
            (col("approx_count") / col("rows")).alias("approx_share"),
        )
        .filter(col("approx_share") >= min_share)
    )


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = 1) -> dict[int, int]:
    """Map each hot key's `xxhash64` to the number of tasks it needs, most frequent key first.

    A hot key fills at least half an average shuffle partition. At most 1.5 / min_share keys are returned for any input.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    frequent_keys = find_frequent_values(
        df, {"key": xxhash64(*keys)}, min_share
    ).filter(col("approx_count") >= min_rows)
    sorted_keys = sorted(frequent_keys.collect(), key=lambda row: -row.approx_share)
    return {
        row.value: math.ceil(2 * row.approx_share / min_share) for row in sorted_keys
    }
