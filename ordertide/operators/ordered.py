"""Skew-tolerant ordered window calculations, per key or over a whole table.

A window sends all rows for a key to one task. Here the rows are range-partitioned evenly by
(keys, order), so a hot key spans many partitions. Each partition is windowed independently, and only
its first and last rows are then used to carry values across partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.operators.frequent import hot_keys
from ordertide.sources.scratch import materialize

# A key with fewer rows cannot overload a task, even if it dominates a small input.
MIN_HOT_ROWS = 10_000
_SLICE = "_slice"
_KEY = "_key"
_POSITION = "_position"


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums, minima and maxima up to and including each row. `order_by` must have no ties."""
    agg_specs = {
        name: (zeroifnull(value), F.sum, _add_carry)
        for name, value in (sums or {}).items()
    }
    agg_specs |= {name: (value, F.min, least) for name, value in (minima or {}).items()}
    agg_specs |= {
        name: (value, F.max, greatest) for name, value in (maxima or {}).items()
    }

    def add_running_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: agg(value).over(_cumulative_window(window))
                for name, (value, agg, _) in agg_specs.items()
            }
        )

    partials = _apply_per_range_partition(rows, keys, order_by, add_running_aggregates)
    if partials.filter(col(_SLICE) > 0).isEmpty():
        return partials.select(*rows.columns, *agg_specs)
    carried = {
        name: agg(f"before.{name}").over(_cumulative_boundary_window())
        for name, (_, agg, _) in agg_specs.items()
    }
    with_carry = _carry_across_partitions(partials, list(agg_specs), carried)
    merged = {
        name: merge(col(name), col(f"_carried.{name}"))
        for name, (_, _, merge) in agg_specs.items()
    }
    return with_carry.withColumns(merged).select(*rows.columns, *agg_specs)


def number_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: str,
    *,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Track changes to a non-null column within each key. `order_by` must have no ties.

    Adds `previous`, the value in the preceding row (null in a key's first row), and `change_no`,
    the number of times the value has changed up to and including this row.

    Only keys found by `hot_keys` are range-partitioned. The rest use one shuffle and a regular window.
    """

    def add_change_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        change_flag = when(col("previous") != col(value), 1).otherwise(0)
        change_count = F.sum(change_flag).over(_cumulative_window(window))
        return df.withColumn("previous", lag(value).over(window)).withColumn(
            "change_no", change_count
        )

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_key_hashes = hot_keys(rows, keys, min_hot_rows)
    if not hot_key_hashes:
        return add_change_columns(rows, key_window)

    is_hot = xxhash64(*keys).isin(list(hot_key_hashes))
    partials = _apply_per_range_partition(
        rows.filter(is_hot), keys, order_by, add_change_columns
    )
    boundary_change = (col(f"before.{value}") != col(f"after.{value}")).cast("long")
    carried = {
        "previous": col(f"before.{value}"),
        "change_no": F.sum(col("before.change_no") + boundary_change).over(
            _cumulative_boundary_window()
        ),
    }
    hot_key_results = _carry_across_partitions(
        partials, [value, "change_no"], carried
    ).select(
        *rows.columns,
        coalesce("previous", "_carried.previous").alias("previous"),
        _add_carry(col("change_no"), col("_carried.change_no")).alias("change_no"),
    )
    return add_change_columns(rows.filter(~is_hot), key_window).unionByName(
        hot_key_results
    )


def _apply_per_range_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply `transform` per key and range partition. Materialized because Spark resamples the boundaries on every run."""
    key = struct(*keys) if keys else lit(0)
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    numbered = partitioned.withColumn(_POSITION, row_number().over(window))
    return materialize(transform(numbered, window)).withColumn(_KEY, key)


def _carry_across_partitions(
    partials: DataFrame, columns: Sequence[str], carried: Mapping[str, Column]
) -> DataFrame:
    """Add a `_carried` struct to rows whose key starts in an earlier partition.

    `carried` is evaluated once per partition boundary that splits a key, over the structs `before`
    and `after`, which hold `columns` from the rows on either side of the boundary.
    """
    endpoint = struct(_KEY, struct(*columns).alias("row"))
    sort_key = struct(_KEY, _POSITION)
    endpoints = (
        partials.groupBy(_SLICE)
        .agg(
            array(min_by(endpoint, sort_key), max_by(endpoint, sort_key)).alias("edges")
        )
        .select(_SLICE, posexplode("edges").alias("is_last", "edge"))
        .select(_SLICE, "is_last", "edge.*")
    )
    previous_row = lag("row").over(Window.partitionBy(_KEY).orderBy(_SLICE, "is_last"))
    boundaries = (
        endpoints.withColumns({"before": previous_row, "after": col("row")})
        .filter((col("is_last") == 0) & col("before").isNotNull())
        .select(
            _SLICE,
            _KEY,
            struct(*(value.alias(name) for name, value in carried.items())).alias(
                "_carried"
            ),
        )
    )
    # Safe to broadcast: there are fewer boundaries than shuffle partitions, regardless of data size.
    return partials.join(broadcast(boundaries), [_SLICE, _KEY], "left")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cumulative_boundary_window() -> WindowSpec:
    return _cumulative_window(Window.partitionBy(_KEY).orderBy(_SLICE))


def _add_carry(own: Column, carried: Column) -> Column:
    return own + zeroifnull(carried)
