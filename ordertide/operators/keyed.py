"""Deduplication and row selection by key. Null is treated like any other key value.

These operators reduce each key's rows map-side, before the shuffle, so a hot key does not
overload a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, min_by, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest `order_by` for each key, preserving null values."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the largest `order_by` for each key, preserving null values."""
    return _one_per_key(df, keys, order_by, max_by)


def first_per_new_key(
    df: DataFrame, known: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `first_per_key` to keys absent from `known`. Uses one shuffle, where a join would add two."""
    is_new = "_is_new"
    known_keys = known.select(*keys, lit(False).alias(is_new))
    combined = df.withColumn(is_new, lit(True)).unionByName(
        known_keys, allowMissingColumns=True
    )
    return (
        first_per_key(combined, keys, [is_new, *order_by]).filter(is_new).drop(is_new)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Return the first `top_k` rows for each key, ranked from 1 in `rank_no`."""
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= top_k)


def exclude_known_keys(
    df: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is absent from `known`. Both sides should have at most a few rows per key."""
    known_keys = known.select(*(col(key).alias(f"_known_{key}") for key in keys))
    return df.join(
        known_keys,
        [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys],
        "left_anti",
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    deduplicated = df.groupBy(*keys).agg(agg_func(values, sort_key).alias("_chosen"))
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)
