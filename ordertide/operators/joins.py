"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits skewed joins only in batch, and not when a side comes directly from
an aggregation, as nearly every lookup table here does.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ordertide.operators.frequent import hot_keys
from ordertide.operators.keyed import first_per_key
from ordertide.sources.scratch import materialize

DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16
_DEFAULT_SALT_BUCKETS = 16
_SALT_COLUMN = f"_salt_{uuid.uuid4().hex}"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    first_by: str | None = None,
    typical_rows: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table on `keys`. Null keys never match.

    Broadcasts the table if its measured size allows, and otherwise uses `salted_join`. A loop
    whose tables cannot grow may call `fits_broadcast` once and pass the result as `small`.
    The table's keys must be unique, unless `first_by` names a column to deduplicate by (the smallest value is kept).
    """
    if small is None:
        small = fits_broadcast(table)
    if first_by:
        table = first_per_key(table, keys, [first_by]).drop(first_by)
        if rows.isStreaming:
            # Materialize to avoid repeating the deduplication in every micro-batch.
            table = materialize(table)
    if small:
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, typical_rows=typical_rows)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join to a table of any size with unique keys, salting hot keys.

    One pass over the key columns detects hot keys. Their rows are spread across salt buckets, and
    the matching table row is replicated to each. That pass reads `typical_rows` if given, which
    streams need and which avoids recomputing an expensive input; it affects only partitioning,
    never the result. A stream without sample rows has every key salted.
    """
    if rows.isStreaming and (typical_rows is None or typical_rows.isEmpty()):
        return _join_with_salt(rows, table, keys, how, lit(_DEFAULT_SALT_BUCKETS))
    buckets_by_hash = hot_keys(rows if typical_rows is None else typical_rows, keys)
    if not buckets_by_hash:
        return rows.join(table, list(keys), how)

    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_buckets = map_from_arrays(
        lit(list(buckets_by_hash)).cast("array<long>"),
        lit(list(buckets_by_hash.values())),
    )[key_hash]
    return _join_with_salt(
        rows,
        table,
        keys,
        how,
        when(key_hash.isin(list(buckets_by_hash)), num_buckets).otherwise(1),
    )


def prefilter(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter `rows` by a null-safe broadcast semi join on `wanted`'s columns. Keep all rows if it is too large."""
    if not fits_broadcast(wanted):
        return rows
    keys = broadcast(wanted.toDF(*(f"_wanted_{name}" for name in wanted.columns)))
    return rows.join(
        keys,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in wanted.columns],
        "left_semi",
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured, uncompressed size is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    if threshold <= 0:
        return False
    row_bytes = lit(_BYTES_PER_FIELD * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return table.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= threshold


def _join_with_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    num_buckets: Column,
) -> DataFrame:
    """Join with each key's rows spread across `num_buckets` salt buckets."""
    # The salt is deterministic so that retried tasks route rows the same way; the partition id spreads exact duplicates.
    row_content = when(num_buckets > 1, struct("*").cast("string"))
    salted_rows = rows.withColumn(
        _SALT_COLUMN, pmod(F.hash(spark_partition_id(), row_content), num_buckets)
    )
    salted_table = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(salted_table, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes, if the session sets it."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if setting is None:
        return DEFAULT_BROADCAST_BYTES
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
