"""Mergeable sketches for approximate distinct counts in bounded space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. Nearly exact at low cardinality.
LOG_REGISTERS = 14


def distinct_sketch(column_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash the values first, because the sketch would skip empty strings.
    return hll_sketch_agg(
        when(col(column_name).isNotNull(), xxhash64(column_name)), LOG_REGISTERS
    )


def distinct_estimate(column_name: str) -> Column:
    """Estimate the distinct count of each sketch in a column."""
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself makes the
    # estimate depend only on the set of values, regardless of how the rows were partitioned.
    return hll_sketch_estimate(hll_union(column_name, column_name))
