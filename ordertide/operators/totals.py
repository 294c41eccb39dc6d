"""Global aggregates as scalar subqueries, avoiding a join or a single-partition window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from ordertide.functions.numbers import sum_measures


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, usable in any other DataFrame's expressions."""
    return df.agg(aggregate).scalar()


def grand_totals(group_totals: DataFrame, *measures: str) -> Column:
    """Return a struct of the measures summed over all groups.

    Pass every measure in `group_totals` so that Spark reuses its shuffle instead of rescanning the input.
    """
    return global_aggregate(group_totals, struct(*sum_measures(*measures)))
