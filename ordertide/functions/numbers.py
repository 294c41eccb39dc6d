"""Strict numeric parsing and shared sales measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index, try_divide, when

# Floating-point sums depend on summation order, so allow this tolerance relative to the gross amount.
SALES_TOLERANCE = 1e-9

_PLAIN_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. NaN and infinities return false; null returns null."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column, exponent: bool = False) -> Column:
    """Parse a plain decimal string as a double, or null if invalid. Unlike a cast, this rejects "NaN", " 1" and "1d"."""
    exponent_pattern = r"(?:[eE][+-]?\d+)?" if exponent else ""
    return when(text.rlike(rf"\A{_PLAIN_DECIMAL}{exponent_pattern}\z"), text).try_cast(
        "double"
    )


def parse_whole_part(text: Column) -> Column:
    """Parse a plain decimal string as an exact 64-bit integer, truncating toward zero. Return null if invalid."""
    integer_part = substring_index(text, ".", 1)
    digits = when(integer_part.isin("", "+", "-"), "0").otherwise(integer_part)
    return when(text.rlike(rf"\A{_PLAIN_DECIMAL}\z"), digits).try_cast("long")


def order_count() -> Column:
    """Return an aggregate that counts orders."""
    return count("*").alias("order_count")


def total_sales() -> Column:
    """Return an aggregate that sums revenue across all order statuses. NaN amounts propagate to the sum."""
    return F.sum("total_amount").alias("total_sales")


def total_items() -> Column:
    """Return an aggregate that sums item quantities."""
    return F.sum("quantity").alias("total_items")


def sum_measures(*names: str) -> list[Column]:
    """Return a sum aggregate for each measure, keeping its column name, for rolling up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def mean_order_value() -> Column:
    """Compute the average order value from the `total_sales` and `order_count` columns."""
    return try_divide("total_sales", "order_count").alias("average_order_value")
