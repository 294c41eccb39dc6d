"""Text normalization and labelling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    isnotnull,
    java_method,
    lit,
    lower,
    trim,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text."""
    return lower(trim(text))


def matches_any_label(text: Column | str, labels: Sequence[str]) -> Column:
    """Return whether the text matches any label, ignoring case and surrounding spaces."""
    return normalize_text(text).isin(*(normalize_text(lit(label)) for label in labels))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC using Spark's bundled ICU library, as there is no built-in function."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(isnotnull(text), normalized)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
