"""Conventions and helpers shared by all corpus operators.

- Null text is treated as empty. Text is never truncated.
- A document is identified by its `doc_id` and text. Duplicate rows are the same document and get the same result; rows
  with the same id but different text are distinct documents of equal rank. Null ids sort last.
- Operators work on a projection of the input and return every input row with the result columns added. An input column
  with the same name as a result column is overwritten; all others pass through, regardless of name.
- An empty input produces an empty result with the usual schema.
"""

import functools
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, to_json, xxhash64

from ordertide.operators.joins import lookup
from ordertide.sources import scratch

MAX_ID = 2**63 - 1
DOC_KEY = ["id", "variant"]

# Each operator step is materialized before the next starts, so its shuffle files can be cleaned up.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    """Return the non-null `DOC_KEY` columns: `id` orders documents, and `variant` distinguishes texts sharing an id."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(MAX_ID)),
        "variant": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `DOC_KEY` columns, a non-null `text` column and any `extra_cols`."""
    key_cols = (column.alias(name) for name, column in document_key().items())
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `annotations`, which must be unique on `DOC_KEY`, and add the columns returned by `build_columns`.

    `build_columns` receives the matching row as a struct, which is null for unmatched documents.
    """
    return _join_results(
        docs,
        document_key(),
        annotations,
        build_columns,
        lambda left, right, on: left.join(right, on, "left"),
    )


def annotate_by(
    docs: DataFrame,
    keys: Mapping[str, Column],
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Like `annotate`, but join on `keys`, which may be heavily skewed."""
    return _join_results(docs, keys, annotations, build_columns, lookup)


def expand_struct(
    docs: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the given fields of an expensive struct expression as columns, evaluating it only once."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def null_safe_key(column: Column | str) -> Column:
    """Return a join key for which null matches null."""
    return to_json(array(column))


def temp_column_name() -> str:
    """Return a unique name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result in shared scratch storage and clean up intermediate data."""

    @functools.wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with _temporary_conf_defaults(df.sparkSession, _STEP_SETTINGS):
            return scratch.stored(build)(df, *args, **kwargs)

    return wrapper


def _join_results(
    docs: DataFrame,
    keys: Mapping[str, Column],
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
) -> DataFrame:
    temp_col = temp_column_name()
    join_keys = {f"{temp_col}_{name}": column for name, column in keys.items()}
    value_struct = struct(*(name for name in annotations.columns if name not in keys))
    lookup_df = annotations.select(*keys, value_struct).toDF(*join_keys, temp_col)
    return (
        join_fn(docs.withColumns(join_keys), lookup_df, list(join_keys))
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col, *join_keys)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
