"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import is_local_mode
from ordertide.sources import files

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that no other run uses, under the folder named by `spark.checkpoint.dir`."""
    return f"{_scoped_scratch_folder.get() or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_read(df, scratch_folder(df.sparkSession, "rows"))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch directory that is deleted on exit. Results must be saved elsewhere before then."""
    with files.staging(spark, _get_scratch_root(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate scratch data."""

    @functools.wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_path = scratch_folder(df.sparkSession, "rows")
        with short_lived_scratch(df.sparkSession):
            return _write_and_read(build(df, *args, **kwargs), output_path)

    return wrapper


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not files.is_local(spark, warehouse_dir):
        return f"{warehouse_dir}/ordertide_scratch"
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="ordertide-")
