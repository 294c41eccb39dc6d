"""Serving layer for dashboards and analysts: a metrics table and SQL views over the lake's layers."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.merge import read_gold
from ordertide.reports.dashboard import build_dashboard_metrics
from ordertide.sources.lake import Lake
from ordertide.sources.tables import Table
from ordertide.streaming.layers import drain_layers


def refresh_dashboard(
    lake: Lake, serving: Table, messages: DataFrame | None = None
) -> None:
    """Overwrite the serving table with metrics computed from a single snapshot of the layers.

    If a `messages` stream is given, its pending messages are processed through the layers first.
    """
    if messages is not None:
        drain_layers(messages, lake)
    # Snapshot gold first so that silver contains every order in gold's windows, even while streams are running.
    gold = read_gold(lake.gold)
    serving.replace(build_dashboard_metrics(gold, lake.silver.read()))


def register_views(**layers: DataFrame) -> None:
    """Register each layer as a temporary view named after its keyword argument."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def register_lake(lake: Lake) -> None:
    """Register snapshots of `bronze`, `silver` and `gold` as temporary views. Call again to pick up new rows."""
    layers = [
        name for name in ("bronze", "silver", "gold") if lake.table(name).exists()
    ]
    register_views(**{name: read_table(lake, name) for name in layers})


def read_table(lake: Lake, name: str) -> DataFrame:
    """Read a lake table by name, applying corrections if it is gold."""
    return read_gold(lake.gold) if name == "gold" else lake.table(name).read()


def run_read_only_query(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL query against the registered views. Statements that would modify anything fail."""
    # Only queries are valid inside parentheses, so Spark's parser rejects INSERT, DROP and similar statements.
    return spark.sql(f"({query.strip().rstrip(';')}\n)")
