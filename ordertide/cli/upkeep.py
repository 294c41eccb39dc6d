"""Subcommands that load, merge, rebuild and recover a lake's tables."""

import dataclasses
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordertide import schemas
from ordertide.cli import options
from ordertide.cli.options import LAKE, Command, Option
from ordertide.functions.times import utc_midnight
from ordertide.jobs import (
    archive,
    dimensions,
    erasure,
    merge,
    rebuild,
    retention,
    warehouse,
)
from ordertide.sources.archive import Archive
from ordertide.sources.lake import Lake
from ordertide.sources.lines import read_lines


def load_customers(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite the lake's customers table from a CSV export, quarantining invalid lines."""
    lake = options.lake(spark, arguments)
    dimensions.load_customers(
        _export(spark, arguments), lake.table("customers"), lake.table("bad_customers")
    )


def load_products(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite the lake's products table from a CSV export, quarantining invalid lines."""
    lake = options.lake(spark, arguments)
    dimensions.load_products(
        _export(spark, arguments), lake.table("products"), lake.table("bad_products")
    )


def merge_customers(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert a partial CSV export into current_customers, initializing it from the customers table if needed."""
    lake = options.lake(spark, arguments)
    current_customers = lake.table("current_customers")
    if not current_customers.exists():
        dimensions.init_customer_dimension(
            lake.table("customers").read(), current_customers
        )
    dimensions.merge_customers(_export(spark, arguments), current_customers)


def merge_orders(spark: SparkSession, arguments: Namespace) -> None:
    """Merge new orders from a bronze batch into silver, and update the affected gold windows."""
    lake = options.lake(spark, arguments)
    bronze_df = options.source(spark, arguments.load, schemas.BRONZE_SCHEMA).read()
    merge.merge_orders(bronze_df, lake.silver, lake.gold)


def reconcile_gold(spark: SparkSession, arguments: Namespace) -> None:
    """Update closed gold windows to include late-arriving orders from silver."""
    lake = options.lake(spark, arguments)
    silver_df = lake.silver.read()
    if arguments.since:
        silver_df = silver_df.filter(
            col("timestamp") >= utc_midnight(lit(arguments.since))
        )
    merge.reconcile_gold(silver_df, lake.gold)


def merge_statuses(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the latest delivery statuses from bronze into the lake's statuses table."""
    lake = options.lake(spark, arguments)
    status_table = lake.table("statuses")
    if not status_table.exists():
        merge.init_status_table(lake.silver.read(), status_table)
    merge.merge_statuses(lake.bronze.read(), status_table)


def rebuild_silver(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild silver from the full bronze table, quarantining rejected rows."""
    lake, target = _source_and_target(spark, arguments)
    rebuild.rebuild_silver(
        lake.bronze.read(), target.silver, target.table("quarantine")
    )


def rebuild_gold(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild gold from the full silver table, including late-arriving orders."""
    lake, target = _source_and_target(spark, arguments)
    rebuild.rebuild_gold(lake.silver.read(), target.gold, arguments.window)


def retain_gold(spark: SparkSession, arguments: Namespace) -> None:
    """Roll up gold's older minute windows to hourly granularity, and the oldest to daily."""
    lake, target = _source_and_target(spark, arguments)
    retention.apply_gold_retention(
        target.gold,
        arguments.minute_days,
        arguments.hour_days,
        merge.read_gold(lake.gold),
    )


def star_schema(spark: SparkSession, arguments: Namespace) -> None:
    """Publish silver as a fact table with customer, product and location dimensions."""
    lake, target = _source_and_target(spark, arguments)
    warehouse.publish_star_schema(
        *(lake.table(name).read() for name in ("silver", "customers", "products")),
        target,
    )


def erase(spark: SparkSession, arguments: Namespace) -> None:
    """Erase the requested customers from the lake's customers, bronze, silver and archive_lines tables."""
    lake = options.lake(spark, arguments)
    stores = erasure.CustomerDataStores(
        lake.table("customers"), lake.bronze, lake.silver, lake.table("archive_lines")
    )
    if arguments.archive and not stores.archive.exists():
        stores.archive.replace(Archive(spark, arguments.archive).lines())
    stores.archive.create(schemas.TEXT_LINE_SCHEMA)
    result = erasure.erase_customers(
        spark.read.text(arguments.requests).toDF("customer_id"), stores
    )
    lake.table("unreadable_archive_lines").replace(result.unreadable_lines)
    for folder in filter(None, [*result.earlier_copies, arguments.archive]):
        print(f"still to be expired: {folder}")


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Append archived orders that are missing from bronze."""
    archive.backfill_bronze(
        Archive(spark, arguments.archive).lines(), options.lake(spark, arguments).bronze
    )


def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Recover bronze, silver and gold by replaying the archive."""
    source_archive = Archive(spark, arguments.archive)
    archive.replay_archive(
        source_archive.lines(), options.lake(spark, arguments), source_archive.gaps()
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the archive into a few large files per hour."""
    archive.compact_archive(
        Archive(spark, arguments.archive).lines(),
        arguments.folder,
        arguments.file_bytes,
    )


def _export(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return read_lines(spark, arguments.export, across_files=True)


def _source_and_target(spark: SparkSession, arguments: Namespace) -> tuple[Lake, Lake]:
    lake = options.lake(spark, arguments)
    return lake, (
        dataclasses.replace(lake, root=arguments.into, checkpoints=None)
        if arguments.into
        else lake
    )


_INTO = Option(
    "--into", "another lake to write to; needed where a stream feeds the table"
)
_SINCE = Option(
    "--since",
    "check only from this UTC date on, like 2025-01-31",
    type=date.fromisoformat,
)
_EXPORT = Option(
    "--export", "a CSV file with a header, or a folder of them", required=True
)
_ARCHIVE = Option("--archive", "a folder of JSON Lines files", required=True)
_ERASURE_OPTIONS = (
    Option("--requests", "text files with one customer id per line", required=True),
    Option(
        "--archive",
        "a folder of JSON Lines files from which to fill archive_lines first",
    ),
)
_RETENTION_OPTIONS = (
    Option(
        "--minute-days",
        "for how many days minutes are kept",
        type=int,
        default=retention.MINUTE_DAYS,
    ),
    Option(
        "--hour-days",
        "for how many days hours are kept",
        type=int,
        default=retention.HOUR_DAYS,
    ),
)
_COMPACTION_OPTIONS = (
    Option("--folder", "where to write", required=True),
    Option("--file-bytes", "the size to aim for", type=int, default=archive.FILE_BYTES),
)

COMMANDS = (
    Command(load_customers, [_EXPORT, *LAKE]),
    Command(load_products, [_EXPORT, *LAKE]),
    Command(merge_customers, [_EXPORT, *LAKE]),
    Command(
        merge_orders,
        [
            Option(
                "--load", "the bronze rows, as a table or Parquet files", required=True
            ),
            *LAKE,
        ],
    ),
    Command(reconcile_gold, [*LAKE, _SINCE]),
    Command(merge_statuses, LAKE),
    Command(rebuild_silver, [*LAKE, _INTO]),
    Command(rebuild_gold, [*LAKE, _INTO, options.WINDOW_SIZE]),
    Command(retain_gold, [*LAKE, _INTO, *_RETENTION_OPTIONS]),
    Command(star_schema, [*LAKE, _INTO]),
    Command(erase, [*_ERASURE_OPTIONS, *LAKE]),
    Command(backfill, [_ARCHIVE, *LAKE]),
    Command(replay, [_ARCHIVE, *LAKE]),
    Command(compact, [_ARCHIVE, *_COMPACTION_OPTIONS]),
)
