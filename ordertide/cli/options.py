"""Shared CLI options and helpers that build objects from the parsed arguments."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.operators.gold import WINDOW_DURATION
from ordertide.schemas import StatusLabels, field_types, make_schema
from ordertide.sources import files
from ordertide.sources.dimensions import read_dimension
from ordertide.sources.lake import TABLE_FORMATS, Lake
from ordertide.sources.tables import ParquetFiles, Table
from ordertide.sources.topic import Credentials, FolderTopic, KafkaTopic, Topic
from ordertide.streaming.runner import TRIGGER_DRAIN


class Option:
    """An argument's name and its `argparse` settings."""

    def __init__(self, name: str, help_text: str, **settings: object):
        self.name = name
        self.settings = {"help": help_text, **settings}


class Command(NamedTuple):
    """A subcommand whose name and help text come from the job function's name and docstring."""

    job: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]


def minutes(text: str) -> timedelta:
    """Parse an option value as a duration in minutes."""
    return timedelta(minutes=float(text))


def setting(text: str) -> tuple[str, str]:
    """Parse a `NAME=VALUE` option value into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


FORMAT = Option(
    "--format", "how tables are stored", choices=list(TABLE_FORMATS), default="parquet"
)
CHECKPOINT = Option(
    "--checkpoint", "where the stream saves its progress (default: inside its output)"
)
TRIGGER = Option(
    "--trigger",
    f"'{TRIGGER_DRAIN}' to stop when nothing waits, or an interval like '60 seconds'",
    default=TRIGGER_DRAIN,
)
WINDOW_SIZE = Option("--window", "the length of a gold window", default=WINDOW_DURATION)
STATUSES = Option(
    "--status",
    "the labels of a status, like cancelled=void,annulled",
    type=setting,
    action="append",
    default=[],
)
TABLE = (Option("--table", "the table to write", required=True), CHECKPOINT, FORMAT)
LAKE = (
    Option("--lake", "the root folder of the tables", required=True),
    Option(
        "--checkpoints",
        "where streams save their progress (default: inside each table)",
    ),
    FORMAT,
)
TOPIC = (
    Option(
        "--topic",
        "a Kafka topic or, without --brokers, a folder of recorded messages",
        required=True,
    ),
    Option("--brokers", "Kafka brokers as host:port,..."),
    Option(
        "--login-file",
        "a file with the SASL user name on its first line and the password on its second",
    ),
    Option(
        "--kafka-option",
        "NAME=VALUE for Spark's Kafka connector",
        type=setting,
        action="append",
        default=[],
    ),
)


def starting_offsets(default: str) -> Option:
    """Build the option that sets the starting offsets for a stream with no checkpoint."""
    return Option(
        "--starting-offsets",
        f"where a first run begins (default: {default})",
        default=default,
    )


def topic(spark: SparkSession, arguments: Namespace) -> Topic:
    """Return the topic specified by the `TOPIC` options."""
    if not arguments.brokers:
        return FolderTopic(spark, arguments.topic)
    credentials = (
        Credentials(*Path(arguments.login_file).read_text().splitlines())
        if arguments.login_file
        else None
    )
    offsets = getattr(arguments, "starting_offsets", KafkaTopic.starting_offsets)
    return KafkaTopic(
        spark,
        arguments.brokers,
        arguments.topic,
        credentials,
        offsets,
        dict(arguments.kafka_option),
    )


def messages(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Read the topic's messages as a stream. `--topic` may also point to a table of messages, such as `accepted`."""
    message_table = (
        None if arguments.brokers else _find_existing_table(spark, arguments.topic)
    )
    return (message_table or topic(spark, arguments)).read_stream()


def table(spark: SparkSession, arguments: Namespace) -> Table:
    """Return the table specified by the `TABLE` options."""
    return TABLE_FORMATS[arguments.format](spark, arguments.table, arguments.checkpoint)


def lake(spark: SparkSession, arguments: Namespace) -> Lake:
    """Return the lake specified by the `LAKE` options."""
    return Lake(spark, arguments.lake, arguments.format, arguments.checkpoints)


def status_label_kwargs(job: Callable, arguments: Namespace) -> dict[str, StatusLabels]:
    """Return the `STATUSES` option as kwargs, or an empty dict if the job has no `statuses` parameter."""
    labels = StatusLabels(
        **{status: names.split(",") for status, names in arguments.status}
    )
    return (
        {"statuses": labels} if "statuses" in inspect.signature(job).parameters else {}
    )


def source(spark: SparkSession, path: str, schema: StructType) -> Table | ParquetFiles:
    """Return the table at `path`, detecting its format, or fall back to plain Parquet files with the given schema."""
    return _find_existing_table(spark, path) or ParquetFiles(spark, path, schema)


def dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dimension's records, including `line_no`, from CSV files or a table."""
    if any(name.endswith(".csv") for name in (path, *files.list_children(spark, path))):
        fields = {
            name: data_type
            for name, data_type in field_types(schema).items()
            if name != "line_no"
        }
        return read_dimension(spark, path, make_schema(**fields))
    return source(spark, path, schema).read()


def _find_existing_table(spark: SparkSession, path: str) -> Table | None:
    candidates = (table_format(spark, path) for table_format in TABLE_FORMATS.values())
    return next((candidate for candidate in candidates if candidate.exists()), None)
