"""A fake Spark Kafka connector with the same options and columns. Each topic is a file with one message per line."""

import sys
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileBroker(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"

    def reader(self, schema):
        return _Reader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )


class _Subscription:
    def __init__(self, options):
        self.file = Path(options["kafka.bootstrap.servers"], options["subscribe"])
        self.from_latest = options["startingOffsets"] == "latest"

    def messages(self):
        return [
            (
                None,
                bytes.fromhex(line),
                self.file.name,
                0,
                offset,
                datetime.fromtimestamp(offset, UTC),
                1,
            )
            for offset, line in enumerate(self.file.read_text().splitlines())
        ]

    def first_offset(self):
        return len(self.messages()) if self.from_latest else 0


class _Reader(_Subscription, DataSourceReader):
    def read(self, partition):
        return iter(self.messages()[self.first_offset() :])


class _StreamReader(_Subscription, DataSourceStreamReader):
    def initialOffset(self):
        return {"offset": self.first_offset()}

    def latestOffset(self):
        return {"offset": len(self.messages())}

    def partitions(self, start, end):
        return [InputPartition(slice(start["offset"], end["offset"]))]

    def read(self, partition):
        return iter(self.messages()[partition.value])


@dataclass
class _CommitMessage(WriterCommitMessage):
    lines: str


@dataclass
class _Writer(DataSourceWriter):
    file: Path

    def write(self, iterator):
        return _CommitMessage("".join(f"{row.value.hex()}\n" for row in iterator))

    def commit(self, messages):
        with self.file.open("a") as topic_file:
            topic_file.writelines(message.lines for message in messages)
