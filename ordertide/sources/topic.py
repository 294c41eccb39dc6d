"""The order topic, backed by either Kafka or a directory of recorded messages.

Both return rows matching `schemas.MESSAGE_SCHEMA`, and both publish a DataFrame with a binary `value` column.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ordertide.schemas import MESSAGE_SCHEMA
from ordertide.sources import files
from ordertide.sources.tables import Load, ParquetFiles

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
_LOG_APPEND_TIME = 1

# Maps the Kafka connector's columns to names that cannot be confused with an order's own fields.
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
    "key": "msg_key",
    "value": "msg_value",
}


@dataclass(frozen=True)
class Credentials:
    """SASL PLAIN credentials, always sent over TLS."""

    username: str
    password: str = field(repr=False)

    def options(self) -> dict[str, str]:
        """Return the Kafka connector's authentication options."""
        username, password = (
            text.replace("\\", "\\\\").replace('"', '\\"')
            for text in (self.username, self.password)
        )
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f'{_PLAIN_LOGIN_MODULE} required username="{username}" password="{password}";',
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `starting_offsets` only applies to a stream's first run; later runs resume from the checkpoint.
    Offsets that the broker has already expired are skipped, so an outage does not block ingestion.
    A large partition backlog is split across tasks, each reading at most `records_per_task` records.
    `extra_options` are passed to the connector unchanged and override the other options.
    """

    spark: SparkSession
    brokers: str
    name: str
    credentials: Credentials | None = None
    starting_offsets: str = "latest"
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_task: int = 1_000_000
    connector: str = "kafka"

    def read_options(self) -> dict[str, str]:
        """Return the connector options for subscribing to the topic."""
        return self._options(
            subscribe=self.name,
            startingOffsets=self.starting_offsets,
            failOnDataLoss="false",
            maxRecordsPerPartition=str(self.records_per_task),
        )

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing to the topic."""
        return self._options(topic=self.name)

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        options = self.read_options() | {"startingOffsets": "earliest"}
        return _as_messages(self.spark.read.load(format=self.connector, **options))

    def read_stream(self) -> DataFrame:
        """Stream messages as they arrive."""
        return _as_messages(
            self.spark.readStream.load(format=self.connector, **self.read_options())
        )

    def publish(self, values_df: DataFrame, load: Load | None = None) -> None:
        """Publish each value without a key. Delivery is at-least-once, as the broker cannot detect a replayed `load`."""
        values_df.select("value").write.save(
            format=self.connector, mode="append", **self.write_options()
        )

    def _options(self, **operation_options: str) -> dict[str, str]:
        auth_options = self.credentials.options() if self.credentials else {}
        return {
            "kafka.bootstrap.servers": self.brokers,
            **auth_options,
            **operation_options,
            **self.extra_options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. New streams start with all existing messages."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all recorded messages."""
        return ParquetFiles(self.spark, self.path, MESSAGE_SCHEMA, nested=True).read()

    def read_stream(self) -> DataFrame:
        """Stream the recorded messages, then any added later. The stream can start on an empty topic."""
        files.make_folder(self.spark, self.path)
        return ParquetFiles(
            self.spark, self.path, MESSAGE_SCHEMA, nested=True
        ).read_stream()

    def publish(self, values_df: DataFrame, load: Load | None = None) -> None:
        """Atomically publish the values without keys. A load that is already committed is skipped.

        Each task writes one partition. Each load takes the next offset range, so existing messages need not be read.
        """
        load_dir = f"{self.path}/{load or Load.once()}"
        if files.exists(self.spark, load_dir):
            return
        files.make_folder(self.spark, self.path)
        next_offset = files.count_children(self.spark, self.path) * 2**33
        # The lower 33 bits of this ID are the row index within the partition.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        messages_df = values_df.select(
            (row_index + next_offset).alias("msg_offset"),
            spark_partition_id().alias("msg_partition"),
            lit(posixpath.basename(self.path.rstrip("/"))).alias("topic"),
            current_timestamp().alias("broker_time"),
            lit(_LOG_APPEND_TIME).alias("timestamp_type"),
            lit(None).cast("binary").alias("msg_key"),
            col("value").alias("msg_value"),
        )
        with files.staging(self.spark, self.path) as staging_dir:
            messages_df.write.parquet(staging_dir)
            files.publish(self.spark, staging_dir, load_dir)


Topic = KafkaTopic | FolderTopic


def _as_messages(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.withColumnsRenamed(_KAFKA_COLUMNS).select(*MESSAGE_SCHEMA.names)
