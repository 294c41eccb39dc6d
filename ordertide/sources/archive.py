"""JSON Lines archive that stores every raw message beyond the topic's retention period.

batch=.../valid=true/orders_YYYYMMDD_HHMMSS_xxxxxxxx.jsonl     one JSON value per line
batch=.../valid=false/orders_YYYYMMDD_HHMMSS_xxxxxxxx.jsonl    invalid payloads, hex-encoded inside JSON
batch=.../_places/                                             location of each message, as Parquet
"""

import math
import time
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from ordertide.functions.payloads import is_json, string_field, decode_utf8
from ordertide.schemas import ARRIVAL_SORT_COLUMNS, field_types, make_schema
from ordertide.sources import files
from ordertide.sources.jsonl import LineWriter, with_lines
from ordertide.sources.lines import read_lines
from ordertide.sources.tables import Load, Table

# Lines per file. The default suits low-volume shops; the high-volume limit gives files of about 100 MB.
MAX_RECORDS_PER_FILE = 100
HIGH_VOLUME_MAX_RECORDS = 250_000

INDEX_SCHEMA = make_schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    order_id=StringType(),
    batch=StringType(),
    file_name=StringType(),
    line_no=LongType(),
)
_RECORD_LOCATION_SCHEMA = make_schema(valid=BooleanType(), **field_types(INDEX_SCHEMA))
_FILE_NAME_PATTERN = r"\Aorders_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)_.+\.jsonl\z"


def parse_file_timestamp(file_name: Column) -> Column:
    """Parse the UTC timestamp from an archive file name, or return null if the name or timestamp is invalid."""
    iso_text = regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return when(file_name.rlike(_FILE_NAME_PATTERN), iso_text).try_cast("timestamp")


def to_archive_entries(messages: DataFrame) -> DataFrame:
    """Add a `valid` JSON flag and the serialized archive `line` to each message."""
    payload = decode_utf8(col("msg_value"))
    # Valid JSON has raw line breaks only between tokens, so replacing them with spaces is safe.
    single_line_json = replace(
        replace(payload, lit("\n"), lit(" ")), lit("\r"), lit(" ")
    )
    hex_envelope = to_json(
        struct("msg_partition", "msg_offset", F.hex("msg_value").alias("hex"))
    )
    flagged_df = messages.withColumn("valid", is_json(payload))
    return flagged_df.withColumn(
        "line", when(col("valid"), single_line_json).otherwise(hex_envelope)
    )


@dataclass(frozen=True)
class Archive:
    """A message archive, configured with a directory, file layout and streaming checkpoint location.

    By default, each task writes its own input without a shuffle. With `in_arrival_order`, each batch is
    globally sorted first, so deduplication on replay keeps the same record for each order as silver did.
    The optional `index` table stores the file and line of every valid message. Replaying a batch
    backfills its index entries if they are missing.
    """

    spark: SparkSession
    folder: str
    checkpoint: str | None = None
    max_records: int = MAX_RECORDS_PER_FILE
    in_arrival_order: bool = False
    index: Table | None = None

    @property
    def checkpoint_location(self) -> str:
        """The checkpoint path, defaulting to `_checkpoint` under the archive directory."""
        return self.checkpoint or f"{self.folder}/_checkpoint"

    def append(self, messages: DataFrame, load: Load) -> None:
        """Append messages atomically and idempotently. Empty or already archived loads are not written."""
        batch_path = f"{self.folder}/batch={load}"
        if not files.exists(self.spark, batch_path):
            self._write(
                self._in_ranges(messages) if self.in_arrival_order else messages,
                load,
                batch_path,
            )
        if self.index and files.exists(self.spark, batch_path):
            self.index.append(
                self._places(batch_path).filter("valid").drop("valid"), load
            )

    def read(self) -> DataFrame:
        """Read every archived `line` with its `valid` flag."""
        lines_df = self.spark.read.option("recursiveFileLookup", True).text(self.folder)
        is_valid = col("_metadata.file_path").rlike(r"/valid=true/[^/]+\z")
        return lines_df.select(is_valid.alias("valid"), col("value").alias("line"))

    def lines(self) -> DataFrame:
        """Read valid lines with their `file_name` and `line_no`. Archives written by other tools are read in full."""
        return read_lines(self.spark, self.folder, skipping="valid=false")

    def gaps(self) -> DataFrame:
        """Return the `file_name` and `line_no` of each line after which invalid payloads were quarantined."""
        if not files.list_children(self.spark, self.folder, "batch="):
            return self.spark.createDataFrame([], "file_name string, line_no long")
        return (
            self._places(f"{self.folder}/batch=*")
            .filter("NOT valid")
            .select("file_name", "line_no")
            .distinct()
        )

    def fetch(self, order_id: str) -> DataFrame:
        """Return an order's index rows with their archived `line`, opening only the files those rows reference."""
        matches_df = self.index.read().filter(col("order_id") == order_id)
        sorted_df = matches_df.repartition("batch", "file_name").sortWithinPartitions(
            "batch", "file_name"
        )
        fetch_lines = partial(
            with_lines, folder=files.qualify_path(self.spark, self.folder)
        )
        return sorted_df.mapInArrow(
            fetch_lines, make_schema(**field_types(INDEX_SCHEMA), line=StringType())
        )

    def _write(self, messages: DataFrame, load: Load, batch_path: str) -> None:
        order_id = when(
            col("valid") & bool(self.index), string_field(col("line"), "order_id")
        )
        entries_df = (
            to_archive_entries(messages)
            .sortWithinPartitions(
                *(
                    ARRIVAL_SORT_COLUMNS
                    if self.in_arrival_order
                    else ("msg_partition", "msg_offset")
                )
            )
            .withColumns({"order_id": order_id, "batch": lit(str(load))})
            .select("valid", "msg_partition", "msg_offset", "order_id", "batch", "line")
        )
        epoch_seconds = int(time.time())
        timestamp = f"{datetime.fromtimestamp(epoch_seconds, UTC):%Y%m%d_%H%M%S}"
        n_tasks = messages.rdd.getNumPartitions()
        with files.staging(self.spark, self.folder) as staging_path:
            writer = LineWriter(
                files.qualify_path(self.spark, staging_path),
                timestamp,
                max(n_tasks, 1),
                self.max_records,
            )
            entries_df.mapInArrow(writer.write, _RECORD_LOCATION_SCHEMA).write.parquet(
                f"{staging_path}/_places/rows"
            )
            # Wait until the next second so batches get distinct timestamps and file names cannot collide.
            time.sleep(max(epoch_seconds + 1 - time.time(), 0))
            if files.list_children(self.spark, staging_path, "valid="):
                files.publish(self.spark, staging_path, batch_path)

    def _places(self, batch_glob: str) -> DataFrame:
        return self.spark.read.schema(_RECORD_LOCATION_SCHEMA).parquet(
            f"{batch_glob}/_places/rows"
        )

    def _in_ranges(self, messages: DataFrame) -> DataFrame:
        """Range-partition messages so the output file names sort in arrival order."""
        n_messages = messages.count()
        parallelism = min(
            math.ceil(n_messages / self.max_records),
            self.spark.sparkContext.defaultParallelism,
        )
        n_partitions = max(
            1, parallelism, math.ceil(n_messages / HIGH_VOLUME_MAX_RECORDS)
        )
        return messages.repartitionByRange(n_partitions, *ARRIVAL_SORT_COLUMNS)
