"""Table abstractions that jobs read from and write to.

Jobs rely on three guarantees: writes are atomic, retried writes are idempotent, and a failed write
leaves the existing data readable. Delta Lake provides these natively (see
`ordertide.sources.delta`). `ParquetTable` provides them without a connector, by writing each change
to a staging directory and committing it with an atomic rename.
"""

import json
import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.operators.keyed import exclude_known_keys
from ordertide.schemas import field_types, make_schema
from ordertide.sources import files

Check = Callable[[DataFrame], None]

_VERSION_PREFIX = "version="
_INITIAL_LOAD_FOLDER = "load=first"
_SOURCE_VERSIONS_FILE = "source_versions.json"


class CheckFailedError(RuntimeError):
    """Newly written rows failed validation and were not published."""


class SourceRewrittenError(RuntimeError):
    """A stream cannot continue because its source table was rewritten after the stream read it."""


class Load(NamedTuple):
    """Idempotency key for an append: the writer ID and that writer's batch number."""

    writer: str
    number: int

    @classmethod
    def once(cls) -> "Load":
        """Return a unique load ID for a one-off write."""
        return cls(uuid.uuid4().hex, 0)

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:08d}"


@dataclass(frozen=True)
class ParquetFiles:
    """A read-only Parquet source: a file, a glob, or a directory (read recursively if `nested`)."""

    spark: SparkSession
    path: str
    schema: StructType
    nested: bool = False

    def read(self) -> DataFrame:
        """Read all rows as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=self.nested
        )

    def read_stream(self) -> DataFrame:
        """Stream the existing files, followed by any files added later."""
        path = self.path
        if files.is_file(self.spark, path):
            # Spark's streaming file source only accepts directories and globs.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{file_name}}}")
        return self.spark.readStream.schema(self.schema).parquet(
            path, recursiveFileLookup=self.nested
        )


@dataclass(frozen=True)
class Table(ABC):
    """Base class for a table: its path, its partitioning, and the checkpoint of the stream that writes to it."""

    spark: SparkSession
    path: str
    checkpoint: str | None = None
    partition_by: Sequence[str] = ()

    @property
    def checkpoint_location(self) -> str:
        """The configured checkpoint path. Defaults to one inside the table directory, so the two move together."""
        return self.checkpoint or f"{self.path}/_checkpoint"

    def is_fed_by_stream(self) -> bool:
        """Return whether a streaming checkpoint exists for this table."""
        return files.exists(self.spark, self.checkpoint_location)

    def replace(self, df: DataFrame, check: Check | None = None) -> None:
        """Overwrite the table. `check` validates the written rows first and can raise to keep the existing data.

        Fails if a stream writes to the table, since that stream would go on to append duplicate rows.
        """
        if self.is_fed_by_stream():
            raise ValueError(f"a stream feeds {self.path}: rebuild it in another place")
        self._replace(df, self.partition_by, check)

    def schema(self) -> StructType:
        """Return the table's schema. The table must exist."""
        return self.read().schema

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist, so that readers can start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Stream the current rows, then each append. Existing streaming readers fail after `replace` or `upsert`."""

    @abstractmethod
    def append(self, df: DataFrame, load: Load | None = None) -> DataFrame:
        """Atomically append the rows and return them. A load that is already committed is ignored."""

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter | None:
        """Return the format's native exactly-once writer for the stream, or None if it cannot be used."""

    @abstractmethod
    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        delete_column: str | None = None,
    ) -> None:
        """Insert rows, replacing those with the same key. Keys must be unique in `df`.

        `delete_column` optionally names an extra boolean column that flags the keys to delete instead.
        """

    @abstractmethod
    def discard_earlier_copies(self) -> list[str]:
        """Delete superseded data written by this run, and return the paths where older superseded data remains."""

    @abstractmethod
    def _replace(
        self, df: DataFrame, partition_by: Sequence[str], check: Check | None = None
    ) -> None:
        """Write the rows with the given partitioning, and validate them before publishing them to readers."""


class ParquetTable(Table):
    """A table stored as plain Parquet directories. Requires a file system with atomic directory renames.

        version=00000001/_table.json       schema and partition columns
        version=00000001/streamed/         Spark file sink output, readable without a directory listing
        version=00000001/rows/load=.../    one directory per append made outside the file sink
        _staging/                          writes in progress

    `replace` and `upsert` rewrite the whole table as a new version, and the highest version is current. Expire old
    versions with storage lifecycle rules. Appends can run concurrently with other appends.
    """

    def exists(self) -> bool:
        return bool(files.list_children(self.spark, self.path, _VERSION_PREFIX))

    def create(self, schema: StructType) -> None:
        if not self.exists():
            with self._next_version(schema, self.partition_by) as version_dir:
                files.make_folder(self.spark, f"{version_dir}/rows")

    def schema(self) -> StructType:
        return self._layout(self._current())[0]

    def read(self) -> DataFrame:
        version_dir = self._current()
        loads_df = self._scan(self.spark.read, version_dir, "rows")
        return (
            loads_df.union(self._scan(self.spark.read, version_dir, "streamed"))
            if self._sink_owner(version_dir)
            else loads_df
        )

    def read_stream(self) -> DataFrame:
        version_dir = self._current()
        loads_df, streamed_df = (
            self._scan(self.spark.readStream, version_dir, subdir)
            for subdir in ("rows", "streamed")
        )
        return loads_df.union(streamed_df)

    def append(self, df: DataFrame, load: Load | None = None) -> DataFrame:
        self.create(df.schema)
        version_dir = self._current()
        subdir = f"rows/load={load or Load.once()}"
        # A replayed load is still computed, because a stream only commits its state if the batch runs.
        with files.staging(self.spark, self.path) as staging_dir:
            self._write(df, version_dir, staging_dir)
            files.publish(self.spark, staging_dir, f"{version_dir}/{subdir}")
        return self._scan(self.spark.read, version_dir, subdir)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter | None:
        # The file sink skips batch IDs it has already committed, so only the first checkpoint to claim it may use it.
        version_dir = self._current()
        claim_path = f"{self.checkpoint_location}/sink_claim"
        aligned_df = self._in_column_order(stream_df, version_dir)
        if not self._sink_owner(version_dir) and not self.is_fed_by_stream():
            token = uuid.uuid4().hex
            files.write_text(self.spark, f"{version_dir}/_sink_claim", token)
            files.write_text(self.spark, claim_path, token)
        if not files.exists(self.spark, claim_path) or files.read_text(
            self.spark, claim_path
        ) != self._sink_owner(version_dir):
            return None
        _, partition_by = self._layout(version_dir)
        return (
            aligned_df.writeStream.format("parquet")
            .partitionBy(partition_by)
            .option("path", f"{version_dir}/streamed")
        )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        delete_column: str | None = None,
    ) -> None:
        upserts_df = (
            df.filter(~df[delete_column]).drop(delete_column) if delete_column else df
        )
        self.create(upserts_df.schema)
        version_dir = self._current()
        appended_loads = set(
            files.list_children(self.spark, f"{version_dir}/rows", "load=")
        ) - {_INITIAL_LOAD_FOLDER}
        if self.is_fed_by_stream() and (
            appended_loads or self._sink_owner(version_dir)
        ):
            raise ValueError(
                f"a stream appends to {self.path}: rewriting it could lose that stream's rows"
            )
        _, partition_by = self._layout(version_dir)
        unchanged_df = exclude_known_keys(self.read(), df, key_columns)
        self._replace(
            unchanged_df.union(self._in_column_order(upserts_df, version_dir)),
            partition_by,
        )

    def discard_earlier_copies(self) -> list[str]:
        old_version_dirs = (
            f"{self.path}/{name}"
            for name in files.list_children(self.spark, self.path, _VERSION_PREFIX)[:-1]
        )
        return [
            version_dir
            for version_dir in old_version_dirs
            if not files.unpublish(self.spark, version_dir)
        ]

    def _replace(
        self, df: DataFrame, partition_by: Sequence[str], check: Check | None = None
    ) -> None:
        if not partition_by and self.exists():
            partition_by = [
                name for name in self._layout(self._current())[1] if name in df.columns
            ]
        with self._next_version(df.schema, partition_by) as version_dir:
            self._write(df, version_dir, f"{version_dir}/rows/{_INITIAL_LOAD_FOLDER}")
            if check:
                check(self._scan(self.spark.read, version_dir, "rows"))

    def _current(self) -> str:
        return files.get_latest_published(self.spark, self.path, _VERSION_PREFIX)

    def _sink_owner(self, version_dir: str) -> str | None:
        claim_path = f"{version_dir}/_sink_claim"
        return (
            files.read_text(self.spark, claim_path)
            if files.exists(self.spark, claim_path)
            else None
        )

    @contextmanager
    def _next_version(
        self, schema: StructType, partition_by: Sequence[str]
    ) -> Iterator[str]:
        """Yield a staging directory that is published as the current version if the block succeeds."""
        # Store only names and types, so a stream's watermark metadata does not propagate to the table's readers.
        metadata = {
            "schema": make_schema(**field_types(schema)).jsonValue(),
            "partition_by": list(partition_by),
        }
        with files.staging(self.spark, self.path) as staging_dir:
            files.write_text(
                self.spark, f"{staging_dir}/_table.json", json.dumps(metadata)
            )
            files.make_folder(self.spark, f"{staging_dir}/streamed")
            yield staging_dir
            files.publish_next(self.spark, staging_dir, self.path, _VERSION_PREFIX)

    def _layout(self, version_dir: str) -> tuple[StructType, list[str]]:
        metadata = json.loads(files.read_text(self.spark, f"{version_dir}/_table.json"))
        return StructType.fromJson(metadata["schema"]), metadata["partition_by"]

    def _in_column_order(self, df: DataFrame, version_dir: str) -> DataFrame:
        schema, _ = self._layout(version_dir)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.select(*schema.names)

    def _write(self, df: DataFrame, version_dir: str, folder: str) -> None:
        _, partition_by = self._layout(version_dir)
        self._in_column_order(df, version_dir).write.parquet(
            folder, partitionBy=partition_by
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, version_dir: str, subdir: str
    ) -> DataFrame:
        schema, partition_by = self._layout(version_dir)
        data_fields = [field for field in schema if field.name not in partition_by]
        partition_fields = (
            [StructField("load", StringType())] if subdir.startswith("rows") else []
        )
        partition_fields += [schema[name] for name in partition_by]
        # Without a unique option, Spark treats two scans of a directory as identical, even if files were added in between.
        snapshot_reader = reader.option("snapshot", uuid.uuid4().hex)
        return (
            snapshot_reader.schema(StructType(data_fields + partition_fields))
            .parquet(f"{version_dir}/{subdir}")
            .select(*schema.names)
        )


def pin_source_versions(stream_df: DataFrame, checkpoint: str) -> None:
    """Record the stream's source Parquet table versions in a new checkpoint, or fail if the recorded ones are stale.

    Spark would otherwise treat the files of a rewritten table as new input, and the stream would double-count them.
    """
    spark = stream_df.sparkSession
    versions_path = f"{checkpoint}/{_SOURCE_VERSIONS_FILE}"
    plan_leaves = (
        stream_df._jdf.queryExecution().analyzed().collectLeaves().mkString("\n")
    )
    version_dirs = sorted(
        set(re.findall(rf"FileSource\[(.*?/{_VERSION_PREFIX}\d+)/rows\]", plan_leaves))
    )
    if version_dirs and not files.exists(spark, versions_path):
        files.write_text(spark, versions_path, json.dumps(version_dirs))
    require_unchanged_sources(spark, checkpoint)


def require_unchanged_sources(spark: SparkSession, checkpoint: str) -> None:
    """Raise `SourceRewrittenError` if a source table has a newer version than the one recorded in the checkpoint."""
    versions_path = f"{checkpoint}/{_SOURCE_VERSIONS_FILE}"
    for version_dir in (
        json.loads(files.read_text(spark, versions_path))
        if files.exists(spark, versions_path)
        else []
    ):
        table_path = posixpath.dirname(version_dir)
        if (
            files.get_latest_published(spark, table_path, _VERSION_PREFIX)
            != version_dir
        ):
            raise SourceRewrittenError(
                f"{table_path} was rewritten after {checkpoint} had read it: stream into a new table"
            )
