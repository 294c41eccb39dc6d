"""Executor-side JSON Lines I/O. Spark's built-in writers cannot set file names or report each row's location."""

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class LineWriter:
    """Writes files of up to `max_records` lines under `<folder>/valid=true` and `valid=false`.

    Each file name ends in eight hex digits encoding the partition ID and file sequence number, so names are unique
    within a `stamp` and sort in row order. A retried task rewrites the same files, committing each with a rename.
    """

    folder: str
    stamp: str
    n_tasks: int
    max_records: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each row's `line` and yield the remaining columns with `file_name` and `line_no` added.

        Invalid rows get the location of the preceding valid line (line 0 if there is none).
        """
        writers = {
            is_valid: _RollingFileWriter(self, f"valid={str(is_valid).lower()}")
            for is_valid in (True, False)
        }
        for batch in batches:
            file_names, line_numbers = [], []
            for is_valid, line in zip(
                batch["valid"].to_pylist(), batch["line"].cast(pa.binary()).to_pylist()
            ):
                writers[is_valid].add(line)
                file_names.append(writers[True].name)
                line_numbers.append(writers[True].n_lines)
            locations = pa.array(file_names, pa.string()), pa.array(
                line_numbers, pa.int64()
            )
            yield batch.drop_columns("line").append_column(
                "file_name", locations[0]
            ).append_column("line_no", locations[1])
        for writer in writers.values():
            writer.close()


def with_lines(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Add the `line` referenced by each row's `batch`, `file_name` and `line_no`. Rows must be grouped by file."""
    file_system, root_path = resolve_arrow_file_system(folder)
    cached_path, cached_lines = None, []
    for batch in batches:
        matched_lines = []
        for row in batch.to_pylist():
            if (
                file_path := f"{root_path}/batch={row['batch']}/valid=true/{row['file_name']}"
            ) != cached_path:
                with file_system.open_input_stream(file_path) as stream:
                    cached_path, cached_lines = file_path, stream.read().split(b"\n")
            matched_lines.append(cached_lines[row["line_no"] - 1])
        yield batch.append_column("line", pa.array(matched_lines, pa.string()))


class _RollingFileWriter:
    """Writes one task's lines to rolling files in a directory. Files are created lazily on the first write."""

    def __init__(self, writer: LineWriter, subfolder: str):
        self._system, self._path = resolve_arrow_file_system(
            f"{writer.folder}/{subfolder}"
        )
        ids_per_task = 2**32 // writer.n_tasks
        first_id = TaskContext.get().partitionId() * ids_per_task
        self._names = (
            f"orders_{writer.stamp}_{file_id:08x}.jsonl"
            for file_id in range(first_id, first_id + ids_per_task)
        )
        self._max_records = writer.max_records
        self._unfinished = f"{self._path}/_{uuid.uuid4().hex}"
        self._stream = None
        self.name, self.n_lines = next(self._names), 0

    def add(self, line: bytes) -> None:
        if self.n_lines == self._max_records:
            self.close()
            self.name, self.n_lines = next(self._names), 0
        if not self.n_lines:
            self._system.create_dir(self._path)
            self._stream = self._system.open_output_stream(
                self._unfinished, buffer_size=2**16
            )
        self._stream.write(line + b"\n")
        self.n_lines += 1

    def close(self) -> None:
        if self.n_lines:
            self._stream.close()
            self._system.move(self._unfinished, f"{self._path}/{self.name}")
