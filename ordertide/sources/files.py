"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_published_in_this_run: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with `prefix`, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def count_children(spark: SparkSession, folder: str) -> int:
    """Count the files and subdirectories in an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def publish(spark: SparkSession, staging_path: str, target_path: str) -> bool:
    """Publish a staged directory with a single rename. Return False if the target already exists."""
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, destination = _resolve_hadoop_path(spark, target_path)
    if fs.exists(destination):
        return False
    make_folder(spark, destination.getParent().toString())
    if not fs.rename(source, destination):
        raise OSError(f"cannot rename {staging_path} to {target_path}")
    return True


def publish_next(
    spark: SparkSession, staging_path: str, parent: str, prefix: str
) -> int:
    """Publish a directory as the next `<parent>/<prefix><version>` and return the version number."""
    existing_names = list_children(spark, parent, prefix)
    version = int(existing_names[-1].removeprefix(prefix)) + 1 if existing_names else 1
    if not publish(spark, staging_path, f"{parent}/{prefix}{version:08d}"):
        raise OSError(f"another job is writing to {parent}")
    _published_in_this_run.add(f"{parent}/{prefix}{version:08d}")
    return version


def unpublish(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if this process created it with `publish_next`. Return whether it was deleted."""
    if folder not in _published_in_this_run:
        return False
    _published_in_this_run.remove(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.delete(hadoop_path, True)


def get_latest_published(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return the path of the latest directory published by `publish_next`."""
    existing_names = list_children(spark, parent, prefix)
    if not existing_names:
        raise FileNotFoundError(f"nothing has been published in {parent}")
    return f"{parent}/{existing_names[-1]}"


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path hidden from readers of `parent`. It is deleted on exit unless published."""
    staging_path = f"{parent}/_staging/{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, using the session's storage credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
