"""Builders for small test inputs. All orders, customers and contacts are synthetic."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.sources.tables import ParquetFiles, ParquetTable

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `MONDAY` (midnight UTC)."""
    return MONDAY + timedelta(seconds=seconds, **timedelta_kwargs)


def make_order(order_id: str | None, seconds: float = 0, **changes: object) -> dict:
    """Build a complete order payload, as sent by producers."""
    defaults = {
        "order_id": order_id,
        "timestamp": at(seconds).isoformat(),
        "customer_id": "c1",
        "product_id": "p1",
        "category": "phones",
        "price": 100,
        "quantity": 1,
        "total_amount": 100,
        "payment_method": "cash",
        "region": "north",
        "city_province": "Hà Nội",
        "latitude": 21.5,
        "longitude": 105.5,
        "delivery_status": "pending",
    }
    return defaults | changes


def make_bronze_row(
    ingest_seq: int, order_id: str | None, seconds: float = 0, **changes: object
) -> dict:
    """Build a bronze order row."""
    return {"ingest_seq": ingest_seq, "ingested_at": at(ingest_seq)} | make_order(
        order_id, seconds, **changes
    )


def make_silver_row(ingest_seq: int, seconds: float, **changes: object) -> dict:
    """Build a silver order row."""
    return (
        make_bronze_row(ingest_seq, f"o{ingest_seq}")
        | {"timestamp": at(seconds)}
        | changes
    )


def make_message(offset: int, payload: object, **changes: object) -> dict:
    """Build a topic message. Payloads other than bytes and None are serialized as JSON."""
    value = (
        payload
        if payload is None or isinstance(payload, bytes)
        else json.dumps(payload).encode()
    )
    metadata = {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "orders",
        "broker_time": at(offset),
    }
    return metadata | {"timestamp_type": 1, "msg_value": value} | changes


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from the rows. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write the rows to a single Parquet file."""
    pq.write_table(_to_arrow_table(schema, rows), path)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or tuples for several (all by default). Nulls sort first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


class FileStreamInput:
    """A file-based streaming source that tests can add rows to."""

    def __init__(self, spark: SparkSession, parent_dir: Path, schema: StructType):
        self.folder = parent_dir / "inbox"
        self.folder.mkdir()
        self.files = ParquetFiles(spark, str(self.folder), schema)

    def add(self, *rows: dict) -> DataFrame:
        """Write the rows, if any, as a single file and return a streaming DataFrame over the directory."""
        if rows:
            staging_path = self.folder / "_arriving"
            write_parquet(staging_path, self.files.schema, rows)
            staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")
        return self.files.read_stream()


class FailAfterWriteTable(ParquetTable):
    """A table that simulates a job failure after a batch is written but before its checkpoint is committed."""

    def append(self, df, load=None):
        super().append(df, load)
        raise ConnectionError("the job was lost")

    def upsert(self, df, key, deleted=None):
        super().upsert(df, key, deleted)
        raise ConnectionError("the job was lost")


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Temporarily corrupt the existing Parquet files in `folders`, so a job in the block fails if it reads any."""
    contents = {
        path: path.read_bytes()
        for folder in folders
        for path in Path(folder).rglob("*.parquet")
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
