"""Data lake layout: a deployment's tables under a single root directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordertide.sources.delta import DeltaTable
from ordertide.sources.scratch import scratch_folder
from ordertide.sources.tables import ParquetTable, Table

TABLE_FORMATS: dict[str, type[Table]] = {"parquet": ParquetTable, "delta": DeltaTable}


@dataclass(frozen=True)
class Lake:
    """A data lake with one directory per table. Checkpoints are stored with each table unless `checkpoints` is set."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    checkpoints: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch storage."""
        return cls(spark, scratch_folder(spark, "lake"))

    def folder(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        checkpoint = f"{self.checkpoints}/{name}" if self.checkpoints else None
        return TABLE_FORMATS[self.table_format](
            self.spark, self.folder(name), checkpoint, partition_by
        )

    @property
    def bronze(self) -> Table:
        """The bronze table: all messages, parsed but not cleaned."""
        return self.table("bronze")

    @property
    def silver(self) -> Table:
        """The silver table: cleaned, deduplicated orders."""
        return self.table("silver")

    @property
    def gold(self) -> Table:
        """The gold table: sales aggregated by minute and province."""
        return self.table("gold")
