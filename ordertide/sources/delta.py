"""Delta Lake table support. Requires the Delta connector and its SQL extension in the session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ordertide.sources import files
from ordertide.sources.scratch import materialize, short_lived_scratch
from ordertide.sources.tables import Check, Load, Table


class DeltaTable(Table):
    """A table backed by Delta Lake transactions, recommended for object stores and concurrent writers."""

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_delta_log")

    def create(self, schema: StructType) -> None:
        if not self.exists():
            self._writer(self.spark.createDataFrame([], schema), "ignore").save(
                self.path
            )

    def read(self) -> DataFrame:
        version = self.spark.sql(f"DESCRIBE HISTORY {self._sql_name} LIMIT 1").first()[
            "version"
        ]
        return (
            self.spark.read.format("delta")
            .option("versionAsOf", version)
            .load(self.path)
        )

    def read_stream(self) -> DataFrame:
        # Delta reads 1,000 files per micro-batch by default. Files are not in event-time order, so
        # splitting a backlog across batches would advance the watermark past unprocessed rows.
        return (
            self.spark.readStream.format("delta")
            .option("maxFilesPerTrigger", 2**31 - 1)
            .load(self.path)
        )

    def append(self, df: DataFrame, load: Load | None = None) -> DataFrame:
        if load is None:
            self._writer(df, "append").save(self.path)
            return df
        # Force evaluation: Delta skips a duplicate load, but a stream only commits its state if the batch runs.
        with short_lived_scratch(self.spark):
            writer = self._writer(materialize(df), "append")
            writer.options(txnAppId=load.writer, txnVersion=load.number).save(self.path)
        return df

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("delta").option("path", self.path)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], delete_col: str | None = None
    ) -> None:
        self.create((df.drop(delete_col) if delete_col else df).schema)
        df.sparkSession.sql(self.merge_statement(key_cols, delete_col), changes=df)

    def merge_statement(
        self, key_cols: Sequence[str], delete_col: str | None = None
    ) -> str:
        """Build the MERGE statement for an upsert, with a `{changes}` placeholder for the source DataFrame."""
        merge_condition = " AND ".join(
            f"stored.`{name}` <=> incoming.`{name}`" for name in key_cols
        )
        is_deleted = f"incoming.`{delete_col}`" if delete_col else "false"
        return (
            f"MERGE INTO {self._sql_name} AS stored USING {{changes}} AS incoming ON {merge_condition} "
            f"WHEN MATCHED AND {is_deleted} THEN DELETE WHEN MATCHED THEN UPDATE SET * "
            f"WHEN NOT MATCHED AND NOT {is_deleted} THEN INSERT *"
        )

    def discard_earlier_copies(self) -> list[str]:
        # Replaced files remain in the table directory until the table owner runs VACUUM.
        return [self.path]

    def _replace(
        self, df: DataFrame, partition_by: Sequence[str], check: Check | None = None
    ) -> None:
        if check:
            df = materialize(df)
            check(df)
        df.write.save(
            self.path,
            "delta",
            "overwrite",
            list(partition_by) or None,
            overwriteSchema=True,
        )

    @property
    def _sql_name(self) -> str:
        return "delta.`" + self.path.replace("`", "``") + "`"

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.format("delta").mode(mode)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer
