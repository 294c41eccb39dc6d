"""CSV reader for the customer and product dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.operators.dimensions import filter_valid_records, parse_records
from ordertide.sources.lines import read_lines


def read_dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read valid records from UTF-8 CSV files with headers, numbering `line_no` across all files."""
    return filter_valid_records(
        parse_records(read_lines(spark, path, across_files=True), schema)
    )
