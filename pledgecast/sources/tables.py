"""Helpers for reading named Parquet tables and creating small in-memory DataFrames."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgecast.schemas import TABLE_SCHEMAS
from pledgecast.sources.files import spread


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text parsing, repartitioning across all cores if needed."""
    return spread(read_table(spark, data_dir, name))


def create_small_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )
