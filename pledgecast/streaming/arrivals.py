"""Streaming file sources and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.schemas import TABLE_SCHEMAS
from pledgecast.sources.files import with_file_metadata

# Limit the micro-batch size so that a backlog is processed and committed incrementally.
FILES_PER_BATCH = 1_000


def read_line_stream(
    spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream UTF-8 text files from ``folder`` as one ``line`` per row."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        .text(folder)
        .toDF("line")
    )


def read_file_stream(
    spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines with file metadata from ``folder``. Each micro-batch contains whole files."""
    return with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", max_files).text(folder)
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table_name``."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(folder)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit each ``key`` once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp, so a key is
    new if its minimum and maximum timestamps are equal.
    """
    first_values = (F.first(name).alias(name) for name in df.columns if name != key)
    return (
        df.withColumn("_batch", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, (F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter(F.col("_new"))
        .select(*df.columns)
    )
