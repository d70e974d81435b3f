"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.sources.files import spread
from pledgecast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its full stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_corpus_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table for text processing, with enough partitions to use every core."""
    return spread(read_corpus_table(spark, data_dir, name))
