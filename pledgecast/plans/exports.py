"""Queries that parse and validate the CSV export lines in ``campaign_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.sources import exports, files
from pledgecast.sources.tables import read_text_table
from pledgecast.workspace import new_temp_path


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each correctly quoted data line into its 14 string fields."""
    return exports.parse_lines(_read_csv_lines(spark, data_dir))


def scan_csv_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line, tolerating stray or unclosed quotes."""
    return exports.parse_permissive(_read_csv_lines(spark, data_dir))


def scan_csv_doubled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed data line, treating a doubled quote as an escaped quote."""
    return exports.parse_doubled_quotes(_read_csv_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's blank, header, misquoted, short, long and complete lines."""
    return exports.audit_lines(_read_csv_lines(spark, data_dir), "file_id")


def scrub_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a copy of each line without consecutive quotes, and round-trip the result through CSV."""
    scrubbed = exports.add_scrubbed_line(_read_csv_lines(spark, data_dir))
    output_dir = new_temp_path(spark, "scrubbed")
    files.write_csv(scrubbed, output_dir)
    return files.read_csv(spark, output_dir, scrubbed.schema)


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "campaign_csv_lines")
