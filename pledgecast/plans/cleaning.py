"""Queries for the individual campaign cleaning steps and the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.jobs import run_job
from pledgecast.operators import cleaning, quality
from pledgecast.sources import exports
from pledgecast.sources.tables import read_table, read_text_table, table_path
from pledgecast.workspace import new_temp_path


def cast_lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's goal, backers and status to integers, and count the cast failures."""
    typed = quality.count_cast_failures(_read_raw_campaigns(spark, data_dir))
    return typed.select("record_id", *cleaning.INTEGER_FIELDS, "n_lost")


def repair_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each raw record's country and currency, and flag which values changed."""
    return quality.flag_repairs(_read_raw_campaigns(spark, data_dir)).select(
        "record_id", "country2", "currency2", "country_filled", "currency_voided"
    )


def campaign_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format timestamps and derive campaign and preparation durations, even for invalid records."""
    return cleaning.derive_durations(_read_raw_campaigns(spark, data_dir)).select(
        "record_id",
        "deadline2",
        "launched_at2",
        "created_at2",
        "days_campaign",
        "hours_prepa",
    )


def fill_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing goals and durations of live campaigns with -1."""
    return cleaning.fill_missing_numbers(read_table(spark, data_dir, "live_campaigns"))


def clean_loaded_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that pass the cleaning rules, in the feature table schema."""
    return cleaning.clean(read_text_table(spark, data_dir, "raw_campaigns"))


def clean_scrubbed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean export lines after replacing consecutive quotes with a space."""
    return cleaning.clean(
        exports.parse_scrubbed_lines(_read_csv_lines(spark, data_dir))
    )


def clean_salvaged_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean export lines, including misquoted ones whose recovered fields pass the rules."""
    return cleaning.clean(exports.parse_permissive(_read_csv_lines(spark, data_dir)))


def clean_campaigns_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean partner exports using each file's header, keeping unknown fields as name=value."""
    input_path = table_path(data_dir, "partner_csv_lines")
    report = run_job(spark, "clean-lines", input_path, new_temp_path(spark, "cleaned"))
    cleaned = spark.read.parquet(report["output"])
    n_known = len(cleaned.columns) - len(report["unknown_columns"])
    pairs = (
        F.concat(F.lit(f"{name}="), cleaned[index])
        for index, name in enumerate(report["unknown_columns"], n_known)
    )
    extra_fields = F.concat_ws("|", *pairs).alias("extra_fields")
    return cleaned.select(*cleaned.columns[:n_known], extra_fields)


def compare_parsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parsers by how many export lines each parses and how many pass cleaning."""
    return quality.count_parser_results(_read_csv_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that reach, pass and fail each cleaning rule."""
    return quality.funnel(
        cleaning.parse_numeric_fields(_read_raw_campaigns(spark, data_dir))
    )


def rejected_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records and return their rejection reasons and validated fields."""
    input_path = table_path(data_dir, "raw_campaigns")
    report = run_job(
        spark, "quarantine", input_path, new_temp_path(spark, "quarantine")
    )
    validated_cols = ("goal", "deadline", "created_at", "launched_at", "final_status")
    quarantined = spark.read.parquet(report["output"])
    return quarantined.select("record_id", "project_id", "reason", *validated_cols)


def _read_raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_campaigns")


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "campaign_csv_lines")
