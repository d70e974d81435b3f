"""Data profiling for raw records and training campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions.numbers import lenient_integer
from pledgecast.operators import cleaning, profiling, quality, signals, sketches
from pledgecast.schemas import CAMPAIGN_FIELDS, LABEL
from pledgecast.sources.tables import read_table, read_text_table, table_path

PERCENTILES = (1, 25, 50, 75, 99)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw table as stored."""
    return profiling.table_shape(
        spark.read.parquet(table_path(data_dir, "raw_campaigns"))
    )


def preview_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first records at the raw, repaired and cleaned stages for manual inspection."""
    return quality.preview(_read_raw_campaigns(spark, data_dir), "record_id")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's type and its non-null counts before and after casting."""
    conversions = {
        name: lenient_integer(F.col(name)) for name in cleaning.INTEGER_FIELDS
    }
    return profiling.schema_profile(
        _read_raw_campaigns(spark, data_dir).select(*CAMPAIGN_FIELDS), conversions
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min and max for the raw goal, backers and status."""
    return quality.number_summary(
        cleaning.cast_integer_fields(_read_raw_campaigns(spark, data_dir))
    )


def communication_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the communication flag's values by frequency to assess whether it is worth keeping."""
    return profiling.ranked_values(
        _read_raw_campaigns(spark, data_dir), "disable_communication"
    )


def currency_where_country_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent currency values among records with a null country."""
    return quality.currencies_without_country(_read_raw_campaigns(spark, data_dir))


def country_currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent country and currency pairs after repairing both columns."""
    return quality.code_pairs(_read_raw_campaigns(spark, data_dir))


def preparation_hours_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent preparation times among records with valid durations."""
    return quality.preparation_hours(
        cleaning.derive_durations(_read_raw_campaigns(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count otherwise valid records by status, before filtering to failed and funded campaigns."""
    return quality.class_balance(
        cleaning.parse_numeric_fields(_read_raw_campaigns(spark, data_dir))
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's 20 most frequent values to detect placeholders and shifted fields."""
    raw_campaigns = read_text_table(spark, data_dir, "raw_campaigns")
    return profiling.top_values_per_column(
        raw_campaigns, CAMPAIGN_FIELDS, quality.TOP_VALUES
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish keys, categories and free text."""
    return sketches.column_cardinality(
        _read_raw_campaigns(spark, data_dir), CAMPAIGN_FIELDS
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate goal and duration percentiles separately for failed and funded campaigns."""
    campaigns = read_table(spark, data_dir, "training_campaigns")
    return sketches.quantiles(campaigns, LABEL, cleaning.NUMERIC_FEATURES, PERCENTILES)


def success_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates by country and launch month to detect label drift."""
    campaigns = read_table(spark, data_dir, "training_campaigns")
    return signals.success_rates_by(campaigns, "country2", signals.launch_month())


def _read_raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_campaigns")
