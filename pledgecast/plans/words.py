"""Word frequencies of the text files in ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.operators import sketches, words
from pledgecast.sources.tables import read_table, read_text_table

# Minimum relative frequency for a stop word candidate, and the error tolerance of its estimate.
FREQUENT_SHARE = 0.001
FREQUENT_ERROR = 0.0002


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first five lines and its total line count."""
    return words.preview_files(read_table(spark, data_dir, "text_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive word counts."""
    return words.count_words(_read_text_lines(spark, data_dir))


def word_count_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive word counts."""
    return words.count_words(_read_text_lines(spark, data_dir), fold_case=True)


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's 20 most frequent words, ignoring case."""
    return words.top_words_per_file(_read_text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per file and overall; the overall row has a null file ID."""
    occurrences = words.explode_words(
        _read_text_lines(spark, data_dir), "file_id", keep_wordless=True
    )
    estimates = sketches.distinct_per_group(occurrences, "file_id", "word")
    return estimates.withColumnRenamed("n_values", "n_words")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for lowercased words that account for at least 0.1% of all occurrences."""
    occurrences = words.explode_words(_read_text_lines(spark, data_dir), fold_case=True)
    frequent_words = sketches.frequent_values(
        occurrences, "word", FREQUENT_SHARE, FREQUENT_ERROR
    )
    return frequent_words.withColumnRenamed("n_values", "n_words")


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "text_lines")
