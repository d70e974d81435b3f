"""Word frequencies of plain text, given as rows with a ``line`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.text import split_words
from pledgecast.operators.ranking import (
    most_frequent_first,
    rank_all,
    top_k,
    top_k_per_group,
)

REPORT_WORDS = 20
PREVIEW_LINES = 5


def explode_words(
    lines: DataFrame, *keys: str, fold_case: bool = False, keep_wordless: bool = False
) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence, keeping the ``keys`` columns.

    With ``keep_wordless``, a line without words yields one row with a null word.
    """
    line = F.lower("line") if fold_case else F.col("line")
    explode = F.explode_outer if keep_wordless else F.explode
    return lines.select(*keys, explode(split_words(line)).alias("word"))


def count_words(lines: DataFrame, *keys: str, fold_case: bool = False) -> DataFrame:
    """Count each word, optionally grouped by ``keys``, using map-side partial aggregation."""
    return (
        explode_words(lines, *keys, fold_case=fold_case).groupBy(*keys, "word").count()
    )


def top_words(counts: DataFrame, k: int = REPORT_WORDS) -> DataFrame:
    """Return the ``k`` highest word counts with their ``word_rank``."""
    return top_k(counts, k, most_frequent_first("word"), "word_rank")


def rank_words(lines: DataFrame, fold_case: bool = False) -> DataFrame:
    """Return every word with its count and ``word_rank``, sorted by rank."""
    counts = count_words(lines, fold_case=fold_case)
    return rank_all(counts, most_frequent_first("word"), "word_rank")


def top_words_per_file(lines: DataFrame, k: int = REPORT_WORDS) -> DataFrame:
    """Return the ``k`` most frequent lowercased words for each ``file_id``."""
    counts = count_words(lines, "file_id", fold_case=True)
    return top_k_per_group(
        counts, "file_id", k, most_frequent_first("word"), "word_rank"
    )


def preview_files(lines: DataFrame, k: int = PREVIEW_LINES) -> DataFrame:
    """Return the first ``k`` lines by ``line_no`` for each ``file_id``, with its line count."""
    preview = top_k_per_group(lines, "file_id", k, ["line_no"], "_position").drop(
        "_position"
    )
    return preview.join(
        lines.groupBy("file_id").agg(F.count("*").alias("n_lines")), "file_id"
    )
