"""Word count jobs for a directory of text files."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.jobs.reports import Report
from pledgecast.operators import words
from pledgecast.sources.files import read_lines
from pledgecast.sources.outputs import replace_parquet
from pledgecast.streaming.totals import word_totals


def report_words(
    spark: SparkSession,
    texts: str,
    *,
    top: int = words.REPORT_WORDS,
    lower: bool = False
) -> DataFrame:
    """Report the most frequent words in a directory of text files."""
    return words.top_words(
        words.count_words(read_lines(spark, texts), fold_case=lower), top
    )


def store_ranking(
    spark: SparkSession, texts: str, output: str, *, lower: bool = False
) -> Report:
    """Write the count of every word in a directory of text files, ranked by frequency."""
    ranking_df = words.rank_words(read_lines(spark, texts), fold_case=lower)
    return {"output": replace_parquet(ranking_df, output)}


def report_totals(
    spark: SparkSession, totals: str, *, top: int = words.REPORT_WORDS
) -> DataFrame:
    """Report the most frequent words from a word count stream's running totals."""
    return words.top_words(word_totals(totals).read(spark), top)
