"""Streaming jobs that ingest new files from a source directory into an output table.

With a trigger ``interval`` such as ``"5 minutes"``, a stream runs indefinitely. Without one, it
processes the files added since its last run and stops, which suits scheduled execution.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgecast.streaming import campaigns, totals
from pledgecast.streaming.arrivals import (
    read_file_stream,
    read_line_stream,
    read_parquet_stream,
)


def count_words(
    spark: SparkSession, texts: str, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain running counts of the lowercased words in incoming text files."""
    return totals.count_words(read_line_stream(spark, texts), output, interval)


def clean_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    *,
    by_header: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming CSV exports and append them to a dedicated feature table.

    Columns are mapped by position, or by each file's header if ``by_header`` is set.
    """
    if by_header:
        return campaigns.clean_files(read_file_stream(spark, exports), output, interval)
    return campaigns.clean_lines(read_line_stream(spark, exports), output, interval)


def count_rejections(
    spark: SparkSession, records: str, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Count incoming raw records that pass or fail cleaning, per export day."""
    return totals.count_rejections(
        read_parquet_stream(spark, records, "raw_campaigns"), output, interval
    )


def score_launches(
    spark: SparkSession,
    launches: str,
    model: str,
    output: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming campaign once with a saved model."""
    launches_df = read_parquet_stream(spark, launches, "live_campaigns")
    return campaigns.score_launches(launches_df, model, output, interval)


def track_f1(
    spark: SparkSession, log: str, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Update each model's daily confusion matrix and F1 score as new scores arrive."""
    return totals.track_f1(
        read_parquet_stream(spark, log, "score_log"), output, interval
    )
