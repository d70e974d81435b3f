"""Streaming aggregations of word counts, rejected records and model quality.

Totals are stored in tables rather than in streaming state, so late data is always counted.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgecast.operators import cleaning, evaluation, words
from pledgecast.sources.stored_tables import IncrementalTable
from pledgecast.streaming.arrivals import deduplicate_stream
from pledgecast.streaming.sinks import apply_batches


def word_totals(folder: str) -> IncrementalTable:
    """Return the table of ``count`` per ``word``. Each batch writes only the words it contains."""
    merge = partial(_sum_by_keys, keys=["word"], amounts=["count"])
    return IncrementalTable(folder, "streamed word totals", merge)


def count_words(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``word_totals`` with the lowercased words from a stream of lines."""
    words_df = words.explode_words(lines_df, fold_case=True).withColumn(
        "count", F.lit(1)
    )
    return apply_batches(words_df, word_totals(folder), interval)


def daily_rejections(folder: str) -> IncrementalTable:
    """Return the table of record ``count`` per ``export_day`` and ``reason``.

    The table is small, so each batch rewrites it in full.
    """
    merge = partial(_sum_by_keys, keys=["export_day", "reason"], amounts=["count"])
    return IncrementalTable(folder, "streamed daily rejections", merge, max_peers=0)


def count_rejections(
    raw_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count rejected and ``kept`` rows in ``daily_rejections``, deduplicated by ``record_id``."""
    reasons_df = cleaning.add_rejection_reason(raw_df).select(
        "record_id",
        F.to_date("exported_at").alias("export_day"),
        F.coalesce("reason", F.lit("kept")).alias("reason"),
        F.lit(1).alias("count"),
    )
    deduplicated_df = deduplicate_stream(reasons_df, "record_id")
    return apply_batches(deduplicated_df, daily_rejections(folder), interval)


def daily_f1(folder: str) -> IncrementalTable:
    """Return the table of confusion matrix counts and ``f1`` per ``model_id`` and ``score_day``.

    The table is small, so each batch rewrites it in full.
    """

    def merge(rows: DataFrame) -> DataFrame:
        return evaluation.add_f1(
            _sum_by_keys(rows, ["model_id", "score_day"], evaluation.CONFUSION_CELLS)
        )

    return IncrementalTable(folder, "streamed daily F1 scores", merge, max_peers=0)


def track_f1(
    scores_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``daily_f1`` with the stream's valid scores, deduplicated by ``score_id``."""
    confusion_df = evaluation.filter_valid_scores(scores_df).select(
        "score_id",
        "model_id",
        F.to_date("scored_at").alias("score_day"),
        *(
            evaluation.in_cell(cell).cast("int").alias(cell)
            for cell in evaluation.CONFUSION_CELLS
        ),
    )
    return apply_batches(
        deduplicate_stream(confusion_df, "score_id"), daily_f1(folder), interval
    )


def _sum_by_keys(
    rows: DataFrame, keys: Iterable[str], amounts: Iterable[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))
