"""Streaming jobs that clean and score campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgecast.modeling.storage import get_current_model_path, load_classifier
from pledgecast.operators.cleaning import clean
from pledgecast.sources import folders
from pledgecast.sources.exports import (
    Parser,
    parse_lines,
    parse_by_header,
    expand_unknown_fields,
)
from pledgecast.sources.stored_tables import IncrementalTable
from pledgecast.streaming.arrivals import deduplicate_stream
from pledgecast.streaming.sinks import append_rows, apply_batches

_MODEL_PIN = "_model"


def clean_lines(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Parse and clean a stream of export lines, and append the valid records to ``folder``."""
    return append_rows(
        clean(parse_lines(lines_df)), folder, "streamed campaigns", interval
    )


def clean_files(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Like ``clean_lines``, but parse whole files from ``with_file_metadata`` by their headers."""

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df, layouts = parse_by_header(batch_df, Parser())
        return expand_unknown_fields(clean(parsed_df), layouts.unknown)

    return apply_batches(lines_df, campaigns_by_header(folder), interval, clean_batch)


def campaigns_by_header(folder: str) -> IncrementalTable:
    """Return the output table of ``clean_files``. Its schema evolves as headers add new fields."""
    return IncrementalTable(folder, "campaigns streamed by header")


def score_launches(
    campaigns_df: DataFrame, model_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score campaigns and append the results to ``folder``, deduplicated by ``row_id``.

    The model version is pinned when the stream first starts and is reused even if a newer one is
    saved later, so all scores in a folder are comparable.
    """
    spark = campaigns_df.sparkSession
    table = IncrementalTable(folder, "streamed scores")
    folders.reserve_folder(spark, folder, table.purpose)
    classifier = load_classifier(
        spark, _get_pinned_model_path(spark, model_dir, folder)
    )
    scores_df = classifier.score(campaigns_df, "row_id", "project_id").drop("margin")
    return apply_batches(deduplicate_stream(scores_df, "row_id"), table, interval)


def _get_pinned_model_path(spark: SparkSession, model_dir: str, folder: str) -> str:
    pin_file = f"{folder}/{_MODEL_PIN}"
    if not folders.exists(spark, pin_file):
        folders.write_text(spark, pin_file, get_current_model_path(spark, model_dir))
    return folders.read_text(spark, pin_file)
