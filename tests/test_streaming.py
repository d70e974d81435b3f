"""Tests that streaming jobs match batch results regardless of input batching or restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pledgecast.jobs import run_job
from pledgecast.modeling.classifier import fit_classifier
from pledgecast.modeling.features import NO_TERMS
from pledgecast.modeling.storage import save_classifier
from pledgecast.operators import cleaning, evaluation, words
from pledgecast.sources import versions
from pledgecast.sources.exports import read_exports
from pledgecast.sources.files import read_lines, read_parquet
from pledgecast.sources.outputs import replace_parquet
from pledgecast.sources.stored_tables import IncrementalTable
from pledgecast.sources.tables import read_table
from pledgecast.streaming import sinks, totals
from pledgecast.streaming.arrivals import (
    read_line_stream,
    read_parquet_stream,
    deduplicate_stream,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import table
from tests.support.odd_tables import HEADER, make_csv_line


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def split_into_batches(spark, data_dir, table_name, again=0):
    """Split a table into three random batches, repeating ``again`` first-batch rows in the last."""
    rows = read_table(spark, data_dir, table_name).collect()
    random.Random(0).shuffle(rows)
    batches = rows[::3], rows[1::3], rows[2::3] + rows[::3][:again]
    return [table(spark, table_name, batch).coalesce(2) for batch in batches]


def remove_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between the sink write and commit."""
    (commits_dir,) = output.rglob(f"{sinks.CHECKPOINT_FOLDER}/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


def run_and_replay_last_batch(spark, job, *paths):
    """Process all available input, then restart as if the last micro-batch was never committed."""
    run_job(spark, job, *map(str, paths)).awaitTermination()
    remove_last_commit(paths[-1])
    run_job(spark, job, *map(str, paths)).awaitTermination()


def test_word_totals_match_batch(spark, odd_dir, inbox, output):
    for batch_df in split_into_batches(spark, odd_dir, "text_lines"):
        batch_df.select("line").write.mode("append").text(inbox)
        run_and_replay_last_batch(spark, "stream-word-count", inbox, output)
        assert_same_rows(
            totals.word_totals(str(output)).read(spark).collect(),
            words.count_words(read_lines(spark, inbox), fold_case=True).collect(),
        )
    top_words = run_job(spark, "word-totals", str(output), top=3).collect()
    assert top_words == run_job(spark, "word-count", inbox, top=3, lower=True).collect()


def test_cleaned_campaigns_match_batch(spark, odd_dir, inbox, output):
    for batch_df in split_into_batches(spark, odd_dir, "campaign_csv_lines"):
        batch_df.select("line").write.mode("append").text(inbox)
        run_and_replay_last_batch(spark, "stream-clean", inbox, output)
    assert_same_rows(
        read_parquet(spark, str(output)).collect(),
        cleaning.clean(read_exports(spark, inbox)).collect(),
    )


def test_stream_maps_columns_by_file_header(spark, tmp_path, output):
    swapped_header = HEADER.replace("goal", "x").replace("backers_count", "goal")
    inbox = tmp_path / "exports"
    inbox.mkdir()
    for name, header in {"usual": HEADER, "swapped": swapped_header}.items():
        (inbox / name).write_text(f"{header}\n{make_csv_line(project_id=name)}")
        run_job(
            spark, "stream-clean", str(inbox), str(output), by_header=True
        ).awaitTermination()
    output_df = read_parquet(spark, str(output)).select("project_id", "goal", "x")
    assert sorted(output_df.collect()) == [
        ("swapped", 12, "1500.0"),
        ("usual", 1500, None),
    ]


@pytest.mark.parametrize(
    "job", ["stream-clean", "stream-word-count", "stream-f1", "stream-score"]
)
def test_stream_rejects_batch_job_output_dir(spark, tmp_path, output, job):
    replace_parquet(spark.range(3), str(output))
    model_args = [str(tmp_path / "model")] if job == "stream-score" else []
    with pytest.raises(FileExistsError, match="batch job"):
        run_job(spark, job, str(output), *model_args, str(output))
    assert spark.read.parquet(str(output)).count() == 3


def test_stream_output_dir_rejects_other_writers(spark, odd_dir, inbox, output):
    read_table(spark, odd_dir, "raw_campaigns").write.parquet(inbox)
    run_job(spark, "stream-rejections", inbox, str(output)).awaitTermination()
    with pytest.raises(FileExistsError, match="daily rejections"):
        replace_parquet(spark.range(3), str(output))
    (output / sinks.CHECKPOINT_FOLDER).rename(output / "_mislaid")
    with pytest.raises(FileExistsError, match="checkpoint is gone"):
        run_job(spark, "stream-rejections", inbox, str(output))


def test_daily_rejections_match_batch(spark, odd_dir, inbox, output):
    for batch_df in split_into_batches(spark, odd_dir, "raw_campaigns", again=40):
        batch_df.write.mode("append").parquet(inbox)
        run_and_replay_last_batch(spark, "stream-rejections", inbox, output)
    validated_rows = cleaning.add_rejection_reason(
        spark.read.parquet(inbox).distinct()
    ).collect()
    expected = Counter(
        (row.exported_at.date(), row.reason or "kept") for row in validated_rows
    )
    assert_same_rows(
        read_parquet(spark, str(output)).collect(),
        [(*key, n) for key, n in expected.items()],
    )


def test_daily_f1_matches_batch(spark, odd_dir, inbox, output):
    for batch_df in split_into_batches(spark, odd_dir, "score_log", again=40):
        batch_df.write.mode("append").parquet(inbox)
        run_and_replay_last_batch(spark, "stream-f1", inbox, output)
    scores_df = evaluation.filter_valid_scores(spark.read.parquet(inbox).distinct())
    daily_df = scores_df.withColumn("day", F.col("scored_at").cast("date"))
    expected_df = evaluation.add_f1(
        evaluation.confusion_cells(daily_df, "model_id", "day")
    )
    assert_same_rows(read_parquet(spark, str(output)).collect(), expected_df.collect())


@pytest.mark.parametrize("large", [False, True])
def test_scores_rows_exactly_once_with_pinned_model(
    spark, odd_dir, inbox, output, large, request
):
    campaigns = read_table(spark, odd_dir, "training_campaigns")
    model_dir = f"{output}-model"
    initial_model = fit_classifier(campaigns)
    new_model = fit_classifier(campaigns, rule=NO_TERMS)
    save_classifier(spark, initial_model, model_dir)
    if large:
        request.getfixturevalue("as_if_large")
    for batch_df in split_into_batches(spark, odd_dir, "live_campaigns", again=20):
        batch_df.write.mode("append").parquet(inbox)
        run_and_replay_last_batch(spark, "stream-score", inbox, model_dir, output)
        save_classifier(spark, new_model, model_dir)
    expected = initial_model.score(
        spark.read.parquet(inbox).distinct(), "row_id", "project_id"
    )
    assert_same_rows(
        read_parquet(spark, str(output)).collect(), expected.drop("margin").collect()
    )


def test_batch_is_written_once_after_failed_commit(
    spark, odd_dir, inbox, output, monkeypatch
):
    def run_stream():
        run_job(spark, "stream-rejections", inbox, str(output)).awaitTermination()

    def fail_to_commit(*_):
        raise OSError("storage is away")

    first_batch, second_batch, _ = split_into_batches(spark, odd_dir, "raw_campaigns")
    first_batch.write.parquet(inbox)
    run_stream()
    second_batch.write.mode("append").parquet(inbox)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(versions.Version, "commit", fail_to_commit)
        run_stream()
    run_stream()
    total_count = sum(
        row["count"] for row in read_parquet(spark, str(output)).collect()
    )
    assert total_count == spark.read.parquet(inbox).distinct().count()


def test_backlog_is_processed_in_micro_batches_without_duplicates(
    spark, odd_dir, inbox, output
):
    for batch_df in split_into_batches(spark, odd_dir, "score_log", again=40):
        batch_df.write.mode("append").parquet(inbox)
    stream_df = read_parquet_stream(spark, inbox, "score_log", max_files=1)
    sink_table = IncrementalTable(str(output), "scores")
    sinks.apply_batches(
        deduplicate_stream(stream_df, "score_id"), sink_table
    ).awaitTermination()
    assert sink_table.version(spark).n_commits == 6
    assert (
        sink_table.read(spark).count() == spark.read.parquet(inbox).distinct().count()
    )


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, output):
    inbox = tmp_path / "texts"
    inbox.mkdir()
    original_conf = spark.conf.getAll
    query = totals.count_words(
        read_line_stream(spark, str(inbox)), str(output), "100 milliseconds"
    )
    try:
        for name in ("one", "two"):
            (tmp_path / name).write_text("Word word")
            (tmp_path / name).rename(inbox / name)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert totals.word_totals(str(output)).read(spark).collect() == [("word", 4)]
    assert spark.conf.getAll == original_conf
