"""Registry of end-to-end jobs and the entry point for running a job by name."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgecast.jobs import cleaning, scoring, streams, training, upkeep, words
from pledgecast.jobs.reports import Report

JOBS = {
    "word-count": words.report_words,
    "word-ranking": words.store_ranking,
    "word-totals": words.report_totals,
    "audit": cleaning.audit_exports,
    "scrub": cleaning.scrub_exports,
    "clean": cleaning.clean_exports,
    "clean-lines": cleaning.clean_lines,
    "prepare": cleaning.prepare_records,
    "quarantine": cleaning.quarantine_records,
    "upsert": cleaning.upsert_records,
    "snapshot": cleaning.snapshot_campaigns,
    "train": training.train,
    "train-stop-words": training.train_without_stop_words,
    "retrain": training.retrain,
    "drift": scoring.measure_drift,
    "featurize": scoring.featurize_campaigns,
    "score": scoring.score_campaigns,
    "export-pipeline": scoring.export_pipeline,
    "evaluate": scoring.evaluate_scores,
    "stream-word-count": streams.count_words,
    "stream-clean": streams.clean_exports,
    "stream-rejections": streams.count_rejections,
    "stream-score": streams.score_launches,
    "stream-f1": streams.track_f1,
    "superseded": upkeep.list_superseded,
}


def run_job(
    spark: SparkSession, name: str, *paths: str, **options: Any
) -> Report | DataFrame | StreamingQuery:
    """Run a job from ``JOBS`` and return its report, small DataFrame or active streaming query."""
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; choose from {', '.join(JOBS)}")
    return JOBS[name](spark, *paths, **options)
