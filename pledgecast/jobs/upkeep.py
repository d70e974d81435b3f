"""Maintenance jobs for output directories."""

from pyspark.sql import SparkSession

from pledgecast.jobs.reports import Report
from pledgecast.sources.outputs import RUNS_FOLDER
from pledgecast.sources.stored_tables import UNMERGED_FOLDER
from pledgecast.sources.versions import superseded_paths


def list_superseded(spark: SparkSession, output: str) -> Report:
    """List output subdirectories superseded by later runs, without deleting them.

    A scoring stream keeps using the model it started with, even if that model is listed here.
    """
    output = output.rstrip("/")
    roots = (output, f"{output}/{RUNS_FOLDER}", f"{output}/{UNMERGED_FOLDER}")
    return {
        "superseded": [
            {"path": path} for root in roots for path in superseded_paths(spark, root)
        ]
    }
