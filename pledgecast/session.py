"""Spark session setup for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession


def build_session(app_name: str, ui: bool = False) -> SparkSession:
    """Get or create a session. Master, memory and partitions are set via ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.checkpoint.compress", "true")
        .getOrCreate()
    )
