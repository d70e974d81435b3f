"""Evaluation metrics for each model in ``score_log``."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.operators import evaluation
from pledgecast.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's scored campaigns by label and prediction."""
    return evaluation.confusion_matrix(_read_valid_scores(spark, data_dir), "model_id")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and support-weighted F1 scores."""
    return evaluation.f1_scores(_read_valid_scores(spark, data_dir), "model_id")


def class_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 by country and class for error analysis."""
    return evaluation.class_scores(
        _read_valid_scores(spark, data_dir), "model_id", "country2"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and weighted F1 at decision thresholds from 0 to 1."""
    return evaluation.threshold_sweep(_read_valid_scores(spark, data_dir), "model_id")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best threshold among its logged scores and compare with the default 0.3."""
    return evaluation.find_best_threshold(
        _read_valid_scores(spark, data_dir), "model_id"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the ROC curve, a threshold-independent ranking metric."""
    return evaluation.roc_auc(_read_valid_scores(spark, data_dir), "model_id")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted probability to the observed success rate in ten bins."""
    return evaluation.calibration(_read_valid_scores(spark, data_dir), "model_id")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "score_log"))
