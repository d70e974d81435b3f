"""Classifier features for training and live campaigns."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.modeling import drift, features
from pledgecast.operators import signals
from pledgecast.sources.tables import read_table, read_text_table


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each campaign's country and currency as indices ordered by descending frequency."""
    campaigns = read_table(spark, data_dir, "training_campaigns")
    categories = campaigns.select("row_id", *features.CATEGORY_FEATURES)
    return features.index_categories(categories, features.fit_categories(categories))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training campaign's feature values by feature name."""
    campaigns = _read_training_campaigns(spark, data_dir)
    return features.fit_features(campaigns).list_features(campaigns, "row_id")


def featurize_live_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize live campaigns using the feature space fitted on the training campaigns."""
    feature_space = features.fit_features(_read_training_campaigns(spark, data_dir))
    return feature_space.list_features(_read_live_campaigns(spark, data_dir), "row_id")


def unseen_live_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live terms and categories absent from the training data, a signal to retrain."""
    columns = list(features.CATEGORY_FEATURES)
    return signals.unseen_values(
        _read_live_campaigns(spark, data_dir),
        _read_training_campaigns(spark, data_dir),
        columns,
    )


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric and categorical feature drift between training and live campaigns."""
    training = read_table(spark, data_dir, "training_campaigns")
    return drift.compute_feature_drift(
        training, read_table(spark, data_dir, "live_campaigns"), "row_id"
    )


def _read_training_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "training_campaigns")


def _read_live_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_campaigns").dropDuplicates(["row_id"])
