"""Training, tuning and inference for the campaign success classifier."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.jobs import run_job
from pledgecast.jobs.training import training_predictions
from pledgecast.modeling import experiments, promotion, splits
from pledgecast.modeling.classifier import Classifier, fit_classifier
from pledgecast.modeling.features import ALL_COMMON_TERMS, NO_TERMS, TermRule
from pledgecast.modeling.regression import PRECISE_TOLERANCE
from pledgecast.modeling.storage import save_classifier
from pledgecast.plans.terms import english_stop_terms
from pledgecast.schemas import LABEL
from pledgecast.sources.tables import read_table, read_text_table, table_path
from pledgecast.workspace import new_temp_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each campaign to the training (63%), validation (27%) or test (10%) set."""
    campaigns = read_table(spark, data_dir, "training_campaigns")
    return splits.assign_split(campaigns.select("row_id", LABEL), "row_id")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and return its coefficients by feature name."""
    return fit_classifier(_campaigns(spark, data_dir)).coefficients(spark)


def logistic_fit_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a no-text baseline fitted on durations, goal and categories."""
    campaigns = read_table(spark, data_dir, "training_campaigns")
    return fit_classifier(campaigns, rule=NO_TERMS).coefficients(spark)


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path over the four strengths in the tuning grid."""
    return experiments.regularization_path(_campaigns(spark, data_dir))


def grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation scores for all 16 grid search candidates, flagging the best one."""
    return experiments.evaluate_grid(_campaigns(spark, data_dir), "row_id")


def compare_token_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hapax removal, stop word removal and a no-text baseline on the latest year."""
    variants = {
        # The minimum document frequency already excludes hapaxes (terms that occur only once).
        "hapax": ALL_COMMON_TERMS,
        "stop_words": TermRule(excluded=english_stop_terms(spark, data_dir)),
        "no_text": NO_TERMS,
    }
    return experiments.compare_term_rules(_campaigns(spark, data_dir), variants)


def backtest_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on earlier years and evaluate it on each month of the latest year."""
    return experiments.backtest(_campaigns(spark, data_dir))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the saved model's prediction for each input campaign."""
    model_path = new_temp_path(spark, "model")
    run_job(
        spark,
        "train",
        table_path(data_dir, "training_campaigns"),
        model_path,
        key="row_id",
    )
    return training_predictions(spark, model_path, "row_id", LABEL)


def train_classifier_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as in ``train_classifier``, but remove English stop words instead of hapaxes."""
    campaigns_path = table_path(data_dir, "training_campaigns")
    model_path = new_temp_path(spark, "model")
    stop_words_path = table_path(data_dir, "stop_words")
    run_job(
        spark,
        "train-stop-words",
        campaigns_path,
        model_path,
        stop_words=stop_words_path,
        key="row_id",
    )
    return training_predictions(spark, model_path, "row_id", LABEL)


def score_live_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each live campaign's funding probability with a saved and reloaded model."""
    live_path = table_path(data_dir, "live_campaigns")
    model_path = fit_and_save(spark, data_dir)
    report = run_job(
        spark, "score", live_path, model_path, new_temp_path(spark, "scores")
    )
    return spark.read.parquet(report["output"])


def score_raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and write the unlabelled raw records, then score them with a saved model."""
    prepared_path = new_temp_path(spark, "running")
    scores_path = new_temp_path(spark, "scores")
    run_job(spark, "prepare", table_path(data_dir, "raw_campaigns"), prepared_path)
    run_job(
        spark,
        "score",
        prepared_path,
        fit_and_save(spark, data_dir),
        scores_path,
        with_inputs=True,
    )
    input_columns = (
        "text",
        "goal",
        "country2",
        "currency2",
        "days_campaign",
        "hours_prepa",
    )
    scored = spark.read.parquet(scores_path)
    return scored.select(
        "record_id", "project_id", *input_columns, "probability", "prediction"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether a model retrained with one more year of data should replace the saved one."""
    campaigns = _campaigns(spark, data_dir)
    return promotion.backtest_promotion(campaigns, new_temp_path(spark, "model"))


def explain_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live campaign's top three terms by absolute contribution to its score."""
    live_campaigns = read_table(spark, data_dir, "live_campaigns").dropDuplicates(
        ["row_id"]
    )
    return _fit_scoring_model(spark, data_dir).explain(live_campaigns, "row_id", 3)


def fit_and_save(spark: SparkSession, data_dir: str) -> str:
    """Fit the classifier on all training campaigns, save it and return the new model directory."""
    model_path = new_temp_path(spark, "model")
    save_classifier(spark, _fit_scoring_model(spark, data_dir), model_path)
    return model_path


def _fit_scoring_model(spark: SparkSession, data_dir: str) -> Classifier:
    return fit_classifier(_campaigns(spark, data_dir), tolerance=PRECISE_TOLERANCE)


def _campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "training_campaigns")
