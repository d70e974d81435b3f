"""Jobs that apply a saved classifier and evaluate logged scores once labels are available."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.jobs.reports import Report, collect_rows
from pledgecast.modeling.drift import compute_feature_drift
from pledgecast.modeling.features import INPUT_COLUMNS
from pledgecast.modeling.pipeline import as_pipeline
from pledgecast.modeling.storage import load_classifier
from pledgecast.operators import evaluation
from pledgecast.sources.files import read_parquet, spread
from pledgecast.sources.outputs import replace_parquet

# Default key columns for identifying an input row, in order of preference.
_ROW_KEYS = ("row_id", "record_id")


def score_campaigns(
    spark: SparkSession,
    campaigns: str,
    model: str,
    output: str,
    *,
    key: str | None = None,
    with_inputs: bool = False,
) -> Report:
    """Score campaigns with a saved model and write the predictions, deduplicated by key.

    The key defaults to row_id or record_id; if neither column exists, rows are not deduplicated.
    ``with_inputs`` also writes the model's input columns.
    """
    campaigns_df = spread(read_parquet(spark, campaigns))
    key_cols = _keys(campaigns_df, key)
    keep_cols = dict.fromkeys(
        [*key_cols, "project_id", *(INPUT_COLUMNS if with_inputs else ())]
    )
    scores_df = load_classifier(spark, model).score(campaigns_df, *keep_cols)
    # Score before deduplicating to keep the text out of the shuffle.
    return {
        "output": replace_parquet(
            scores_df.dropDuplicates(key_cols) if key_cols else scores_df, output
        )
    }


def featurize_campaigns(
    spark: SparkSession,
    campaigns: str,
    model: str,
    output: str,
    *,
    key: str | None = None,
) -> Report:
    """Write each campaign's feature vector for a saved model, keyed as in the score job."""
    campaigns_df = read_parquet(spark, campaigns)
    key_cols = _keys(campaigns_df, key)
    feature_space = load_classifier(spark, model).space
    features_df = feature_space.transform(
        campaigns_df.dropDuplicates(key_cols) if key_cols else campaigns_df
    )
    return {
        "output": replace_parquet(
            features_df.select(*key_cols or ["project_id"], "features"), output
        )
    }


def export_pipeline(spark: SparkSession, model: str, output: str) -> Report:
    """Export a model to a new directory as a plain MLlib pipeline, usable without this library."""
    as_pipeline(load_classifier(spark, model)).save(output)
    return {"output": output}


def evaluate_scores(spark: SparkSession, log: str, output: str) -> Report:
    """Write the F1 scores and optimal decision threshold for each model in the score log."""
    scores_df = evaluation.filter_valid_scores(read_parquet(spark, log))
    thresholds_df = evaluation.find_best_threshold(scores_df, "model_id").drop(
        "default_f1"
    )
    metrics_df = evaluation.f1_scores(scores_df, "model_id").join(
        thresholds_df, "model_id"
    )
    return {"output": replace_parquet(metrics_df, output)}


def measure_drift(
    spark: SparkSession, training: str, running: str, output: str
) -> Report:
    """Write per-bucket feature drift between the training data and live campaigns."""
    live_df = read_parquet(spark, running)
    drift_df = compute_feature_drift(
        read_parquet(spark, training), live_df, *_keys(live_df, None)
    )
    saved_df = read_parquet(spark, replace_parquet(drift_df, output))
    psi_df = saved_df.select("feature", "psi").distinct().orderBy("feature")
    return {"features": collect_rows(psi_df), "output": output}


def _keys(df: DataFrame, key: str | None) -> list[str]:
    return [key] if key else [name for name in _ROW_KEYS if name in df.columns][:1]
