"""Jobs that tune, evaluate and save the campaign success classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.jobs.reports import Report, read_report, write_report
from pledgecast.modeling import promotion, splits, storage, tuning
from pledgecast.operators import evaluation, tokens, vocabulary
from pledgecast.schemas import LABEL
from pledgecast.sources.files import (
    resolve_data_paths,
    read_parquet,
    spread,
    parquet_row_position,
)
from pledgecast.workspace import materialize


def train(
    spark: SparkSession,
    campaigns: str,
    model: str,
    *,
    key: str | None = None,
    seed: int = splits.DEFAULT_SEED,
    reg_params: Sequence[float] = tuning.REG_PARAMS,
    min_dfs: Sequence[int] = tuning.MIN_DFS,
) -> Report:
    """Tune, evaluate and save the classifier, replacing any existing model.

    Terms that occur only once are excluded. ``key`` names a unique column used to assign splits,
    and defaults to each row's position in its file.
    """
    singleton_terms_df = None
    # Singleton terms have a document frequency of 1, so any higher min_df already excludes them.
    if min(min_dfs) <= 1:
        term_stats_df = vocabulary.term_statistics(
            spread(read_parquet(spark, campaigns))
        )
        singleton_terms_df = materialize(
            term_stats_df.filter(F.col("tf") == 1).select("term")
        )
    split_config = {
        "campaigns": resolve_data_paths(spark, campaigns),
        "key": key,
        "seed": seed,
    }
    return _tune_and_save(
        spark,
        split_config,
        tuning.build_param_grid(reg_params, min_dfs, singleton_terms_df),
        model,
    )


def train_without_stop_words(
    spark: SparkSession,
    campaigns: str,
    model: str,
    *,
    stop_words: str | None = None,
    language: str = "english",
    key: str | None = None,
    seed: int = splits.DEFAULT_SEED,
    reg_params: Sequence[float] = tuning.REG_PARAMS,
    min_dfs: Sequence[int] = tuning.MIN_DFS,
) -> Report:
    """Tune, evaluate and save the classifier, excluding stop words. Fail if the model exists.

    ``stop_words`` is a Parquet table of ``lang`` and ``word``; it defaults to Spark's lists.
    """
    storage.require_no_model(spark, model)
    if stop_words is None:
        stop_terms_df = tokens.default_stop_terms(spark, language)
    else:
        stop_terms_df = materialize(
            tokens.stop_terms(read_parquet(spark, stop_words), language)
        )
    split_config = {
        "campaigns": resolve_data_paths(spark, campaigns),
        "key": key,
        "seed": seed,
    }
    param_grid = tuning.build_param_grid(reg_params, min_dfs, stop_terms_df)
    return _tune_and_save(
        spark, split_config, param_grid, model, replace=False, stop_words=stop_terms_df
    )


def retrain(spark: SparkSession, campaigns: str, model: str) -> DataFrame:
    """Retrain with the latest year held out, and promote the model if its holdout score is better."""
    return promotion.evaluate_and_promote(spread(read_parquet(spark, campaigns)), model)


def training_predictions(spark: SparkSession, model: str, *keep_cols: str) -> DataFrame:
    """Return the saved model's prediction and the ``split`` for each campaign in its training run.

    Every row also includes the selected ``reg_param`` and ``min_df``, and the run's ``test_f1``.
    """
    model_path = storage.get_current_model_path(spark, model)
    report = read_report(spark, model_path)
    campaigns_df = _read_split(
        spark, report["campaigns"], report["key"], report["seed"]
    )
    col_types = {"reg_param": "double", "min_df": "int", "test_f1": "double"}
    return (
        storage.load_classifier(spark, model_path)
        .score(campaigns_df, *keep_cols, "split")
        .drop("margin")
        .withColumns(
            {name: F.lit(report[name]).cast(dtype) for name, dtype in col_types.items()}
        )
    )


def _read_split(
    spark: SparkSession, campaigns: list[str], key: str | None, seed: int
) -> DataFrame:
    campaigns_df = read_parquet(spark, *campaigns)
    return spread(
        splits.assign_split(campaigns_df, key or parquet_row_position(), seed=seed)
    )


def _tune_and_save(
    spark: SparkSession,
    split_config: Report,
    param_grid: Sequence[tuning.Candidate],
    model: str,
    replace: bool = True,
    stop_words: DataFrame | None = None,
) -> Report:
    campaigns_df = _read_split(spark, **split_config)
    classifier, trials, n_rows = tuning.tune(campaigns_df, param_grid)
    test_scores_df = classifier.score(
        splits.filter_splits(campaigns_df, splits.TEST), LABEL
    )
    test_metrics = evaluation.add_f1(evaluation.confusion_cells(test_scores_df)).first()
    best_params = tuning.select_best_trial(trials).candidate
    report = {
        **split_config,
        "n_rows": n_rows,
        "candidates": [_describe_trial(trial) for trial in trials],
        "reg_param": best_params.reg_param,
        "min_df": best_params.rule.min_df,
        "test_f1": test_metrics["f1"],
        "test_confusion": [
            {LABEL: label, "prediction": prediction, "count": test_metrics[cell]}
            for cell, (label, prediction) in evaluation.CONFUSION_CELLS.items()
        ],
        "model": storage.save_classifier(spark, classifier, model, replace, stop_words),
    }
    write_report(spark, report, report["model"])
    return report


def _describe_trial(trial: tuning.Trial) -> Report:
    return {
        "reg_param": trial.candidate.reg_param,
        "min_df": trial.candidate.rule.min_df,
        "n_terms": trial.n_terms,
        "validation_f1": trial.f1,
        "validation_log_loss": trial.log_loss,
    }
