"""Classifier experiments that return their results as DataFrames."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.metrics import log_loss
from pledgecast.modeling import splits, tuning
from pledgecast.modeling.classifier import fit_classifier, fit_classifiers
from pledgecast.modeling.features import TermRule
from pledgecast.modeling.regression import PRECISE_TOLERANCE
from pledgecast.operators.signals import count_outcomes, launch_month
from pledgecast.schemas import LABEL
from pledgecast.sources.tables import create_small_dataframe

_BACKTEST_SCHEMA = (
    "launch_month string, n_rows bigint, n_funded bigint, "
    "mean_probability double, log_loss double, n_predicted bigint"
)


def regularization_path(
    campaigns: DataFrame, reg_params: Sequence[float] = tuning.REG_PARAMS
) -> DataFrame:
    """Return the coefficients for each regularization strength, ``10 ** reg_exponent``."""
    spark = campaigns.sparkSession
    coefficient_dfs = (
        model.coefficients(spark).select(
            F.lit(_exponent(reg_param)).alias("reg_exponent"), "*"
        )
        for reg_param, model in zip(reg_params, fit_classifiers(campaigns, reg_params))
    )
    return reduce(DataFrame.union, coefficient_dfs)


def evaluate_grid(
    campaigns: DataFrame, key: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Run a full grid search on one validation split and flag the best candidate as ``chosen``."""
    split_df = splits.assign_split(campaigns, key, splits.TUNING_FRACTIONS, seed)
    train_df, val_df = (
        splits.filter_splits(split_df, name) for name in splits.TUNING_FRACTIONS
    )
    trials = tuning.run_grid_search(train_df, val_df, tuning.build_param_grid())
    best_trial = tuning.select_best_trial(trials)
    return create_small_dataframe(
        campaigns.sparkSession,
        "reg_exponent int, min_df int, n_terms bigint, "
        "tn bigint, fp bigint, fn bigint, tp bigint, f1 double, chosen boolean",
        [
            (
                _exponent(trial.candidate.reg_param),
                trial.candidate.rule.min_df,
                trial.n_terms,
            )
            + (trial.tn, trial.fp, trial.fn, trial.tp, trial.f1, trial is best_trial)
            for trial in trials
        ],
    )


def compare_term_rules(
    campaigns: DataFrame, variants: Mapping[str, TermRule]
) -> DataFrame:
    """Train one model per named term rule on earlier years and evaluate it on the latest year.

    Returns no rows unless the training years contain both classes.
    """
    train_test = splits.hold_out_latest_year(campaigns)
    candidates = [tuning.Candidate(rule=rule) for rule in variants.values()]
    trials = tuning.run_grid_search(*train_test, candidates) if train_test else []
    return create_small_dataframe(
        campaigns.sparkSession,
        "variant string, n_terms bigint, n_test bigint, log_loss double, f1 double",
        [
            (name, trial.n_terms, trial.n_rows, trial.log_loss, trial.f1)
            for name, trial in zip(variants, trials)
        ],
    )


def backtest(campaigns: DataFrame) -> DataFrame:
    """Train the classifier on earlier years and evaluate it on each month of the latest year.

    Returns no rows unless the training years contain both classes.
    """
    train_test = splits.hold_out_latest_year(campaigns)
    if train_test is None:
        return create_small_dataframe(campaigns.sparkSession, _BACKTEST_SCHEMA, [])
    train_df, test_df = train_test
    return (
        fit_classifier(train_df, tolerance=PRECISE_TOLERANCE)
        .score(test_df, "launched_at2", LABEL)
        .groupBy(launch_month())
        .agg(
            *count_outcomes(),
            F.avg("probability").alias("mean_probability"),
            F.avg(log_loss(F.col(LABEL), F.col("margin"))).alias("log_loss"),
            F.sum("prediction").alias("n_predicted"),
        )
    )


def _exponent(reg_param: float) -> int:
    return round(math.log10(reg_param))
