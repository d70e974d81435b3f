"""Promote a challenger only if it outperforms the serving model on held-out campaigns."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.modeling import splits, storage
from pledgecast.modeling.classifier import Classifier, fit_classifier
from pledgecast.modeling.regression import PRECISE_TOLERANCE, count_outcomes
from pledgecast.operators.evaluation import add_f1, confusion_cells
from pledgecast.schemas import FAILED, FUNDED, LABEL
from pledgecast.sources.tables import create_small_dataframe

_COMPARISON_SCHEMA = (
    "model string, n_fit bigint, n_terms bigint, "
    "tn bigint, fp bigint, fn bigint, tp bigint, f1 double, serving boolean"
)


def evaluate_and_promote(campaigns: DataFrame, model_dir: str) -> DataFrame:
    """Train a challenger on earlier years and compare it with the saved model on the latest year.

    The challenger is saved only if its weighted F1 is strictly higher. Returns one row per model,
    with ``serving`` flagging the one in use after the comparison.
    """
    spark = campaigns.sparkSession
    incumbent = storage.load_classifier(spark, model_dir)
    train_test = splits.hold_out_latest_year(campaigns)
    if train_test is None:
        raise ValueError(
            "the years before the latest need both failed and funded campaigns"
        )
    train_df, test_df = train_test
    challenger = fit_classifier(train_df, tolerance=PRECISE_TOLERANCE)
    tasks = [
        partial(_evaluate_model, model, test_df) for model in (incumbent, challenger)
    ]
    old_metrics, new_metrics = run_concurrently(spark, tasks)
    promote = new_metrics["f1"] > old_metrics["f1"]
    if promote:
        storage.save_classifier(spark, challenger, model_dir)
    rows = [
        (
            "incumbent",
            incumbent.space.n_campaigns,
            len(incumbent.space.terms),
            *old_metrics,
            not promote,
        ),
        (
            "challenger",
            challenger.space.n_campaigns,
            len(challenger.space.terms),
            *new_metrics,
            promote,
        ),
    ]
    return create_small_dataframe(spark, _COMPARISON_SCHEMA, rows)


def backtest_promotion(campaigns: DataFrame, model_dir: str) -> DataFrame:
    """Save an incumbent trained on one year less of history, then run ``evaluate_and_promote``.

    Returns no rows unless that history contains both classes.
    """
    spark = campaigns.sparkSession
    year = F.substring_index("launched_at2", "-", 1).cast("int")
    latest_year = campaigns.agg(F.zeroifnull(F.max(year))).first()[0]
    history_df = campaigns.filter(year < latest_year - 1)
    outcomes = count_outcomes(history_df)[None]
    if not outcomes[FAILED] or not outcomes[FUNDED]:
        return create_small_dataframe(spark, _COMPARISON_SCHEMA, [])
    incumbent = fit_classifier(
        history_df, tolerance=PRECISE_TOLERANCE, outcomes=outcomes
    )
    storage.save_classifier(spark, incumbent, model_dir)
    return evaluate_and_promote(campaigns, model_dir)


def _evaluate_model(model: Classifier, campaigns: DataFrame) -> Row:
    return add_f1(confusion_cells(model.score(campaigns, LABEL))).first()
