"""Tests that a challenger model is promoted only when it outperforms the incumbent."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgecast.jobs import run_job
from pledgecast.modeling import promotion
from pledgecast.modeling.classifier import fit_classifier
from pledgecast.modeling.features import NO_TERMS
from pledgecast.modeling.storage import (
    get_current_model_path,
    load_classifier,
    save_classifier,
)
from pledgecast.plans.models import retrain_and_promote
from pledgecast.sources import versions
from pledgecast.sources.tables import read_table, table_path
from tests.support.exact_model import ReferenceModel


def test_incumbent_and_challenger_match_reference_models(spark, sample_dir):
    rows = read_table(spark, sample_dir, "training_campaigns").collect()
    latest_year = max(int(row.launched_at2[:4]) for row in rows)
    holdout = [row for row in rows if row.launched_at2 >= str(latest_year)]
    incumbent, challenger = retrain_and_promote(spark, sample_dir).collect()
    for result, cutoff_year in (
        (incumbent, latest_year - 1),
        (challenger, latest_year),
    ):
        reference = ReferenceModel(
            [row for row in rows if row.launched_at2 < str(cutoff_year)]
        )
        labels = (row.final_status for row in holdout)
        confusion = Counter(zip(labels, reference.probabilities(holdout) > 0.3))
        assert (result.n_fit, result.n_terms) == (
            len(reference.rows),
            len(reference.idf),
        )
        assert result[3:7] == (
            confusion[0, 0],
            confusion[0, 1],
            confusion[1, 0],
            confusion[1, 1],
        )
        assert result.f1 == pytest.approx(reference.f1(holdout))
    assert challenger.serving == (challenger.f1 > incumbent.f1) != incumbent.serving


def test_challenger_is_promoted_only_if_better_and_committed(
    spark, odd_dir, tmp_path, monkeypatch
):
    def retrain():
        results_df = run_job(
            spark, "retrain", table_path(odd_dir, "training_campaigns"), model_dir
        )
        return results_df.filter("serving").first()

    def fail_to_commit(*_):
        raise InterruptedError

    model_dir = str(tmp_path)
    campaigns = read_table(spark, odd_dir, "training_campaigns")
    save_classifier(spark, fit_classifier(campaigns, rule=NO_TERMS), model_dir)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions.Version, "commit", fail_to_commit)
        retrain()
    assert not load_classifier(spark, model_dir).space.terms

    promoted = retrain()
    model_path = get_current_model_path(spark, model_dir)
    assert promoted.model == "challenger"
    assert len(load_classifier(spark, model_dir).space.terms) == promoted.n_terms > 0
    assert (
        retrain().model == "incumbent"
        and get_current_model_path(spark, model_dir) == model_path
    )


@pytest.mark.parametrize(
    "kept", ["false", "launched_at2 >= '2020' OR final_status = 0"]
)
def test_promotion_backtest_is_empty_with_insufficient_history(
    spark, odd_dir, tmp_path, kept
):
    campaigns = read_table(spark, odd_dir, "training_campaigns").filter(F.expr(kept))
    assert promotion.backtest_promotion(campaigns, str(tmp_path)).isEmpty()
