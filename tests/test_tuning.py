"""Tests for data splits, grid search and holdout evaluation, using brute-force reference models."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgecast.modeling import experiments, regression, splits, tuning
from pledgecast.modeling.features import NO_TERMS, TermRule
from pledgecast.plans import models
from pledgecast.plans.terms import english_stop_terms
from pledgecast.sources.tables import read_table
from tests.support.exact_model import ReferenceModel, assert_matches_best_model
from tests.support.frames import get_query_plan


def training(spark, data_dir):
    return read_table(spark, data_dir, "training_campaigns")


def stop_words(spark, data_dir):
    return {row.term for row in english_stop_terms(spark, data_dir).collect()}


def split_by_year(rows):
    latest_year = max(row.launched_at2[:4] for row in rows)
    holdout = [row for row in rows if row.launched_at2.startswith(latest_year)]
    return [
        row for row in rows if not row.launched_at2.startswith(latest_year)
    ], holdout


def assert_split_proportions(assignments):
    sizes = Counter(assignments)
    assert sizes.keys() == splits.TRAINING_FRACTIONS.keys()
    for name, fraction in splits.TRAINING_FRACTIONS.items():
        stddev = math.sqrt(len(assignments) * fraction * (1 - fraction))
        assert sizes[name] == pytest.approx(len(assignments) * fraction, abs=4 * stddev)


def test_splits_cover_all_rows_and_are_independent_of_label(spark, filled_dir):
    split_rows = models.train_test_split(spark, filled_dir).collect()
    labelled_rows = (
        training(spark, filled_dir).select("row_id", "final_status").collect()
    )
    assert sorted(row[:2] for row in split_rows) == sorted(labelled_rows)
    for status in (0, 1):
        assert_split_proportions(
            [row.split for row in split_rows if row.final_status == status]
        )


def test_splits_depend_only_on_key_and_seed(spark):
    def get_splits(n_partitions, seed):
        df = spark.range(0, 2**40, 2**24, n_partitions)
        return [row.split for row in splits.assign_split(df, "id", seed=seed).collect()]

    base = get_splits(1, seed=1)
    assert base == get_splits(7, seed=1)
    assert_split_proportions(base)
    assert_split_proportions(
        [new for old, new in zip(base, get_splits(1, seed=2)) if old == "test"]
    )


def test_grid_search_scores_match_reference_models(spark, filled_dir):
    campaigns = training(spark, filled_dir)
    rows = splits.assign_split(campaigns, "row_id", splits.TUNING_FRACTIONS).collect()
    train_rows = [row for row in rows if row.split == "fit"]
    validation_rows = [row for row in rows if row.split == "validation"]
    scores = models.grid_scores(spark, filled_dir).collect()
    assert (
        len({(score.reg_exponent, score.min_df) for score in scores})
        == len(scores)
        == 16
    )
    for score in scores:
        reference = ReferenceModel(train_rows, 10.0**score.reg_exponent, score.min_df)
        assert score.n_terms == len(reference.idf)
        assert score.fn + score.tp == sum(row.final_status for row in validation_rows)
        assert score.tn + score.fp + score.fn + score.tp == len(validation_rows)
        assert score.f1 == pytest.approx(reference.f1(validation_rows), abs=0.002)
    assert [score.f1 for score in scores if score.chosen] == [
        max(score.f1 for score in scores)
    ]


def test_candidates_with_identical_vocabularies_are_fit_once(
    spark, odd_dir, monkeypatch
):
    original_fit = regression.Trainer.fit
    reg_params = []

    def fit_spy(trainer, reg_param, terms):
        reg_params.append(reg_param)
        return original_fit(trainer, reg_param, terms)

    monkeypatch.setattr(regression.Trainer, "fit", fit_spy)
    campaigns = training(spark, odd_dir)
    candidates = [
        tuning.Candidate(0.01, TermRule(min_df, max_terms=2)) for min_df in (5, 9)
    ]
    trials = tuning.run_grid_search(campaigns, campaigns.limit(0), candidates)
    assert reg_params == [0.01]
    assert [(trial.n_terms, trial.n_rows, trial.f1) for trial in trials] == [
        (2, 0, None)
    ] * 2


@pytest.mark.parametrize(
    "query", [models.train_classifier, models.train_classifier_stop_words]
)
def test_training_refits_best_candidate(spark, filled_dir, query):
    excluded = (
        stop_words(spark, filled_dir)
        if query is models.train_classifier_stop_words
        else ()
    )
    campaigns = training(spark, filled_dir).orderBy("row_id").collect()
    predictions = query(spark, filled_dir).orderBy("row_id").collect()
    assert [row.row_id for row in predictions] == [row.row_id for row in campaigns]
    assert_matches_best_model(predictions, campaigns, excluded)


def test_no_data_leakage_from_test_split(spark, odd_dir):
    campaigns = splits.assign_split(training(spark, odd_dir), "row_id")
    overrides = {
        "final_status": 1 - F.col("final_status"),
        "text": "film",
        "country2": "ZZ",
    }
    modified_df = campaigns.withColumns(
        {
            name: F.when(F.col("split") == "test", value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    before, after = (
        tuning.tune(df, tuning.build_param_grid([0.01, 1.0], [55]))[0]
        .coefficients(spark)
        .collect()
        for df in (campaigns, modified_df)
    )
    assert {row[0]: row[1] for row in before} == pytest.approx(
        {row[0]: row[1] for row in after}
    )


def test_token_filter_scores_match_reference_models(spark, filled_dir):
    train, test = split_by_year(training(spark, filled_dir).collect())
    reference_models = {
        "hapax": ReferenceModel(train),
        "stop_words": ReferenceModel(train, stop_words=stop_words(spark, filled_dir)),
        "no_text": ReferenceModel(train, min_df=math.inf),
    }
    variants = models.compare_token_filters(spark, filled_dir).collect()
    assert {row[0]: row[1:] for row in variants} == {
        name: pytest.approx(
            (len(model.idf), len(test), model.log_loss(test), model.f1(test)), 1e-4
        )
        for name, model in reference_models.items()
    }


def test_monthly_backtest_metrics_match_reference_model(spark, filled_dir):
    train, test = split_by_year(training(spark, filled_dir).collect())
    reference, expected = ReferenceModel(train), {}
    for month in {row.launched_at2[:7] for row in test}:
        rows = [row for row in test if row.launched_at2.startswith(month)]
        probs = reference.probabilities(rows)
        n_funded = sum(row.final_status for row in rows)
        metrics = (
            len(rows),
            n_funded,
            probs.mean(),
            reference.log_loss(rows),
            np.sum(probs > 0.3),
        )
        expected[month] = pytest.approx(metrics, rel=1e-3)
    monthly_metrics = models.backtest_latest_year(spark, filled_dir).collect()
    assert {row[0]: row[1:] for row in monthly_metrics} == expected


@pytest.mark.parametrize("kept", ["false", "launched_at2 > '2021' OR final_status = 0"])
def test_experiments_are_empty_when_training_years_lack_a_class(spark, odd_dir, kept):
    campaigns = training(spark, odd_dir).filter(kept)
    assert experiments.backtest(campaigns).collect() == []
    assert (
        experiments.compare_term_rules(campaigns, {"no_text": NO_TERMS}).collect() == []
    )


def test_tuning_counts_labels_once_and_validates_in_one_scan(
    spark, tiny_dir, monkeypatch
):
    count_fn = regression.count_outcomes
    score_fn = tuning.score_with_each
    counts = []
    plans = []

    def count_spy(*args):
        counts.append(count_fn(*args))
        return counts[-1]

    def score_spy(vectors, models):
        plans.append(get_query_plan(score_fn(vectors, models)))
        return score_fn(vectors, models)

    for module in (regression, tuning):
        monkeypatch.setattr(module, "count_outcomes", count_spy)
    monkeypatch.setattr(tuning, "score_with_each", score_spy)
    campaigns = splits.assign_split(training(spark, tiny_dir), "row_id")
    _, trials, n_rows = tuning.tune(
        campaigns, tuning.build_param_grid([0.01, 0.1, 1.0], [55])
    )
    assert (
        n_rows == campaigns.count() and len({trial.log_loss for trial in trials}) == 3
    )
    assert len(counts) == 1 and [plan.count(") Scan parquet") for plan in plans] == [1]
