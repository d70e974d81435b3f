"""Test features, training and scoring against a brute-force reference model and MLlib stages."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel, feature
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from pledgecast.modeling import storage
from pledgecast.modeling.classifier import fit_classifier
from pledgecast.modeling.features import NO_TERMS, NON_TEXT_FEATURES, FeatureSpace
from pledgecast.modeling.pipeline import as_pipeline
from pledgecast.modeling.regression import Trainer
from pledgecast.plans import models
from pledgecast.plans.cleaning_sql import VALIDATED_RECORDS, build_cleaning_sql
from pledgecast.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.exact_model import ReferenceModel, tokenize


def training(spark, data_dir):
    return read_table(spark, data_dir, "training_campaigns")


def assert_minimises_objective(coef_rows, reference, rel_tol):
    coefficients = {row.feature: row.coefficient for row in coef_rows}
    (objective,) = {row.objective for row in coef_rows}
    assert (
        len(coef_rows) == len(coefficients)
        and coefficients.keys() == reference.coefficients.keys()
    )
    assert objective == pytest.approx(reference.objective(coefficients), rel=1e-9)
    assert objective == pytest.approx(reference.objective(), rel=rel_tol)


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    return fit_classifier(training(spark, sample_dir))


@pytest.fixture(scope="module")
def live(spark, sample_dir, odd_dir):
    sample_df, edge_case_df = (
        read_table(spark, path, "live_campaigns") for path in (sample_dir, odd_dir)
    )
    return sample_df.union(edge_case_df)


def test_fit_minimises_objective(spark, filled_dir):
    reference = ReferenceModel(training(spark, filled_dir).collect())
    assert_minimises_objective(
        models.logistic_fit(spark, filled_dir).collect(), reference, 1e-6
    )


def test_baseline_minimises_objective_without_text_features(spark, filled_dir):
    reference = ReferenceModel(training(spark, filled_dir).collect(), min_df=math.inf)
    assert_minimises_objective(
        models.logistic_fit_numeric(spark, filled_dir).collect(), reference, 1e-6
    )


def test_regularization_path_minimises_objective_at_each_strength(spark, filled_dir):
    rows = training(spark, filled_dir).collect()
    reg_path = models.regularization_path(spark, filled_dir).collect()
    for exponent in (-8, -6, -4, -2):
        coef_rows = [row for row in reg_path if row.reg_exponent == exponent]
        assert_minimises_objective(
            coef_rows, ReferenceModel(rows, 10.0**exponent), 1e-4
        )


def test_constant_feature_has_zero_coefficient(spark, odd_dir):
    coefficients_df = models.logistic_fit_numeric(spark, odd_dir)
    assert coefficients_df.filter("feature = 'days_campaign'").first().coefficient == 0


@pytest.mark.parametrize("status", ["0", "1", "row_id % 3", "nullif(row_id % 3, 2)"])
def test_fit_requires_binary_labels_with_both_classes(spark, tiny_dir, status):
    campaigns_df = training(spark, tiny_dir).withColumn("final_status", F.expr(status))
    with pytest.raises(ValueError, match="both failed and funded"):
        fit_classifier(campaigns_df, rule=NO_TERMS)


def test_only_small_fits_run_concurrently(spark):
    cores = spark.sparkContext.defaultParallelism
    small_trainer, large_trainer = (
        Trainer(spark.range(1), FeatureSpace(n, {}, []), 16) for n in (1_000, 10**12)
    )
    assert (small_trainer.n_tasks, small_trainer.concurrent_fits) == (1, cores)
    assert large_trainer.n_tasks > 100_000 and large_trainer.concurrent_fits == 1


def test_repartitions_vectors_with_too_few_partitions(spark):
    trainer = Trainer(spark.range(0, 100, 1, 2), FeatureSpace(40_000_000, {}, []), 16)
    assert trainer.vectors.rdd.getNumPartitions() == trainer.n_tasks == 10


def test_vectors_order_terms_before_non_text_features(spark, sample_dir, classifier):
    campaigns_df = training(spark, sample_dir)
    rows = campaigns_df.collect()
    names = classifier.space.names
    reference = ReferenceModel(rows)
    vectors = classifier.space.transform(campaigns_df).select("features").collect()
    assert names[-5:] == list(NON_TEXT_FEATURES)
    np.testing.assert_allclose(
        [row.features.toArray() for row in vectors],
        reference.matrix(rows)[:, [reference.names.index(name) for name in names]],
    )


def test_live_scores_match_reference_model(spark, filled_dir):
    reference = ReferenceModel(training(spark, filled_dir).collect())
    live_rows = read_table(spark, filled_dir, "live_campaigns").collect()
    scores = models.score_live_campaigns(spark, filled_dir).collect()
    reference.assert_scores(scores, live_rows)
    for row in scores:
        expected = None if row.margin is None else np.exp(-np.logaddexp(0, -row.margin))
        assert row.probability == pytest.approx(expected)


def test_explanations_list_top_terms_by_absolute_effect(spark, filled_dir):
    reference = ReferenceModel(training(spark, filled_dir).collect())
    expected = {}
    for row in read_table(spark, filled_dir, "live_campaigns").collect():
        effects = {
            term: count * reference.idf[term] * reference.coefficients[f"term:{term}"]
            for term, count in Counter(tokenize(row.text)).items()
            if term in reference.idf
        }
        for rank, term in enumerate(
            sorted(effects, key=lambda term: -abs(effects[term]))[:3], 1
        ):
            expected[row.row_id, rank, term] = effects[term]
    explanations = models.explain_live_scores(spark, filled_dir).collect()
    actual = {(row.row_id, row.term_rank, row.term): row.effect for row in explanations}
    assert len(actual) == len(explanations) and actual == pytest.approx(
        expected, 1e-3, 1e-5
    )


def test_predictions_match_mllib_pipeline(spark, sample_dir, classifier):
    campaigns_df = training(spark, sample_dir)
    stages = [
        feature.RegexTokenizer(pattern=r"\W+", inputCol="text", outputCol="words"),
        feature.CountVectorizer(minDF=55, inputCol="words", outputCol="tf"),
        feature.IDF(inputCol="tf", outputCol="weights"),
        feature.StringIndexer(
            inputCols=["country2", "currency2"],
            outputCols=["country_indexed", "currency_indexed"],
            handleInvalid="keep",
        ),
        feature.VectorAssembler(
            inputCols=["weights", *NON_TEXT_FEATURES], outputCol="features"
        ),
        LogisticRegression(
            labelCol="final_status", regParam=0.01, thresholds=[0.7, 0.3]
        ),
    ]
    mllib_scores = (
        Pipeline(stages=stages).fit(campaigns_df).transform(campaigns_df).collect()
    )
    scores = classifier.score(campaigns_df).collect()
    assert [row.prediction for row in scores] == [
        row.prediction for row in mllib_scores
    ]
    probabilities = [row.probability[1] for row in mllib_scores]
    assert [row.probability for row in scores] == pytest.approx(probabilities)


def test_save_and_load_preserve_scores_and_coefficients(
    spark, classifier, live, tmp_path
):
    storage.save_classifier(spark, classifier, str(tmp_path))
    loaded = storage.load_classifier(spark, str(tmp_path))
    assert (
        loaded.score(live, "row_id").collect()
        == classifier.score(live, "row_id").collect()
    )
    assert (
        loaded.coefficients(spark).collect() == classifier.coefficients(spark).collect()
    )


def test_save_replaces_model_only_when_allowed(spark, tiny_dir, classifier, tmp_path):
    model_dir = str(tmp_path)
    baseline = fit_classifier(training(spark, tiny_dir), rule=NO_TERMS)
    with pytest.raises(FileNotFoundError):
        storage.load_classifier(spark, model_dir)
    first_version_path = storage.save_classifier(
        spark, classifier, model_dir, replace=False
    )
    with pytest.raises(FileExistsError):
        storage.save_classifier(spark, baseline, model_dir, replace=False)
    storage.save_classifier(spark, baseline, model_dir)
    assert not storage.load_classifier(spark, model_dir).space.terms
    assert (
        storage.load_classifier(spark, first_version_path).space.terms
        == classifier.space.terms
    )


def test_exported_pipeline_matches_classifier_scores(classifier, live, tmp_path):
    as_pipeline(classifier).save(str(tmp_path / "pipeline"))
    finite_df = live.filter(~F.abs("hours_prepa").eqNullSafe(math.inf))
    pipeline_scores = (
        PipelineModel.load(str(tmp_path / "pipeline")).transform(finite_df).collect()
    )
    assert_same_rows(
        [
            (row.row_id, float(row.probability[1]), int(row.prediction))
            for row in pipeline_scores
        ],
        classifier.score(finite_df, "row_id").drop("margin").collect(),
    )


def test_pipeline_export_rejects_code_tables_too_large_to_collect(classifier):
    oversized_codes = [
        replace(table, n_bytes=1 << 40) for table in classifier.space.codes
    ]
    with pytest.raises(ValueError, match="too many values"):
        as_pipeline(
            replace(classifier, space=replace(classifier.space, codes=oversized_codes))
        )


def test_unlabelled_raw_campaign_scores_match_reference_model(spark, filled_dir):
    relabelled_sql = f"""(
        SELECT DISTINCT * REPLACE ('1' AS final_status) FROM raw_campaigns
        WHERE record_id IN (SELECT record_id FROM ({VALIDATED_RECORDS}) WHERE reason = 'bad_status')
    )"""
    scored_df = models.score_raw_campaigns(spark, filled_dir)
    inputs_df = scored_df.drop("probability", "prediction")
    expected_sql = f"SELECT {', '.join(inputs_df.columns)} FROM ({build_cleaning_sql(relabelled_sql, 'record_id')})"
    assert_matches_sql(inputs_df, expected_sql, filled_dir)
    rows = scored_df.collect()
    expected = ReferenceModel(training(spark, filled_dir).collect()).probabilities(rows)
    assert rows and [row.probability for row in rows] == pytest.approx(
        expected, rel=1e-3, abs=1e-6
    )
    assert all(row.prediction == (row.probability > 0.3) for row in rows)


@pytest.mark.usefixtures("as_if_large")
def test_export_and_scoring_succeed_above_broadcast_threshold(
    spark, sample_dir, classifier, live
):
    assert as_pipeline(classifier).stages
    scores = classifier.score(live.distinct(), "row_id", "project_id").collect()
    ReferenceModel(training(spark, sample_dir).collect()).assert_scores(
        scores, live.collect()
    )
