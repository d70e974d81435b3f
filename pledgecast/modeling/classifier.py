"""Campaign success classifier: a fitted feature space and a logistic regression model."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.modeling.features import (
    ALL_COMMON_TERMS,
    INPUT_COLUMNS,
    TERM_PREFIX,
    FeatureSpace,
    TermRule,
    fit_feature_spaces,
)
from pledgecast.modeling.regression import (
    TOLERANCE,
    Trainer,
    add_scores,
    build_labelled_vectors,
    training_size,
)
from pledgecast.operators.ranking import top_k_per_group
from pledgecast.sources.tables import create_small_dataframe
from pledgecast.workspace import scratch_table

# L2 regularization strength used when it is not tuned.
DEFAULT_REG_PARAM = 0.01

SCORE_COLUMNS = ("margin", "probability", "prediction")


@dataclass(frozen=True)
class Classifier:
    """Predicts from a campaign's cleaned fields whether it will be funded.

    ``objective`` is the regularized mean log loss at the end of training.
    """

    space: FeatureSpace
    regression: LogisticRegressionModel
    objective: float

    def score(self, campaigns: DataFrame, *cols: str) -> DataFrame:
        """Return ``cols`` and the ``SCORE_COLUMNS`` for each campaign. Supports streaming input.

        Scores are null if the preparation time is infinite, as they would be meaningless.
        """
        features = self.space.transform(
            campaigns.select(*dict.fromkeys([*cols, *INPUT_COLUMNS]))
        )
        is_finite = (F.abs("hours_prepa") != float("inf")).alias("_finite")
        scored_df = add_scores(
            features.select(*cols, is_finite, "features"), self.regression
        )
        scores = (
            F.when(F.col("_finite"), F.col(name)).alias(name) for name in SCORE_COLUMNS
        )
        return scored_df.select(*cols, *scores)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``coefficient`` of each ``feature`` on its original scale, and the intercept."""
        named_coefficients = zip(
            self.space.names, self.regression.coefficients.toArray()
        )
        rows = [*named_coefficients, ("intercept", self.regression.intercept)]
        coefficients_df = create_small_dataframe(
            spark, "feature string, coefficient double", rows
        )
        return coefficients_df.withColumn("objective", F.lit(self.objective))

    def explain(self, campaigns: DataFrame, key: str, k: int) -> DataFrame:
        """Return each campaign's top ``k`` terms by absolute ``effect`` on its log-odds."""
        effects = (
            self.space.list_features(campaigns, key)
            .filter(F.col("feature").startswith(TERM_PREFIX))
            .join(F.broadcast(self.coefficients(campaigns.sparkSession)), "feature")
            .select(
                key,
                F.substr("feature", F.lit(len(TERM_PREFIX) + 1)).alias("term"),
                (F.col("value") * F.col("coefficient")).alias("effect"),
            )
        )
        return top_k_per_group(
            effects, key, k, [F.abs("effect").desc(), "term"], "term_rank"
        )


def fit_classifier(
    campaigns: DataFrame,
    reg_param: float = DEFAULT_REG_PARAM,
    rule: TermRule = ALL_COMMON_TERMS,
    tolerance: float = TOLERANCE,
    outcomes: Counter | None = None,
) -> Classifier:
    """Fit a classifier on cleaned campaigns. Pass label counts as ``outcomes`` if already known."""
    return fit_classifiers(campaigns, [reg_param], rule, tolerance, outcomes)[0]


def fit_classifiers(
    campaigns: DataFrame,
    reg_params: Sequence[float],
    rule: TermRule = ALL_COMMON_TERMS,
    tolerance: float = TOLERANCE,
    outcomes: Counter | None = None,
) -> list[Classifier]:
    """Fit one classifier per regularization strength on a shared feature space."""
    spark = campaigns.sparkSession
    space = fit_feature_spaces(
        campaigns, [rule], partial(training_size, campaigns, outcomes)
    )[rule]
    with scratch_table(build_labelled_vectors(campaigns, space)) as vectors:
        trainer = Trainer(vectors, space, len(reg_params))
        tasks = [
            partial(trainer.fit, reg_param, tolerance=tolerance)
            for reg_param in reg_params
        ]
        return [
            Classifier(space, regression, regression.summary.objectiveHistory[-1])
            for regression in run_concurrently(spark, tasks, trainer.concurrent_fits)
        ]
