"""Train and apply the L2-regularised logistic regression model."""

import math
from collections import Counter, defaultdict
from collections.abc import Container, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.metrics import (
    DECISION_THRESHOLD,
    predict,
    margin_to_probability,
)
from pledgecast.modeling.features import NON_TEXT_FEATURES, FeatureSpace
from pledgecast.schemas import FAILED, FUNDED, LABEL

# Training stops after this many iterations, or once the improvement falls below the tolerance.
MAX_ITERATIONS = 300
TOLERANCE = 1e-6
# Use when individual scores must be accurate: long texts amplify any residual coefficient error.
# The solver may hit the limit of double precision first, and then logs a failed line search.
PRECISE_TOLERANCE = 1e-9

# Each iteration runs a job in which every task returns a full gradient. Partitions are therefore
# sized by vector entry count: large enough to amortise that overhead, small enough to stay cached.
_MIN_TASK_ENTRIES = 1_000_000
_MAX_TASK_ENTRIES = 20_000_000
# Maximum number of gradients that one process sums during tree aggregation.
_MAX_FAN_IN = 32


def count_outcomes(
    campaigns: DataFrame, part: Column | None = None
) -> dict[object, Counter]:
    """Count rows by label for each value of the low-cardinality column ``part``.

    Labels other than failed and funded are counted under None.
    """
    valid_label = F.when(F.col(LABEL).isin(FAILED, FUNDED), F.col(LABEL))
    counts = defaultdict(Counter)
    for group, label, count in (
        campaigns.groupBy(F.lit(part), valid_label).count().collect()
    ):
        counts[group][label] = count
    return counts


def training_size(campaigns: DataFrame, outcomes: Counter | None = None) -> int:
    """Return the number of campaigns, raising if a class is missing or any label is invalid.

    Pass precomputed label counts as ``outcomes`` to avoid a scan.
    """
    outcomes = count_outcomes(campaigns)[None] if outcomes is None else outcomes
    if not outcomes[FAILED] or not outcomes[FUNDED] or outcomes[None]:
        raise ValueError(
            f"training needs both failed and funded campaigns and no others; of {outcomes.total()} "
            f"rows, {outcomes[FAILED]} failed and {outcomes[FUNDED]} were funded"
        )
    return outcomes.total()


def build_labelled_vectors(campaigns: DataFrame, space: FeatureSpace) -> DataFrame:
    """Vectorize campaigns and return only the ``features`` and label columns."""
    # Clear the column metadata so that feature names are not serialised with each iteration's tasks.
    return (
        space.transform(campaigns)
        .select("features", LABEL)
        .withMetadata("features", {})
    )


class Trainer:
    """Train ``n_fits`` models on the materialized vectors of the campaigns used to fit ``space``.

    Each running fit caches its own copy of the vectors, so fits run concurrently only when a single
    one cannot saturate the cluster, up to ``concurrent_fits`` at a time.
    """

    def __init__(self, vectors: DataFrame, space: FeatureSpace, n_fits: int) -> None:
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        min_tasks = math.ceil(space.n_entries / _MAX_TASK_ENTRIES)
        max_tasks = space.n_entries // _MIN_TASK_ENTRIES
        self.n_tasks = max(1, min_tasks, min(max_tasks, n_cores // n_fits))
        self.concurrent_fits = math.ceil(n_cores / self.n_tasks)
        can_coalesce = vectors.rdd.getNumPartitions() >= self.n_tasks
        self.vectors = (vectors.coalesce if can_coalesce else vectors.repartition)(
            self.n_tasks
        )
        self.space = space

    def fit(
        self,
        reg_param: float,
        terms: Container[str] | None = None,
        tolerance: float = TOLERANCE,
    ) -> LogisticRegressionModel:
        """Minimise the mean log loss plus an L2 penalty on the standardised coefficients.

        If ``terms`` is given, all other terms are masked to zero. A constant feature gets a zero
        coefficient, so this is equivalent to training without those terms.
        """
        estimator = LogisticRegression(
            labelCol=LABEL,
            regParam=reg_param,
            maxIter=MAX_ITERATIONS,
            tol=tolerance,
            threshold=DECISION_THRESHOLD,
            aggregationDepth=max(2, math.ceil(math.log(self.n_tasks, _MAX_FAN_IN))),
        )
        return estimator.fit(self.vectors if terms is None else self._restricted(terms))

    def _restricted(self, terms: Container[str]) -> DataFrame:
        selected = [term in terms for term in self.space.terms] + [True] * len(
            NON_TEXT_FEATURES
        )
        if all(selected):
            return self.vectors
        mask = Vectors.dense(selected)
        transformer = ElementwiseProduct(
            scalingVec=mask, inputCol="unmasked", outputCol="features"
        )
        return transformer.transform(
            self.vectors.withColumnRenamed("features", "unmasked")
        )


def add_scores(vectors: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the log-odds ``margin``, the ``probability`` of funding and the ``prediction``."""
    return _add_prediction(_add_margin(vectors, model, "margin"), model.getThreshold())


def score_with_each(
    vectors: DataFrame, models: Sequence[LogisticRegressionModel]
) -> DataFrame:
    """Apply all models in one scan, returning the label and scores per row and ``model_no``."""
    margin_cols = [f"margin{index}" for index in range(len(models))]
    for model, name in zip(models, margin_cols):
        vectors = _add_margin(vectors, model, name)
    margins = F.posexplode(F.array(*margin_cols)).alias("model_no", "margin")
    return _add_prediction(vectors.select(LABEL, margins), DECISION_THRESHOLD)


def _add_margin(
    vectors: DataFrame, model: LogisticRegressionModel, name: str
) -> DataFrame:
    margin = vector_to_array(F.col(model.getRawPredictionCol()))[FUNDED]
    return model.transform(vectors).select(*vectors.columns, margin.alias(name))


def _add_prediction(margins_df: DataFrame, threshold: float) -> DataFrame:
    scores_df = margins_df.withColumn(
        "probability", margin_to_probability(F.col("margin"))
    )
    return scores_df.withColumn("prediction", predict(F.col("probability"), threshold))
