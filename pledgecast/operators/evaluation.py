"""Compute binary classification metrics from rows with a label and a ``probability``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.functions.metrics import (
    DECISION_THRESHOLD,
    class_f1,
    predict,
    weighted_f1,
)
from pledgecast.functions.numbers import ratio_or_zero
from pledgecast.operators.ranking import add_running_totals
from pledgecast.schemas import FAILED, FUNDED, LABEL

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "tn": (FAILED, FAILED),
    "fp": (FAILED, FUNDED),
    "fn": (FUNDED, FAILED),
    "tp": (FUNDED, FUNDED),
}


def filter_valid_scores(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Keep the rows with a valid label and probability, and add their ``prediction``."""
    valid_df = scores_df.filter(
        F.col(LABEL).isin(FAILED, FUNDED) & F.col("probability").between(0, 1)
    )
    return valid_df.withColumn("prediction", predict(F.col("probability"), threshold))


def in_cell(cell: str) -> Column:
    """Return a predicate matching the label and ``prediction`` of a cell in ``CONFUSION_CELLS``."""
    label, prediction = CONFUSION_CELLS[cell]
    return (F.col(LABEL) == label) & (F.col("prediction") == prediction)


def count_cells() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [F.count_if(in_cell(cell)).alias(cell) for cell in CONFUSION_CELLS]


def add_f1(confusion_df: DataFrame) -> DataFrame:
    """Add the weighted ``f1``, computed from the four confusion matrix counts."""
    return confusion_df.withColumn("f1", weighted_f1(*map(F.col, CONFUSION_CELLS)))


def confusion_matrix(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``count`` of each observed (label, prediction) pair, grouped by ``keys``."""
    return scores_df.groupBy(*keys, LABEL, "prediction").count()


def confusion_cells(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Return the confusion matrix as one row per ``keys`` group; empty cells are 0."""
    return scores_df.groupBy(*keys).agg(*count_cells())


def f1_scores(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Compute per-class and weighted F1 scores, grouped by ``keys``."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return add_f1(confusion_cells(scores_df, *keys)).select(
        *keys,
        (tn + fp + fn + tp).alias("n_rows"),
        class_f1(tn, tn + fp, tn + fn).alias("f1_failed"),
        class_f1(tp, tp + fn, tp + fp).alias("f1_funded"),
        "f1",
    )


def class_scores(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Compute precision, recall and F1, with one row per ``keys`` group and ``label``."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    class_counts = F.array(
        _class_counts(FAILED, tn, fp, fn), _class_counts(FUNDED, tp, fn, fp)
    )
    n_correct, n_true, n_predicted = map(F.col, ("n_correct", "n_true", "n_predicted"))
    return (
        confusion_cells(scores_df, *keys)
        .select(*keys, F.inline(class_counts))
        .withColumns(
            {
                "class_precision": ratio_or_zero(n_correct, n_predicted),
                "class_recall": ratio_or_zero(n_correct, n_true),
                "class_f1": class_f1(n_correct, n_true, n_predicted),
            }
        )
    )


def threshold_sweep(scores_df: DataFrame, key: str) -> DataFrame:
    """Compute confusion counts and ``f1`` per ``key`` at every ``threshold_pct`` from 0 to 100.

    Each row is binned at the lowest threshold that its probability does not exceed. This gives at
    most 101 bins per key, whose running totals yield the confusion counts at every threshold.
    """
    probability = F.col("probability")
    threshold_pct = F.col("threshold_pct")
    nearest_pct = F.rint(probability * 100).cast("int")
    bin_pct = nearest_pct + (probability > nearest_pct / 100).cast("int")
    entry = F.struct(threshold_pct, F.struct("failed", "funded"))
    bins_df = (
        _count_outcomes(
            scores_df.withColumn("threshold_pct", bin_pct), key, "threshold_pct"
        )
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("histogram"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .select(
            key,
            threshold_pct,
            F.try_element_at("histogram", threshold_pct).alias("counts"),
        )
    )
    key_window = Window.partitionBy(key)
    totals = {
        f"{label}_{suffix}": F.zeroifnull(F.sum(f"counts.{label}").over(window))
        for label in ("failed", "funded")
        for suffix, window in (
            ("so_far", key_window.orderBy(threshold_pct)),
            ("total", key_window),
        )
    }
    return _cells_at_threshold(bins_df.withColumns(totals)).select(
        key, threshold_pct, *CONFUSION_CELLS, "f1"
    )


def find_best_threshold(
    scores_df: DataFrame, key: str, default: float = DECISION_THRESHOLD
) -> DataFrame:
    """Find the threshold that maximises F1 per ``key``, trying each distinct probability.

    Ties go to the highest threshold. ``default_f1`` is the F1 score at the ``default`` threshold.
    """
    probability = F.col("probability")
    counts_df = _count_outcomes(scores_df, key, "probability")
    totals_df = add_running_totals(counts_df, key, "probability", ["failed", "funded"])
    default_cells = (
        F.sum(F.when(condition, F.col(label)).otherwise(0))
        for label in ("failed", "funded")
        for condition in (probability <= default, probability > default)
    )
    return (
        _cells_at_threshold(totals_df)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_candidates"),
            F.max_by(probability, F.struct("f1", probability)).alias("threshold"),
            F.max("f1").alias("best_f1"),
            weighted_f1(*default_cells).alias("default_f1"),
        )
    )


def roc_auc(scores_df: DataFrame, key: str) -> DataFrame:
    """Compute the exact ROC AUC per ``key``, with funded as the positive class.

    Tied pairs count as 0.5. The ``auc`` is null if either class is missing.
    """
    counts_df = _count_outcomes(scores_df, key, "probability")
    negatives_below = F.col("failed_so_far") - F.col("failed") / 2
    mean_negatives_below = F.try_divide(
        F.sum(F.col("funded") * negatives_below), F.sum("funded")
    )
    return (
        add_running_totals(counts_df, key, "probability", ["failed"])
        .groupBy(key)
        .agg(
            F.sum("failed").alias("n_failed"),
            F.sum("funded").alias("n_funded"),
            F.try_divide(mean_negatives_below, F.sum("failed")).alias("auc"),
        )
    )


def calibration(scores_df: DataFrame, key: str, n_bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed success rate per ``key`` and equal-width ``bin``."""
    bin_index = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1))
    return scores_df.groupBy(key, bin_index.cast("int").alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(LABEL).alias("success_rate"),
    )


def _class_counts(
    label: int, class_tp: Column, class_fn: Column, class_fp: Column
) -> Column:
    return F.struct(
        F.lit(label).alias("label"),
        (class_tp + class_fn).alias("n_true"),
        (class_tp + class_fp).alias("n_predicted"),
        class_tp.alias("n_correct"),
    )


def _count_outcomes(scores_df: DataFrame, *keys: str) -> DataFrame:
    return scores_df.groupBy(*keys).agg(
        F.count_if(F.col(LABEL) == FAILED).alias("failed"),
        F.count_if(F.col(LABEL) == FUNDED).alias("funded"),
    )


def _cells_at_threshold(totals_df: DataFrame) -> DataFrame:
    """Add confusion counts and F1, predicting failed at or below the threshold and funded above."""
    cumulative_failed = F.col("failed_so_far")
    cumulative_funded = F.col("funded_so_far")
    cells = {
        "tn": cumulative_failed,
        "fp": F.col("failed_total") - cumulative_failed,
        "fn": cumulative_funded,
        "tp": F.col("funded_total") - cumulative_funded,
    }
    return add_f1(totals_df.withColumns(cells))
