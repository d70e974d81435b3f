"""Column expressions for term weighting and binary classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgecast.functions.numbers import ratio_or_zero

# Only about a third of campaigns are funded, so the threshold is lowered to favor that class.
DECISION_THRESHOLD = 0.3


def inverse_document_frequency(doc_freq: Column, n_documents: Column) -> Column:
    """Compute smoothed IDF, which is 0 for a term in every document and higher for rarer terms."""
    return F.log((n_documents + 1) / (doc_freq + 1))


def margin_to_probability(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def predict(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def log_loss(label: Column, margin: Column) -> Column:
    """Compute natural-log loss from log-odds, so it stays finite for high-confidence errors."""
    error_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(error_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(error_margin)))


def class_f1(n_correct: Column, n_true: Column, n_predicted: Column) -> Column:
    """Compute the F1 score for one class, or 0 if it has no actual or predicted instances."""
    return ratio_or_zero(2 * n_correct, n_true + n_predicted)


def weighted_f1(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """Compute the support-weighted mean F1 of both classes, or null if there are no rows."""
    n_failed, n_funded = tn + fp, fn + tp
    total = n_failed * class_f1(tn, n_failed, tn + fn) + n_funded * class_f1(
        tp, n_funded, fp + tp
    )
    return F.try_divide(total, n_failed + n_funded)
