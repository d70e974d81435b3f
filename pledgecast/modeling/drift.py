"""Measure feature drift between a model's training data and the campaigns it scores."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.modeling.features import CATEGORY_FEATURES
from pledgecast.operators.cleaning import NUMERIC_FEATURES
from pledgecast.operators.ranking import add_running_totals
from pledgecast.workspace import materialize

N_BUCKETS = 10

# Added to every count to keep the PSI finite when a bucket is empty in one dataset.
_SMOOTHING = 0.5


def compute_feature_drift(
    train_df: DataFrame, live_df: DataFrame, key: str | None = None
) -> DataFrame:
    """Return each feature's training and live bucket counts and population stability index (PSI).

    Numeric features are bucketed by training deciles, and categorical features by value. Null and
    NaN share the null bucket. If ``key`` is given, live rows are deduplicated on it and the feature
    columns. Returns no rows if either input is empty.
    """
    features = [*NUMERIC_FEATURES, *CATEGORY_FEATURES]
    if key:
        live_df = live_df.select(key, *features).distinct()
    deciles = _compute_deciles(train_df, NUMERIC_FEATURES)
    is_live = F.col("is_live")
    counts = materialize(
        train_df.select(*features, F.lit(False).alias("is_live"))
        .union(live_df.select(*features, F.lit(True)))
        .withColumns(
            {name: _bucketize(F.col(name), deciles[name]) for name in NUMERIC_FEATURES}
        )
        .unpivot("is_live", features, "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(
            F.count_if(~is_live).alias("n_training"),
            F.count_if(is_live).alias("n_live"),
        )
    )
    return counts.join(F.broadcast(_compute_psi(counts)), "feature")


def _compute_deciles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return the exact deciles of each column in ascending order."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    unpivoted_df = numeric_df.unpivot([], list(columns), "feature", "value").dropna()
    counts = unpivoted_df.groupBy("feature", "value").count()
    cumulative_df = add_running_totals(counts, "feature", "value", ["count"])
    scaled_rank = F.col("count_so_far") * N_BUCKETS
    total = F.col("count_total")
    deciles = (
        F.min(F.when(scaled_rank >= k * total, F.col("value")))
        for k in range(1, N_BUCKETS)
    )
    return defaultdict(
        list, cumulative_df.groupBy("feature").agg(F.array(*deciles)).collect()
    )


def _bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    bucket_idx = sum(
        ((value > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return F.when(value.isNotNull() & ~F.isnan(value), bucket_idx.cast("string"))


def _compute_psi(counts: DataFrame) -> DataFrame:
    """Compute each feature's PSI. The totals cancel out of the log, so one aggregation suffices."""
    n_live = F.col("n_live") + _SMOOTHING
    n_train = F.col("n_training") + _SMOOTHING
    log_ratio = F.log(n_live / n_train)
    psi = F.sum(n_live * log_ratio) / F.sum(n_live) - F.sum(
        n_train * log_ratio
    ) / F.sum(n_train)
    has_both = (F.sum("n_live") > 0) & (F.sum("n_training") > 0)
    return counts.groupBy("feature").agg(F.when(has_both, psi).alias("psi")).dropna()
