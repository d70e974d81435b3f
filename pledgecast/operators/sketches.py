"""Approximate aggregates using mergeable sketches, with shuffle size independent of value count.

A plain global aggregate would send one sketch per input split to a single task, hundreds of
thousands on a large table. These use a two-stage merge instead: within buckets, then across them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.profiling import aggregate_per_column

_MERGE_BUCKETS = 512

# 2^14 HyperLogLog registers give a standard error of 0.8%, and negligible error on small sets.
_HLL_BITS = 14
# KLL items per level: the rank error is at most about 0.02% of the row count.
_KLL_SIZE = 16_384
# A frequent-items sketch that tracks n items overcounts by at most 3.5 * 0.75 / n of the total.
_FREQUENT_ITEMS_ERROR = 3.5 * 0.75


def column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count ``n_filled`` and approximate ``n_distinct``."""
    bucket_sketches = (
        _hash_columns(df, columns)
        .groupBy(_merge_bucket())
        .agg(
            *(
                F.struct(
                    F.count(name).alias("n"), _distinct_sketch(name).alias("sketch")
                ).alias(name)
                for name in columns
            )
        )
    )
    return aggregate_per_column(
        bucket_sketches,
        {
            name: [
                F.zeroifnull(F.sum(F.col(name)["n"])).alias("n_filled"),
                F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["sketch"])).alias(
                    "n_distinct"
                ),
            ]
            for name in columns
        },
    )


def distinct_per_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact ``n_values`` and approximate ``n_distinct`` per group and overall.

    The overall row has a null group key. It merges the group sketches, so values are read once.
    """
    group_sketches = (
        _hash_columns(df, [value_col])
        .groupBy(group_col)
        .agg(
            F.count(value_col).alias("n_values"),
            _distinct_sketch(value_col).alias("sketch"),
        )
    )
    merge_exprs = (
        F.zeroifnull(F.sum("n_values")).alias("n_values"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    overall = (
        group_sketches.groupBy(_merge_bucket()).agg(*merge_exprs).agg(*merge_exprs)
    )
    return group_sketches.unionByName(overall, allowMissingColumns=True).select(
        group_col, "n_values", F.hll_sketch_estimate("sketch").alias("n_distinct")
    )


def quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles per group and column. Each result is an observed value."""
    bucket_sketches = df.groupBy(group_col, _merge_bucket()).agg(
        F.count("*").alias("n_rows"),
        *(
            F.kll_sketch_agg_double(F.col(name).cast("double"), _KLL_SIZE).alias(name)
            for name in columns
        ),
    )
    merged = bucket_sketches.groupBy(group_col).agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.kll_merge_agg_double(name, _KLL_SIZE).alias(name) for name in columns),
    )
    values = F.when(
        F.kll_sketch_get_n_double("sketch") > 0,
        F.kll_sketch_get_quantile_double(
            "sketch", F.lit([pct / 100 for pct in percentiles])
        ),
    )
    return (
        merged.unpivot([group_col, "n_rows"], list(columns), "column_name", "sketch")
        .select(
            group_col,
            "column_name",
            "n_rows",
            F.posexplode(values).alias("pos", "value"),
        )
        .withColumn("pct", F.lit(list(percentiles))[F.col("pos")])
        .select(group_col, "column_name", "pct", "n_rows", "value")
    )


def frequent_values(
    df: DataFrame, value_col: str, min_share: float, error: float
) -> DataFrame:
    """Return values making up at least ``min_share`` of ``n_values``, with a ``count_estimate``.

    Estimates never undercount, and overcount by at most ``error`` times ``n_values``. Values that
    fall short of ``min_share`` by less than ``error`` may therefore be included too.
    """
    if not 0 < error <= min_share / 2:
        raise ValueError("error must be above 0 and at most half of min_share")
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    max_results = math.ceil(1 / (min_share - error))

    def build_sketch(function_name: str, column: str) -> Column:
        return F.call_function(function_name, F.col(column), F.lit(max_tracked)).alias(
            "sketch"
        )

    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(_merge_bucket())
        .agg(
            F.count("*").alias("n_values"),
            build_sketch("approx_top_k_accumulate", value_col),
        )
        .groupBy(F.lit(True))
        .agg(
            F.sum("n_values").alias("n_values"),
            build_sketch("approx_top_k_combine", "sketch"),
        )
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
    )
    return merged.select(
        F.inline(estimates).alias(value_col, "count_estimate"), "n_values"
    ).filter(F.col("count_estimate") / F.col("n_values") >= min_share)


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def _hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash non-null values to keep them compact and stop the sketch from skipping empty strings."""
    return df.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    )


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_BITS)
