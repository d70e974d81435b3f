"""Profile a DataFrame's shape, statistics and frequencies. Each function scans its input once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.ranking import (
    most_frequent_first,
    rank_all,
    top_k,
    top_k_per_group,
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all ``metrics`` in a single aggregation and return one row per ``column_name``."""
    structs = (
        F.struct(F.lit(name).alias("column_name"), *aggs)
        for name, aggs in metrics.items()
    )
    return df.agg(F.array(*structs).alias("entries")).select(F.inline("entries"))


def schema_profile(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Report each column's type after ``conversions``, and its non-null count before and after."""
    return aggregate_per_column(
        df,
        {
            name: [
                F.lit(position).alias("column_no"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count(name).alias("n_filled"),
                F.count(conversions.get(name, name)).alias("n_typed"),
            ]
            for position, (name, data_type) in enumerate(
                df.withColumns(conversions).dtypes, 1
            )
        },
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max, ignoring nulls."""
    return aggregate_per_column(
        df,
        {
            name: [
                F.count(name).alias("n_values"),
                F.avg(name).alias("mean"),
                F.stddev_samp(name).alias("stddev"),
                F.min(name).alias("min_value"),
                F.max(name).alias("max_value"),
            ]
            for name in columns
        },
    )


def value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` for each combination of ``keys``, including nulls."""
    return df.groupBy(*keys).count()


def ranked_values(df: DataFrame, *keys: str) -> DataFrame:
    """Return all value counts with their ``value_rank`` by descending frequency."""
    return rank_all(value_counts(df, *keys), most_frequent_first(*keys), "value_rank")


def top_values(df: DataFrame, *keys: str, k: int) -> DataFrame:
    """Return the ``k`` highest value counts with their ``value_rank``."""
    return top_k(value_counts(df, *keys), k, most_frequent_first(*keys), "value_rank")


def value_shares(df: DataFrame, key: str) -> DataFrame:
    """Return all value counts with their ``share`` of the total row count."""
    counts_df = value_counts(df, key)
    return counts_df.withColumn(
        "share", F.col("count") / counts_df.agg(F.sum("count")).scalar()
    )


def top_values_per_column(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent values per column. The columns must share a data type."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = value_counts(unpivoted_df, "column_name", "value")
    return top_k_per_group(
        counts_df, "column_name", k, most_frequent_first("value"), "value_rank"
    )
