"""Top-k, ranking and running totals that avoid moving a whole table or group to a single task."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.sources.tables import create_small_dataframe
from pledgecast.workspace import materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def most_frequent_first(*keys: str) -> list[Column]:
    """Build a sort order: ``count`` descending, then ``keys`` by code point with nulls first."""
    return [F.desc("count"), *(F.asc_nulls_first(key) for key in keys)]


def top_k(df: DataFrame, k: int, order_by: Order, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. The limit is applied before the ranking window."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_col: str, k: int, order_by: Order, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, ranked from 1.

    Each task limits every group to ``k`` rows before the shuffle, so skewed groups add no cost.
    Spark applies this window group limit up to a configured ``k``; above that, salting is used.
    """

    def rank_and_limit(input_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salted = df.withColumn("_salt", F.spark_partition_id())
        df = rank_and_limit(salted, group_col, "_salt").drop("_salt", rank_col)
    return rank_and_limit(df, group_col)


def prune_top_k_candidates(
    df: DataFrame,
    group_col: str,
    k: int,
    lower_col: str,
    upper_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Drop rows that cannot be in the top ``k`` of their group, without a shuffle.

    ``group_col`` is a numeric group ID. Rows rank by descending score, known only to lie between
    ``lower_col`` and ``upper_col``, and then by ``tiebreak_col``; none of these may be null. Each
    batch is pruned independently, so memory is bounded and a group's top ``k`` rows are always
    retained. Pruning is most effective when a group's rows are contiguous.
    """
    sort_keys = [
        (group_col, "ascending"),
        (lower_col, "descending"),
        (tiebreak_col, "ascending"),
    ]

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = batch.sort_by(sort_keys)
            _, starts, sizes = np.unique(
                ranked[group_col], return_index=True, return_counts=True
            )
            kth_rows = ranked.take(np.repeat(starts + np.clip(k, 1, sizes) - 1, sizes))
            is_candidate = pc.if_else(
                pc.equal(ranked[upper_col], kth_rows[lower_col]),
                pc.less_equal(ranked[tiebreak_col], kth_rows[tiebreak_col]),
                pc.greater(ranked[upper_col], kth_rows[lower_col]),
            )
            yield ranked.filter(is_candidate)

    return df.mapInArrow(prune_batches, df.schema)


def rank_all(df: DataFrame, order_by: Order, rank_col: str) -> DataFrame:
    """Sort globally and assign consecutive row numbers from 1, preserving the sort order.

    Each task numbers its own partition and offsets it by the row count of the preceding ones.
    The sorted data is materialized first because Spark resamples range boundaries on every sort.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                rank_col: F.monotonically_increasing_id(),
            }
        )
    )
    if numbered.rdd.getNumPartitions() <= 1:
        return numbered.withColumn(rank_col, F.col(rank_col) + 1).drop("_slice")
    # Collects only one row per partition, regardless of table size.
    partitions = sorted(
        numbered.groupBy("_slice").agg(F.count("*"), F.min(rank_col)).collect()
    )
    start_ranks = accumulate((size for _, size, _ in partitions), initial=1)
    offsets = create_small_dataframe(
        df.sparkSession,
        "_slice int, _shift bigint",
        [
            (part_id, start - min_id)
            for (part_id, _, min_id), start in zip(partitions, start_ranks)
        ],
    )
    return (
        numbered.join(F.broadcast(offsets), "_slice")
        .withColumn(rank_col, F.col(rank_col) + F.col("_shift"))
        .drop("_slice", "_shift")
    )


def add_running_totals(
    df: DataFrame, group_col: str, order_col: str, amounts: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum ``<amount>_so_far`` and the total ``<amount>_total`` for each group.

    ``order_col`` must be unique within a group. Rows are range-partitioned evenly, and in each
    partition a group starts with an extra offset row holding its sum over preceding partitions.
    No task therefore processes more than one partition of a large group.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(group_col, "_slice").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        group_col,
        "_slice",
        F.lit(True).alias("_carry"),
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy(group_col, "_slice")
        .orderBy(F.desc_nulls_last("_carry"), order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in amounts
    }
    running_totals = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in amounts
    }
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(totals | running_totals)
        .filter(F.col("_carry").isNull())
        .drop("_slice", "_carry")
    )
