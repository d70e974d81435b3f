"""Pairwise row comparison within buckets, tiling skewed buckets to bound task size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.lookup import LookupTable
from pledgecast.workspace import get_shuffle_partitions

Comparison = Callable[[int, pa.Table, pa.Table], pa.Table]


def compare_in_tiles(
    df: DataFrame, compare: Comparison, schema: str, chunk_size: int
) -> DataFrame:
    """Call ``compare(bucket, left, right)`` on tiles that cover each row pair in a ``bucket`` once.

    A bucket of up to ``chunk_size`` rows is compared with itself: ``left is right``. Larger buckets
    are hash-partitioned on ``id`` into chunks of about that size, with one tile per pair of chunks.
    Rows with the same non-null ``kin`` need no comparison, so the chunks of a bucket's largest
    ``kin`` group are not paired with each other and are never passed as ``left``.
    """
    skewed_buckets = _find_skewed_buckets(df, chunk_size)
    skew_cols = ["largest_kin", "n_mixed", "n_kindred"]
    annotated_df = skewed_buckets.attach(
        df, skew_cols, keep_unknown=True, unknown_are_rare=True
    )
    n_mixed = F.coalesce("n_mixed", F.lit(1))
    n_largest = F.zeroifnull("n_kindred")
    in_largest = F.col("kin") == F.col("largest_kin")
    salt = F.xxhash64("id")
    chunk = F.when(in_largest, n_mixed + F.pmod(salt, n_largest)).otherwise(
        F.pmod(salt, n_mixed)
    )
    n_tiles = F.when(in_largest, n_mixed).otherwise(n_mixed + n_largest)

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        bucket, low, high = (part.as_py() for part in key)
        if low == high:
            return compare(bucket, tile, tile)
        left_mask = pc.equal(tile["chunk"], low)
        return compare(
            bucket, tile.filter(left_mask), tile.filter(pc.invert(left_mask))
        )

    return (
        annotated_df.filter(n_tiles > 0)
        .select(
            *df.columns,
            chunk.alias("chunk"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        # Tiles are compute-heavy for their size, so small partitions must not be coalesced.
        .repartition(get_shuffle_partitions(df.sparkSession), "bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_tile, schema)
    )


def _find_skewed_buckets(df: DataFrame, chunk_size: int) -> LookupTable:
    """Return oversized buckets, with chunk counts for their largest ``kin`` group and the rest."""
    group_size = F.when(F.col("kin").isNotNull(), F.struct("count", "kin"))
    n_rows = F.col("n_rows")
    largest_group_size = F.zeroifnull("largest.count")
    bucket_sizes = (
        df.groupBy("bucket", "kin")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("n_rows"), F.max(group_size).alias("largest"))
        .filter(n_rows > chunk_size)
        .select(
            "bucket",
            n_rows,
            F.col("largest.kin").alias("largest_kin"),
            F.ceil((n_rows - largest_group_size) / chunk_size).alias("n_mixed"),
            F.ceil(largest_group_size / chunk_size).alias("n_kindred"),
        )
    )
    return LookupTable.build(bucket_sizes, "bucket", "n_rows")
