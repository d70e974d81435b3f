"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.lookup import LookupTable, get_broadcast_limit
from pledgecast.workspace import materialize

_HOT_KEY_ROWS = 1000


def hash_sample(
    df: DataFrame, key: str, limit: int, n_rows: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by hashing ``key``.

    Each task pre-filters its rows, so the final sort processes only about ``2 * limit`` rows.
    """
    n_rows = df.count() if n_rows is None else n_rows
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    return df.filter(hash_bucket < 2 * limit).orderBy(hash_bucket, key).limit(limit)


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is not in ``df.columns`` or ``reserved``."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    name = "_work"
    while name in used_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup: LookupTable,
    columns: list[str],
    output: str,
) -> DataFrame:
    """Left join ``lookup`` on ``join_key``, adding its ``columns`` as the struct ``output``.

    The struct's fields are null for unmatched keys. Unmatched keys must not be hot keys; see
    ``with_hot_keys``. Column names in ``df`` cannot collide with those of the lookup table.
    """
    keyed = df.select(F.struct("*").alias("_row"), join_key.alias(lookup.key))
    joined = lookup.attach(keyed, columns, keep_unknown=True, unknown_are_rare=True)
    return joined.select("_row.*", F.struct(*columns).alias(output))


def with_hot_keys(lookup: LookupTable, df: DataFrame, join_key: Column) -> LookupTable:
    """Add missing hot keys from ``df`` to ``lookup`` with null values, so joins handle their skew.

    This requires counting rows per key, which is skipped if the table is small enough to broadcast.
    """
    if lookup.n_bytes <= get_broadcast_limit(df.sparkSession):
        return lookup
    key_counts = df.groupBy(join_key.alias(lookup.key)).agg(
        F.count("*").alias(lookup.uses)
    )
    missing_hot_keys = key_counts.filter(F.col(lookup.uses) > _HOT_KEY_ROWS).join(
        lookup.table, lookup.key, "anti"
    )
    extended = lookup.table.unionByName(
        materialize(missing_hot_keys), allowMissingColumns=True
    )
    return LookupTable.measure(extended, lookup.key, lookup.uses)
