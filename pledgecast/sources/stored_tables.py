"""Parquet tables that are updated incrementally."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgecast.operators.lookup import get_broadcast_limit, estimate_row_bytes
from pledgecast.sources import folders, versions
from pledgecast.sources.versions import Part, Version
from pledgecast.workspace import scratch_table, get_shuffle_partitions

# Subfolder for merge-on-read parts, hidden so that plain Parquet readers skip them.
UNMERGED_FOLDER = "_unmerged"

Merge = Callable[[DataFrame], DataFrame]

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class IncrementalTable:
    """A table written in batches with tiered compaction, in a folder reserved for ``purpose``.

    Each batch is stored as a separate part. When a level exceeds ``max_peers`` parts, they are
    compacted into one part at the next level. The number of active parts and the write
    amplification therefore grow logarithmically with the number of batches. With ``max_peers=0``,
    every batch rewrites the table as a single part.

    ``merge`` reduces rows to one per key and must accept its own output.
    """

    folder: str
    purpose: str
    merge: Merge | None = None
    max_peers: int = 15

    def version(self, spark: SparkSession) -> Version:
        """Return the table's latest version."""
        merge_on_read = self.merge and self.max_peers
        return versions.get_latest_version(
            spark, f"{self.folder}/{UNMERGED_FOLDER if merge_on_read else ''}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. Columns missing from a batch are null for its rows."""
        part_dfs = _read_parts(spark, self.version(spark))
        return self._merged(part_dfs) if len(part_dfs) > 1 else part_dfs[0]

    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> bool:
        """Commit a batch and return whether it was new.

        Sequential batch IDs starting at 0 make retries idempotent: committed batches are skipped.
        """
        spark = batch_df.sparkSession
        folders.reserve_folder(spark, self.folder, self.purpose)
        version = self.version(spark)
        if batch_id is not None and batch_id != version.n_commits:
            if batch_id < version.n_commits:
                return False
            raise ValueError(
                f"{self.folder} lacks the batches before number {batch_id}"
            )
        n_retained, level = self._plan_compaction(version.parts)
        dfs_to_compact = [
            _read_part(spark, version, part) for part in version.parts[n_retained:]
        ]
        part = _write_part(self._merged([*dfs_to_compact, batch_df]), version, level)
        version.commit(spark, [*version.parts[:n_retained], part])
        return True

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return self.merge(_union(dfs)) if self.merge else _union(dfs)

    def _plan_compaction(self, parts: Sequence[Part]) -> tuple[int, int]:
        """Return how many of the oldest parts to retain, and the level of the new part."""
        if not self.max_peers:
            return 0, 0
        n_retained, level = len(parts), 0
        while (
            n_retained >= self.max_peers
            and parts[n_retained - self.max_peers].level == level
        ):
            n_retained = n_retained - self.max_peers
            level = level + 1
        return n_retained, level


@dataclass(frozen=True)
class KeyedTable:
    """A table of wide rows, one per non-null ``key``, whose upserts avoid shuffling unchanged rows.

    It consists of a base, hash-partitioned by key, and an overlay with the merged rows of all keys
    changed since the base was written. A small upsert reads only the affected partitions and
    rewrites only the overlay. Once the overlay's keys exceed the broadcast limit, it is compacted
    into a new base, in groups of partitions that fit the limit. The partition count is fixed on
    the first load to the session's number of shuffle partitions.

    ``merge`` must deterministically select one row per key.
    """

    folder: str
    purpose: str
    key: str
    merge: Merge

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. Columns missing from a batch are null for its rows."""
        base_df, *overlay_dfs = _read_parts(spark, self._version(spark))
        return _union([self._without(base_df, overlay_dfs), *overlay_dfs]).drop(_BUCKET)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch into the table. The batch must have one row per key."""
        spark = batch_df.sparkSession
        folders.reserve_folder(spark, self.folder, self.purpose)
        version = self._version(spark)
        n_buckets = (
            version.parts[0].n_buckets
            if version.parts
            else get_shuffle_partitions(spark)
        )
        batch_df = batch_df.withColumn(_BUCKET, F.pmod(F.hash(self.key), n_buckets))
        if not version.parts:
            version.commit(spark, [_write_base([batch_df], version, n_buckets)])
            return
        base_df, *overlay_dfs = _read_parts(spark, version)
        with scratch_table(batch_df) as updates_df:
            keys_df = (
                _union([*overlay_dfs, updates_df]).select(_BUCKET, self.key).distinct()
            )
            key_bytes = dict(
                keys_df.groupBy(_BUCKET)
                .agg(F.sum(estimate_row_bytes(keys_df)))
                .collect()
            )
            if sum(key_bytes.values()) <= get_broadcast_limit(spark):
                affected_df = base_df.filter(F.col(_BUCKET).isin(*key_bytes))
                overlay_part = _write_part(
                    self._new_overlay(affected_df, updates_df, overlay_dfs), version
                )
                parts = [version.parts[0], overlay_part]
            else:
                groups = _group_buckets(
                    key_bytes, n_buckets, get_broadcast_limit(spark)
                )
                compacted_dfs = (
                    self._folded([base_df, updates_df, *overlay_dfs], *group)
                    for group in groups
                )
                parts = [_write_base(compacted_dfs, version, n_buckets)]
        version.commit(spark, parts)

    def _version(self, spark: SparkSession) -> Version:
        return versions.get_latest_version(spark, f"{self.folder}/{UNMERGED_FOLDER}")

    def _new_overlay(
        self,
        base_df: DataFrame,
        updates_df: DataFrame,
        overlay_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        matched_df = self._without(
            self._filter(base_df, [updates_df], "semi"), overlay_dfs
        )
        return self.merge(_union([matched_df, *overlay_dfs, updates_df]))

    def _folded(
        self, dfs: Sequence[DataFrame], buckets: range, can_broadcast: bool
    ) -> DataFrame:
        """Compact a bucket range, using a full shuffle only if its keys cannot be broadcast."""
        in_range = F.col(_BUCKET).between(buckets[0], buckets[-1])
        base_df, updates_df, *overlay_dfs = (df.filter(in_range) for df in dfs)
        if not can_broadcast:
            return self.merge(_union([base_df, *overlay_dfs, updates_df]))
        unchanged_df = self._without(base_df, [updates_df, *overlay_dfs])
        return _union(
            [unchanged_df, self._new_overlay(base_df, updates_df, overlay_dfs)]
        )

    def _without(self, df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
        return self._filter(df, key_dfs, "anti") if key_dfs else df

    def _filter(
        self, df: DataFrame, key_dfs: Sequence[DataFrame], how: str
    ) -> DataFrame:
        join_keys = _union(key_dfs).select(F.col(self.key).alias("_key"))
        return df.join(F.broadcast(join_keys), F.col(self.key) == F.col("_key"), how)


def _group_buckets(
    key_bytes: dict[int, int], n_buckets: int, max_bytes: int
) -> Iterator[tuple[range, bool]]:
    """Yield bucket ranges and whether their keys fit ``max_bytes``; only single buckets may not."""
    start, n_bytes = 0, 0
    for bucket in range(n_buckets):
        if bucket > start and n_bytes + key_bytes.get(bucket, 0) > max_bytes:
            yield range(start, bucket), n_bytes <= max_bytes
            start, n_bytes = bucket, 0
        n_bytes += key_bytes.get(bucket, 0)
    yield range(start, n_buckets), n_bytes <= max_bytes


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _read_parts(spark: SparkSession, version: Version) -> list[DataFrame]:
    if not version.parts:
        raise FileNotFoundError(f"nothing has been stored in {version.folder}")
    return [_read_part(spark, version, part) for part in version.parts]


def _read_part(spark: SparkSession, version: Version, part: Part) -> DataFrame:
    return spark.read.schema(StructType.fromJson(part.schema)).parquet(
        version.path_of(part.name)
    )


def _write_part(df: DataFrame, version: Version, level: int = 0) -> Part:
    part = Part(version.new_name(), df.schema.jsonValue(), level)
    df.write.parquet(version.path_of(part.name))
    return part


def _write_base(dfs: Iterable[DataFrame], version: Version, n_buckets: int) -> Part:
    name = version.new_name()
    for df in dfs:
        df.write.parquet(version.path_of(name), mode="append", partitionBy=_BUCKET)
    return Part(name, df.schema.jsonValue(), n_buckets=n_buckets)
