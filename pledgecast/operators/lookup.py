"""Join heavily skewed data to a lookup table of unknown size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from pledgecast.workspace import materialize, get_shuffle_partitions

BROADCAST_SETTING = "spark.pledgecast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_MAX_SALTS = 64


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes. Supports scalars and arrays of scalars."""
    variable_sizes = []
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            variable_sizes.append(F.octet_length(name))
        if data_type.startswith("array"):
            variable_sizes.append(F.array_size(name).cast("bigint") * _FIELD_BYTES)
        if data_type == "array<string>":
            variable_sizes.append(F.octet_length(F.array_join(name, "")))
    fixed_size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    return sum(map(F.zeroifnull, variable_sizes), fixed_size)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. It is scanned, so should be cheap to compute."""
    n_bytes = df.agg(F.zeroifnull(F.sum(estimate_row_bytes(df)))).first()[0]
    return n_bytes <= get_broadcast_limit(df.sparkSession)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with one row per join ``key`` and its frequency in the ``uses`` column."""

    table: DataFrame
    key: str
    uses: str
    n_rows: int
    n_bytes: int
    n_uses: int

    @classmethod
    def build(cls, df: DataFrame, key: str, count_col: str) -> "LookupTable":
        """Materialize ``df`` and create a lookup table with its size statistics."""
        return cls.measure(materialize(df), key, count_col)

    @classmethod
    def measure(cls, df: DataFrame, key: str, count_col: str) -> "LookupTable":
        """Create a lookup table with size statistics from a DataFrame that is cheap to rescan."""
        stats = df.agg(
            F.count("*"), F.sum(estimate_row_bytes(df)), F.sum(count_col)
        ).first()
        return cls(df, key, count_col, *(stat or 0 for stat in stats))

    def broadcast_cutoff(self) -> int:
        """Return a low frequency cutoff above which all keys fit in one broadcast.

        The cutoff is 0 if the whole table fits.
        """
        remaining_bytes = get_broadcast_limit(self.table.sparkSession)
        if self.n_bytes > remaining_bytes:
            # Bucket frequencies by power of two, so the result stays small for any table size.
            buckets_df = self.table.groupBy(F.ceil(F.log2(self.uses))).agg(
                F.max(self.uses).alias("uses"),
                F.sum(estimate_row_bytes(self.table)).alias("n_bytes"),
            )
            for frequency, n_bytes in sorted(
                buckets_df.select("uses", "n_bytes").collect(), reverse=True
            ):
                if n_bytes > remaining_bytes:
                    return frequency
                remaining_bytes -= n_bytes
        return 0

    def attach(
        self,
        df: DataFrame,
        columns: list[str],
        keep_unknown: bool = False,
        unknown_are_rare: bool = False,
    ) -> DataFrame:
        """Join the lookup ``columns`` to ``df``: a left join if ``keep_unknown``, otherwise inner.

        The whole table is broadcast if it fits the broadcast limit. Otherwise only the hot keys
        are: those whose relative frequency is at least the fraction of the limit they occupy.
        Relative frequencies sum to 1, so the hot keys always fit. The remaining keys use a salted
        join, since keys missing from the table may also be skewed. Set ``unknown_are_rare`` to
        skip salting when they are known to be rare. In all cases, ``df`` is evaluated once.
        """
        spark = df.sparkSession
        max_bytes = get_broadcast_limit(spark)
        if self.n_bytes <= max_bytes:
            lookup_df = F.broadcast(self.table.select(self.key, *columns))
            join_type = "left" if keep_unknown else "inner"
            return df.join(lookup_df, self.key, join_type).select(*df.columns, *columns)

        n_salts = (
            1
            if unknown_are_rare
            else min(_MAX_SALTS, 4 * get_shuffle_partitions(spark))
        )
        is_hot = F.col(self.uses) / max(
            self.n_uses, 1
        ) * max_bytes >= estimate_row_bytes(self.table)
        entry = F.struct(F.lit(True).alias("_known"), *columns)
        salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("_salt")
        hot_df = self.table.filter(is_hot).select(self.key, entry.alias("_hot"))
        cold_df = self.table.filter(~is_hot).select(
            self.key, entry.alias("_cold"), salts
        )

        is_hot_or_null = F.col("_hot").isNotNull() | F.col(self.key).isNull()
        salt = _deterministic_salt(df)
        joined_df = (
            df.join(F.broadcast(hot_df), self.key, "left")
            .withColumn(
                "_salt", F.when(is_hot_or_null, salt).otherwise(F.pmod(salt, n_salts))
            )
            .join(cold_df.hint("merge"), [self.key, "_salt"], "left")
        )
        matched_entry = F.coalesce("_hot", "_cold")
        result_df = (
            joined_df if keep_unknown else joined_df.filter(matched_entry.isNotNull())
        )
        return result_df.select(
            *df.columns, *(matched_entry[name].alias(name) for name in columns)
        )


def _deterministic_salt(df: DataFrame) -> Column:
    """Hash the partition ID and numeric and string columns into a salt stable across task retries."""
    hash_cols = (
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    )
    return F.hash(F.spark_partition_id(), *hash_cols)
