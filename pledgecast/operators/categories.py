"""Encode categorical columns as numeric codes.

Misaligned fields put free text into categorical columns, so cardinality grows with the data. The
mapping is therefore kept in a table; Spark's StringIndexer would collect it all to the driver.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.operators.lookup import LookupTable
from pledgecast.operators.profiling import ranked_values


def fit_codes(rows: DataFrame, column: str) -> LookupTable:
    """Assign each non-null value a zero-based ``code`` by descending ``count``, then code point."""
    ranked_df = ranked_values(rows.filter(F.col(column).isNotNull()), column)
    codes_df = ranked_df.select(
        column, "count", (F.col("value_rank") - 1).alias("code")
    )
    return LookupTable.measure(codes_df, column, "count")


def read_codes(spark: SparkSession, path: str, column: str) -> LookupTable:
    """Read a lookup table produced by ``fit_codes`` from Parquet."""
    codes_df = spark.read.schema(f"{column} string, count bigint, code bigint").parquet(
        path
    )
    return LookupTable.measure(codes_df, column, "count")


def encode_categories(
    rows: DataFrame, codes: LookupTable, output_col: str, strict: bool = False
) -> DataFrame:
    """Add each row's category code as ``output_col``.

    Null and unseen values map to the next unused code, or fail the job if ``strict`` is set.
    """
    error_message = F.format_string("unknown value: %s", codes.key)
    fallback = F.raise_error(error_message) if strict else F.lit(codes.n_rows)
    lookup = replace(codes, table=codes.table.withColumnRenamed("code", output_col))
    encoded_df = lookup.attach(rows.drop(output_col), [output_col], keep_unknown=True)
    return encoded_df.withColumn(
        output_col, F.coalesce(output_col, fallback).cast("double")
    )
