"""Readers and writers for text, CSV and Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgecast.sources import outputs, versions

# Standard CSV quoting, with the Spark writer's default whitespace trimming disabled.
_LOSSLESS_CSV = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its splits would leave at least half idle.

    Large inputs already have more splits than cores and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if cores / 2 < n_splits <= cores and _is_parquet(df):
        # Row groups are not splittable, so splits can be empty. Counting reads only the footers.
        n_splits = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(cores) if n_splits <= cores / 2 else df


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Read UTF-8 text files as one ``line`` per row, including blank lines.

    ``with_file`` adds a ``file`` column with each line's source path.
    """
    file_cols = [F.col("_metadata.file_path").alias("file")] if with_file else []
    return spread(
        spark.read.text(path).select(*file_cols, F.col("value").alias("line"))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``file``, ``line`` and an ``in_first_split`` flag from a text file scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )


def add_line_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` to ``with_file_metadata`` output, lowest for each file's first line."""
    position = F.when(F.col("in_first_split"), F.monotonically_increasing_id())
    return lines_df.select("file", position.alias("position"), "line")


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all data files in folders or globs, using the latest version of versioned outputs."""
    data_paths = [
        resolved for path in paths for resolved in resolve_data_paths(spark, path)
    ]
    return spark.read.parquet(*data_paths, mergeSchema=len(data_paths) > 1)


def resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current data paths of an output of this library, or else ``path`` itself."""
    if run := outputs.find_latest_run(spark, path):
        return outputs.get_run_globs(spark, path, run)
    return versions.get_latest_version(spark, path).paths or [path]


def parquet_row_position() -> Column:
    """Return a struct of the file path and row index for each row of a Parquet scan.

    It distinguishes duplicate rows without a shuffle and is stable across reads.
    """
    return F.struct("_metadata.file_path", "_metadata.row_index")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files without a header, for ``read_csv``. Fails if the folder exists."""
    df.write.options(**_LOSSLESS_CSV).csv(folder, mode="errorifexists")


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, distinguishing empty strings from nulls.

    Files are read line by line to keep them splittable, so values must not contain line breaks.
    This makes a newline the only null marker that cannot collide with a real value.
    """
    return spark.read.options(**_LOSSLESS_CSV).csv(
        folder, schema, nullValue="\n", mode="FAILFAST"
    )


def _is_parquet(df: DataFrame) -> bool:
    return all(path.endswith(".parquet") for path in df.inputFiles())
