"""Parquet output folders that are replaced on each run and work with any Parquet reader.

A run stages its output in a hidden subfolder. Once the write completes, the previous run's files
are archived to their own hidden subfolder and the new files are published. A failure during
computation leaves the output unchanged. Runs never delete data; cleanup is left to the owner.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pledgecast.sources import folders, versions

# Readers skip names that start with an underscore.
RUNS_FOLDER = "_runs"

_PURPOSE = "the table of a batch job"
_ROWS_FOLDER = "rows"
_SUCCESS_MARKER = "_SUCCESS"
_NAME_SEPARATOR = "."


def replace_parquet(rows: DataFrame, folder: str) -> str:
    """Replace any previous or partial output with ``rows`` and return the folder."""
    with replacing(rows.sparkSession, folder) as run:
        write_rows(rows, run)
    return folder


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new run's staging folder for ``write_rows`` and reports; publish it on success.

    Raises ``FileExistsError`` if the folder contains anything other than this sink's output.
    """
    folders.reserve_folder(spark, folder, _PURPOSE)
    published = folders.child_names(spark, folder, versions.PART_PATTERN)
    if unexpected := set(folders.list_visible_names(spark, folder)) - set(published):
        raise FileExistsError(
            f"{folder} holds files of another writer, such as {min(unexpected)}"
        )
    version = versions.get_latest_version(spark, f"{folder}/{RUNS_FOLDER}")
    run_name = version.new_name()
    yield version.path_of(run_name)
    _publish(spark, folder, version.commit(spark, [versions.Part(run_name)]), published)


def write_rows(rows: DataFrame, run: str) -> None:
    """Write ``rows`` to the staging folder yielded by ``replacing``."""
    rows.write.parquet(f"{run}/{_ROWS_FOLDER}")


def find_latest_run(spark: SparkSession, folder: str) -> str | None:
    """Return the subfolder of the latest committed run, if any."""
    return next(
        iter(versions.get_latest_version(spark, f"{folder}/{RUNS_FOLDER}").paths), None
    )


def get_run_globs(spark: SparkSession, folder: str, run: str) -> list[str]:
    """Return globs matching exactly one run's files, even if publishing was interrupted."""
    locations = (folder, f"{_get_run_name(run)}{_NAME_SEPARATOR}*"), (
        f"{run}/{_ROWS_FOLDER}",
        "part-*",
    )
    return [
        f"{path}/{glob}"
        for path, glob in locations
        if folders.child_names(spark, path, glob)
    ]


def _publish(
    spark: SparkSession, folder: str, version: versions.Version, old_files: list[str]
) -> None:
    """Replace the published files with the staged ones. ``_SUCCESS`` is absent during the swap."""
    (run,) = version.paths
    staging_dir = f"{run}/{_ROWS_FOLDER}"
    marker = f"{folder}/{_SUCCESS_MARKER}"
    to_archive = (
        {marker: f"{run}/{_SUCCESS_MARKER}"} if folders.exists(spark, marker) else {}
    )
    to_archive |= {path: path for path in _unpublished_files(spark, version)}
    for name in old_files:
        to_archive[f"{folder}/{name}"] = version.path_of(
            name.replace(_NAME_SEPARATOR, f"/{_ROWS_FOLDER}/", 1)
        )
    # Some readers also scan hidden subfolders, so superseded files get a different extension.
    folders.move(spark, {src: f"{dst}.superseded" for src, dst in to_archive.items()})
    prefix = f"{folder}/{_get_run_name(run)}{_NAME_SEPARATOR}"
    new_files = folders.child_names(spark, staging_dir, "part-*")
    folders.move(spark, {f"{staging_dir}/{name}": prefix + name for name in new_files})
    folders.write_text(spark, marker, "")


def _unpublished_files(spark: SparkSession, version: versions.Version) -> Iterator[str]:
    """Yield orphaned Parquet files left by attempts at the last two runs."""
    for number in range(max(version.n_commits - 2, 0), version.n_commits):
        for attempt in set(version.attempts_at(spark, number)) - set(version.paths):
            yield from (
                p
                for p in folders.list_files_recursive(spark, attempt)
                if p.endswith(".parquet")
            )


def _get_run_name(run: str) -> str:
    return run.rpartition("/")[2]
