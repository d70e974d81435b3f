"""File and folder operations that Spark's readers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_PURPOSE_MARKER = "_purpose"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the entry names in ``folder`` that match a glob; empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the non-hidden entries in ``folder``, which readers treat as data."""
    return child_names(spark, folder, "[!_.]*")


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of all files in ``folder`` and its subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    stack = [hadoop_path]
    while stack:
        for status in fs.listStatus(stack.pop()):
            if status.isDirectory():
                stack.append(status.getPath())
            else:
                yield status.getPath().toString()


def reserve_folder(spark: SparkSession, folder: str, purpose: str) -> None:
    """Reserve a new or empty folder for one kind of output; raise if it contains anything else.

    Writers sharing a folder would hide or skip each other's rows.
    """
    marker = f"{folder}/{_PURPOSE_MARKER}"
    if exists(spark, marker):
        if (current := read_text(spark, marker)) != purpose:
            raise FileExistsError(
                f"{folder} holds {current}, and cannot also hold {purpose}"
            )
    elif list_visible_names(spark, folder):
        raise FileExistsError(
            f"{folder} holds other files; {purpose} needs a folder of its own"
        )
    else:
        write_text(spark, marker, purpose)


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files within one file system, without overwriting existing files."""
    if not targets:
        return
    fs, _ = _resolve_hadoop_path(spark, next(iter(targets)))
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for source, target in targets.items():
        target_path = path_cls(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path_cls(source), target_path):
            raise OSError(f"could not move {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
