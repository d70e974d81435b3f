"""Shared checkpoint storage, so that intermediate results survive executor failures."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pledgecast.sources.folders import scratch_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and point Spark's checkpoints at it.

    Only a local session may leave it unset: it then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or active_dir
            or _local_folder(sc.master)
        )
        folder = folder.rstrip("/")
        if active_dir is None or f"{urlparse(folder).path}/" not in f"{active_dir}/":
            sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame backed by the checkpoint.

    Spark deletes the files once the DataFrame is garbage collected, provided that the application
    was started with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as a temporary Parquet table for repeated reads with column pruning."""
    spark = rows.sparkSession
    with scratch_folder(spark, ensure_checkpoint_dir(spark)) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="pledgecast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
