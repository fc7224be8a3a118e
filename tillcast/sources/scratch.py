"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import WIDE_ROW_SETTINGS, default_settings
from tillcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_short_lived_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which Spark's own checkpoints use too.

    Only a single-machine session may do without the setting. It gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is needed only until the application exits."""
    folder = files.create_temporary_folder(
        spark, f"{shared_folder(spark)}/tillcast-scratch"
    )
    if (tracked_folders := _short_lived_folders.get()) is not None:
        tracked_folders.append(folder)
    return f"{folder}/data"


@contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables this thread created in the ``with`` block when the block exits."""
    tracked_folders = []
    token = _short_lived_folders.set(tracked_folders)
    try:
        yield
    finally:
        _short_lived_folders.reset(token)
        for folder in tracked_folders:
            files.remove_temporary_folder(spark, folder)


def job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if set, otherwise a new shared path."""
    return output_dir or f"{shared_folder(spark)}/tillcast-jobs/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Pass a new ``path`` to retain the data.

    This truncates the lineage like ``checkpoint()``, but also gives downstream steps column
    pruning, predicate pushdown and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    with default_settings(spark, WIDE_ROW_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
