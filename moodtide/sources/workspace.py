"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from moodtide.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Only folders created and registered here by ``materialize`` may be deleted early.
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scope: ContextVar[list[Folder] | None] = ContextVar("scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="moodtide-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/moodtide/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to the shared folder and read it back, for reused or iterative results.

    The data is stored as Parquet, so downstream steps get column pruning and accurate size statistics.
    Its subfolder is deleted on application exit, unless it is released earlier.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_temp_path(spark, "step"))
    df.write.parquet(folder.path)
    folder.remove_at_exit()
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that will not be read again. No-op for other DataFrames."""
    if folder := _materialized_folders.pop(df, None):
        folder.remove()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete everything that the current thread materialized inside the ``with`` block."""
    folders: list[Folder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
