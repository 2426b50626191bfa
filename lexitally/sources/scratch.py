"""Materialize intermediate results on shared storage.

DataFrames that are reused, or that hold the result of an iteration, are written under
``spark.checkpoint.dir``. This lets them survive executor loss and gives the optimizer
accurate size statistics. Scratch folders are removed when the innermost
``scratch_scope`` exits or, outside any scope, when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources import filesystem

_application_folders: dict[str, str] = {}
_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can read and write"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage without creating the folder."""
    shared_root = shared_folder(spark)
    if shared_root not in _application_folders:
        _application_folders[shared_root] = filesystem.create_application_folder(
            spark, shared_root, "lexitally"
        )
    folder = filesystem.allocate_temp_folder(_application_folders[shared_root], prefix)
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch folders allocated inside the block when it exits, even on failure.

    DataFrames backed by those folders become invalid, so write results before exiting.
    """
    folders: list[str] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            filesystem.remove_temp_folder(spark, folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class IterationState:
    """Checkpointed state of an iterative computation. Only the latest checkpoint is retained."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous checkpoint, then delete that checkpoint."""
        spark = df.sparkSession
        previous_folder, self._folder = self._folder, scratch_folder(spark, "step")
        materialized_df = materialize(df, self._folder)
        if previous_folder is not None:
            filesystem.remove_temp_folder(spark, previous_folder)
        return materialized_df
