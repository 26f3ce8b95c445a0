"""Scratch space on shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scopes: ContextVar[tuple[list[ScratchFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that reads it back.

    This truncates lineage, freezes nondeterministic results and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    Set ``outlive_scope`` for a scope's result to defer its cleanup to the parent scope.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, make_scratch_path(spark, "rows"))
    df.write.parquet(folder.uri)
    if scopes := _scopes.get()[: -1 if outlive_scope else None]:
        scopes[-1].append(folder)
    else:
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized in a block on exit, so that long runs don't accumulate scratch files."""
    scratch_folders: list[ScratchFolder] = []
    token = _scopes.set((*_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in scratch_folders:
            folder.remove()
