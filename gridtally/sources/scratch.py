"""Materialize intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.zone_parts import get_zone_partition_count
from gridtally.sources.files import TemporaryFolder, write_bucketed

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`. It lasts as long as the `scratch_scope` or the application."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so that they don't accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and consumers scan only the columns they need."""
    return _write_and_read_back(
        df, create_scratch_folder(df.sparkSession, label), options
    )


def materialize_step(
    spark: SparkSession, label: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `step` and delete all other scratch data that it created."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_read_back(step(), folder)


def _write_and_read_back(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    if get_zone_partition_count(df):
        return write_bucketed(df, f"{folder}/rows", options)
    df.write.options(**(options or {})).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
