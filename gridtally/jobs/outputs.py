"""Reading and publishing the named tables in a job's output directory."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from gridtally.names import INTERVAL, SERIES
from gridtally.operators.zone_parts import repartition_by_zone, get_zone_partition_count
from gridtally.selection import SELECT_ALL, Selection
from gridtally.sources.published import PublishedTable
from gridtally.sources.scratch import create_scratch_folder

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, since running small ones sequentially underutilizes the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def sort_for_storage(df: DataFrame) -> DataFrame:
    """Cluster intervals by series and sort them by time for writing. A series is split only if oversized.

    Output of `repartition_by_zone` already has each series co-located, and is only sorted.
    """
    num_partitions = get_zone_partition_count(df)
    return (
        repartition_by_zone(df, num_partitions)
        if num_partitions
        else df.hint("rebalance", *SERIES)
    ).sortWithinPartitions(*INTERVAL)


class OutputStore:
    """Publishes and reads the tables under `output_dir`, by default a scratch directory.

    With a `selection`, only those series are read and overwritten; all others are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        selection: Selection = SELECT_ALL,
    ):
        self._spark = spark
        self._folder = output_dir or create_scratch_folder(spark, "outputs")
        self.selection = selection

    def table(
        self, name: str, period: Column | None = None, order: Sequence[str] = ()
    ) -> PublishedTable:
        """Return a handle to the full, unfiltered table, whether or not it has been published yet."""
        return PublishedTable(self._spark, f"{self._folder}/{name}", period, order)

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows for the selected series."""
        return self.selection.keep(self.table(name).read())

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's selected rows, and return them as read back from storage."""
        return self.table(name).replace(df, self.selection)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently, and return them as read back from storage."""
        steps = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._spark, *steps), strict=True))
