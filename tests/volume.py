"""Test helpers for capturing a job's writes and measuring its shuffle volume."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from gridtally.sources.files import TemporaryFolder
from tests.support import get_shuffle_row_counts
from tests.wind_farm import HOURS


@contextmanager
def written_tables(spark) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the block.

    Scratch data cleanup is disabled so that the captured plans can be re-executed.
    """
    written_dfs = []

    def capture_write(df: DataFrame) -> DataFrameWriter:
        written_dfs.append(df)
        return DataFrameWriter(df)

    with patch.object(
        type(spark.range(0)), "write", property(capture_write)
    ), patch.object(TemporaryFolder, "remove"):
        yield written_dfs


def count_full_shuffles(*dfs: DataFrame) -> int:
    """Count the shuffles in the DataFrames' plans that move at least as many rows as `make_wind_farm` has intervals."""
    adaptive_dfs = [
        df
        for df in dfs
        if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
    ]
    return sum(
        row_count >= len(HOURS)
        for df in adaptive_dfs
        for row_count in get_shuffle_row_counts(df)
    )
