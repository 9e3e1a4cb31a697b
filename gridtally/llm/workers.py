"""Run Python functions over Arrow batches of text while keeping memory use outside the executor heap low and stable."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, using small batches and releasing unused memory at the end of each task."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply `func` to `input_col` of `df` as an Arrow UDF, with the same memory handling as `map_batches`."""

    def apply_and_release(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        _release_memory()

    _set_default_batch_size(df.sparkSession)
    return arrow_udf(apply_and_release, result_type)(input_col)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to the `text` column using `map_column`."""
    return map_column(docs, col("text"), func, result_type)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless already configured. A text over the limit is still sent whole.

    By default a batch of documents is tens of megabytes, and the JVM and Python each hold several copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS, since reused Python workers would otherwise retain earlier stages' peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
