"""File operations that the DataFrame API lacks, on whichever Hadoop file system Spark is configured for."""

import secrets
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from gridtally.names import INTERVAL
from gridtally.operators.zone_parts import repartition_by_zone, get_zone_partition_count
from gridtally.sources.schemas import to_ddl, create_empty_df

LISTING_COLUMNS = {"file": "string", "size": "bigint", "modified": "timestamp"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last of `list_matching_names` in sort order, or None, without fetching the others from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the data files at or under `paths` as `LISTING_COLUMNS`, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_df = files_df.select(
        "_metadata.file_path", "length", "modificationTime"
    ).toDF(*LISTING_COLUMNS)
    # Coalesce, because Spark would otherwise plan as many tasks as a full read of the files needs.
    return metadata_df.coalesce(spark.sparkContext.defaultParallelism)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another job")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A temporary directory with a random name, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def read_parquet(
    spark: SparkSession, path: str, columns: dict[str, str], optional: bool = False
) -> DataFrame:
    """Read Parquet with an explicit schema. A missing path raises, or returns an empty DataFrame if `optional`."""
    if exists(spark, path):
        return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)
    if optional:
        return create_empty_df(spark, columns)
    raise FileNotFoundError(f"the table {path} is missing")


def write_bucketed(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write zone-partitioned rows to a new directory, one time-sorted file per bucket, and read them back bucketed.

    Spark tracks Parquet bucketing only through a catalog table. That table is external and is dropped immediately;
    the files and the returned DataFrame remain valid.
    """
    spark = rows.sparkSession
    num_buckets = get_zone_partition_count(rows)
    table_name = f"gridtally_{uuid.uuid4().hex}"
    sort_columns = [column for column in INTERVAL if column in rows.columns]
    options = {**_get_time_series_encodings(rows), **(options or {})}
    writer = (
        repartition_by_zone(rows, num_buckets)
        .write.options(**options)
        .bucketBy(num_buckets, "zone")
        .sortBy(*sort_columns)
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=_qualify_path(spark, path),
        compression="zstd",
    )
    try:
        return spark.table(table_name).select(rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _get_time_series_encodings(rows: DataFrame) -> dict[str, str]:
    """Return Parquet v2 writer options that delta-encode sorted timestamps, so they take almost no space.

    Dictionary encoding would override this and measurements rarely repeat, so it is enabled only for string columns.
    """
    dictionary_options = {
        f"parquet.enable.dictionary#{column}": "true"
        for column, dtype in rows.dtypes
        if dtype == "string"
    }
    return {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        **dictionary_options,
    }


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since a table resolves a relative path against the warehouse directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def append_parquet(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, partitioned by the `folders` columns.

    Hadoop stages output under an application attempt ID, normally 0, and commits whatever it finds there.
    A random ID keeps this write from also committing files left behind by a killed run.
    """
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.partitionBy(*folders).parquet(path, mode="append")
