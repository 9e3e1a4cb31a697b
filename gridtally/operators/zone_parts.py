"""Partition rows by zone once and reuse that partitioning downstream.

Every step from the mart onwards works within a zone, so no window, join or aggregation needs another shuffle.
Only data reduced to one value per interval or day is partitioned this way, never a log's raw retrievals. Each
zone's size is then bounded by the calendar, at 35,040 quarter-hours per series and year.

The partition count is stored in the metadata of the `zone` column. It affects the physical layout, never a result.
"""

import math

from pyspark.sql import DataFrame

# Measured in compressed input bytes. Sized so that the resulting wide rows can be sorted in memory.
BYTES_PER_PARTITION = 6 << 20

_MIN_BYTES_PER_PARTITION = 256 << 10
_MAX_PARTITIONS = 100_000
_UNKNOWN_SIZE = 2**63 - 1
_PARTITION_COUNT_KEY = "parts"
_REQUIRE_ALL_CLUSTER_KEYS_OPTION = "spark.sql.requireAllClusterKeysForCoPartition"


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate a partition count for data derived from `tables`, using their file sizes without reading any data."""
    total_bytes = 0
    for table in tables:
        scans = table._jdf.queryExecution().analyzed().collectLeaves()
        scan_sizes = (
            int(str(scans.apply(index).stats().sizeInBytes()))
            for index in range(scans.size())
        )
        total_bytes += sum(size for size in scan_sizes if size < _UNKNOWN_SIZE)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(total_bytes / BYTES_PER_PARTITION / cores)
    return max(
        2,
        min(
            task_waves * cores, total_bytes // _MIN_BYTES_PER_PARTITION, _MAX_PARTITIONS
        ),
    )


def get_zone_partition_count(df: DataFrame) -> int | None:
    """Return the partition count recorded by `repartition_by_zone`, or None if there is none."""
    return (
        df.schema["zone"].metadata.get(_PARTITION_COUNT_KEY)
        if "zone" in df.columns
        else None
    )


def repartition_by_zone(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by zone, unless `num_partitions` is None. Data already partitioned this way is not shuffled.

    Also lets joins on the zone plus other keys reuse this partitioning, unless the session already sets that option.
    Spark reads the option when a lazy result is evaluated, so it is not restored afterwards.
    """
    if num_partitions is None:
        return df
    if df.sparkSession.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_OPTION, None) is None:
        df.sparkSession.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_OPTION, "false")
    repartitioned = df.repartition(num_partitions, "zone")
    # Add the metadata last: a join directly over two shuffles may replace them with shuffles on all its join keys.
    return (
        repartitioned
        if get_zone_partition_count(df) == num_partitions
        else repartitioned.withMetadata("zone", {_PARTITION_COUNT_KEY: num_partitions})
    )


def clear_zone_partitioning(df: DataFrame) -> DataFrame:
    """Remove the partition count metadata so that downstream steps choose their own partitioning."""
    return df.withMetadata("zone", {}) if get_zone_partition_count(df) else df
