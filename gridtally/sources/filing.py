"""File layout helpers that let an upsert of a few zones skip rewriting most of a large daily partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring_index

from gridtally.functions.columns import all_not_null

# An upsert compacts smaller files in the affected periods, so that small files don't accumulate.
MIN_SKIPPED_FILE_BYTES = 16 << 20
# Shuffle partitions per zone bucket. Jobs sized for more data have more shuffle partitions, and so more buckets.
PARTITIONS_PER_BUCKET = 256

STORED = "_stored"


def relative_file_path() -> Column:
    """Return the path of a scanned row's source file, relative to its table's `data` directory."""
    return substring_index("_metadata.file_path", "/data/", -1)


def repartition_by_period_and_zone(
    df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition by `period` and zone bucket, coalescing small partitions and splitting skewed ones.

    If `keys` are given (they must include the zone), partitions are not split, and the same shuffle is used to drop
    rows flagged as `STORED` when a new row has the same keys.
    """
    num_buckets = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / PARTITIONS_PER_BUCKET
    )
    partition_cols = ["period"]
    if num_buckets > 1 and "zone" in df.columns:
        df = df.withColumn("_bucket", pmod(F.hash("zone"), lit(num_buckets)))
        partition_cols = ["period", "_bucket"]
    df = df.hint("rebalance", *partition_cols)
    if keys:
        has_new_row = ~F.min(STORED).over(
            Window.partitionBy(*partition_cols, *keys)
        ) & all_not_null(keys)
        df = df.withColumn(STORED, col(STORED) & has_new_row).filter(~col(STORED))
    return df.drop("_bucket", STORED)


def find_skippable_files(existing_df: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the large files in a scan that contain none of the keys. Reads only the key columns of large files."""
    large_df = existing_df.filter(col("_metadata.file_size") >= MIN_SKIPPED_FILE_BYTES)
    large_df = large_df.select(*keys_df.columns, relative_file_path().alias("_file"))
    if large_df.isEmpty():
        return []
    matched_df = (
        large_df.join(keys_df, keys_df.columns, "left_semi").select("_file").distinct()
    )
    return sorted(
        file
        for (file,) in large_df.select("_file")
        .distinct()
        .join(matched_df, "_file", "left_anti")
        .collect()
    )
