"""Join and union helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from gridtally.names import TIME
from gridtally.operators.zone_parts import repartition_by_zone, get_zone_partition_count

_SALT_BUCKETS = 16
_KEY_HASH_BUCKETS = 1 << 22


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = TIME,
) -> DataFrame:
    """Join `df` to a lookup table with one row per zone or series.

    The join key is salted with a hash of `spread_by`, so a skewed zone is split across several tasks.
    There is no broadcast hint because the lookup table grows with the number of zones; Spark broadcasts
    it when it is small enough. If `df` is already partitioned by zone and `zone` is a join key, the lookup
    table is co-partitioned instead, which avoids shuffling `df`.
    """
    if "zone" in keys and (num_partitions := get_zone_partition_count(df)):
        return df.join(
            repartition_by_zone(lookup_df, num_partitions).hint("shuffle_hash"),
            list(keys),
            how,
        )
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def split_by_changed_keys(
    df: DataFrame, changes: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `changes` on `keys` and rows that definitely do not.

    A subsequent join on columns that determine `keys` only needs the first DataFrame. Keys are broadcast as
    hash buckets, so the broadcast size stays bounded regardless of cardinality.
    """
    bucket = pmod(F.hash(*keys), lit(_KEY_HASH_BUCKETS))
    changed_buckets = broadcast(changes.select(bucket.alias("_touched")).distinct())
    join_condition = bucket == col("_touched")
    return df.join(changed_buckets, join_condition, "left_semi"), df.join(
        changed_buckets, join_condition, "left_anti"
    )


def align_series(*dfs: DataFrame) -> DataFrame:
    """Inner join DataFrames that have one row per zone and timestamp, dropping rows with nulls."""
    return reduce(
        lambda left, right: left.join(right, ["zone", TIME]),
        (df.dropna() for df in dfs),
    )


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, feeds)
