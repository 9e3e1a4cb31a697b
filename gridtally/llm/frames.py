"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, struct, transform, xxhash64

# Row limit for broadcasting a table of fixed-width keys, equivalent to a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    name = unique_column_name(rows, "record")
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Return a deterministic document key that distinguishes rows even when their ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast a small materialized key table to avoid shuffling the texts. Otherwise Spark shuffles both sides."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def filter_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Return the documents whose `key` is (`left_semi`) or is not (`left_anti`) in the single-column `keys_df`."""
    name = unique_column_name(docs, "listed")
    return docs.join(broadcast_if_small(keys_df.toDF(name)), key == col(name), how)
