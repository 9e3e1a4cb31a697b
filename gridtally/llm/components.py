"""Connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from gridtally.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` (the smallest id in its component) for every non-root node.

    `pairs_df` is an edge list with two id columns. Each node takes its smallest neighbour as its parent. The parent
    edge is then redirected to the grandparent (pointer jumping), and every other edge to the parents of its
    endpoints, until each component is a star. Path lengths halve in each iteration. Parents are materialized
    before the join so that Spark can split the skewed partitions of high-degree nodes.
    """
    src_col, dst_col = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges_df = materialize(oriented_df.filter("high != low"), "links")
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "low_parent"), "low", "left"
        )
        new_src = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        new_dst = coalesce("low_parent", "low")
        rewired_df = joined_df.select(
            greatest(new_src, new_dst).alias("high"),
            least(new_src, new_dst).alias("low"),
            ((new_src != col("high")) | (new_dst != col("low"))).alias("moved"),
        )
        deduplicated_df = (
            rewired_df.filter("high != low")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df = materialize(deduplicated_df, "links")
        if not edges_df.agg(F.max("moved")).first()[0]:
            return edges_df.select(
                col("high").alias("doc_id"), col("low").alias("component_id")
            )
