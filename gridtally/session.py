"""SparkSession configuration tuned for these jobs. The library gives the same results on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression makes the wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The steps of a job share many stages, so keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only where the cluster or the caller has not set a value.
SQL_DEFAULTS = {
    # The logs compress to a few bytes per row, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # The data lake is partitioned by day; list a few hundred directories on the driver instead of one task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Quantile and list aggregates have many small groups, and would otherwise fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Whole-stage codegen for the wide feature tables emits methods so large that the JIT compiles them late, or never.
    "spark.sql.codegen.hugeMethodLimit": "3000",
    "spark.sql.session.timeZone": "UTC",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. On a cluster, `spark.checkpoint.dir` must name a shared folder."""
    builder = SparkSession.builder.appName("gridtally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
