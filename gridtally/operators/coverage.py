"""Data coverage reports: the datasets, days and resolutions available for each zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    when,
)

from gridtally.functions.columns import alias_columns
from gridtally.functions.market_time import (
    decision_deadline,
    delivery_window,
    hours_between,
    seconds_between,
)
from gridtally.names import DAY, MARKET_DATASETS, REQUIRED_DATASETS, RETRIEVED, TIME
from gridtally.operators.joins import union_feeds
from gridtally.operators.revisions import LOG_KEY, LOG_SERIES
from gridtally.operators.timeline import with_row_offsets
from gridtally.settings import DEFAULT_SETTINGS, Settings

# Maps each dataset outside the market log to its table and the column that must be non-null.
OTHER_DATASETS = {
    "weather": ("weather_log", "zone"),
    "actual_load": ("load_readings", "actual_load"),
    "forecast_load": ("load_readings", "forecast_load"),
    "border_flows": ("border_flows", "mw"),
    "installed_capacity": ("installed_capacity", "installed_mw"),
    "outage_notices": ("outage_notices", "zone"),
}
COVERAGE_TABLES = (
    "bidding_zones",
    "market_log",
    "market_responses",
    *dict.fromkeys(table for table, _ in OTHER_DATASETS.values()),
)


def coverage_matrix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a status per listed zone and dataset: 'ok' if it has data, 'error' if only failed fetches, else 'empty'.

    `tables` maps each name in `COVERAGE_TABLES` to its DataFrame. `zone_ok_pct` is the zone's percentage of 'ok' datasets.
    """
    ingested = union_feeds(
        tables[table]
        .dropna(subset=column)
        .select("zone", lit(dataset).alias("dataset"))
        for dataset, (table, column) in OTHER_DATASETS.items()
    ).unionByName(tables["market_log"].select("zone", "dataset"))
    failed = (
        tables["market_responses"].dropna(subset="error_text").select("zone", "dataset")
    )

    zones = tables["bidding_zones"].select("zone")
    for name, df in (("landed", ingested), ("failed", failed)):
        zones = zones.join(
            df.distinct().groupBy("zone").agg(collect_list("dataset").alias(name)),
            "zone",
            "left",
        )
    datasets = [*MARKET_DATASETS, *OTHER_DATASETS]
    status = (
        when(array_contains("landed", col("dataset")), "ok")
        .when(array_contains("failed", col("dataset")), "error")
        .otherwise("empty")
    )
    ok_pct = bround(100 * coalesce(array_size("landed"), lit(0)) / len(datasets)).cast(
        "int"
    )
    return zones.withColumn("dataset", explode(lit(datasets))).select(
        "zone", "dataset", status.alias("status"), ok_pct.alias("zone_ok_pct")
    )


def coverage_share(matrix: DataFrame) -> DataFrame:
    """Return the percentage of datasets that have data for each zone in a `coverage_matrix`."""
    return matrix.select("zone", col("zone_ok_pct").alias("coverage_pct")).distinct()


def lake_inventory(log: DataFrame) -> DataFrame:
    """Summarize stored data per zone and market dataset, marking missing ones as required or optional for the mart."""
    retrieval_stats = log.groupBy("zone", "dataset", DAY, RETRIEVED).agg(
        count("*").alias("rows"),
        F.min(TIME).alias("first"),
        F.max(TIME).alias("last"),
        F.sum(F.abs("value")).alias("size"),
    )
    counts = {
        "row_count": F.sum("rows"),
        "days": count_distinct(DAY),
        "retrievals": count_distinct(RETRIEVED),
    }
    summary_stats = {
        "first_time_utc": F.min("first"),
        "last_time_utc": F.max("last"),
        "abs_value_sum": F.sum("size"),
    }
    state = (
        when(col("stock").isNotNull(), "present")
        .when(col("dataset").isin(*REQUIRED_DATASETS), "missing_required")
        .otherwise("missing_optional")
    )
    return (
        retrieval_stats.groupBy("zone", "dataset")
        .agg(struct(*alias_columns(counts | summary_stats)).alias("stock"))
        .groupBy("zone")
        .agg(map_from_entries(collect_list(struct("dataset", "stock"))).alias("stocks"))
        .withColumn("dataset", explode(lit(list(MARKET_DATASETS))))
        .withColumn("stock", col("stocks")[col("dataset")])
        .select("zone", "dataset", state.alias("state"), "stock.*")
        .fillna(0, list(counts))
    )


def daily_inventory(log: DataFrame) -> DataFrame:
    """Count rows and distinct retrievals, variables and timestamps per dataset, zone and delivery day."""
    return log.groupBy("dataset", "zone", DAY).agg(
        count("*").alias("row_count"),
        count_distinct(RETRIEVED).alias("retrievals"),
        count_distinct("variable").alias("variables"),
        count_distinct(TIME).alias("intervals"),
    )


def delivery_calendar(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a date spine from each zone's first to last day, with UTC bounds, deadline and a backfill flag."""
    ingested = log.select("zone", DAY, "dataset").distinct()
    daily_counts = ingested.groupBy("zone", DAY).agg(count("*").alias("datasets"))
    calendar = ingested.groupBy("zone").agg(
        count_distinct("dataset").alias("expected"),
        explode(sequence(F.min(DAY), F.max(DAY))).alias(DAY),
    )
    start, end = delivery_window(col(DAY), settings.timezone)
    dataset_count = coalesce("datasets", lit(0))
    return calendar.join(daily_counts, ["zone", DAY], "left").select(
        "zone",
        DAY,
        start.alias("start_utc"),
        end.alias("end_utc"),
        hours_between(start, end).cast("int").alias("day_hours"),
        decision_deadline(col(DAY), settings).alias("deadline_utc"),
        dataset_count.alias("datasets_landed"),
        (dataset_count < col("expected")).alias("needs_backfill"),
    )


def infer_resolution(log: DataFrame) -> DataFrame:
    """Compute the median time step and the number of irregular steps per dataset, zone and variable."""
    timestamps = with_row_offsets(
        log.select(*LOG_KEY).distinct(), LOG_SERIES, {"previous": (TIME, -1)}
    )
    step = seconds_between(col("previous"), col(TIME))
    histogram = timestamps.groupBy(*LOG_SERIES, step.alias("step")).agg(
        count("*").alias("times")
    )
    median = percentile("step", 0.5, col("times")).over(Window.partitionBy(*LOG_SERIES))
    return (
        histogram.withColumn("median", median)
        .groupBy("dataset", "zone", "variable")
        .agg(
            F.sum("times").alias("intervals"),
            F.max("median").alias("median_step_seconds"),
            F.min("step").alias("min_step_seconds"),
            F.max("step").alias("max_step_seconds"),
            F.sum(when(col("step") != col("median"), col("times")).otherwise(0)).alias(
                "irregular_steps"
            ),
        )
    )
