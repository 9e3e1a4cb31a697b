"""Generation statistics per zone, computed from market logs.

A zone's *grid* is the cross product of all timestamps at which it reports any output and all technologies
it ever reports, with missing values treated as 0. Means over the grid are computed as sums divided by the
timestamp count, so the grid is only materialized when it is the output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    nullif,
    posexplode,
    rank,
    row_number,
    sort_array,
    when,
)

from gridtally.functions.columns import MW_PER_GW, unpivot_cases, round_for_sorting
from gridtally.names import FORECAST, GENERATION, INTERVAL, RENEWABLES, SERIES, TIME
from gridtally.operators.joins import salted_join
from gridtally.operators.revisions import is_series, pivot_latest_values

MIX_SIZE = 7
OTHER_LABEL = "Other"
MIN_INSTALLED_MW = 200


def current_generation(log: DataFrame) -> DataFrame:
    """Return the latest revision of net output `mw` per zone, technology and timestamp."""
    return pivot_latest_values(
        log.withColumnRenamed("variable", "technology"),
        INTERVAL,
        {"mw": is_series(GENERATION)},
    )


def generation_means(log: DataFrame) -> DataFrame:
    """Compute each technology's mean output over its zone's grid, its rank, and the zone's mean total."""
    interval_counts = (
        log.filter(is_series(GENERATION))
        .groupBy("zone")
        .agg(count_distinct(TIME).alias("intervals"))
    )
    totals = current_generation(log).groupBy(*SERIES).agg(F.sum("mw").alias("total"))
    mean = col("total") / col("intervals")
    zone_window = Window.partitionBy("zone")
    return totals.join(interval_counts, "zone").select(
        *SERIES,
        "intervals",
        (mean / MW_PER_GW).alias("mean_gw"),
        row_number()
        .over(zone_window.orderBy(round_for_sorting(mean).desc(), "technology"))
        .alias("output_rank"),
        (F.sum(mean).over(zone_window) / MW_PER_GW).alias("mean_total_gw"),
    )


def generation_mix(log: DataFrame, means: DataFrame, size: int = MIX_SIZE) -> DataFrame:
    """Build the grid for each zone's top `size` technologies by `generation_means`, summing the rest as 'Other'.

    A zone has at most `size` + 1 categories. Each timestamp gets that many conditional sums defaulting to 0,
    which fills gaps without cross joining timestamps and technologies.
    """
    category = when(col("output_rank") <= size, col("technology")).otherwise(
        OTHER_LABEL
    )
    categories = means.groupBy("zone").agg(
        sort_array(collect_set(category)).alias("categories")
    )
    technology_position = nullif(
        array_position("categories", col("technology")), lit(0)
    )
    category_position = coalesce(
        technology_position, array_position("categories", OTHER_LABEL)
    )
    sums = [
        F.sum(when(col("place") == index + 1, col("mw")).otherwise(0.0))
        for index in range(size + 1)
    ]
    return (
        salted_join(current_generation(log), categories, ["zone"])
        .withColumn("place", category_position)
        .groupBy("zone", TIME, "categories")
        .agg(array(*sums).alias("sums"))
        .select(
            "zone", TIME, "sums", posexplode("categories").alias("slot", "category")
        )
        .select("zone", TIME, "category", col("sums")[col("slot")].alias("mw"))
    )


def capacity_factor(means: DataFrame, capacity: DataFrame) -> DataFrame:
    """Divide `generation_means` by the capacity in each zone's first snapshot, where it exceeds `MIN_INSTALLED_MW`."""
    snapshot_rank = rank().over(Window.partitionBy("zone").orderBy(TIME))
    first_snapshot = capacity.withColumn("snapshot", snapshot_rank).filter(
        "snapshot = 1"
    )
    installed_gw = col("installed_mw") / MW_PER_GW
    return means.join(
        first_snapshot.filter(col("installed_mw") > MIN_INSTALLED_MW), list(SERIES)
    ).select(
        *SERIES,
        installed_gw.alias("installed_gw"),
        col("mean_gw").alias("mean_output_gw"),
        (col("mean_gw") / installed_gw).alias("capacity_factor"),
    )


def renewable_output(log: DataFrame, with_forecast: bool = False) -> DataFrame:
    """Pivot renewables to `actual <technology>` and, optionally, `forecast <technology>` per zone and grid time."""
    series_filters = {"any_output": is_series(GENERATION)}
    for technology in RENEWABLES:
        series_filters[f"actual {technology}"] = is_series(GENERATION, technology)
        if with_forecast:
            series_filters[f"forecast {technology}"] = is_series(FORECAST, technology)
    return (
        pivot_latest_values(log, ["zone", TIME], series_filters)
        .dropna(subset="any_output")
        .drop("any_output")
    )


def technology_forecast_error(log: DataFrame) -> DataFrame:
    """Compute the MAE and bias of the published solar and wind forecasts over each zone's grid."""

    def build_metrics(technology: str) -> dict[str, Column]:
        actual = col(f"actual {technology}")
        error = coalesce(actual, lit(0.0)) - col(f"forecast {technology}")
        return {
            "intervals": count(error),
            "mae_gw": avg(F.abs(error)) / MW_PER_GW,
            "bias_gw": avg(error) / MW_PER_GW,
            "in_grid": count(actual) > 0,
        }

    metrics = unpivot_cases(
        "technology",
        {technology: build_metrics(technology) for technology in RENEWABLES},
    )
    metrics_df = renewable_output(log, with_forecast=True).groupBy("zone").agg(metrics)
    return metrics_df.filter("in_grid AND intervals > 0").drop("in_grid")
