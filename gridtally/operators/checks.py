"""Data quality checks. Each returns one row per series or zone with its metrics and a `passed` flag.

The checks accept any table with the columns they reference, so the same check works on the mart, the
interval table and the settlement table. The metrics are plain aggregates, which lets `verdicts`
compute them all in one pass and convert them to records with a common schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    format_string,
    hypot,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from gridtally.functions.columns import all_not_null, correlation, alias_columns
from gridtally.functions.market_time import hour_start, hours_between
from gridtally.functions.pricing import long_spread, single_price_cost
from gridtally.names import DAY, DEADLINE, SERIES, SERIES_DAY, TIME
from gridtally.operators.intervals import with_interval_hours
from gridtally.operators.joins import salted_join

DAY_LENGTHS = (23, 24, 25)
# Wide enough for any real forecast bias; outside this range, the forecast and actuals cover different plants.
RATIO_MIN, RATIO_MAX = 0.7, 1.4
MIN_CORRELATION = 0.85
MIN_DUAL_SHARE = 0.01
MAX_SITE_DISTANCE_DEG = 6
# Maximum number of failing days or sites listed in a check result; the counts still include all of them.
MAX_EXAMPLES = 10


def leakage_metrics(columns: Sequence[str]) -> dict[str, Column]:
    """Return the aggregates for `check_leakage` on a table with the given columns."""
    issued_columns = [name for name in columns if name.endswith("_issued")]
    deadline = col(DEADLINE)
    late_counts = {name: count_if(col(name) > deadline) for name in issued_columns}
    zero = lit(0).cast("long")
    latest_issue_time = array_max(array(*issued_columns).cast("array<timestamp_ntz>"))
    leak_labels = [
        when(count > 0, format_string(f"{name} (%d)", count))
        for name, count in late_counts.items()
    ]
    return {
        "values_checked": sum(map(F.count, issued_columns), zero),
        "leaking_values": sum(late_counts.values(), zero),
        "leaking_columns": sum(
            ((count > 0).cast("long") for count in late_counts.values()), zero
        ),
        "min_headroom_minutes": F.min(hours_between(latest_issue_time, deadline)) * 60,
        "leaks": concat_ws(", ", *leak_labels),
        "passed": (sum(late_counts.values(), zero) == 0) & lit(bool(issued_columns)),
    }


def check_leakage(mart: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Check that no `*_issued` timestamp is after the row's deadline; `leaks` lists failing columns with counts.

    A table without such columns cannot be verified and fails the check.
    """
    return mart.groupBy(*keys).agg(*alias_columns(leakage_metrics(mart.columns)))


def is_valid_day_length(first_time: Column, last_time: Column) -> Column:
    """Return whether a day spans 23, 24 or 25 hours, given the times of its first and last intervals."""
    return (hours_between(hour_start(first_time), hour_start(last_time)) + 1).isin(
        *DAY_LENGTHS
    )


def day_length_metrics(is_valid: Column) -> dict[str, Column]:
    """Return the aggregates for `check_day_length`.

    `is_valid` must hold the result of `is_valid_day_length` on one row per day and be null on all other rows.
    """
    invalid_days = sort_array(collect_list(when(~is_valid, col(DAY).cast("string"))))
    return {
        "days_checked": F.count(is_valid),
        "days_ok": count_if(is_valid),
        "bad_days": array_join(F.slice(invalid_days, 1, MAX_EXAMPLES), ","),
        "passed": bool_and(is_valid),
    }


def check_day_length(mart: DataFrame) -> DataFrame:
    """Check that every delivery day spans 23, 24 or 25 hours; `bad_days` lists the earliest failures."""
    days = mart.groupBy(*SERIES_DAY).agg(
        is_valid_day_length(F.min(TIME), F.max(TIME)).alias("good")
    )
    return days.groupBy(*SERIES).agg(*alias_columns(day_length_metrics(col("good"))))


def uniqueness_metrics(distinct_time_count: Column) -> dict[str, Column]:
    """Return the aggregates for `check_unique_intervals`, given an aggregate that counts distinct timestamps."""
    duplicate_count = F.count("*") - distinct_time_count
    return {
        "intervals": F.count("*"),
        "duplicates": duplicate_count,
        "passed": duplicate_count == 0,
    }


def check_unique_intervals(mart: DataFrame) -> DataFrame:
    """Check that valid times are unique within each series."""
    return mart.groupBy(*SERIES).agg(
        *alias_columns(uniqueness_metrics(count_distinct(TIME)))
    )


def comparability_metrics() -> dict[str, Column]:
    """Return the aggregates for `check_comparable`."""
    both_present = all_not_null(["tso_forecast_mw", "actual_mw"])
    forecast = when(both_present, col("tso_forecast_mw"))
    actual = when(both_present, col("actual_mw"))
    ratio = try_divide(avg(actual), avg(forecast))
    corr = correlation(forecast, actual)
    return {
        "intervals": count_if(both_present),
        "mean_forecast_mw": avg(forecast),
        "mean_actual_mw": avg(actual),
        "ratio": ratio,
        "correlation": corr,
        "passed": coalesce(
            ratio.between(RATIO_MIN, RATIO_MAX) & (corr >= MIN_CORRELATION), lit(False)
        ),
    }


def check_comparable(mart: DataFrame) -> DataFrame:
    """Check that the forecast and actuals cover the same fleet, so a scope mismatch isn't read as forecast error."""
    return mart.groupBy(*SERIES).agg(*alias_columns(comparability_metrics()))


def pricing_regime_metrics() -> dict[str, Column]:
    """Return the aggregates for `check_pricing_regime`."""
    prices_differ = col("price_long") != col("price_short")
    dual_share = try_divide(count_if(prices_differ), F.count(prices_differ))
    return {
        "intervals": F.count(prices_differ),
        "intervals_differing": count_if(prices_differ),
        "share_dual": dual_share,
        "regime": when(dual_share > MIN_DUAL_SHARE, "dual").when(
            dual_share.isNotNull(), "single"
        ),
        "passed": lit(True),
    }


def check_pricing_regime(mart: DataFrame) -> DataFrame:
    """Report whether each series uses single or dual imbalance pricing. This is informational and always passes."""
    return mart.groupBy(*SERIES).agg(*alias_columns(pricing_regime_metrics()))


def cost_metrics() -> dict[str, Column]:
    """Return the aggregates for `check_well_posed`. The input rows must have `interval_hours`."""
    is_complete = all_not_null(
        ["tso_forecast_mw", "actual_mw", "price_day_ahead", "price_long"]
    )

    def total_cost(schedule: Column) -> Column:
        return F.sum(when(is_complete, single_price_cost(schedule, long_spread())))

    tso_cost = total_cost(col("tso_forecast_mw"))
    zero_cost = total_cost(lit(0.0))
    return {
        "intervals": count_if(is_complete),
        "tso_cost_eur": tso_cost,
        "zero_cost_eur": zero_cost,
        "passed": coalesce(least(tso_cost, zero_cost) >= 0, lit(True)),
    }


def check_well_posed(intervals: DataFrame) -> DataFrame:
    """Check that neither the published forecast nor the zero schedule costs less than perfect foresight.

    If either does, the imbalance price is systematically above the day-ahead price and any saving is spurious.
    """
    if "interval_hours" not in intervals.columns:
        intervals = with_interval_hours(intervals)
    return intervals.groupBy(*SERIES).agg(*alias_columns(cost_metrics()))


def site_distances(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each site's Euclidean distance in degrees from its zone's centroid and flag outliers as `stray`.

    Unknown distances are null and are not flagged.
    """
    distance = F.round(
        hypot(col("lat") - col("centroid_lat"), col("lon") - col("centroid_lon")), 2
    )
    is_outlier = coalesce(distance > MAX_SITE_DISTANCE_DEG, lit(False))
    sites_with_centroids = salted_join(sites, zones, ["zone"], "left", spread_by="site")
    return sites_with_centroids.select(
        "zone", "site", distance.alias("distance_deg"), is_outlier.alias("stray")
    )


def check_sites_in_zone(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Check that weather sites are near the zone they represent; `strays` lists the farthest outliers.

    Weather from the wrong location is just noise to a model, so no other check would detect it.
    """
    distances = site_distances(sites, zones)
    zone_metrics = distances.groupBy("zone").agg(
        F.count("*").alias("sites"),
        count_if("stray").alias("stray_sites"),
        F.max("distance_deg").alias("max_distance_deg"),
        (~bool_or("stray")).alias("passed"),
    )
    distance_rank = row_number().over(
        Window.partitionBy("zone").orderBy(desc("distance_deg"), "site")
    )
    label = format_string("%s (%.2f degrees)", "site", "distance_deg")
    top_outliers = (
        distances.filter("stray")
        .withColumn("place", distance_rank)
        .filter(col("place") <= MAX_EXAMPLES)
    )
    outlier_labels = top_outliers.groupBy("zone").agg(
        array_join(sort_array(collect_list(label)), ", ").alias("strays")
    )
    return zone_metrics.join(outlier_labels, "zone", "left")


def check_no_trivial_winner(scoreboard: DataFrame) -> DataFrame:
    """Check that the zero schedule costs more than every real one; otherwise the ranking only rewards being long."""
    cost = col("cost_eur")
    schedule = col("schedule")
    is_real_schedule = ~schedule.isin("perfect", "zero")
    series_costs = scoreboard.groupBy(*SERIES).agg(
        F.max(when(schedule == "zero", cost)).alias("zero_cost_eur"),
        F.max(when(is_real_schedule, cost)).alias("worst_real_cost_eur"),
        F.min(when(is_real_schedule, struct(-cost, schedule)))["schedule"].alias(
            "worst_schedule"
        ),
        collect_list(when(is_real_schedule, cost)).alias("real_costs"),
    )
    beaten_count = size(
        F.filter("real_costs", lambda real_cost: real_cost >= col("zero_cost_eur"))
    ).cast("long")
    return series_costs.withColumns(
        {"schedules_beaten": beaten_count, "passed": beaten_count == 0}
    ).drop("real_costs")
