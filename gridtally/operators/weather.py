"""Aggregate site forecasts into one row of fleet weather per zone and hour.

Spread across weather models and spread across sites are separate signals, so each is measured at
its own grain: model spread after averaging over sites, and site spread after averaging over models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    atan2,
    avg,
    bit_or,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode_outer,
    first,
    greatest,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)

from gridtally.functions.columns import (
    ROUNDING_DIGITS,
    alias_columns,
    unpivot_cases,
    round_for_sorting,
)
from gridtally.functions.market_time import (
    deadline_epoch_offset,
    interval_deadline,
    with_epoch_offsets,
)
from gridtally.names import (
    DAY,
    DEADLINE,
    ISSUED,
    RETRIEVED,
    TIME,
    WIND_DIRECTION,
    WIND_SPEED,
)
from gridtally.operators.day_rows import (
    FILLED,
    START,
    deduplicate_slots,
    pack_days,
    aggregate_per_slot,
    slot_time,
    explode_days,
    explode_slots,
)
from gridtally.operators.zone_parts import repartition_by_zone
from gridtally.settings import DEFAULT_SETTINGS, Settings

# This column order lets most sort comparisons finish before reaching a second string column.
FORECAST_KEY = ("zone", TIME, "variable", "model", "site")


def _first_per_key(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _with_forecast_age(forecasts: DataFrame, column_name: str) -> DataFrame:
    """Add a column with the interval from each run's issue time to its valid time."""
    with_offsets = with_epoch_offsets(forecasts, _valid=TIME, _issued=ISSUED)
    return with_offsets.withColumn(column_name, col("_valid") - col("_issued")).drop(
        "_valid", "_issued"
    )


def filter_issued_by_deadline(
    forecasts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep runs issued at or before their hour's deadline, and add that deadline as `gate_closure_utc`."""
    with_offsets = with_epoch_offsets(forecasts, _valid=TIME, _issued=ISSUED)
    eligible = with_offsets.filter(
        col("_issued") <= deadline_epoch_offset(col("_valid"), col(DAY), settings)
    )
    return eligible.drop("_valid", "_issued").withColumn(
        DEADLINE, interval_deadline(col(TIME), col(DAY), settings)
    )


def select_latest_eligible_runs(
    forecasts: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select the eligible run with the smallest lead per key, breaking ties by the greatest `tie_breaker`.

    Late runs are filtered out before ranking, so no ordering can select one. `keys` must include the valid time.
    Runs are ranked as packed days: each keeps the hours that no higher-ranked run covers.
    """
    eligible = filter_issued_by_deadline(forecasts, settings)
    run_keys = [
        name
        for name in eligible.columns
        if name not in (TIME, ISSUED, DEADLINE, "value")
    ]
    # Encode the issue time as an offset from the valid time, which is the same for all hours of a run.
    with_age = _with_forecast_age(eligible, "_age").withColumn(
        ISSUED, when(col(TIME).isNull(), col(ISSUED))
    )
    packed_days = pack_days(
        with_age,
        [*run_keys, "_age", ISSUED],
        {"value": aggregate_per_slot("max", "value")},
        settings.timezone,
    )

    series_keys = [name for name in keys if name != TIME]
    order_by = (asc("lead_days"), desc(tie_breaker))
    # Deduplicate runs that cover the same hours first, so repeated fetches of a day add no rows downstream.
    candidates = _first_per_key(packed_days, [*series_keys, START, FILLED], *order_by)
    selected = explode_days(
        deduplicate_slots(candidates, series_keys, *order_by), "value"
    )
    time_columns = {
        ISSUED: coalesce(ISSUED, col(TIME) - col("_age")),
        DEADLINE: interval_deadline(col(TIME), col(DAY), settings),
    }
    return selected.withColumns(time_columns).select(eligible.columns)


def latest_forecasts(weather: DataFrame) -> DataFrame:
    """Return the latest retrieval for each site, model, variable and hour."""
    return _first_per_key(weather, FORECAST_KEY, desc(RETRIEVED))


def _direction_from_components(east: Column, north: Column, weight: Column) -> Column:
    return when(
        weight != 0, pmod(round_for_sorting(F.degrees(atan2(east, north))), lit(360))
    )


def _weighted_circular_mean(degrees: Column, weight: Column) -> Column:
    """Aggregate directions into their weighted circular mean, so that 350 and 10 average to 0."""
    east = F.sum(weight * sin(radians(degrees)))
    north = F.sum(weight * cos(radians(degrees)))
    return _direction_from_components(east, north, F.sum(weight))


def _circular_stddev(degrees: Column) -> Column:
    """Aggregate directions into their circular standard deviation in degrees; null for fewer than two values."""
    resultant_length = hypot(avg(sin(radians(degrees))), avg(cos(radians(degrees))))
    return when(
        count(degrees) > 1,
        F.degrees(sqrt(2 * greatest(1 - resultant_length, lit(0.0)))),
    )


def _is_circular(variable: str, settings: Settings) -> bool:
    return settings.circular_wind_direction and variable == WIND_DIRECTION


def _group_by_zone_hour(df: DataFrame) -> GroupedData:
    """Group intermediate results by zone and hour.

    Repartitioning first avoids map-side aggregation. The previous shuffle spread each hour's few rows
    across partitions, so aggregating before this shuffle would only make the rows wider.
    """
    return df.repartition("zone", TIME).groupBy("zone", TIME)


def _fleet_aggregates(settings: Settings) -> dict[str, Column]:
    """Build aggregates over sites: each variable's weighted mean (null if weights sum to 0) and latest issue time."""
    aggregates = {}
    for variable in settings.weather_variables:
        is_variable = col("variable") == variable
        value = col("value")
        weight = when(is_variable, col("weight"))
        linear_mean = try_divide(F.sum(value * weight), F.sum(weight))
        aggregates[variable] = (
            _weighted_circular_mean(value, weight)
            if _is_circular(variable, settings)
            else linear_mean
        )
        aggregates[f"{variable}_issued"] = F.max(when(is_variable, col(ISSUED)))
    return aggregates


def capacity_weighted_mean(
    weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each variable's weighted fleet mean and latest issue time per zone, hour and model.

    Sites, variables and retrievals are all aggregated map-side, so a zone with many of them does not
    skew the shuffle.
    """
    return weather.groupBy("zone", TIME, "model").agg(
        *alias_columns(_fleet_aggregates(settings))
    )


def _consensus_aggregates(variable: str, settings: Settings) -> dict[str, Column]:
    """Build aggregates over the per-model fleet means of one variable."""
    value = col(variable)
    is_circular = _is_circular(variable, settings)
    return {
        "models": count(value),
        "mean_value": (
            _weighted_circular_mean(value, value.isNotNull().cast("int"))
            if is_circular
            else avg(value)
        ),
        "model_sd": _circular_stddev(value) if is_circular else stddev_samp(value),
        "issued_utc": F.max(f"{variable}_issued"),
    }


def model_consensus(
    weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the cross-model mean, standard deviation and latest issue time per zone, hour and variable."""
    aggregates = {
        variable: _consensus_aggregates(variable, settings)
        for variable in settings.weather_variables
    }
    hourly = _group_by_zone_hour(capacity_weighted_mean(weather, settings)).agg(
        unpivot_cases("variable", aggregates)
    )
    return hourly.filter(col("issued_utc").isNotNull())


def _wide_consensus_aggregates(settings: Settings) -> dict[str, Column]:
    """Build `model_consensus` aggregates in wide format: `<variable>_v`, `_model_sd` and the latest run's `_age`."""
    aggregates = {}
    for variable in settings.weather_variables:
        consensus = _consensus_aggregates(variable, settings)
        aggregates[f"{variable}_v"] = consensus["mean_value"]
        aggregates[f"{variable}_model_sd"] = consensus["model_sd"]
        aggregates[f"{variable}_age"] = F.min(f"{variable}_age")
    return aggregates


def site_mean(weather: DataFrame) -> DataFrame:
    """Compute each site's unweighted mean wind `speed` per hour, over all models and retrievals."""
    speeds = weather.filter(col("variable") == WIND_SPEED)
    return speeds.groupBy("zone", TIME, "site").agg(avg("value").alias("speed"))


def _with_site_index(
    speeds: DataFrame, sites: DataFrame, settings: Settings
) -> DataFrame:
    profiled_sites = sites.filter(col("site_index") < settings.profiled_sites).select(
        "zone", "site", "site_index"
    )
    return speeds.join(profiled_sites, ["zone", "site"], "left")


def _site_speeds(settings: Settings) -> dict[str, Column]:
    speeds = {
        f"ws_site_{index}": F.max(when(col("site_index") == index, col("speed")))
        for index in range(settings.profiled_sites)
    }
    return speeds | {"ws_site_sd": stddev_samp("speed")}


def site_profile(
    weather: DataFrame, sites: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot wind speed at the first listed sites per zone and hour, with the standard deviation over all sites."""
    grouped = _with_site_index(site_mean(weather), sites, settings).groupBy(
        "zone", TIME
    )
    return grouped.agg(
        count("speed").alias("sites"), *alias_columns(_site_speeds(settings))
    )


def weather_columns(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the hourly weather column names in mart order."""
    consensus = [
        f"{variable}_{suffix}"
        for variable in settings.weather_variables
        for suffix in ("v", "model_sd")
    ]
    return [
        *consensus,
        *[f"ws_site_{index}" for index in range(settings.profiled_sites)],
        "ws_site_sd",
    ]


def hourly_weather(
    weather: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the model consensus and site profile in a single scan, with one row per zone and hour.

    Every row contributes to its model's fleet mean. Wind speed rows are duplicated, with variable and
    model set to null, to also contribute to their site's mean. The means are shuffled as one packed row
    per day. The result stays partitioned by zone and the day's `START`, or by zone alone (see
    `repartition_by_zone`) if `num_partitions` is given.
    """
    per_site = col("per_site")
    value = col("value")
    per_site_flags = when(col("variable") == WIND_SPEED, lit([False, True])).otherwise(
        lit([False])
    )
    keep_conditions = {
        "site": per_site,
        "model": ~per_site,
        "variable": ~per_site,
        "age": ~per_site,
    }
    exploded = _with_forecast_age(weather, "age").withColumn(
        "per_site", explode_outer(per_site_flags)
    )
    exploded = exploded.withColumns(
        {
            name: when(condition, col(name))
            for name, condition in keep_conditions.items()
        }
    )
    weight = when(per_site, value.isNotNull().cast("double")).otherwise(col("weight"))
    terms = {"weighted": value * weight, "weights": weight}
    if settings.circular_wind_direction:
        terms |= {
            "east": weight * sin(radians(value)),
            "north": weight * cos(radians(value)),
        }
    measures = {"mean": _slot_means(settings), "age": aggregate_per_slot("min", "age")}
    packed_days = pack_days(
        exploded.withColumns(terms),
        ["zone", "per_site", "site", "model", "variable"],
        measures,
    )
    if num_partitions:
        packed_days = _with_site_index(
            repartition_by_zone(packed_days, num_partitions),
            repartition_by_zone(sites, num_partitions).hint("shuffle_hash"),
            settings,
        )
    else:
        packed_days = _with_site_index(packed_days, sites, settings).repartition(
            "zone", START
        )

    def first_where(condition: Column, measure: str) -> Column:
        return first(when(condition, col(measure)), ignorenulls=True)

    arrays = {"speed": first_where(per_site, "mean")}
    age_to_issued = {}
    for variable in settings.weather_variables:
        is_variable = col("variable") == variable
        arrays |= {
            variable: first_where(is_variable, "mean"),
            f"{variable}_age": first_where(is_variable, "age"),
        }
        age_to_issued[f"{variable}_age"] = f"{variable}_issued"
    grouped = packed_days.groupBy("zone", START, "model", "site", "site_index")
    slots = explode_slots(
        grouped.agg(bit_or(FILLED).alias(FILLED), *alias_columns(arrays)), *arrays
    )
    aggregates = _wide_consensus_aggregates(settings) | _site_speeds(settings)
    # Derive timestamps after aggregating, so they are computed once per hour rather than per model and site.
    hourly = slots.groupBy("zone", START, "slot").agg(*alias_columns(aggregates))
    hourly = hourly.select("zone", START, slot_time().alias(TIME), *aggregates)
    return hourly.withColumns(
        {age: col(TIME) - col(age) for age in age_to_issued}
    ).withColumnsRenamed(age_to_issued)


def _slot_means(settings: Settings) -> Column:
    """Build the `pack_days` aggregate for a variable's hourly weighted means, null where the weights sum to 0."""
    weighted, weights, east, north = (
        aggregate_per_slot("sum", term)
        for term in ("weighted", "weights", "east", "north")
    )
    linear_means = zip_with(
        weighted, weights, lambda total, weight: try_divide(total, weight)
    )
    if not settings.circular_wind_direction:
        return linear_means
    vectors = zip_with(
        east, north, lambda x, y: struct(x.alias("east"), y.alias("north"))
    )
    circular_means = zip_with(
        vectors,
        weights,
        lambda vector, weight: _direction_from_components(
            vector["east"], vector["north"], weight
        ),
    )
    return when(col("variable") == WIND_DIRECTION, circular_means).otherwise(
        linear_means
    )
