"""Day-ahead and imbalance price statistics per zone: levels, hourly profiles and penalty asymmetry. Inputs are market logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    least,
    lit,
    percentile,
    percentile_approx,
    row_number,
    struct,
    when,
)

from gridtally.functions.columns import (
    FLOAT_TOLERANCE,
    all_not_null,
    alias_columns,
    fraction_where,
)
from gridtally.functions.market_time import delivery_date, local_hour, format_month
from gridtally.functions.pricing import optimal_quantile, long_spread, mean_penalties
from gridtally.names import DAY_AHEAD_PRICE, IMBALANCE_PRICE, PRICES, TIME
from gridtally.operators.intervals import price_pivot
from gridtally.operators.joins import salted_join
from gridtally.operators.revisions import (
    is_series,
    latest_revision,
    pivot_latest_values,
)
from gridtally.settings import DEFAULT_SETTINGS, Settings

# Within this range of tau, the penalty asymmetry is too small to justify biasing the schedule.
SYMMETRIC_FROM, SYMMETRIC_TO = 0.42, 0.58
COMPARED_PRICE_SERIES = 3

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def day_ahead_prices(log: DataFrame) -> DataFrame:
    """Return the latest revision of the day-ahead `price` per zone and timestamp."""
    return pivot_latest_values(
        log, ["zone", TIME], {"price": is_series(DAY_AHEAD_PRICE)}
    )


def price_summary(log: DataFrame) -> DataFrame:
    """Summarize prices per zone: the mean, the share of negative prices, and the min and max with their first timestamps."""
    price = col("price")
    return (
        day_ahead_prices(log)
        .groupBy("zone")
        .agg(
            count("*").alias("intervals"),
            avg(price).alias("mean_price"),
            fraction_where(price < 0).alias("share_negative"),
            F.min(price).alias("min_price"),
            F.min(struct(price, TIME))[TIME].alias("min_time_utc"),
            F.max(price).alias("max_price"),
            F.min(struct(-price, TIME))[TIME].alias("max_time_utc"),
        )
    )


def _hourly_prices(log: DataFrame, settings: Settings) -> DataFrame:
    return day_ahead_prices(log).withColumn(
        "local_hour", local_hour(col(TIME), settings.timezone)
    )


def _quartile_columns(quartiles: Column) -> dict[str, Column]:
    return {"intervals": count("*")} | {
        name: quartiles[index] for index, name in enumerate(_QUARTILES)
    }


def hourly_price_profile(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact, interpolated price quartiles per zone and local hour."""
    metrics = _quartile_columns(percentile("price", list(_QUARTILES.values())))
    return (
        _hourly_prices(log, settings)
        .groupBy("zone", "local_hour")
        .agg(*alias_columns(metrics))
    )


def _aggregate_by_zone_and_overall(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per zone (`level` 'zone') and across zones (`level` 'all', zone '*'). Use mergeable aggregates."""
    grouped = df.groupingSets([["zone", *keys], [*keys]], "zone", *keys)
    aggregated = grouped.agg(
        (grouping("zone") == 1).alias("overall"), *alias_columns(metrics)
    )
    level = when(col("overall"), "all").otherwise("zone")
    return aggregated.select(
        level.alias("level"), coalesce("zone", lit("*")).alias("zone"), *keys, *metrics
    )


def _approx_quantiles(
    column: str, quantiles: Sequence[float], rank_error: float
) -> Column:
    """Compute approximate quantiles. Accuracy is set higher than requested because merging many sketches adds error."""
    return percentile_approx(column, list(quantiles), int(5 / rank_error))


def hourly_price_profile_approx(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate price quartiles by local hour, per zone and overall, using bounded-size sketches."""
    metrics = _quartile_columns(
        _approx_quantiles("price", list(_QUARTILES.values()), rank_error)
    )
    return _aggregate_by_zone_and_overall(
        _hourly_prices(log, settings), ["local_hour"], metrics
    )


def _spreads(log: DataFrame) -> DataFrame:
    prices = price_pivot(log.filter(~is_series(IMBALANCE_PRICE, "Short")))
    return prices.select("zone", long_spread().alias("spread")).dropna()


def spread_profile(log: DataFrame) -> DataFrame:
    """Compute each zone's mean spread and the share of intervals where the long price exceeds the day-ahead price."""
    return (
        _spreads(log)
        .groupBy("zone")
        .agg(
            count("*").alias("intervals"),
            avg("spread").alias("mean_spread_eur_mwh"),
            fraction_where(col("spread") < 0).alias("share_above_day_ahead"),
        )
    )


def spread_cap_approx(
    log: DataFrame, cap_quantile: float = 0.99, rank_error: float = 0.001
) -> DataFrame:
    """Compute the approximate median and cap of absolute spreads, per zone and overall, for calibrating cost weights."""
    quantiles = _approx_quantiles("size", [0.5, cap_quantile], rank_error)
    metrics = {
        "intervals": count("*"),
        "max_abs_spread": F.max("size"),
        "median_abs_spread": quantiles[0],
        "cap_abs_spread": quantiles[1],
    }
    return _aggregate_by_zone_and_overall(
        _spreads(log).withColumn("size", F.abs("spread")), [], metrics
    )


def _penalty_asymmetry(log: DataFrame, *keys: Column | str) -> DataFrame:
    complete_prices = price_pivot(log).filter(all_not_null(PRICES))
    penalties = complete_prices.groupBy(*keys).agg(
        count("*").alias("intervals"), *mean_penalties()
    )
    tau = optimal_quantile(col("c_long"), col("c_short"))
    verdict = (
        when(tau < SYMMETRIC_FROM, "SHORT punished")
        .when(tau <= SYMMETRIC_TO, "symmetric")
        .when(tau > SYMMETRIC_TO, "LONG punished")
    )
    ratio = greatest("c_long", "c_short") / greatest(
        least("c_long", "c_short"), lit(FLOAT_TOLERANCE)
    )
    return penalties.withColumns({"tau": tau, "asymmetry": ratio, "verdict": verdict})


def market_scan(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Report which imbalance direction has the higher penalty in each of `zones`. Zones without prices are retained."""
    return zones.join(_penalty_asymmetry(log, "zone"), "zone", "left").fillna(
        {"intervals": 0}
    )


def monthly_tau(log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute the `market_scan` metrics per delivery month, to distinguish structural from seasonal asymmetry."""
    return _penalty_asymmetry(
        log,
        "zone",
        format_month(delivery_date(col(TIME), settings.timezone)).alias("month"),
    )


def fallback_zone(listed_zones: DataFrame, publishing_zones: DataFrame) -> DataFrame:
    """Map each listed zone to a `source_zone`: itself if it publishes data, otherwise the highest-priority zone that does."""
    flagged_zones = listed_zones.join(
        publishing_zones.select("zone", lit(True).alias("publishes")), "zone", "left"
    )
    preferred_zone = (
        flagged_zones.filter("publishes")
        .agg(F.min(struct("list_rank", "zone"))["zone"])
        .scalar()
    )
    source_zone = when(col("publishes"), col("zone")).otherwise(
        coalesce(preferred_zone, "zone")
    )
    return flagged_zones.select("zone", source_zone.alias("source_zone"))


def price_ranges(log: DataFrame) -> DataFrame:
    """Compute each zone's min and max day-ahead price and imbalance price, using the first `COMPARED_PRICE_SERIES` series by name."""
    series_ranges = (
        latest_revision(
            log.filter(col("dataset").isin(IMBALANCE_PRICE, DAY_AHEAD_PRICE))
        )
        .groupBy("zone", "dataset", "variable")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("zone", "dataset").orderBy("variable")
            ),
        )
        .filter(col("place") <= COMPARED_PRICE_SERIES)
    )
    metrics = {"price_series": count_if(is_series(IMBALANCE_PRICE))}
    for prefix, dataset in (
        ("imbalance", IMBALANCE_PRICE),
        ("day_ahead", DAY_AHEAD_PRICE),
    ):
        metrics[f"{prefix}_min"] = F.min(when(is_series(dataset), col("low")))
        metrics[f"{prefix}_max"] = F.max(when(is_series(dataset), col("high")))
    return series_ranges.groupBy("zone").agg(*alias_columns(metrics))


def imbalance_price_range(ranges: DataFrame, listed_zones: DataFrame) -> DataFrame:
    """Return each listed zone's `price_ranges` row, or its fallback zone's row if it has no imbalance prices."""
    source_zones = fallback_zone(listed_zones, ranges.filter("price_series > 0"))
    # All zones without prices share one source zone, which skews the join key, so salt the join by zone.
    joined = salted_join(
        source_zones,
        ranges.withColumnRenamed("zone", "source_zone"),
        ["source_zone"],
        "left",
        "zone",
    )
    return joined.select("zone", "source_zone", *ranges.drop("zone").columns).fillna(
        {"price_series": 0}
    )
