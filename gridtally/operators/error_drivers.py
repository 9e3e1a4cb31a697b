"""Break down the published forecast's error and cost by the conditions that drive them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile

from gridtally.functions.columns import FLOAT_TOLERANCE, alias_columns, unpivot_cases
from gridtally.functions.pricing import long_spread, settle
from gridtally.names import INTERVAL, SERIES, WIND_SPEED
from gridtally.operators.features import outturn_features, physics_features
from gridtally.operators.joins import salted_join
from gridtally.operators.timeline import with_row_offsets
from gridtally.settings import DEFAULT_SETTINGS, Horizon, Settings

DRIVERS = ("ramp", "model_spread", "recent_error", "price_spread", "error_size")


def driver_values(mart: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute `error_mw`, `cost_eur` and the `DRIVERS` for each interval with an actual. Requires `interval_hours`.

    `ramp` is the absolute change in expected turbine output since the previous interval, `model_spread` the standard
    deviation of wind speed across weather models, and `recent_error` the latest signed error published by the
    intraday deadline.
    """
    lag = min(settings.outturn_lag_hours)
    features = outturn_features(
        mart, replace(settings, horizon=Horizon.INTRADAY, outturn_lag_hours=(lag,))
    )
    features = with_row_offsets(
        physics_features(features, settings),
        SERIES,
        {"earlier_fraction": ("power_fraction", -1)},
    )
    output_columns = {
        "error_mw": col("tso_error_mw"),
        "cost_eur": settle(col("tso_forecast_mw")).cost_eur,
        "ramp": F.abs(col("power_fraction") - col("earlier_fraction")),
        "model_spread": col(f"{WIND_SPEED}_model_sd"),
        "recent_error": col(f"tso_error_lag{lag}h"),
        "price_spread": F.abs(long_spread()),
        "error_size": F.abs("tso_error_mw"),
    }
    return features.dropna(subset="actual_mw").select(
        *INTERVAL, *alias_columns(output_columns)
    )


def error_by_band(
    driver_df: DataFrame, drivers: Sequence[str] = DRIVERS, num_bands: int = 5
) -> DataFrame:
    """Aggregate error and cost per series, driver and band. `driver_df` is scanned twice.

    Each series' non-null driver values are bucketed by exact quantiles into equal-frequency bands, numbered from 1.
    Ties go to the lowest matching band, so some bands may be empty.
    """
    quantiles = [band / num_bands for band in range(1, num_bands)]
    edges = driver_df.groupBy(*SERIES).agg(
        *[percentile(name, quantiles).alias(f"{name}_edges") for name in drivers]
    )

    def assign_band(name: str) -> dict:
        exceeds_edge = [
            (col(name) - col(f"{name}_edges")[edge] > FLOAT_TOLERANCE).cast("int")
            for edge in range(num_bands - 1)
        ]
        return {"value": col(name), "band": sum(exceeds_edge, lit(1))}

    banded = salted_join(driver_df, edges, SERIES).select(
        *SERIES,
        "error_mw",
        "cost_eur",
        unpivot_cases("driver", {name: assign_band(name) for name in drivers}),
    )
    metrics = {
        "intervals": count("*"),
        "mean_driver": avg("value"),
        "mae_mw": avg(F.abs("error_mw")),
        "bias_mw": avg("error_mw"),
        "cost_eur": F.sum("cost_eur"),
    }
    return (
        banded.dropna(subset="value")
        .groupBy(*SERIES, "driver", "band")
        .agg(*alias_columns(metrics))
    )
