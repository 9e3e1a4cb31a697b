"""Point-in-time model features, using only data available at each interval's deadline."""

from collections.abc import Collection, Sequence
from datetime import timedelta
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    cos,
    lit,
    month,
    sin,
    try_divide,
    when,
)

from gridtally.errors import InvalidInputError
from gridtally.functions.columns import all_not_null
from gridtally.functions.physics import time_of_day_angle, power_fraction
from gridtally.names import DAY, DEADLINE, INTERVAL, PRICES, SERIES, TIME, WIND_SPEED
from gridtally.operators.intervals import forecast_error
from gridtally.operators.timeline import (
    LookbackWindows,
    with_lookback_columns,
    with_row_offsets,
)
from gridtally.operators.weather import weather_columns
from gridtally.settings import DEFAULT_SETTINGS, Horizon, Settings

CALENDAR_COLUMNS = ("hour_sin", "hour_cos", "month")

_FLEET_SPEED = f"{WIND_SPEED}_v"


def _speed_sources(settings: Settings) -> dict[str, str]:
    site_sources = {
        f"pf_site_{index}": f"ws_site_{index}"
        for index in range(settings.profiled_sites)
    }
    return {"power_fraction": _FLEET_SPEED, **site_sources}


def _shape_base_columns(settings: Settings) -> list[str]:
    return [
        _FLEET_SPEED,
        "power_fraction",
        *(["tso_forecast_mw"] if settings.use_tso_forecast else []),
    ]


def _offset_column_name(base: str, step: int) -> str:
    return f"{base}_t{'m' if step < 0 else 'p'}{abs(step)}"


def physics_columns(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the column names added by `physics_features`."""
    return list(_speed_sources(settings))


def shape_columns(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the column names added by `shape_features`."""
    return [
        name
        for base in _shape_base_columns(settings)
        for name in (
            *[_offset_column_name(base, step) for step in settings.neighbour_steps],
            f"{base}_roll3",
            f"{base}_delta",
        )
    ]


def outturn_columns(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the column names added by `outturn_features`. There are none at the day-ahead horizon."""
    if settings.horizon is Horizon.DAY_AHEAD or not settings.outturn_lag_hours:
        return []
    lag_columns = [
        f"{prefix}_lag{hours}h"
        for hours in settings.outturn_lag_hours
        for prefix in ("actual", "tso_error")
    ]
    return [*lag_columns, "persistence_gap"]


def feature_columns(
    available: Collection[str], settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Return the available columns that a model may use as features.

    An allow-list prevents prices, the target and any columns added later from leaking into the model.
    """
    allowed = [
        *weather_columns(settings),
        *physics_columns(settings),
        *shape_columns(settings),
        *outturn_columns(settings),
        *CALENDAR_COLUMNS,
        *(["tso_forecast_mw"] if settings.use_tso_forecast else []),
    ]
    return [name for name in allowed if name in available]


def physics_features(
    mart: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the turbine output fraction for each fleet-level and per-site wind speed column present."""
    available = mart.columns
    sources = {
        name: speed
        for name, speed in _speed_sources(settings).items()
        if speed in available
    }
    return mart.withColumns(
        {
            name: power_fraction(col(speed), settings.turbine)
            for name, speed in sources.items()
        }
    )


def calendar_features(rows: DataFrame) -> DataFrame:
    """Add a cyclical (sine/cosine) encoding of the UTC time of day, and the UTC month."""
    angle = time_of_day_angle(col(TIME))
    return rows.withColumns(
        {"hour_sin": sin(angle), "hour_cos": cos(angle), "month": month(TIME)}
    )


def add_lag_lead_features(
    rows: DataFrame, base_columns: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add row-based lags (e.g. `_tm1`) and leads (e.g. `_tp1`) of each base column, regardless of time gaps.

    At the day-ahead horizon the next day's forecasts are published after the deadline, so leads
    are clamped to the last row of the delivery day.
    """
    steps = sorted({*settings.neighbour_steps, -1, 1})
    offsets = {
        _offset_column_name(base, step): (base, step)
        for base in base_columns
        for step in steps
    }
    if settings.horizon is not Horizon.DAY_AHEAD:
        return with_row_offsets(rows, SERIES, offsets)

    def lead_within_day(base: str, step: int) -> Column:
        if step == 0:
            return col(base)
        same_day = col(f"_{DAY}_{step}") == col(DAY)
        return when(same_day, col(f"_{base}_{step}")).otherwise(
            lead_within_day(base, step - 1)
        )

    temp_leads = {
        f"_{name}_{step}": (name, step)
        for name in (DAY, *base_columns)
        for step in range(1, steps[-1] + 1)
    }
    clamped_leads = {
        name: lead_within_day(base, step)
        for name, (base, step) in offsets.items()
        if step > 0
    }
    lag_offsets = {
        name: offset for name, offset in offsets.items() if name not in clamped_leads
    }
    return (
        with_row_offsets(rows, SERIES, lag_offsets | temp_leads)
        .withColumns(clamped_leads)
        .drop(*temp_leads)
    )


def centred_mean(base: str) -> Column:
    """Return a column's centred three-row mean, ignoring nulls. Requires `add_lag_lead_features`."""
    values = [
        col(_offset_column_name(base, -1)),
        col(base),
        col(_offset_column_name(base, 1)),
    ]
    total = reduce(add, (coalesce(value, lit(0.0)) for value in values))
    return try_divide(
        total, reduce(add, (value.isNotNull().cast("double") for value in values))
    )


def ramp_delta(base: str) -> Column:
    """Return a column's difference from the previous row. Requires `add_lag_lead_features`."""
    return col(base) - col(_offset_column_name(base, -1))


def shape_features(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add each forecast's lags, leads, centred mean and ramp, since errors are concentrated on ramps."""
    available = rows.columns
    base_columns = [base for base in _shape_base_columns(settings) if base in available]
    if not base_columns:
        return rows
    means = {f"{base}_roll3": centred_mean(base) for base in base_columns}
    ramps = {f"{base}_delta": ramp_delta(base) for base in base_columns}
    return add_lag_lead_features(rows, base_columns, settings).withColumns(
        means | ramps
    )


def outturn_features(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS, keep_blocks: bool = False
) -> DataFrame:
    """Add outturn and forecast error, lagged far enough to have been published by the deadline.

    Lags are time-based rather than row-based, so neither a gap nor a finer resolution can shorten them.
    For `keep_blocks`, see `with_lookback_columns`.
    """
    if not outturn_columns(settings):
        return rows
    lag_hours = settings.outturn_lag_hours

    def build_lag_columns(windows: LookbackWindows) -> dict[str, Column]:
        return {
            f"{prefix}_lag{hours}h": F.max(value).over(
                windows.exactly(timedelta(hours=hours))
            )
            for hours in lag_hours
            for prefix, value in (
                ("actual", col("actual_mw")),
                ("tso_error", forecast_error()),
            )
        }

    gap = col(f"actual_lag{min(lag_hours)}h") - col("tso_forecast_mw")
    return with_lookback_columns(
        rows, SERIES, timedelta(hours=max(lag_hours)), build_lag_columns, keep_blocks
    ).withColumn("persistence_gap", gap)


def feature_matrix(mart: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build all features for a mart, along with the deadline, target and prices needed for training.

    A row is `complete` if no feature is null; only complete rows are used for training or prediction.
    `inputs` repeats the features as a single-precision array, in the order of `input_names`. Both columns
    are built incrementally, so a query that selects only these two avoids shuffling the wide rows.
    """
    if not feature_columns(mart.columns, settings):
        raise InvalidInputError("the mart has no feature columns")
    df = calendar_features(mart).withColumns(
        {"complete": lit(True), "inputs": array().cast("array<float>")}
    )
    feature_names: list[str] = []
    for add_features in (
        physics_features,
        partial(outturn_features, keep_blocks=True),
        shape_features,
    ):
        df = add_features(df, settings)
        new_names = [
            name
            for name in feature_columns(df.columns, settings)
            if name not in feature_names
        ]
        extended_inputs = concat(
            "inputs", array(*[col(name).cast("float") for name in new_names])
        )
        df = df.withColumns(
            {
                "complete": col("complete") & all_not_null(new_names),
                "inputs": extended_inputs,
            }
        )
        feature_names += new_names
    inputs = col("inputs").alias("inputs", metadata={"names": feature_names})
    # Keep the published forecast even when it is not a feature, as it is the baseline for every result.
    output_columns = dict.fromkeys(
        [
            *feature_columns(feature_names, settings),
            *{"tso_forecast_mw"} & set(df.columns),
        ]
    )
    return df.select(
        *INTERVAL,
        DAY,
        DEADLINE,
        *PRICES,
        "actual_mw",
        "complete",
        *output_columns,
        inputs,
    )


def input_names(features: DataFrame) -> list[str]:
    """Return the feature names of a feature matrix's `inputs` array, in array order."""
    return features.schema["inputs"].metadata["names"]


def used_features(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Return the features a model uses in display order, with the per-site columns grouped together."""
    names = feature_columns(input_names(features), settings)
    site_names = [name for name in names if name.startswith("pf_site_")]
    other_names = [name for name in names if name not in site_names]
    insert_at = (
        other_names.index("ws_site_sd")
        if "ws_site_sd" in other_names
        else len(other_names)
    )
    return [*other_names[:insert_at], *site_names, *other_names[insert_at:]]
