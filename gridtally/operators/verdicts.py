"""Results of the seven registered data quality checks in a common schema, and the quality gate on blocking checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    inline,
    lag,
    lit,
    struct,
    when,
)

from gridtally.functions.columns import alias_columns
from gridtally.names import SERIES, SERIES_DAY, TIME
from gridtally.operators import checks
from gridtally.operators.intervals import with_interval_hours


def _build_check_result(
    found: Column,
    check_name: str,
    metric: str,
    message: Column,
    *,
    blocking: bool,
    error: Column,
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        coalesce(found["passed"], lit(True)).alias("passed"),
        when(error, "ERROR").otherwise("WARN").alias("severity"),
        lit(blocking).alias("blocking"),
        found[metric].cast("double").alias("metric"),
        message.alias("message"),
    )


def _format_message(template: str, found: Column, *fields: str) -> Column:
    return format_string(template, *[found[field] for field in fields])


def _leakage_result(found: Column) -> Column:
    message = (
        when(
            found["passed"],
            _format_message(
                "None of %d issue times is after its deadline.", found, "values_checked"
            ),
        )
        .when(
            found["leaking_values"] > 0,
            _format_message("Issued after the deadline: %s.", found, "leaks"),
        )
        .otherwise("The table has no issue times, so its weather cannot be cleared.")
    )
    return _build_check_result(
        found,
        "leakage",
        "min_headroom_minutes",
        message,
        blocking=True,
        error=lit(True),
    )


def _day_length_result(found: Column) -> Column:
    message = concat_ws(
        " ",
        _format_message(
            "%d of %d days span 23, 24 or 25 hours.", found, "days_ok", "days_checked"
        ),
        when(
            ~found["passed"],
            _format_message("The first that don't: %s.", found, "bad_days"),
        ),
    )
    return _build_check_result(
        found, "day_length", "days_ok", message, blocking=False, error=lit(False)
    )


def _unique_intervals_result(found: Column) -> Column:
    message = _format_message(
        "%d of %d rows repeat a valid time.", found, "duplicates", "intervals"
    )
    return _build_check_result(
        found,
        "unique_intervals",
        "duplicates",
        message,
        blocking=False,
        error=lit(True),
    )


def _comparable_result(found: Column) -> Column:
    template = (
        f"Outturn is %.3f times the forecast (allowed: {checks.RATIO_MIN} to {checks.RATIO_MAX}) "
        f"and correlates with it at %.3f (needed: {checks.MIN_CORRELATION})."
    )
    message = when(
        found["ratio"].isNull() | found["correlation"].isNull(),
        _format_message(
            "Forecast and outturn cannot be compared on their %d shared intervals.",
            found,
            "intervals",
        ),
    ).otherwise(_format_message(template, found, "ratio", "correlation"))
    return _build_check_result(
        found, "comparable", "ratio", message, blocking=True, error=lit(True)
    )


def _pricing_regime_result(found: Column) -> Column:
    template = "Pricing is %s: the two prices differ in %d of %d intervals."
    message = when(found["intervals"] == 0, "There are no imbalance prices.").otherwise(
        _format_message(template, found, "regime", "intervals_differing", "intervals")
    )
    return _build_check_result(
        found, "pricing_regime", "share_dual", message, blocking=False, error=lit(False)
    )


def _well_posed_result(found: Column) -> Column:
    has_prices = found["intervals"] > 0
    template = "Against perfect foresight the forecast costs %.0f EUR and a zero schedule %.0f EUR; neither may gain."
    message = when(
        has_prices, _format_message(template, found, "tso_cost_eur", "zero_cost_eur")
    ).otherwise("Nothing is priced.")
    return _build_check_result(
        found, "well_posed", "zero_cost_eur", message, blocking=True, error=has_prices
    )


def _sites_in_zone_result(found: Column) -> Column:
    has_distance = found["max_distance_deg"].isNotNull()
    message = (
        when(
            ~has_distance,
            "The zone has no listed sites or no centroid, so nothing was verified.",
        )
        .when(
            found["passed"],
            _format_message(
                "All %d sites lie near the zone's centroid.", found, "sites"
            ),
        )
        .otherwise(
            _format_message(
                "%d of %d sites lie far from the zone: %s.",
                found,
                "stray_sites",
                "sites",
                "strays",
            )
        )
    )
    return _build_check_result(
        found,
        "sites_in_zone",
        "max_distance_deg",
        message,
        blocking=True,
        error=has_distance,
    )


_RESULT_BUILDERS = {
    "leakage": _leakage_result,
    "day_length": _day_length_result,
    "unique_intervals": _unique_intervals_result,
    "comparable": _comparable_result,
    "pricing_regime": _pricing_regime_result,
    "well_posed": _well_posed_result,
    "sites_in_zone": _sites_in_zone_result,
}


def _explode_check_results(metrics_df: DataFrame) -> DataFrame:
    """Explode one row per series, with a metrics struct per check, into one result row per series and check."""
    results = [
        _RESULT_BUILDERS[name](col(name))
        for name in metrics_df.columns
        if name in _RESULT_BUILDERS
    ]
    return metrics_df.select(*SERIES, inline(array(*results)))


def _compute_mart_metrics(
    mart_df: DataFrame, **extra_metrics: dict[str, Column]
) -> DataFrame:
    """Compute all check metrics in one aggregation, after deriving the day-level flags with a window."""
    day_window = Window.partitionBy(*SERIES_DAY).orderBy(TIME)
    previous_time = lag(TIME).over(day_window)
    last_time = F.max(TIME).over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flags = {
        "new_time": ~previous_time.eqNullSafe(col(TIME)),
        "good_day": when(
            previous_time.isNull(), checks.is_valid_day_length(col(TIME), last_time)
        ),
    }
    metrics_by_check = {
        "leakage": checks.leakage_metrics(mart_df.columns),
        "day_length": checks.day_length_metrics(col("good_day")),
        "unique_intervals": checks.uniqueness_metrics(count_if("new_time")),
        "comparable": checks.comparability_metrics(),
        "pricing_regime": checks.pricing_regime_metrics(),
        **extra_metrics,
    }
    structs = {
        name: struct(*alias_columns(agg_exprs))
        for name, agg_exprs in metrics_by_check.items()
    }
    return mart_df.withColumns(flags).groupBy(*SERIES).agg(*alias_columns(structs))


def _with_site_check(series_df: DataFrame, site_check_df: DataFrame) -> DataFrame:
    return series_df.join(
        site_check_df.select("zone", struct("*").alias("sites_in_zone")), "zone", "left"
    )


def run_mart_checks(mart_df: DataFrame) -> DataFrame:
    """Run the five mart checks in a single scan of a table with the mart schema."""
    return _explode_check_results(_compute_mart_metrics(mart_df))


def run_settlement_checks(intervals_df: DataFrame) -> DataFrame:
    """Run the well-posedness check on a mart or settlement table."""
    return _explode_check_results(
        checks.check_well_posed(intervals_df).withColumn("well_posed", struct("*"))
    )


def get_site_check_results(series_df: DataFrame, site_check_df: DataFrame) -> DataFrame:
    """Return the zone's `check_sites_in_zone` result for each series. Zones without a result pass."""
    return _explode_check_results(
        _with_site_check(series_df.select(*SERIES).distinct(), site_check_df)
    )


def _is_blocking_failure() -> Column:
    return col("blocking") & ~col("passed")


def evaluate_quality_gate(results_df: DataFrame) -> DataFrame:
    """Return one row per series, with `blocked` set if any blocking check failed."""
    return results_df.groupBy(*SERIES).agg(
        bool_or(_is_blocking_failure()).alias("blocked")
    )


def with_series_blocked(results_df: DataFrame) -> DataFrame:
    """Add `series_blocked` to every check result, set if its series failed any blocking check."""
    return results_df.withColumn(
        "series_blocked",
        F.max(_is_blocking_failure()).over(Window.partitionBy(*SERIES)),
    )


def check_suite(
    mart_df: DataFrame, sites_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Run all seven checks on every series of a mart, even if one fails. Only the mart's keys are scanned twice."""
    metrics_df = _compute_mart_metrics(
        with_interval_hours(mart_df), well_posed=checks.cost_metrics()
    )
    return with_series_blocked(
        _explode_check_results(
            _with_site_check(metrics_df, checks.check_sites_in_zone(sites_df, zones_df))
        )
    )
