"""Screen for series whose forecast error can be priced reliably, before any weather data is fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridtally.functions.columns import alias_columns
from gridtally.functions.pricing import optimal_quantile
from gridtally.names import SERIES
from gridtally.operators.checks import (
    comparability_metrics,
    cost_metrics,
    pricing_regime_metrics,
)
from gridtally.operators.intervals import build_intervals_with_hours
from gridtally.operators.prices import monthly_tau
from gridtally.settings import DEFAULT_SETTINGS, Settings

SUITABLE = "suitable"


def zone_quantiles(log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return each zone's cost-optimal quantile over all its prices, and the minimum and maximum monthly quantile."""
    c_long, c_short = (
        F.sum(col(side) * col("intervals")) for side in ("c_long", "c_short")
    )
    agg_exprs = {
        "tau": optimal_quantile(c_long, c_short),
        "min_monthly_tau": F.min("tau"),
        "max_monthly_tau": F.max("tau"),
    }
    return monthly_tau(log, settings).groupBy("zone").agg(*alias_columns(agg_exprs))


def screen_series(log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return each forecast series' suitability for modelling, with the supporting metrics.

    The status is the first that applies:

    - 'not_comparable': forecast and outturn describe different generation fleets.
    - 'unpriced': no interval has prices.
    - 'degenerate': a trivial schedule costs less than perfect foresight.
    - 'zero_wins': a zero schedule costs no more than the published forecast.
    - 'suitable': none of the above.

    The pricing regime and quantiles are informational and do not affect the status.
    """
    comparability = comparability_metrics()
    cost = cost_metrics()
    status = (
        when(~comparability["passed"], "not_comparable")
        .when(cost["intervals"] == 0, "unpriced")
        .when(~cost["passed"], "degenerate")
        .when(cost["zero_cost_eur"] <= cost["tso_cost_eur"], "zero_wins")
        .otherwise(SUITABLE)
    )
    metrics = comparability | cost | pricing_regime_metrics() | {"status": status}
    output_columns = (
        "status",
        "mean_actual_mw",
        "ratio",
        "correlation",
        "tso_cost_eur",
        "zero_cost_eur",
        "regime",
    )
    series_df = (
        build_intervals_with_hours(log)
        .groupBy(*SERIES)
        .agg(*[metrics[name].alias(name) for name in output_columns])
    )
    return series_df.join(zone_quantiles(log, settings), "zone", "left")
