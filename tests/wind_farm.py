"""Synthetic zones whose generation depends on their weather, for tests that fit models."""

import math
from itertools import product
from random import Random

from gridtally import Learner, Settings
from gridtally.names import WIND_SPEED
from tests.support import make_interval_rows, make_site_row, times, make_weather_row

# Sized for the synthetic zones, which have one month of history and two wind-only sites each.
SETTINGS = Settings(
    weather_variables=(WIND_SPEED,),
    profiled_sites=2,
    min_train_days=12,
    train_window_days=14,
    refit_days=7,
    learner=Learner(trees=60),
)
HOURS = times("2026-03-09 23:00", 24 * 30)

# (long, short) imbalance price offsets from the day-ahead price.
DUAL = (-20, 30)
SINGLE = (-20, -20)
DEGENERATE = (40, 40)


def make_wind_farm(
    zone: str, imbalance_offsets=DUAL, metered_share: float = 1.0, lead: int = 2
) -> dict[str, list[dict]]:
    """Generate a zone's market log, weather log and site rows. The published forecast is noisy and biased low."""
    rng = Random(zone)
    market_rows = []
    weather_rows = []
    for i, ts in enumerate(HOURS):
        wind_speed = 8 + 4 * math.sin(i / 9) + rng.gauss(0, 0.5)
        output_mw = 0.5 * wind_speed**3
        day_ahead_price = rng.uniform(40, 90)
        scale = rng.uniform(0.2, 2)
        prices = (
            day_ahead_price,
            day_ahead_price + scale * imbalance_offsets[0],
            day_ahead_price + scale * imbalance_offsets[1],
        )
        actual_mw = metered_share * (output_mw + rng.gauss(0, 10))
        market_rows += make_interval_rows(
            ts, 0.85 * output_mw + rng.gauss(0, 60), actual_mw, prices, zone=zone
        )
        weather_rows += [
            make_weather_row(
                ts,
                wind_speed + rng.gauss(0, 0.2),
                site=f"{zone} {site}",
                model=model,
                zone=zone,
                lead=lead,
            )
            for site, model in product(range(2), ("alpha", "beta"))
        ]
    site_rows = [make_site_row(f"{zone} {site}", site, zone) for site in range(2)]
    return {
        "market_log": market_rows,
        "weather_log": weather_rows,
        "weather_sites": site_rows,
    }


def combine_farms(*farms: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        table_name: [row for farm in farms for row in farm[table_name]]
        for table_name in farms[0]
    }
