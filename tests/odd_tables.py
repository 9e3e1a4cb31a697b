"""A small synthetic market dataset covering the data quality issues that the jobs must handle.

It spans the autumn DST transition, changes resolution, has a two-month gap, and contains ties,
duplicates, restatements and zones with entire datasets missing.
"""

import math
from datetime import timedelta
from itertools import product
from pathlib import Path
from random import Random

from gridtally.names import (
    DAY_AHEAD_PRICE,
    GENERATION,
    IMBALANCE_PRICE,
    WEATHER_VARIABLES,
)
from tests.support import (
    HOUR,
    QUARTER_HOUR,
    WIND,
    at,
    make_interval_rows,
    make_market_log_row,
    make_market_response,
    make_site_row,
    times,
    make_weather_response,
    make_weather_row,
    write_tables,
    make_zone_row,
)

HOURS = times("2026-10-23 22:00", 80) + times("2026-12-31 20:00", 8)
TIMES = (
    times("2026-10-23 22:00", 74)
    + times("2026-10-27 00:00", 24, QUARTER_HOUR)
    + times("2026-12-31 20:00", 8)
)
ZONES = ("A", "a", "Zürich+'x'", "no weather", "no outturn", "no prices")
PLANT_TYPES = (
    "Solar",
    "Other",
    "Nuclear",
    "Hydro",
    "Gas",
    "Coal",
    "Waste",
    "Storage",
    "Éolien",
)


def _make_market_log(rng: Random) -> list[dict]:
    def maybe_null(value):
        return value if rng.random() < 0.93 else None

    rows = []
    for zone, (step, time) in product(ZONES, enumerate(TIMES)):
        forecast = 500 if zone == "a" else int(400 + 300 * math.sin(step / 7))
        actual = (
            None
            if zone == "no outturn"
            else maybe_null(forecast + rng.randint(-40, 30))
        )
        price = rng.randint(-20, 120)
        long_price = price - rng.randint(-10, 40)
        short_price = long_price if zone == "a" else price + rng.randint(-5, 90)
        prices = (
            (None, None, None)
            if zone == "no prices"
            else (maybe_null(price), maybe_null(long_price), maybe_null(short_price))
        )
        rows += make_interval_rows(
            time,
            maybe_null(forecast),
            actual,
            prices,
            time + rng.choice([1, 1, 30]) * HOUR,
            zone,
        )
        if zone == "A":
            rows += make_interval_rows(
                time, maybe_null(step), technology="Solar", retrieved=time
            )
            rows += [
                make_market_log_row(
                    GENERATION, plant, time, rng.randint(-50, 900), time
                )
                for plant in PLANT_TYPES
                if maybe_null(True)
            ]
            rows += [
                make_market_log_row(IMBALANCE_PRICE, name, time, rng.randint(-999, 999))
                for name in ("Adder", "Upward")
            ]
    for row in rng.sample(rows, 600):
        delay = rng.choice(
            [timedelta(0), timedelta(hours=5, microseconds=7), timedelta(days=70)]
        )
        rows.append(
            row
            | {
                "value": row["value"] + rng.choice([0, 0, 3, -8]),
                "retrieved_at_utc": row["retrieved_at_utc"] + delay,
            }
        )
    single_interval_rows = make_interval_rows(
        at("2026-10-30 10:00"), 1, 0, (0, 0, 0), at("2026-11-01 00:00"), zone="lone"
    )
    return rows + single_interval_rows


def _make_weather_log(rng: Random) -> list[dict]:
    rows = []
    for zone, site, model, variable, time in product(
        ZONES[:3] + ZONES[4:], "012", "xy", WEATHER_VARIABLES, HOURS
    ):
        if rng.random() < 0.8 and not (zone == "a" and model == "y"):
            lead = rng.choice([0, 1, 2] if zone == "no prices" else [1, 2])
            overrides = {"zone": zone, "weight": rng.choice([0.0, 1.5, 4.0])}
            value = rng.randint(0, 2400) / 100
            rows.append(
                make_weather_row(
                    time,
                    value,
                    site=f"{zone} {site}",
                    model=model,
                    variable=variable,
                    lead=lead,
                    **overrides,
                )
            )
    refetched = [
        row | {"value": 30.5, "retrieved_at_utc": at("2027-01-02")}
        for row in rng.sample(rows, 200)
    ]
    return rows + refetched + rng.sample(rows, 200)


def _make_market_responses() -> list[dict]:
    days = ("2026-10-25", "2026-10-26")
    cest_time = "2026-10-25 02:00:00+02:00"
    cet_time = "2026-10-25 02:00:00+01:00"
    next_day = "2026-10-26 02:10:00+01:00"
    generation_header = "time,Solar|Actual Aggregated,Storage|Actual Aggregated,Storage|Actual Consumption,Gas|Planned"
    rows = [
        make_market_response(
            1,
            f"time,{WIND},",
            f"{cest_time},1,2",
            f"{cet_time}, 3 ,4e1",
            f"{next_day},5,NaN",
            "NaT,1,1",
            days=days,
        ),
        make_market_response(
            2,
            f"time,{WIND}",
            f"{cet_time},",
            f"{next_day},7",
            f"{next_day},8",
            f"{cest_time}",
            "",
            days=days,
        ),
        make_market_response(
            3,
            generation_header,
            f"{cest_time},1,2,5,9",
            f"{cet_time},n/e,,5,9",
            dataset=GENERATION,
            days=days,
        ),
        make_market_response(
            4,
            "time,\r",
            f"{cest_time},-0.5\r",
            f"{next_day},12 MW\r",
            "",
            dataset=DAY_AHEAD_PRICE,
            days=days,
        ),
        make_market_response(
            5,
            "time,Long,Short",
            f"{next_day},,0",
            "2026-11-05 00:00:00+01:00,1,1",
            dataset=IMBALANCE_PRICE,
            days=days,
        ),
        make_market_response(
            6,
            "<html>busy</html>",
            dataset=IMBALANCE_PRICE,
            zone="no prices",
            error_text="status 503",
        ),
        make_market_response(7, zone="silent", body=None),
        make_market_response(8, "time,Solar", zone="a"),
        make_market_response(
            9, "time,Solar", "2026-02-30 04:00:00+01:00,1", zone="no weather"
        ),
    ]
    return rows + rows[:2]


def _make_weather_responses() -> list[dict]:
    timestamps = [
        "2026-01-14T22:00",
        "2026-01-15T10:00",
        "2026-01-15T17:00",
        "2026-01-15T18:00",
    ]
    day1_key = "wind_speed_100m_previous_day1"
    day2_key = "wind_speed_100m_previous_day2"
    rows = [
        make_weather_response(
            1,
            {
                "time": timestamps,
                day1_key: [1, None, 3, 4.5],
                day2_key: [5, 6, "7", 8],
                "rain": timestamps,
            },
            site="A 0",
        ),
        make_weather_response(
            2,
            {"time": timestamps[2:], f"{day1_key}_alpha": [9, None], day1_key: [0, 0]},
            site="A 0",
        ),
        make_weather_response(
            3,
            {"time": timestamps, day1_key: [1] * 4, f"{day2_key}_beta": [2] * 4},
            ("alpha", "beta"),
            site="a 0",
        ),
        make_weather_response(
            4, {"time": timestamps, day1_key: [1] * 4}, site="unlisted"
        ),
        make_weather_response(5, {"time": timestamps, day1_key: [1] * 3}, site="A 1"),
        make_weather_response(6, site="A 1", body='{"hourly": {"time": ["2026-01'),
        make_weather_response(7, site="A 1", body=None),
    ]
    return rows + rows[:1]


def _make_nominations(rng: Random) -> list[dict]:
    return [
        {
            "zone": zone,
            "technology": WIND,
            "valid_time_utc": time,
            "nominated_mw": (
                None if rng.random() < 0.1 else float(rng.randint(100, 700))
            ),
            "submitted_at_utc": time - rng.choice([2, 3]) * HOUR,
        }
        for zone, time, _ in product(ZONES, TIMES, range(2))
    ]


def _make_readings(rng: Random) -> tuple[list[dict], list[dict]]:
    def sample_reading(*choices):
        return rng.choice([None, 0.0, *choices, *choices])

    load = [
        {
            "zone": zone,
            "valid_time_utc": time,
            "actual_load": sample_reading(3e3, 4e3, 9e3),
            "forecast_load": sample_reading(3.5e3),
        }
        for zone, time in product(ZONES, TIMES)
    ]
    flow_keys = [
        ("A", "sum", "export"),
        ("A", "N", "export"),
        ("A", "N", "import"),
        ("A", "S", "import"),
        ("a", "sum", "import"),
    ]
    flows = [
        {
            "zone": zone,
            "border": border,
            "direction": direction,
            "valid_time_utc": time,
            "mw": sample_reading(0.1, 0.2, 0.3),
        }
        for (zone, border, direction), time in product(flow_keys, HOURS)
    ]
    return load + load[:40], flows + flows[:90]


def _make_outage_notices(rng: Random) -> list[dict]:
    quantities = ["100", " 250.5 ", "4e2", "0", "-5", "1,5", "NaN", "", None]
    return [
        {
            "notice_id": notice_id,
            "zone": rng.choice(["A", "A", "unlisted"]),
            "start_utc": at("2026-10-01"),
            "plant_type": rng.choice(["Gas", "gas", "Nuclear", None]),
            "production_resource_name": rng.choice(["unit", "long name " * 300, None]),
            "nominal_power": rng.choice(quantities),
            "avail_qty": rng.choice(quantities),
            "businesstype": rng.choice(
                ["A53", "A54", "a53", "Planned maintenance", None]
            ),
        }
        for notice_id in range(60)
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = Random(7)
    load, flows = _make_readings(rng)
    capacity = [
        ("2025", WIND, 200.0),
        ("2025", "Solar", 900.0),
        ("2025", "Gas", None),
        ("2026", "Gas", 500.0),
        ("2026", WIND, None),
    ]
    write_tables(
        data_dir,
        market_log=_make_market_log(rng),
        weather_log=_make_weather_log(rng),
        market_responses=_make_market_responses(),
        weather_responses=_make_weather_responses(),
        weather_sites=[
            make_site_row("A 0", 0),
            make_site_row("A 1", 7, lat=57.0),
            make_site_row("a 0", 1, "a", lon=30.0),
            make_site_row("x", 0, "unlisted"),
        ],
        bidding_zones=[
            *(
                make_zone_row(zone, rank=len(zone) % 2)
                for zone in ZONES[:2] + ZONES[3:]
            ),
            make_zone_row("silent", lat=None),
        ],
        nominations=_make_nominations(rng),
        load_readings=load,
        border_flows=flows,
        installed_capacity=[
            {
                "zone": "A",
                "technology": technology,
                "valid_time_utc": at(f"{year}-01-01"),
                "installed_mw": mw,
            }
            for year, technology, mw in capacity
        ],
        outage_notices=_make_outage_notices(rng),
    )
