"""Column names and labels shared across the library."""

TIME = "valid_time_utc"
DAY = "delivery_date"
RETRIEVED = "retrieved_at_utc"
ISSUED = "issue_time_utc"
DEADLINE = "gate_closure_utc"

SERIES = ("zone", "technology")
SERIES_DAY = (*SERIES, DAY)
INTERVAL = (*SERIES, TIME)
PRICES = ("price_day_ahead", "price_long", "price_short")

# Datasets in the market log.
FORECAST = "day_ahead_forecast"
GENERATION = "actual_generation"
IMBALANCE_PRICE = "imbalance_price"
DAY_AHEAD_PRICE = "day_ahead_price"
MARKET_DATASETS = (FORECAST, GENERATION, IMBALANCE_PRICE, DAY_AHEAD_PRICE)
REQUIRED_DATASETS = (FORECAST, GENERATION)

# Technologies for which grid operators publish a day-ahead forecast.
RENEWABLES = ("Solar", "Wind Onshore", "Wind Offshore")

# Variables in the weather log.
WIND_SPEED = "wind_speed_100m"
WIND_DIRECTION = "wind_direction_100m"
WEATHER_VARIABLES = (
    WIND_SPEED,
    WIND_DIRECTION,
    "wind_gusts_10m",
    "temperature_2m",
    "surface_pressure",
)
