"""Declared schemas of the input tables. Every `*_utc` column holds a timezone-naive UTC timestamp."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, dict[str, str]] = {
    "market_log": {
        "zone": "string",
        "dataset": "string",
        "variable": "string",
        "valid_time_utc": "timestamp_ntz",
        "value": "double",
        "delivery_date": "date",
        "retrieved_at_utc": "timestamp_ntz",
    },
    "weather_log": {
        "zone": "string",
        "site": "string",
        "model": "string",
        "variable": "string",
        "valid_time_utc": "timestamp_ntz",
        "value": "double",
        "lead_days": "int",
        "weight": "double",
        "issue_time_utc": "timestamp_ntz",
        "delivery_date": "date",
        "retrieved_at_utc": "timestamp_ntz",
    },
    "market_responses": {
        "response_id": "bigint",
        "zone": "string",
        "dataset": "string",
        "first_day": "date",
        "last_day": "date",
        "retrieved_at_utc": "timestamp_ntz",
        "error_text": "string",
        "body": "string",
    },
    "weather_responses": {
        "response_id": "bigint",
        "site": "string",
        "first_day": "date",
        "last_day": "date",
        "retrieved_at_utc": "timestamp_ntz",
        "models": "array<string>",
        "body": "string",
    },
    "weather_sites": {
        "site": "string",
        "zone": "string",
        "site_index": "int",
        "lat": "double",
        "lon": "double",
        "weight": "double",
    },
    "bidding_zones": {
        "zone": "string",
        "centroid_lat": "double",
        "centroid_lon": "double",
        "list_rank": "int",
    },
    "nominations": {
        "zone": "string",
        "technology": "string",
        "valid_time_utc": "timestamp_ntz",
        "nominated_mw": "double",
        "submitted_at_utc": "timestamp_ntz",
    },
    "load_readings": {
        "zone": "string",
        "valid_time_utc": "timestamp_ntz",
        "actual_load": "double",
        "forecast_load": "double",
    },
    "border_flows": {
        "zone": "string",
        "border": "string",
        "direction": "string",
        "valid_time_utc": "timestamp_ntz",
        "mw": "double",
    },
    "installed_capacity": {
        "zone": "string",
        "technology": "string",
        "valid_time_utc": "timestamp_ntz",
        "installed_mw": "double",
    },
    "outage_notices": {
        "notice_id": "bigint",
        "zone": "string",
        "start_utc": "timestamp_ntz",
        "end_utc": "timestamp_ntz",
        "plant_type": "string",
        "production_resource_name": "string",
        "nominal_power": "string",
        "avail_qty": "string",
        "businesstype": "string",
    },
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
        )
    )
