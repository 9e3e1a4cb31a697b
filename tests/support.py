"""Test helpers for building small input tables and comparing results."""

import io
import json
import re
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridtally.names import (
    DAY_AHEAD_PRICE,
    FORECAST,
    GENERATION,
    IMBALANCE_PRICE,
    WIND_SPEED,
)
from gridtally.sources.schemas import SCHEMAS
from gridtally.sources.scratch import materialize

HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)
WIND = "Wind Offshore"
RETRIEVED_AT = datetime(2026, 12, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_delivery_date(timestamp: datetime) -> date:
    return timestamp.replace(tzinfo=UTC).astimezone(ZoneInfo("Europe/Brussels")).date()


def times(start: str, count: int, step: timedelta = HOUR) -> list[datetime]:
    return [at(start) + index * step for index in range(count)]


def _to_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema from dicts. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS[name], rows),
        ", ".join(map(" ".join, SCHEMAS[name].items())),
    )


def make_single_file_df(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame as `table` does, but backed by a single file."""
    return materialize(table(spark, name, rows).coalesce(1), name)


def make_df(spark, schema: str, rows: list[tuple]) -> DataFrame:
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        _to_arrow_table(
            columns, [dict(zip(columns, row, strict=True)) for row in rows]
        ),
        schema,
    )


def make_series_df(spark, schema: str, rows: list[tuple], zone: str = "A") -> DataFrame:
    """Create a DataFrame for one series. Each row starts with its valid time, which is omitted from `schema`."""
    keyed_rows = [(zone, WIND, to_delivery_date(row[0]), *row) for row in rows]
    return make_df(
        spark,
        f"zone string, technology string, delivery_date date, valid_time_utc timestamp_ntz, {schema}",
        keyed_rows,
    )


def write_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_market_log_row(
    dataset, variable, time, value, retrieved=RETRIEVED_AT, zone="A"
) -> dict:
    return {
        "zone": zone,
        "dataset": dataset,
        "variable": variable,
        "valid_time_utc": time,
        "value": float(value),
        "delivery_date": to_delivery_date(time),
        "retrieved_at_utc": retrieved,
    }


def make_interval_rows(
    time,
    forecast=None,
    actual=None,
    prices=(None, None, None),
    retrieved=RETRIEVED_AT,
    zone="A",
    technology=WIND,
) -> list[dict]:
    """Build the market log rows for one interval. `prices` is a (day-ahead, long, short) tuple."""
    series_keys = [
        (FORECAST, technology),
        (GENERATION, technology),
        (DAY_AHEAD_PRICE, DAY_AHEAD_PRICE),
        (IMBALANCE_PRICE, "Long"),
        (IMBALANCE_PRICE, "Short"),
    ]
    values = zip(series_keys, (forecast, actual, *prices), strict=True)
    return [
        make_market_log_row(*key, time, value, retrieved, zone)
        for key, value in values
        if value is not None
    ]


def make_weather_row(
    time,
    value,
    *,
    site="north",
    model="alpha",
    variable=WIND_SPEED,
    lead=2,
    **overrides,
) -> dict:
    return {
        "zone": "A",
        "site": site,
        "model": model,
        "variable": variable,
        "valid_time_utc": time,
        "value": float(value),
        "lead_days": lead,
        "weight": 1.0,
        "issue_time_utc": time - timedelta(days=lead),
        "delivery_date": to_delivery_date(time),
        "retrieved_at_utc": RETRIEVED_AT,
    } | overrides


def make_site_row(site, index, zone="A", lat=51.0, lon=3.0, weight=1.0) -> dict:
    return {
        "site": site,
        "zone": zone,
        "site_index": index,
        "lat": lat,
        "lon": lon,
        "weight": weight,
    }


def make_zone_row(zone, rank=1, lat=51.0, lon=3.0) -> dict:
    return {"zone": zone, "centroid_lat": lat, "centroid_lon": lon, "list_rank": rank}


def make_market_response(
    response_id,
    *lines,
    dataset=FORECAST,
    days=("2026-01-15", "2026-01-15"),
    **overrides,
) -> dict:
    first_day, last_day = map(date.fromisoformat, days)
    return {
        "response_id": response_id,
        "zone": "A",
        "dataset": dataset,
        "first_day": first_day,
        "last_day": last_day,
        "retrieved_at_utc": RETRIEVED_AT,
        "body": "\n".join(lines),
    } | overrides


def make_weather_response(
    response_id,
    hourly=None,
    models=("alpha",),
    days=("2026-01-15", "2026-01-15"),
    **overrides,
) -> dict:
    first_day, last_day = map(date.fromisoformat, days)
    return {
        "response_id": response_id,
        "site": "north",
        "first_day": first_day,
        "last_day": last_day,
        "retrieved_at_utc": RETRIEVED_AT,
        "models": list(models),
        "body": json.dumps({"timezone": "UTC", "hourly": hourly}),
    } | overrides


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def without_broadcast(spark):
    """Return a new session with automatic broadcast joins disabled, so small inputs are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of records written by each shuffle, in descending order."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sorted(counts, reverse=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point summation error."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in arrow_table.schema]
        for arrow_table in tables
    )
    assert actual_schema == expected_schema
    sort_columns = [
        name
        for name, _ in sorted(
            actual_schema, key=lambda column: pa.types.is_floating(column[1])
        )
    ]
    frames = [
        arrow_table.to_pandas().sort_values(sort_columns, ignore_index=True)
        for arrow_table in tables
    ]
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=1e-9)
