"""Idempotent ingestion of fetched responses into the lake.

Run reports are published tables under `<lake>/reports`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from gridtally.errors import InvalidInputError
from gridtally.functions.market_time import overlaps_day_range, instant, in_day_range
from gridtally.jobs.outputs import OutputStore, run_concurrently
from gridtally.names import DAY, RETRIEVED, TIME
from gridtally.operators import market_payloads, weather_payloads
from gridtally.operators.checks import check_sites_in_zone
from gridtally.operators.coverage import daily_inventory
from gridtally.selection import SELECT_ALL, Selection
from gridtally.settings import ALL_DAYS, DEFAULT_SETTINGS, DayRange, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.lake import MARKET, WEATHER, LogTable
from gridtally.sources.scratch import materialize, scratch_scope


def get_lake_reports(
    spark: SparkSession, lake_dir: str, zones: Selection = SELECT_ALL
) -> OutputStore:
    """Return the output store for ingestion reports, located next to the log tables."""
    return OutputStore(spark, f"{lake_dir}/reports", zones)


def _record_rejects(
    lake_dir: str, table_name: str, rejects: DataFrame, responses: DataFrame
) -> None:
    """Upsert the rejects for all responses in a run, clearing entries for responses that now succeed."""
    table = get_lake_reports(rejects.sparkSession, lake_dir).table(
        table_name, trunc(col(RETRIEVED).cast("date"), "month")
    )
    table.upsert(rejects, ["response_id"], covered=responses)


@scratch_scope()
def land_market(
    responses: DataFrame,
    lake_dir: str,
    days: DayRange = ALL_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Ingest market responses, and record failed responses and skipped lines in `market_rejects`."""
    spark = responses.sparkSession
    filtered_responses = market_payloads.filter_responses_for_days(responses, days)
    parsed = materialize(
        market_payloads.parse_responses(filtered_responses), "market-lines"
    )
    market_df = market_payloads.market_rows(parsed, settings).filter(
        in_day_range(col(DAY), days)
    )
    run_concurrently(
        spark,
        lambda: LogTable(spark, lake_dir, MARKET).land(
            materialize(market_df, "market-rows")
        ),
        lambda: _record_rejects(
            lake_dir, "market_rejects", market_payloads.market_rejects(parsed), parsed
        ),
    )


@scratch_scope()
def land_wide_table(
    wide: DataFrame,
    dataset: str,
    retrieved_at: datetime,
    lake_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Ingest a wide-format extract with `zone`, `valid_time_utc` and one column per variable."""
    market_df = market_payloads.normalize_wide_table(
        wide, dataset, retrieved_at, settings
    )
    LogTable(wide.sparkSession, lake_dir, MARKET).land(
        materialize(market_df, "market-rows")
    )


@scratch_scope()
def land_weather(
    responses: DataFrame,
    sites: DataFrame,
    lake_dir: str,
    days: DayRange = ALL_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
    require_legal: bool = True,
) -> None:
    """Land weather responses, and record rejected ones and unlisted sites in `weather_rejects`.

    If there are values but none was issued by the deadline, the leads don't suit the horizon.
    With `require_legal`, the job then fails before it writes anything.
    """
    spark = responses.sparkSession
    parsed = weather_payloads.parse_weather_responses(
        responses.filter(overlaps_day_range(days)), settings
    )
    parsed = materialize(
        weather_payloads.attach_sites(parsed, sites), "weather-answers"
    )
    candidates = weather_payloads.candidate_runs(parsed, settings).filter(
        in_day_range(col(DAY), days)
    )
    weather_df = materialize(
        weather_payloads.weather_rows(candidates, settings), "weather-rows"
    )
    if require_legal and weather_df.isEmpty() and not candidates.isEmpty():
        raise InvalidInputError(
            f"every weather run was issued after the {settings.horizon} deadline"
        )
    run_concurrently(
        spark,
        lambda: LogTable(spark, lake_dir, WEATHER).land(weather_df),
        lambda: _record_rejects(
            lake_dir,
            "weather_rejects",
            weather_payloads.weather_rejects(parsed),
            parsed,
        ),
    )


def filter_weather_responses(
    zones: Selection, responses: DataFrame, sites: DataFrame
) -> DataFrame:
    """The responses for the sites of some zones. An unlisted site counts as having a null zone."""
    if zones == SELECT_ALL:
        return responses
    return zones.keep(
        responses.join(sites.select("site", "zone"), "site", "left")
    ).drop("zone")


def ingest_all(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    days: DayRange = ALL_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Ingest all responses in `input_dir` for the selected zones; publish and return the per-zone `site_check`."""
    zones = selection.whole_zones()
    all_sites = read_table(spark, input_dir, "weather_sites")
    sites = zones.keep(all_sites)
    market = zones.keep(read_table(spark, input_dir, "market_responses"))
    weather = filter_weather_responses(
        zones, read_table(spark, input_dir, "weather_responses"), all_sites
    )
    site_check = check_sites_in_zone(
        sites, read_table(spark, input_dir, "bidding_zones")
    )
    return run_concurrently(
        spark,
        lambda: get_lake_reports(spark, lake_dir, zones).publish(
            "site_check", site_check
        ),
        lambda: land_market(market, lake_dir, days, settings),
        lambda: land_weather(weather, sites, lake_dir, days, settings),
    )[0]


def backfill(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    days: DayRange = ALL_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
    zones: Sequence[str] | Selection | None = None,
) -> DataFrame:
    """Ingest all responses for `days` and `zones`, and return their lake inventory per dataset, zone and day.

    Weather for a zone that fails the site check is still ingested, but is flagged as `blocked`. Totals per
    dataset and zone are published as `run_summary`.
    """
    selection = (
        zones.whole_zones() if isinstance(zones, Selection) else Selection(zones)
    )
    site_check = ingest_all(spark, input_dir, lake_dir, days, settings, selection)
    market = selection.keep(
        LogTable(spark, lake_dir, MARKET).scan(days=days, optional=True)
    )
    weather = selection.keep(
        LogTable(spark, lake_dir, WEATHER).scan(days=days, optional=True)
    )
    weather = weather.withColumn("dataset", lit("weather"))
    common_cols = ("dataset", "zone", DAY, "variable", TIME, RETRIEVED)
    blocked_flags = site_check.select(
        "zone", lit("weather").alias("dataset"), (~col("passed")).alias("blocked")
    )
    inventory = daily_inventory(
        market.select(*common_cols).unionByName(weather.select(*common_cols))
    )
    inventory = materialize(
        inventory.join(blocked_flags, ["dataset", "zone"], "left").fillna(
            {"blocked": False}
        ),
        "inventory",
    )
    summary = inventory.groupBy("dataset", "zone", "blocked").agg(
        count("*").alias("days"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        F.sum("row_count").alias("row_count"),
        F.sum("intervals").alias("intervals"),
    )
    get_lake_reports(spark, lake_dir, selection).publish("run_summary", summary)
    return inventory


def import_history(
    log: DataFrame,
    target: LogTable,
    retrieved_from: datetime | None = None,
    retrieved_before: datetime | None = None,
) -> None:
    """Append an existing log to the lake unchanged, optionally only the batch between two retrieval times.

    Not idempotent: duplicate rows are preserved as part of the history, so import each batch only once.
    """
    if retrieved_from:
        log = log.filter(col(RETRIEVED) >= instant(retrieved_from))
    if retrieved_before:
        log = log.filter(col(RETRIEVED) < instant(retrieved_before))
    target.append(log)
