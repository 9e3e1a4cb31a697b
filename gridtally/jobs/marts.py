"""The mart job and its steps: build, validate, backtest, settle and validate the settlement."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, unix_date, when

from gridtally.errors import InvalidInputError
from gridtally.functions.columns import sum_or_zero
from gridtally.jobs.outputs import OutputStore, run_concurrently, sort_for_storage
from gridtally.names import DAY, FORECAST, GENERATION, SERIES
from gridtally.operators import verdicts
from gridtally.operators.backtest import (
    BacktestResult,
    candidate_schedule,
    build_run_record,
    walk_forward_predict,
)
from gridtally.operators.coverage import infer_resolution
from gridtally.operators.features import feature_matrix, used_features
from gridtally.operators.intervals import (
    cap_interval_hours,
    forecast_times,
    build_intervals_with_hours,
    with_interval_hours,
)
from gridtally.operators.joins import salted_join, union_feeds
from gridtally.operators.mart import mart_weather, point_in_time_mart, zone_inputs
from gridtally.operators.revisions import filter_as_of
from gridtally.operators.settlement import settlement_mart, settlement_summary
from gridtally.operators.zone_parts import estimate_partition_count
from gridtally.selection import SELECT_ALL, Selection
from gridtally.settings import DEFAULT_SETTINGS, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.schemas import SCHEMAS, create_empty_df
from gridtally.sources.scratch import materialize, scratch_scope

MAX_BROADCAST_ZONES = 200_000


def validate_archive_dir(lake_dir: str, archive_dir: str | None) -> None:
    """Raise `InvalidInputError` if the archive directory is the same as the lake directory."""
    if archive_dir and archive_dir.rstrip("/") == lake_dir.rstrip("/"):
        raise InvalidInputError(
            "the archive is the lake itself, so every row would count twice"
        )


@dataclass(frozen=True)
class MartInputs:
    """The three tables that a mart is built from."""

    market: DataFrame
    weather: DataFrame
    sites: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        lake_dir: str,
        sites_dir: str | None = None,
        as_of: datetime | None = None,
    ) -> "MartInputs":
        """Read the lake's logs, optionally as of a timestamp. Sites come from `sites_dir` if given, else the lake."""
        logs = [
            read_table(spark, lake_dir, name) for name in ("market_log", "weather_log")
        ]
        if as_of:
            logs = [filter_as_of(log, as_of) for log in logs]
        return cls(*logs, read_table(spark, sites_dir or lake_dir, "weather_sites"))

    @classmethod
    def logs_only(cls, spark: SparkSession, lake_dir: str) -> "MartInputs":
        """Read the lake's logs with an empty sites table, for jobs that don't use per-site wind speeds."""
        market, weather = (
            read_table(spark, lake_dir, name) for name in ("market_log", "weather_log")
        )
        return cls(market, weather, create_empty_df(spark, SCHEMAS["weather_sites"]))

    @classmethod
    def with_archive(
        cls, spark: SparkSession, lake_dir: str, sites_dir: str, archive_dir: str | None
    ) -> "MartInputs":
        """Read the logs of a possibly empty lake, unioned with those of an optional read-only archive."""
        validate_archive_dir(lake_dir, archive_dir)

        def read_log(name: str) -> DataFrame:
            lake_df = read_table(spark, lake_dir, name, optional=True)
            return (
                lake_df.unionByName(read_table(spark, archive_dir, name))
                if archive_dir
                else lake_df
            )

        return cls(
            read_log("market_log"),
            read_log("weather_log"),
            read_table(spark, sites_dir, "weather_sites"),
        )

    def only(self, selection: Selection) -> "MartInputs":
        """Filter the inputs to the selected series, keeping all prices and weather for their zones."""
        market, weather, sites = map(
            selection.whole_zones().keep, (self.market, self.weather, self.sites)
        )
        flagged_market = selection.within_zones().mark(
            market.withColumn("technology", col("variable")), "chosen"
        )
        filtered_market = flagged_market.filter(
            ~col("dataset").isin(FORECAST, GENERATION) | col("chosen")
        )
        return MartInputs(filtered_market.select(market.columns), weather, sites)

    def on_days(self, days: Collection[date]) -> "MartInputs":
        """Filter the inputs to the given delivery days. Partition pruning skips all other days."""
        day_filter = col(DAY).isin(*days)
        return MartInputs(
            self.market.filter(day_filter), self.weather.filter(day_filter), self.sites
        )

    def mart_of(
        self, zones: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Build the mart for the given zones. If they have a `first_day`, earlier days may be omitted.

        If `zones` is small enough to broadcast, other zones' rows are filtered out on read.
        Otherwise they are filtered after the aggregation, which is cheaper than shuffling the raw logs.
        """
        return self.marts_of(zones, [self.market], settings)[0]

    def marts_of(
        self,
        zones: DataFrame,
        market_logs: Sequence[DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> list[DataFrame]:
        """Build a mart like `mart_of` for each version of the market log, computing the shared weather once."""
        start_day = (
            col("first_day")
            if "first_day" in zones.columns
            else lit(str(date.min)).cast("date")
        )
        zones = materialize(
            zones.select("zone", unix_date(start_day).alias("since")), "zones"
        )
        logs = [self.weather, *market_logs]
        if zones.count() <= MAX_BROADCAST_ZONES:
            join_condition = (col("zone") == col("chosen")) & (
                unix_date(DAY) >= col("since")
            )
            logs = [
                log.join(
                    broadcast(zones.toDF("chosen", "since")),
                    join_condition,
                    "left_semi",
                )
                for log in logs
            ]
        weather, *market_logs = logs
        hourly_weather = mart_weather(
            weather,
            self.sites,
            settings,
            estimate_partition_count(self.market, self.weather),
        )
        if len(market_logs) > 1:
            hourly_weather = materialize(hourly_weather, "hourly-weather")
        return [
            point_in_time_mart(
                market, weather, self.sites, settings, zones, hourly_weather
            )
            for market in market_logs
        ]

    def mart(
        self, settings: Settings = DEFAULT_SETTINGS, zones: DataFrame | None = None
    ) -> DataFrame:
        """Build the `point_in_time_mart` from these inputs."""
        return point_in_time_mart(
            self.market, self.weather, self.sites, settings, zones
        )


def _publish_zone_inputs(inputs: MartInputs, outputs: OutputStore) -> DataFrame:
    """Publish `zone_inputs`. A zone's eligibility is based on all its technologies, not only the selected ones."""
    whole_zone_inputs = inputs.only(outputs.selection.whole_zones())
    return outputs.publish(
        "zone_inputs", zone_inputs(whole_zone_inputs.market, whole_zone_inputs.weather)
    )


def publish_mart(
    inputs: MartInputs, outputs: OutputStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the mart as `forecast_error`, and flag zones rejected for missing inputs in `zone_inputs`.

    Only the series that `outputs` selects are rebuilt. They are fully overwritten, even if the result is empty.
    """
    eligible_zones = _publish_zone_inputs(inputs, outputs).filter("NOT refused")
    return outputs.publish(
        "forecast_error",
        sort_for_storage(inputs.only(outputs.selection).mart(settings, eligible_zones)),
    )


def publish_mart_as_of(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    sites_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Run `publish_mart` on the data retrieved by `as_of`, writing to `<output_dir>/as_of/<timestamp>`."""
    outputs = OutputStore(
        spark, f"{output_dir}/as_of/{as_of:%Y%m%dT%H%M%S%z}", selection
    )
    return publish_mart(
        MartInputs.read(spark, lake_dir, sites_dir, as_of), outputs, settings
    )


def _publish_backtest(backtest: BacktestResult, outputs: OutputStore) -> DataFrame:
    tables = {
        "candidate_forecast": sort_for_storage(candidate_schedule(backtest)),
        "training_audit": backtest.audit,
    }
    return outputs.publish_all(tables)["candidate_forecast"]


@scratch_scope()
def publish_candidate(
    mart: DataFrame, outputs: OutputStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the model on a mart, and publish `candidate_forecast` and the daily `training_audit`."""
    backtest = walk_forward_predict(feature_matrix(mart, settings), settings)
    if backtest.audit.isEmpty():
        raise InvalidInputError("the mart is empty")
    return _publish_backtest(backtest, outputs)


def publish_settlement(intervals: DataFrame, outputs: OutputStore) -> DataFrame:
    """Settle intervals that have a `candidate_mw` column, and publish them as `imbalance_settlement`.

    Per-series totals are published as `settlement_summary` and well-posedness checks as `settlement_checks`.
    """
    settled = outputs.publish(
        "imbalance_settlement", sort_for_storage(settlement_mart(intervals))
    )
    outputs.publish_all(
        {
            "settlement_summary": settlement_summary(settled),
            "settlement_checks": verdicts.run_settlement_checks(settled),
        }
    )
    return settled


def settle_schedule(
    log: DataFrame, schedule: DataFrame, outputs: OutputStore, cap_gaps: bool = False
) -> DataFrame:
    """Run `publish_settlement` for any table with one `candidate_mw` per series and valid time.

    With `cap_gaps`, the error before a gap in the forecast isn't charged for the whole gap.
    """
    log = outputs.selection.whole_zones().keep(log)
    intervals = outputs.selection.keep(build_intervals_with_hours(log, schedule))
    if cap_gaps:
        intervals = cap_interval_hours(intervals, infer_resolution(log))
    return publish_settlement(intervals, outputs)


def _get_series_status(
    series: DataFrame, mart: DataFrame, settled: DataFrame, cost_gate: DataFrame
) -> DataFrame:
    interval_counts = mart.groupBy(*SERIES).agg(count("*").alias("intervals"))
    totals = settled.groupBy(*SERIES).agg(
        count("candidate_mw").alias("intervals_predicted"),
        sum_or_zero("tso_cost_eur").alias("baseline_cost_eur"),
        sum_or_zero("candidate_cost_eur").alias("candidate_cost_eur"),
        sum_or_zero("savings_eur").alias("savings_eur"),
    )
    for df in (interval_counts, totals, cost_gate):
        series = series.join(df, list(SERIES), "left")
    status = (
        when(col("sites_blocked"), "sites_blocked")
        .when(col("intervals").isNull(), "missing_input")
        .when(col("blocked").isNull(), "mart_blocked")
        .when(col("blocked"), "cost_blocked")
        .otherwise("settled")
    )
    intervals = coalesce("intervals", lit(0)).alias("intervals")
    return series.select(
        *SERIES, status.alias("status"), intervals, *totals.drop(*SERIES).columns
    )


@scratch_scope()
def run_marts(
    inputs: MartInputs,
    outputs: OutputStore,
    settings: Settings = DEFAULT_SETTINGS,
    site_check: DataFrame | None = None,
) -> DataFrame:
    """Run every mart step, then publish and return `series_status`, the pipeline status of each forecast series.

    A failed blocking check stops that series only. If a per-zone `site_check` is given, failing zones are
    excluded from the mart. All check results are published together as `checks`, and the model's features
    and metrics as `model_run_record`. Only the series that `outputs` selects are rebuilt.
    """
    selected_inputs = inputs.only(outputs.selection)
    series, zones = run_concurrently(
        inputs.market.sparkSession,
        lambda: materialize(
            forecast_times(selected_inputs.market).select(*SERIES).distinct(), "series"
        ),
        lambda: _publish_zone_inputs(inputs, outputs),
    )
    eligible_zones = zones.filter("NOT refused")
    site_check_results = []
    if site_check is None:
        series = series.withColumn("sites_blocked", lit(False))
    else:
        site_check_results.append(verdicts.get_site_check_results(series, site_check))
        blocked_zones = site_check.filter("NOT passed").select(
            "zone", lit(True).alias("sites_blocked")
        )
        eligible_zones = eligible_zones.join(blocked_zones, "zone", "left_anti")
        series = series.join(blocked_zones, "zone", "left")

    mart = outputs.publish(
        "forecast_error",
        sort_for_storage(selected_inputs.mart(settings, eligible_zones)),
    )
    mart_checks = outputs.publish("mart_checks", verdicts.run_mart_checks(mart))
    validated_mart = salted_join(
        mart,
        verdicts.evaluate_quality_gate(mart_checks)
        .filter("NOT blocked")
        .select(*SERIES),
        SERIES,
    )
    features = feature_matrix(validated_mart, settings)
    with scratch_scope():
        candidate = _publish_backtest(
            walk_forward_predict(features, settings, store_inputs=False), outputs
        )
    settled = publish_settlement(with_interval_hours(candidate), outputs)

    cost_checks = outputs.read("settlement_checks")
    summary_tables = {
        "checks": union_feeds([*site_check_results, mart_checks, cost_checks]),
        "model_run_record": build_run_record(
            outputs.read("training_audit"), candidate, used_features(features, settings)
        ),
        "series_status": _get_series_status(
            series, mart, settled, verdicts.evaluate_quality_gate(cost_checks)
        ),
    }
    return outputs.publish_all(summary_tables)["series_status"]


def build_marts(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sites_dir: str | None = None,
    as_of: datetime | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Call `run_marts` on `lake_dir`, writing to `output_dir`. A rerun overwrites the selected series' outputs."""
    inputs = MartInputs.read(spark, lake_dir, sites_dir, as_of)
    return run_marts(inputs, OutputStore(spark, output_dir, selection), settings)
