"""Queries that plan, run and compare walk-forward backtests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from gridtally.jobs import refresh
from gridtally.jobs.daily import schedule_new_days
from gridtally.jobs.ingest import ingest_all
from gridtally.jobs.marts import MartInputs, build_marts, publish_candidate
from gridtally.jobs.outputs import OutputStore, run_concurrently
from gridtally.names import DAY, INTERVAL, SERIES, TIME
from gridtally.operators import (
    backtest,
    experiments,
    objective,
    reports,
    schedules,
    walk_forward,
    weather_payloads,
)
from gridtally.operators.features import feature_matrix
from gridtally.operators.intervals import day_index, with_interval_hours
from gridtally.operators.mart import zone_inputs
from gridtally.operators.revisions import first_published
from gridtally.selection import Selection
from gridtally.settings import DAY_AHEAD, DEFAULT_SETTINGS, Objective, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.scratch import materialize, create_scratch_folder

_PREDICTION = ("actual_mw", "tso_forecast_mw", "predicted_mw")


def _zones_with_min_history(
    inputs: MartInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the zones with enough days of outturn and weather history to train a model."""
    zones = zone_inputs(inputs.market, inputs.weather)
    return zones.filter(
        least("outturn_days", "weather_days") >= settings.min_train_days
    )


def _build_features(
    inputs: MartInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the feature matrix for zones with enough training history."""
    return feature_matrix(
        inputs.mart_of(_zones_with_min_history(inputs, settings), settings), settings
    )


def _fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.fold_rows(_build_features(MartInputs.read(spark, data_dir)))


def _model_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    result = backtest.walk_forward_predict(
        _build_features(MartInputs.read(spark, data_dir))
    )
    return with_interval_hours(
        backtest.candidate_schedule(result), day_index(result.intervals)
    )


def walk_forward_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the backtest plan per series and day, with audit columns showing that training stops at the cutoff."""
    features = feature_matrix(MartInputs.read(spark, data_dir).mart(settings), settings)
    return backtest.walk_forward_audit(features, settings).select(
        *walk_forward.AUDIT_COLUMNS
    )


def fold_cost_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outturn quantile that minimises settlement cost in each fold's training window."""
    return objective.cost_optimal_tau(
        _fold_rows(spark, data_dir), [*SERIES, "fit_date"]
    )


def fold_cost_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training rows, weighted by the cost of a forecast error in that interval."""
    weighted = objective.cost_weights(
        _fold_rows(spark, data_dir), [*SERIES, "fit_date"]
    )
    return weighted.select(*SERIES, "fit_date", TIME, "abs_spread", "weight")


def candidate_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the cost-aware intraday schedule, and publish it for settlement."""
    published = publish_candidate(
        MartInputs.read(spark, data_dir).mart(), OutputStore(spark, output_dir)
    )
    return published.select(*backtest.CANDIDATE_COLUMNS)


def candidate_forecast_day_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the day-ahead schedule, which is fixed the evening before without recent outturn."""
    published = publish_candidate(
        MartInputs.read(spark, data_dir).mart(DAY_AHEAD),
        OutputStore(spark, output_dir),
        DAY_AHEAD,
    )
    return published.select(
        *INTERVAL, DAY, "fit_date", "actual_mw", "tso_forecast_mw", "candidate_mw"
    )


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the model's accuracy and how often it predicted, abstained and was refitted."""
    result = backtest.walk_forward_predict(
        feature_matrix(MartInputs.read(spark, data_dir).mart())
    )
    return backtest.backtest_summary(result.audit, result.predictions)


def backtest_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the accuracy-first schedule, which predicts expected output and ignores prices."""
    settings = Settings(objective=Objective.MW, cost_weighted=False)
    result = backtest.walk_forward_predict(
        _build_features(MartInputs.read(spark, data_dir)), settings
    )
    return result.predictions.select(*INTERVAL, "fit_date", *_PREDICTION)


def backtest_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cost-optimal quantile schedule, which is only defined under dual pricing."""
    features = _build_features(MartInputs.read(spark, data_dir))
    result = backtest.walk_forward_predict(
        features, Settings(cost_weighted=False), quantiles_only=True
    )
    return result.predictions.select(*INTERVAL, "fit_date", "tau", *_PREDICTION)


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the TSO forecast, persistence, bias-corrected, perfect foresight and zero baselines."""
    return schedules.schedule_scoreboard(
        schedules.with_baseline_schedules(_model_intervals(spark, data_dir))
    )


def model_cost_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the model's savings into removed systematic bias and smaller errors on expensive intervals."""
    return reports.cost_decomposition(
        reports.report_slice(reports.report_base(_model_intervals(spark, data_dir)))
    )


def training_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling and expanding training windows, all with a minimum history of 60 days."""
    settings = Settings(min_train_days=60)
    return experiments.training_window_sweep(
        _build_features(MartInputs.read(spark, data_dir), settings), settings
    )


def objective_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the megawatt and euro objectives, with and without cost weights."""
    return experiments.objective_sweep(
        _build_features(MartInputs.read(spark, data_dir))
    )


def tso_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-ahead models with and without the TSO forecast as a feature."""
    return experiments.tso_feature_comparison(
        _build_features(MartInputs.read(spark, data_dir), DAY_AHEAD), DAY_AHEAD
    )


def weather_lead_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-ahead models using the latest eligible weather runs and two-day-old runs."""
    market = read_table(spark, data_dir, "market_log")
    sites = read_table(spark, data_dir, "weather_sites")
    parsed_responses = weather_payloads.parse_weather_responses(
        read_table(spark, data_dir, "weather_responses")
    )
    candidates = weather_payloads.candidate_runs(
        materialize(weather_payloads.attach_sites(parsed_responses, sites), "answers")
    )

    def run_backtest(weather_runs: DataFrame) -> backtest.BacktestResult:
        weather = materialize(
            weather_payloads.weather_rows(weather_runs, DAY_AHEAD), "weather"
        )
        return backtest.walk_forward_predict(
            _build_features(MartInputs(market, weather, sites), DAY_AHEAD), DAY_AHEAD
        )

    results = run_concurrently(
        spark,
        lambda: run_backtest(candidates),
        lambda: run_backtest(candidates.filter("lead_days = 2")),
    )
    return experiments.weather_lead_comparison(*results)


def restatement_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model using restated values with one using only first-published values."""
    inputs = MartInputs.read(spark, data_dir)

    def run_backtest(mart: DataFrame) -> backtest.BacktestResult:
        return backtest.walk_forward_predict(feature_matrix(mart))

    original_mart, restated_mart = inputs.marts_of(
        _zones_with_min_history(inputs), [first_published(inputs.market), inputs.market]
    )
    return experiments.restatement_comparison(
        *run_concurrently(
            spark,
            lambda: run_backtest(original_mart),
            lambda: run_backtest(restated_mart),
        )
    )


def daily_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest on the existing logs, ingest the fetched responses, and schedule the new days with the stored models."""
    lake_dir = create_scratch_folder(spark, "lake")
    model_dir = create_scratch_folder(spark, "models")
    output_dir = output_dir or create_scratch_folder(spark, "outputs")
    run_concurrently(
        spark,
        lambda: schedule_new_days(spark, data_dir, model_dir, output_dir),
        lambda: ingest_all(spark, data_dir, lake_dir),
    )
    new_days = schedule_new_days(
        spark, lake_dir, model_dir, output_dir, sites_dir=data_dir, archive_dir=data_dir
    )
    return new_days.select(
        *INTERVAL, DAY, "fit_date", "actual_mw", "tso_forecast_mw", "candidate_mw"
    )


def build_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full mart job, and return each series' status and model savings."""
    return build_marts(
        spark, data_dir, output_dir or create_scratch_folder(spark, "outputs")
    )


def model_run_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full mart job, and return its model run record: features, days, refits and errors."""
    output_dir = output_dir or create_scratch_folder(spark, "outputs")
    build_marts(spark, data_dir, output_dir)
    return OutputStore(spark, output_dir).read("model_run_record")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the fetched responses on top of the existing logs, then rebuild the marts and the report."""
    lake_dir = lake_dir or create_scratch_folder(spark, "lake")
    output_dir = output_dir or create_scratch_folder(spark, "outputs")
    return refresh.full_refresh(
        spark, data_dir, lake_dir, output_dir, archive_dir=data_dir
    )


def refresh_chosen_series(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    output_dir: str | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Build the marts, refresh only the wind series of the preferred zones, and summarise the published output."""
    lake_dir = lake_dir or create_scratch_folder(spark, "lake")
    output_dir = output_dir or create_scratch_folder(spark, "outputs")
    selection = selection or _select_preferred_wind_series(spark, data_dir)
    build_marts(spark, data_dir, output_dir)
    refresh.full_refresh(
        spark, data_dir, lake_dir, output_dir, archive_dir=data_dir, selection=selection
    )

    outputs = OutputStore(spark, output_dir)
    outturn = (
        outputs.read("forecast_error")
        .groupBy(*SERIES)
        .agg(F.sum("actual_mw").alias("actual_sum_mw"))
    )
    metric_columns = [
        "intervals",
        "intervals_predicted",
        "actual_sum_mw",
        "baseline_cost_eur",
        "candidate_cost_eur",
    ]
    published = (
        outputs.read("series_status")
        .join(outturn, list(SERIES), "left")
        .fillna(0, metric_columns)
    )
    return selection.mark(published, "chosen").select(
        *SERIES, "chosen", "status", *metric_columns
    )


def _select_preferred_wind_series(
    spark: SparkSession, data_dir: str, last_rank: int = 700
) -> Selection:
    preferred_zones = read_table(spark, data_dir, "bidding_zones").filter(
        col("list_rank") <= last_rank
    )
    return Selection.from_table(
        preferred_zones, technologies=("Wind Onshore", "Wind Offshore")
    )
