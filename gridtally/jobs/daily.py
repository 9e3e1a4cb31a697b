"""Incremental daily model job: schedule the days ingested since the last run, and refit models only when due.

Run time scales with the new data rather than the length of the history. A run reads the new log files and those of
adjacent days. Eligibility is computed from stored counts, so only series due for a refit read their training window.
The model directory holds the state for this, written in the following order:

    history_days, zone_feeds   summaries of the log contents; see `operators.history`
    seen_files                 the log files that those two tables cover
    latest_models              per series: the last day scheduled, and its model with fit date, quantile and features

A run that fails before the last write can safely be retried.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    max_by,
    struct,
    trunc,
)

from gridtally.errors import InvalidInputError
from gridtally.jobs.local_markets import LocalMarket, local_markets, per_market
from gridtally.jobs.marts import MartInputs
from gridtally.jobs.outputs import OutputStore, run_concurrently, sort_for_storage
from gridtally.jobs.refresh import daily_table
from gridtally.names import DAY, SERIES, SERIES_DAY
from gridtally.operators import history
from gridtally.operators.backtest import (
    BacktestResult,
    candidate_schedule,
    resume_backtest,
)
from gridtally.operators.features import feature_matrix, input_names, used_features
from gridtally.operators.fitting import pack_features, prune_unused_inputs
from gridtally.operators.joins import salted_join, union_feeds
from gridtally.operators.walk_forward import (
    is_new_day,
    planned_fits,
    training_days,
    walk_forward_plan,
)
from gridtally.operators.zone_parts import clear_zone_partitioning
from gridtally.selection import SELECT_ALL, MAX_BROADCAST_KEYS, Selection
from gridtally.settings import DEFAULT_SETTINGS, Settings
from gridtally.sources.files import LISTING_COLUMNS
from gridtally.sources.lake import MARKET, WEATHER, LogTable
from gridtally.sources.published import PublishedTable
from gridtally.sources.schemas import create_empty_df
from gridtally.sources.scratch import materialize, scratch_scope

_MODEL_COLUMNS = {
    "zone": "string",
    "technology": "string",
    "last_day": "date",
    "fit_date": "date",
    "tau": "double",
    "features": "string",
    "model": "binary",
}


class _FeatureSet(NamedTuple):
    """Packed feature rows, the feature names in their `inputs` column, and the comma-separated names a model uses."""

    rows: DataFrame
    inputs: list[str]
    used: str


def schedule_new_days(
    spark: SparkSession,
    lake_dir: str,
    model_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sites_dir: str | None = None,
    archive_dir: str | None = None,
    selection: Selection = SELECT_ALL,
    timezones: DataFrame | None = None,
) -> DataFrame:
    """Append each series' new days to `candidate_forecast` and `training_audit`, and read back the new forecast rows.

    The first run is a full backtest. Published days are immutable, and nothing is written if there are no new days.
    The logs must be append-only between runs, except for files that are older than every training window.

    Only the series in `selection` are scheduled. New data for the others is still tracked, so a series selected
    later resumes from its own last scheduled day. Zones listed in `timezones` use their own time zone.
    """
    markets = local_markets(timezones, settings)
    inputs = MartInputs.with_archive(
        spark, lake_dir, sites_dir or lake_dir, archive_dir
    )
    state = OutputStore(spark, model_dir)
    outputs = OutputStore(spark, output_dir)
    history_table = daily_table(state, "history_days")
    feeds_table, seen_files_table, models_table = map(
        state.table, ("zone_feeds", "seen_files", "latest_models")
    )
    prev_models_df = _stored(spark, models_table, _MODEL_COLUMNS)
    with scratch_scope():
        files_df, arrivals_df = _detect_new_files(
            spark, [lake_dir, *filter(None, [archive_dir])], seen_files_table, markets
        )
        feeds_df = history.zone_feeds(
            _stored(spark, feeds_table, history.FEED_COLUMNS), arrivals_df
        )
        index_df = _stored(spark, history_table, history.INDEX_COLUMNS)
        market_days = {}
        for market_settings, zones in markets:
            days_df = selection.mark(
                history.merge_new_days(
                    zones.keep(index_df), zones.keep(arrivals_df), market_settings
                ),
                "chosen",
            )
            eligible_zones = history.get_eligible_zones(
                feeds_df, inputs.sites, market_settings
            )
            market_days[market_settings] = materialize(
                history.flag_days_to_process(
                    days_df, eligible_zones, prev_models_df, market_settings
                ),
                "days",
            )
        first_day = (
            union_feeds(market_days.values()).filter("new").agg(F.min(DAY)).first()[0]
        )
        if first_day or not models_table.exists():
            backtests, history_updates, model_features = zip(
                *(
                    _predict_new_days(
                        inputs,
                        market_days[market_settings],
                        history_table,
                        prev_models_df,
                        market_settings,
                    )
                    for market_settings in market_days
                )
            )
            schedule_df = union_feeds(map(candidate_schedule, backtests))
            audit_df = union_feeds(result.audit for result in backtests)
            run_concurrently(
                spark,
                lambda: _append_new_days(
                    outputs.table("candidate_forecast"), schedule_df, first_day
                ),
                lambda: _append_new_days(
                    outputs.table("training_audit"), audit_df, first_day
                ),
                lambda: history_table.upsert(union_feeds(history_updates), SERIES_DAY),
                lambda: feeds_table.replace(feeds_df),
            )
            seen_files_table.replace(files_df)
            models_table.replace(
                _get_latest_models(
                    prev_models_df,
                    audit_df,
                    union_feeds(result.models for result in backtests),
                    model_features[0],
                )
            )
    return _after(
        prev_models_df,
        selection.keep(outputs.read("candidate_forecast")).filter(
            col(DAY) >= lit(first_day)
        ),
    )


def _stored(
    spark: SparkSession, table: PublishedTable, schema: dict[str, str]
) -> DataFrame:
    return table.read() if table.exists() else create_empty_df(spark, schema)


def _after(progress_df: DataFrame, df: DataFrame) -> DataFrame:
    last_days_df = progress_df.select(*SERIES, "last_day")
    if last_days_df.count() <= MAX_BROADCAST_KEYS:
        joined_df = df.join(broadcast(last_days_df), list(SERIES), "left")
    else:
        joined_df = salted_join(df, last_days_df, SERIES, "left", spread_by=DAY)
    return joined_df.filter(is_new_day()).drop("last_day")


def _detect_new_files(
    spark: SparkSession,
    lake_dirs: Sequence[str],
    seen_files_table: PublishedTable,
    markets: Sequence[LocalMarket],
) -> tuple[DataFrame, DataFrame]:
    """Return a listing of all log files, and the `arrived_days` of the files that no earlier run has processed."""
    market_logs, weather_logs = (
        [LogTable(spark, lake_dir, layout) for lake_dir in lake_dirs]
        for layout in (MARKET, WEATHER)
    )
    files_df, new_files = (
        materialize(
            union_feeds(log.listing() for log in market_logs + weather_logs),
            "log-files",
        ),
        None,
    )
    if seen_files_table.exists():
        new_files = (
            files_df.join(seen_files_table.read(), list(LISTING_COLUMNS), "left_anti")
            .agg(collect_list("file"))
            .first()[0]
        )
    log_dfs = (
        union_feeds(log.scan_files(new_files) for log in logs)
        for logs in (market_logs, weather_logs)
    )
    return files_df, materialize(
        per_market(markets, history.arrived_days, *log_dfs), "arrivals"
    )


def _build_features(
    inputs: MartInputs,
    days_df: DataFrame,
    day_filter: Column,
    settings: Settings,
    whole_history: bool = False,
) -> _FeatureSet:
    """Build features for the days matching `day_filter`. Dates are passed as literals to enable partition pruning.

    If those days are the `whole_history`, series too short to train on are stored without their `inputs` column.
    """
    required_days_df = materialize(
        history.days_to_read(days_df, day_filter, settings), "days-to-read"
    )
    dates = required_days_df.agg(collect_set(DAY)).first()[0]
    zones_df = required_days_df.groupBy("zone").agg(F.min(DAY).alias("first_day"))
    features_df = feature_matrix(
        inputs.on_days(dates).mart_of(zones_df, settings), settings
    )
    packed_df = pack_features(features_df).join(
        days_df.filter(day_filter), list(SERIES_DAY), "left_semi"
    )
    if whole_history:
        packed_df = prune_unused_inputs(packed_df, settings.min_train_days)
    return _FeatureSet(
        materialize(packed_df, "features"),
        input_names(features_df),
        ",".join(used_features(features_df, settings)),
    )


def _predict_new_days(
    inputs: MartInputs,
    days_df: DataFrame,
    history_table: PublishedTable,
    prev_models_df: DataFrame,
    settings: Settings,
) -> tuple[BacktestResult, DataFrame, str]:
    """Return the predictions for the new days, the changed `history_days` rows and the names of the features used."""
    features_df, feature_names, model_features = _build_features(
        inputs,
        days_df,
        col("to_count"),
        settings,
        whole_history=not history_table.exists(),
    )
    if not prev_models_df.filter(col("features") != model_features).isEmpty():
        raise InvalidInputError(
            "the stored models were fitted on other features; start with a new model folder"
        )
    history_df = changed_df = materialize(
        history.changed_days(days_df, features_df), "recounted"
    )
    if history_table.exists():
        unchanged_df = days_df.filter("in_window AND NOT to_count")
        months = unchanged_df.agg(collect_set(trunc(DAY, "month"))).first()[0]
        history_df = history_df.unionByName(
            history_table.read(months).join(unchanged_df, list(SERIES_DAY), "left_semi")
        )
    plan_df = materialize(
        walk_forward_plan(history_df.dropna(subset="times"), settings, prev_models_df),
        "plan",
    )

    training_days_df = (
        training_days(planned_fits(plan_df))
        .select(*SERIES_DAY, lit(True).alias("trained_on"))
        .distinct()
    )
    days_df = days_df.join(training_days_df, list(SERIES_DAY), "left")
    needs_features = expr("trained_on AND in_window AND NOT to_count")
    new_intervals_df = _after(prev_models_df, features_df.drop("inputs"))
    if history_table.exists() and not days_df.filter(needs_features).isEmpty():
        features_df = features_df.unionByName(
            _build_features(inputs, days_df, needs_features, settings).rows
        )
    result = resume_backtest(
        features_df, feature_names, plan_df, prev_models_df, settings
    )
    return (
        BacktestResult(
            new_intervals_df,
            result.audit,
            materialize(clear_zone_partitioning(result.fitted), "fits"),
        ),
        changed_df,
        model_features,
    )


def _append_new_days(
    table: PublishedTable, df: DataFrame, first_day: date | None
) -> None:
    """Append new days idempotently, skipping any that an interrupted run already published."""
    if table.exists():
        published_df = table.read().filter(col(DAY) >= lit(first_day))
        # Clear the zone partitioning to avoid writing a small file per partition for only a few days.
        df = clear_zone_partitioning(
            df.join(published_df, list(SERIES_DAY), "left_anti").select(df.columns)
        )
    table.append(sort_for_storage(df) if "candidate_mw" in df.columns else df)


def _get_latest_models(
    prev_models_df: DataFrame,
    audit_df: DataFrame,
    new_models_df: DataFrame,
    model_features: str,
) -> DataFrame:
    progress_df = audit_df.select(*SERIES, col(DAY).alias("last_day"))
    new_models_df = new_models_df.withColumn("features", lit(model_features))
    combined_df = prev_models_df.unionByName(
        progress_df, allowMissingColumns=True
    ).unionByName(new_models_df, allowMissingColumns=True)
    latest_model = max_by(
        struct("fit_date", "tau", "features", "model"), "fit_date"
    ).alias("latest")
    per_series_df = combined_df.groupBy(*SERIES).agg(
        F.max("last_day").alias("last_day"), latest_model
    )
    return per_series_df.select(*SERIES, "last_day", "latest.*")
