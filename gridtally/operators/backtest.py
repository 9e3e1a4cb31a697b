"""Walk-forward backtests in which every prediction is out of sample."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from gridtally.functions.columns import mean_absolute_error, alias_columns
from gridtally.names import DAY, INTERVAL, PRICES, SERIES
from gridtally.operators.features import feature_columns, input_names
from gridtally.operators.fitting import (
    TrainingConfig,
    fit_and_predict,
    pack_features,
    prune_unused_inputs,
)
from gridtally.operators.joins import salted_join, union_feeds
from gridtally.operators.objective import cost_optimal_tau
from gridtally.operators.walk_forward import (
    FIT_KEY,
    feature_days,
    planned_fits,
    training_history,
    walk_forward_plan,
)
from gridtally.settings import DEFAULT_SETTINGS, Objective, Settings
from gridtally.sources.scratch import materialize

CANDIDATE_COLUMNS = (
    *INTERVAL,
    DAY,
    "actual_mw",
    "tso_forecast_mw",
    *PRICES,
    "candidate_mw",
)


@dataclass(frozen=True)
class BacktestResult:
    """The result of a backtest. In a sweep, `audit` and `predictions` have a `variant` column.

    `intervals` contains every row of the feature matrix, without the feature columns.
    `audit` has one row per series and day, and records that training data ended at the cutoff.
    `fitted` contains both `predictions` and `models`. Every evaluation refits the models, so
    materialize it before using it more than once.
    """

    intervals: DataFrame
    audit: DataFrame
    fitted: DataFrame

    @property
    def predictions(self) -> DataFrame:
        """One row per complete interval of an eligible day, with `predicted_mw`."""
        return self.fitted.filter("model IS NULL").drop("model")

    @property
    def models(self) -> DataFrame:
        """One row per fit, with its `fit_date`, `tau` and serialized `model`."""
        return self.fitted.filter("model IS NOT NULL").select(
            *SERIES, "fit_date", "tau", "model"
        )


def _build_plans(features: DataFrame, variants: Mapping[str, Settings]) -> DataFrame:
    """Build one plan per variant. Variants with the same timing settings share the computation."""
    days = feature_days(features)
    variants_by_timing: dict[tuple, list[str]] = {}
    for name, settings in variants.items():
        timing = (
            settings.publication_lag,
            settings.train_window_days,
            settings.min_train_days,
            settings.refit_days,
        )
        variants_by_timing.setdefault(timing, []).append(name)
    plans = (
        walk_forward_plan(days, variants[names[0]]).withColumn(
            "variant", explode(lit(names))
        )
        for names in variants_by_timing.values()
    )
    return materialize(union_feeds(plans), "plan")


def _build_audits(
    features: DataFrame,
    plans: DataFrame,
    variants: Mapping[str, Settings],
    stored_models: DataFrame | None = None,
) -> DataFrame:
    taus = cost_optimal_tau(
        training_history(features, planned_fits(plans)), FIT_KEY
    ).select(*FIT_KEY, "tau")
    cost_objective_variants = [
        name
        for name, settings in variants.items()
        if settings.objective is Objective.EUROS
    ]
    tau = when(col("variant").isin(cost_objective_variants), col("tau"))
    audit = plans.join(taus, list(FIT_KEY), "left")
    if stored_models is not None:
        stored_taus = stored_models.select(
            *SERIES, "fit_date", col("tau").alias("earlier_tau")
        )
        audit = audit.join(stored_taus, [*SERIES, "fit_date"], "left").withColumn(
            "tau", coalesce("tau", "earlier_tau")
        )
    return audit.select(*plans.columns, tau.alias("tau"))


def _drop_feature_inputs(features: DataFrame) -> DataFrame:
    return materialize(pack_features(features).drop("inputs"), "planning")


def walk_forward_audit(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the walk-forward plan with the target quantile of each day's model, without fitting any models."""
    intervals = _drop_feature_inputs(features)
    variants = {"only": settings}
    return _build_audits(intervals, _build_plans(intervals, variants), variants).drop(
        "variant"
    )


def fold_rows(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the training rows of every planned fit, with prices but without features."""
    intervals = _drop_feature_inputs(features)
    return training_history(
        intervals, planned_fits(walk_forward_plan(feature_days(intervals), settings))
    )


def _build_training_config(
    feature_names: list[str], settings: Settings
) -> TrainingConfig:
    selected_features = feature_columns(feature_names, settings)
    return TrainingConfig(
        tuple(map(feature_names.index, selected_features)),
        settings.cost_weighted,
        settings.learner,
    )


def backtest_sweep(
    features: DataFrame,
    variants: Mapping[str, Settings],
    quantiles_only: bool = False,
    store_inputs: bool = True,
) -> BacktestResult:
    """Backtest several named settings in one job. Models shared between variants are fitted only once.

    If `quantiles_only` is true, a fit without a cost-optimal quantile produces no predictions instead of
    falling back to the mean.

    If `store_inputs` is false, only the columns needed for planning are materialized, and features are recomputed
    for fitting. This suits features derived from a stored mart, which need about as much storage as the mart itself.
    """
    variant_configs = {
        name: _build_training_config(input_names(features), settings)
        for name, settings in variants.items()
    }
    configs = list(dict.fromkeys(variant_configs.values()))
    config_ids = map_from_arrays(
        lit(list(variant_configs)),
        lit([configs.index(c) for c in variant_configs.values()]),
    )

    min_train_days = min(settings.min_train_days for settings in variants.values())
    if store_inputs:
        packed = materialize(
            prune_unused_inputs(pack_features(features), min_train_days), "features"
        )
        intervals = packed.drop("inputs")
    else:
        packed = pack_features(features)
        intervals = _drop_feature_inputs(features)
    audit = materialize(
        _build_audits(intervals, _build_plans(intervals, variants), variants), "audit"
    )
    eligible_days = audit.filter("eligible").withColumn(
        "recipe", config_ids[col("variant")]
    )
    if quantiles_only:
        eligible_days = eligible_days.dropna(subset="tau")
    if not store_inputs:
        # Spark pushes this semi join below the feature window functions, so series without a fit skip them.
        packed = salted_join(
            packed, eligible_days.select(*SERIES).distinct(), SERIES, "left_semi"
        )
    return BacktestResult(
        intervals, audit, fit_and_predict(packed, eligible_days, configs)
    )


def walk_forward_predict(
    features: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    quantiles_only: bool = False,
    store_inputs: bool = True,
) -> BacktestResult:
    """Backtest a single configuration for every series. See `backtest_sweep` for the options."""
    sweep = backtest_sweep(features, {"only": settings}, quantiles_only, store_inputs)
    return BacktestResult(
        sweep.intervals, sweep.audit.drop("variant"), sweep.fitted.drop("variant")
    )


def resume_backtest(
    packed: DataFrame,
    feature_names: list[str],
    plan: DataFrame,
    models: DataFrame,
    settings: Settings,
) -> BacktestResult:
    """Execute a resumed `walk_forward_plan`, reusing the stored `models` and fitting only those that are due.

    `packed` holds the features in `feature_names` for the planned days and for the training windows of the due fits.
    """
    audit = materialize(
        _build_audits(
            packed, plan.withColumn("variant", lit("only")), {"only": settings}, models
        ),
        "audit",
    )
    eligible_days = audit.filter("eligible").withColumn("recipe", lit(0))
    fitted = fit_and_predict(
        packed, eligible_days, [_build_training_config(feature_names, settings)], models
    )
    return BacktestResult(
        packed.drop("inputs"), audit.drop("variant"), fitted.drop("variant")
    )


def candidate_schedule(backtest: BacktestResult) -> DataFrame:
    """Return every interval with its prediction as `candidate_mw` and its `fit_date`, null where the model abstained."""
    predictions = backtest.predictions.select(
        *INTERVAL, "fit_date", col("predicted_mw").alias("candidate_mw")
    )
    return backtest.intervals.join(predictions, list(INTERVAL), "left").select(
        *CANDIDATE_COLUMNS, "fit_date"
    )


def forecast_skill(predictions: DataFrame) -> DataFrame:
    """Compare the MAE of the published forecast and the model over the same intervals, per series."""
    tso_mae = mean_absolute_error("tso_forecast_mw")
    model_mae = mean_absolute_error("predicted_mw")
    metrics = {
        "intervals_scored": count("*"),
        "mae_tso_mw": tso_mae,
        "mae_candidate_mw": model_mae,
        "mae_improvement_pct": try_divide(100 * (tso_mae - model_mae), tso_mae),
    }
    return (
        predictions.filter(col("actual_mw").isNotNull())
        .groupBy(*SERIES)
        .agg(*alias_columns(metrics))
    )


def backtest_summary(audit: DataFrame, predictions: DataFrame) -> DataFrame:
    """Summarize predicted days, abstained days, refits and forecast skill per series."""
    day_counts = audit.groupBy(*SERIES).agg(
        count_if("predicted").alias("days_predicted"),
        count_if(~col("predicted")).alias("days_abstained"),
        count_if("refit").alias("refits"),
    )
    return day_counts.join(forecast_skill(predictions), list(SERIES), "left").fillna(
        {"intervals_scored": 0}
    )


def build_run_record(
    audit: DataFrame, candidate: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the `backtest_summary` of a stored audit and candidate schedule, with the feature names and row count."""
    predictions = candidate.dropna(subset="candidate_mw").withColumnRenamed(
        "candidate_mw", "predicted_mw"
    )
    row_counts = candidate.groupBy(*SERIES).agg(count("*").alias("row_count"))
    metric_columns = (
        "days_predicted",
        "days_abstained",
        "refits",
        "mae_tso_mw",
        "mae_candidate_mw",
        "mae_improvement_pct",
    )
    summary = backtest_summary(audit, predictions).withColumn(
        "features", lit(",".join(feature_names))
    )
    return summary.join(row_counts, list(SERIES)).select(
        *SERIES, "features", "row_count", "intervals_scored", *metric_columns
    )
