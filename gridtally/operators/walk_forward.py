"""Walk-forward planning: when models are fitted, their training windows and the days they predict.

A day's *cutoff* is its first deadline minus the publication lag. Its *history* is the series' complete
rows with a non-null actual, up to the cutoff and within the training window. No prediction is made for
a day with too few days of history, even if an older model exists.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    last,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from gridtally.functions.columns import unpivot_cases
from gridtally.functions.market_time import interval_literal
from gridtally.names import DAY, DEADLINE, SERIES, SERIES_DAY, TIME
from gridtally.settings import DEFAULT_SETTINGS, Settings

# A fit trains on the rows after `train_after_utc`, up to and including `fit_cutoff_utc`.
FIT_KEY = (*SERIES, "fit_date", "train_after_utc", "fit_cutoff_utc")

AUDIT_COLUMNS = (
    *SERIES_DAY,
    "cutoff_utc",
    "n_train",
    "train_days",
    "max_train_valid_time_utc",
    "eligible",
    "refit",
    "predicted",
    "fit_date",
    "tau",
)


def _is_trainable() -> Column:
    return col("complete") & col("actual_mw").isNotNull()


def feature_days(features_df: DataFrame) -> DataFrame:
    """Aggregate a feature matrix to the planning inputs, with one row per series and delivery day."""
    return features_df.groupBy(*SERIES_DAY).agg(
        count("*").alias("intervals"),
        F.min(DEADLINE).alias(DEADLINE),
        bool_or("complete").alias("predictable"),
        collect_list(when(_is_trainable(), col(TIME))).alias("times"),
    )


def _compute_history_sizes(days_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the size of each day's history without replicating rows into every window that contains them.

    Each day emits up to three events on a timeline: its trainable rows, its cutoff and its window start.
    The size is the difference between the running totals at the last two. An event can fall partway through
    a day, so that day's rows after the event are subtracted from the total.
    """
    cutoff = col(DEADLINE) - interval_literal(settings.publication_lag)
    events = {"rows": {"at": array_min("times")}, "cutoff": {"at": cutoff}}
    if settings.train_window_days is not None:
        events["start"] = {
            "at": cutoff - interval_literal(timedelta(days=settings.train_window_days))
        }
    events_df = days_df.select(
        *SERIES_DAY, "predictable", "times", unpivot_cases("mark", events)
    ).filter("at IS NOT NULL")

    is_rows_event = col("mark") == "rows"
    running_window = (
        Window.partitionBy(*SERIES)
        .orderBy("at", ~is_rows_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = events_df.withColumns(
        {
            "rows_begun": F.sum(when(is_rows_event, size("times")).otherwise(0)).over(
                running_window
            ),
            "days_begun": count_if(is_rows_event).over(running_window),
            "open_day": last(when(is_rows_event, col("times")), ignorenulls=True).over(
                running_window
            ),
            "earliest": F.min(when(is_rows_event, col("at"))).over(running_window),
        }
    )
    rows_after_event = coalesce(
        array_size(F.filter("open_day", lambda time: time > col("at"))), lit(0)
    )

    def value_at(event: str, value: Column) -> Column:
        return F.max(when(col("mark") == event, value))

    cumulative_rows = col("rows_begun") - rows_after_event
    completed_days = col("days_begun") - (rows_after_event > 0).cast("int")
    n_train = value_at("cutoff", cumulative_rows) - coalesce(
        value_at("start", cumulative_rows), lit(0)
    )
    train_days = value_at("cutoff", col("days_begun")) - coalesce(
        value_at("start", completed_days), lit(0)
    )
    max_train_time = value_at(
        "cutoff", array_max(F.filter("open_day", lambda time: time <= col("at")))
    )
    # Clamp windows that start before the first row to the same lower bound, so they can share a fit.
    before_first_row = value_at("cutoff", col("earliest")) - interval_literal(
        timedelta(seconds=1)
    )
    return totals_df.groupBy(*SERIES_DAY, "predictable").agg(
        value_at("cutoff", col("at")).alias("cutoff_utc"),
        greatest(value_at("start", col("at")), before_first_row).alias(
            "history_after_utc"
        ),
        n_train.alias("n_train"),
        when(n_train > 0, train_days).otherwise(0).alias("train_days"),
        when(n_train > 0, max_train_time).alias("max_train_valid_time_utc"),
    )


def walk_forward_plan(
    days_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    resume_df: DataFrame | None = None,
) -> DataFrame:
    """Return the history size, eligibility and assigned fit for each row of `feature_days`.

    The refit cadence counts from the last fit rather than a fixed grid, so refit dates are computed by folding
    over a series' eligible dates. `resume_df` resumes a previous run: only days after a series' `last_day` are
    planned, and the cadence counts from its `fit_date`. Days that still use that fit have null training bounds.
    """
    history_df = _compute_history_sizes(days_df, settings).withColumn(
        "eligible", col("train_days") >= settings.min_train_days
    )
    if resume_df is None:
        history_df = history_df.withColumn("earlier_fit", lit(None).cast("date"))
    else:
        progress_df = resume_df.select(
            *SERIES, "last_day", col("fit_date").alias("earlier_fit")
        )
        history_df = (
            history_df.join(progress_df, list(SERIES), "left")
            .filter(is_new_day())
            .drop("last_day")
        )

    def append_if_refit_due(fit_dates: Column, day: Column) -> Column:
        days_since_fit = datediff(
            day, coalesce(try_element_at(fit_dates, lit(-1)), "earlier_fit")
        )
        return when(days_since_fit < settings.refit_days, fit_dates).otherwise(
            array_append(fit_dates, day)
        )

    is_eligible = col("eligible")
    eligible_days = sort_array(collect_list(when(is_eligible, col(DAY))))
    fit_dates_df = history_df.groupBy(*SERIES, "earlier_fit").agg(
        aggregate(
            eligible_days, array().cast("array<date>"), append_if_refit_due
        ).alias("fits"),
        inline(collect_list(struct(*history_df.drop(*SERIES, "earlier_fit").columns))),
    )
    running_window = (
        Window.partitionBy(*SERIES, "earlier_fit")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def value_at_last_refit(column: str) -> Column:
        return last(when(col("refit"), col(column)), ignorenulls=True).over(
            running_window
        )

    plan_exprs = {
        "fit_date": when(
            is_eligible, coalesce(value_at_last_refit(DAY), "earlier_fit")
        ),
        "predicted": is_eligible & col("predictable"),
        "abstained_for": when(~is_eligible, "too little history").when(
            ~col("predictable"), "no complete row"
        ),
        "train_after_utc": when(is_eligible, value_at_last_refit("history_after_utc")),
        "fit_cutoff_utc": when(is_eligible, value_at_last_refit("cutoff_utc")),
    }
    flagged_df = fit_dates_df.withColumn(
        "refit", array_contains("fits", col(DAY))
    ).drop("fits")
    return flagged_df.withColumns(plan_exprs).drop(
        "predictable", "earlier_fit", "history_after_utc"
    )


def is_new_day() -> Column:
    """Return a predicate for rows after a previous run's `last_day`, or whose series was not in that run."""
    return coalesce(col(DAY) > col("last_day"), lit(True))


def planned_fits(plan_df: DataFrame) -> DataFrame:
    """Return the distinct fits of one or more plans."""
    return plan_df.filter("refit").select(*FIT_KEY).distinct()


def training_days(fits_df: DataFrame) -> DataFrame:
    """Explode each fit to one row per delivery day that may overlap its training window in any time zone."""
    start_date, end_date = (
        col(bound).cast("date") for bound in ("train_after_utc", "fit_cutoff_utc")
    )
    return fits_df.withColumn(
        DAY, explode(sequence(date_sub(start_date, 1), date_add(end_date, 1)))
    )


def is_in_training_window() -> Column:
    """Return a predicate for trainable feature rows within the training window of their joined fit."""
    return (
        _is_trainable()
        & (col(TIME) > col("train_after_utc"))
        & (col(TIME) <= col("fit_cutoff_utc"))
    )


def training_history(features_df: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Return each fit's training rows. The range join runs as an equi-join on series and day."""
    return features_df.join(
        training_days(fits_df).hint("shuffle_hash"), list(SERIES_DAY)
    ).filter(is_in_training_window())
