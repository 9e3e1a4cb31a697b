"""Current values, point-in-time snapshots and restatement statistics from the revision log.

The latest retrieval takes precedence, with ties broken by the larger value. Rows are partially aggregated
before any shuffle, to one row per interval or one row per day and retrieval.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    last_day,
    lit,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
)

from gridtally.functions.columns import alias_columns
from gridtally.functions.market_time import (
    interval_literal,
    hours_between,
    instant,
    start_of_day,
)
from gridtally.names import DAY, FORECAST, GENERATION, RETRIEVED, SERIES, TIME
from gridtally.operators.day_rows import (
    FILLED,
    START,
    deduplicate_slots,
    build_slot_array,
    pack_days,
    aggregate_per_slot,
    explode_days,
    with_slot,
)
from gridtally.operators.joins import split_by_changed_keys
from gridtally.operators.timeline import with_running_aggregate
from gridtally.settings import DEFAULT_SETTINGS, Settings

# Zone comes first because Spark sorts on a prefix of the first key, and it is the most selective.
LOG_SERIES = ("zone", "dataset", "variable")
LOG_KEY = (*LOG_SERIES, TIME)
CURRENT_COLUMNS = ("dataset", "zone", "variable", TIME, "value", RETRIEVED)


def revision_order() -> Column:
    """Return the sort key for the revisions of an interval; the maximum is the current revision."""
    return struct(RETRIEVED, "value")


def is_series(dataset: str, variable: str | None = None) -> Column:
    """Return a predicate that matches log rows by dataset and, optionally, variable."""
    matches = col("dataset") == dataset
    return matches if variable is None else matches & (col("variable") == variable)


def _pack_days_by_retrieval(log_df: DataFrame) -> DataFrame:
    """Pack the log into one row per series, day and retrieval, keeping the maximum value per time slot."""
    return pack_days(
        log_df, [*LOG_SERIES, RETRIEVED], {"value": aggregate_per_slot("max", "value")}
    )


def latest_revision(log_df: DataFrame, keep_days: bool = False) -> DataFrame:
    """Return the current value and its retrieval time per dataset, zone, variable and valid time.

    With `keep_days`, the `START` column is retained so that `newer_revisions` can avoid another shuffle.
    """
    latest_df = deduplicate_slots(
        _pack_days_by_retrieval(log_df), LOG_SERIES, desc(RETRIEVED)
    )
    return explode_days(latest_df, "value").select(
        *CURRENT_COLUMNS, *([START] if keep_days else [])
    )


def first_published(log_df: DataFrame) -> DataFrame:
    """Deduplicate a market log to the earliest retrieval per key, breaking ties by the larger value."""
    earliest = F.min(struct(RETRIEVED, (-col("value")).alias("negated"), "value"))
    return log_df.groupBy(*LOG_KEY, DAY).agg(
        earliest[RETRIEVED].alias(RETRIEVED), earliest["value"].alias("value")
    )


def filter_as_of(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Filter a market or weather log to the rows retrieved at or before `as_of`."""
    return log_df.filter(col(RETRIEVED) <= instant(as_of))


def as_of_snapshot(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the values that were current at `as_of`."""
    return latest_revision(filter_as_of(log_df, as_of))


def pivot_latest_values(
    log_df: DataFrame,
    keys: Sequence[str | Column],
    series_filters: Mapping[str, Column],
    *,
    carry: Sequence[str] = (),
    with_first: bool = False,
) -> DataFrame:
    """Resolve revisions and pivot in one pass, producing a column of current values per `name: condition`.

    `carry` lists pass-through columns that are functionally dependent on the keys. `with_first` adds
    `first_<name>`, the first published value.
    """
    agg_exprs = {name: F.max(name) for name in carry}
    for name, condition in series_filters.items():
        agg_exprs[name] = F.max(when(condition, revision_order()))["value"]
        if with_first:
            earliest = F.min(
                when(condition, struct(RETRIEVED, (-col("value")).alias("negated")))
            )
            agg_exprs[f"first_{name}"] = -earliest["negated"]
    return (
        log_df.filter(reduce(operator.or_, series_filters.values()))
        .groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
    )


def _split_by_changed_days(
    values_df: DataFrame, changes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return split_by_changed_keys(values_df, changes_df, "zone", col(TIME).cast("date"))


def newer_revisions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming current values that change the stored table, labelled 'inserted' or 'updated'.

    Time is matched with a range predicate so that only series and day are equi-join keys, which keeps a
    day's values in the same partition.
    """
    affected_df, _ = _split_by_changed_days(stored_df, incoming_df)
    day_keys = (*LOG_SERIES, START)
    stored_keys = [col(name).alias(f"_held_{name}") for name in (*day_keys, TIME)]
    existing_df = (
        with_slot(affected_df)
        .select(*stored_keys, revision_order().alias("held"))
        .hint("merge")
    )
    same_day = [col(name) == col(f"_held_{name}") for name in day_keys]
    same_time = col(TIME).between(col(f"_held_{TIME}"), col(f"_held_{TIME}"))
    keyed_df = incoming_df if START in incoming_df.columns else with_slot(incoming_df)
    outcome = when(col("held").isNull(), "inserted").when(
        revision_order() > col("held"), "updated"
    )
    changes_df = keyed_df.join(existing_df, [*same_day, same_time], "left").select(
        *CURRENT_COLUMNS, outcome.alias("outcome")
    )
    return changes_df.filter(col("outcome").isNotNull())


def with_merge_outcome(merged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add each key's `outcome` from `newer_revisions` to a table of current values, defaulting to 'kept'."""
    affected_df, unaffected_df = _split_by_changed_days(merged_df, changes_df)
    labelled_df = affected_df.join(
        changes_df.select(*LOG_KEY, "outcome").hint("merge"), list(LOG_KEY), "left"
    )
    combined_df = labelled_df.unionByName(unaffected_df, allowMissingColumns=True)
    return combined_df.select(*CURRENT_COLUMNS, "outcome").fillna({"outcome": "kept"})


def restatement_audit(log_df: DataFrame) -> DataFrame:
    """Summarise the frequency, size and delay of restatements per dataset, zone and variable.

    Retrievals are compared one day at a time. Each value is compared with the most recent earlier retrieval
    that contained its interval.
    """
    day_keys = (*LOG_SERIES, START)
    window_sql = f"PARTITION BY {', '.join(day_keys)} ORDER BY {RETRIEVED} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    packed_df = _pack_days_by_retrieval(log_df).withColumn(
        "previous",
        build_slot_array(f"last(get(value, {{slot}}), true) OVER ({window_sql})"),
    )
    revisions_df = explode_days(packed_df, "value", "previous")
    abs_change = nullif(F.abs(col("value") - col("previous")), lit(0.0))
    is_first = col("previous").isNull()
    # Most rows are first retrievals, which only need to be counted, so they share one group per day.
    intervals_df = revisions_df.groupBy(
        *day_keys, when(~is_first, col(TIME)).alias("refetched")
    ).agg(
        count_if(is_first).alias("first_retrievals"),
        count(abs_change).alias("restatements"),
        F.sum(abs_change).alias("total_change"),
        F.max(abs_change).alias("largest_change"),
        F.max(when(abs_change.isNotNull(), col(RETRIEVED))).alias("last_restated"),
    )
    return intervals_df.groupBy("dataset", "zone", "variable").agg(
        F.sum("first_retrievals").alias("intervals"),
        count("refetched").alias("intervals_refetched"),
        count("last_restated").alias("intervals_restated"),
        F.sum("restatements").alias("restatements"),
        try_divide(F.sum("total_change"), F.sum("restatements")).alias(
            "mean_abs_change"
        ),
        F.max("largest_change").alias("max_abs_change"),
        F.max(hours_between(col("refetched"), col("last_restated"))).alias(
            "max_delay_hours"
        ),
    )


def monthly_replay(log_df: DataFrame) -> DataFrame:
    """Return the count and mean of the values known at each month start, and how many have changed since.

    To avoid duplicating the log per month, each value is assigned the range of month starts at which it
    was current. Values are aggregated per range, and only those aggregates are exploded to months.
    """

    def next_month_start(timestamp: Column) -> Column:
        return date_add(last_day(timestamp.cast("date")), 1)

    valid_from = next_month_start(
        col(RETRIEVED) - interval_literal(timedelta(microseconds=1))
    )
    versions_df = log_df.groupBy(*LOG_KEY, valid_from.alias("since")).agg(
        F.max(revision_order())["value"].alias("value")
    )
    latest_first_window = Window.partitionBy(*LOG_KEY).orderBy(desc("since"))
    ranges_df = (
        versions_df.withColumns(
            {
                "replaced": lag("since").over(latest_first_window),
                "current": first("value").over(
                    latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .groupBy(*LOG_SERIES, "since", "replaced")
        .agg(
            count("*").alias("known"),
            F.sum("value").alias("total"),
            count_if(col("value") != col("current")).alias("changed"),
        )
    )
    replay_bounds = struct(
        next_month_start(F.min(RETRIEVED)).alias("first"),
        next_month_start(F.max(RETRIEVED)).alias("last"),
    )
    months = sequence(
        "since", coalesce("replaced", "replay.last"), expr("INTERVAL 1 MONTH")
    )
    return (
        ranges_df.withColumn("replay", log_df.agg(replay_bounds).scalar())
        .withColumn("month", explode(months))
        .filter(
            (col("month") >= col("replay.first"))
            & ~col("month").eqNullSafe(col("replaced"))
        )
        .groupBy(
            start_of_day(col("month")).alias("as_of_utc"), "dataset", "zone", "variable"
        )
        .agg(
            F.sum("known").alias("intervals_known"),
            (F.sum("total") / F.sum("known")).alias("mean_value"),
            F.sum("changed").alias("intervals_changed_since"),
        )
    )


def outturn_known_at_deadline(
    log_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest outturn actually retrieved by each forecast interval's intraday deadline.

    This as-of join avoids a range join. Each outturn row is placed on the timeline at the earliest
    time it may be used, and a running maximum over the timeline gives the match for every interval.
    """
    series_df = log_df.filter(
        col("dataset").isin(FORECAST, GENERATION)
    ).withColumnRenamed("variable", "technology")
    usable_from = greatest(
        col(RETRIEVED) + interval_literal(settings.intraday_lead),
        col(TIME) + interval_literal(settings.min_outturn_lag),
    )
    outturn = struct(
        col(TIME).alias("known_time_utc"),
        col(RETRIEVED).alias("known_retrieved_at_utc"),
        col("value").alias("known_actual_mw"),
    )
    timeline_df = (
        series_df.select(
            *SERIES,
            when(is_series(FORECAST), col(TIME)).otherwise(usable_from).alias(TIME),
            when(is_series(GENERATION), outturn).alias("outturn"),
        )
        .groupBy(*SERIES, TIME)
        .agg(
            bool_or(col("outturn").isNull()).alias("is_interval"),
            F.max("outturn").alias("outturn"),
        )
    )
    as_of_df = with_running_aggregate(
        timeline_df,
        SERIES,
        "known",
        "outturn",
        F.max,
        greatest,
        block=timedelta(days=1),
    )
    current_df = pivot_latest_values(
        series_df,
        [*SERIES, col(TIME).alias("known_time_utc")],
        {"current": is_series(GENERATION)},
    )
    return (
        as_of_df.filter("is_interval")
        .select(*SERIES, TIME, "known.*")
        # Unmatched intervals join on their own time to avoid skew from a shared null join key.
        .withColumn("lookup", coalesce("known_time_utc", TIME))
        .join(
            current_df.withColumnRenamed("known_time_utc", "lookup"),
            [*SERIES, "lookup"],
            "left",
        )
        .select(
            *SERIES,
            TIME,
            "known_time_utc",
            "known_retrieved_at_utc",
            "known_actual_mw",
            hours_between(col("known_time_utc"), col(TIME)).alias("age_hours"),
            (col("current") - col("known_actual_mw")).alias("restated_by_mw"),
        )
    )
