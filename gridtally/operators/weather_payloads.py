"""Parse JSON weather responses into weather log rows.

A response holds parallel hourly arrays named `<variable>_previous_day<lead>_<model>`. The lead is
the age of the model run in days, which determines whether the run was available at a deadline.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    flatten,
    get,
    inline,
    lit,
    map_contains_key,
    map_values,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from gridtally.functions.columns import unpivot_cases
from gridtally.functions.market_time import (
    delivery_date,
    hours_between,
    interval_deadline,
    issue_time,
)
from gridtally.functions.parsing import finite_or_null, parse_utc_time
from gridtally.names import DAY, ISSUED, RETRIEVED, TIME
from gridtally.operators.weather import select_latest_eligible_runs
from gridtally.settings import DEFAULT_SETTINGS, Horizon, Settings

_RESPONSE_COLUMNS = ("response_id", "site", RETRIEVED, "first_day", "last_day")
_FORECAST_VALUE_KEY = (TIME, "site", "model", "variable", RETRIEVED)


def _parse_numeric_array(json_array: Column) -> Column:
    """Parse a JSON array as doubles, with null for every non-numeric element.

    A plain cast would also coerce "7.4" and true to numbers, so arrays containing such elements are
    parsed element by element from their JSON text.
    """
    is_numeric = schema_of_variant(json_array).rlike(
        r"\AARRAY<(BIGINT|DECIMAL|DOUBLE|VOID)"
    )
    parsed_elements = transform(
        json_array.try_cast("array<variant>"),
        lambda element: to_json(element).try_cast("double"),
    )
    return when(is_numeric, json_array.try_cast("array<double>")).otherwise(
        parsed_elements
    )


def _extract_requested_series(
    hourly: Column, models: Column, variables: Sequence[str], leads: Sequence[int]
) -> Column:
    """Extract the requested hourly arrays. A key may omit the model suffix only if a single model was requested."""
    runs = array(
        *[
            expr(
                f"struct('{variable}' AS variable, {lead} AS lead_days, '{variable}_previous_day{lead}' AS name)"
            )
            for variable in variables
            for lead in leads
        ]
    )

    def lookup_series(model: Column, run: Column) -> Column:
        full_name = concat(run["name"], lit("_"), model)
        key = when(map_contains_key(hourly, full_name), full_name).when(
            (size(models) == 1) & map_contains_key(hourly, run["name"]), run["name"]
        )
        series = struct(
            model.alias("model"),
            run["variable"].alias("variable"),
            run["lead_days"].alias("lead_days"),
            _parse_numeric_array(hourly[key]).alias("values"),
        )
        return when(key.isNotNull(), series)

    series_per_model = transform(
        models, lambda model: transform(runs, lambda run: lookup_series(model, run))
    )
    return array_compact(flatten(series_per_model))


def parse_weather_responses(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each response into one row with `times` and `series` arrays, or a `reason` to reject it entirely."""
    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an array ending in a
    # sentinel, which comes second only if the body is one value. It is the body's hash, so a body cannot spoof it.
    sentinel = xxhash64("body").cast("string")
    wrapped_json = try_parse_json(
        concat(lit("["), "body", lit(',{"'), sentinel, lit('":0}]'))
    )
    is_single_document = (size("documents") == 2) & map_contains_key(
        get("documents", 1), sentinel
    )
    hourly = col("hourly")
    lengths = transform(
        map_values(hourly),
        lambda json_array: array_size(json_array.try_cast("array<boolean>")),
    )
    parsed = (
        responses.dropDuplicates(["response_id"])
        .withColumn("documents", wrapped_json.try_cast("array<map<string,variant>>"))
        .withColumn("answer", when(is_single_document, col("documents")[0]))
        .withColumn("hourly", col("answer")["hourly"].try_cast("map<string,variant>"))
        .withColumns(
            {
                "times": transform(
                    hourly["time"].try_cast("array<string>"), parse_utc_time
                ),
                "series": _extract_requested_series(
                    hourly,
                    col("models"),
                    settings.weather_variables,
                    settings.weather_leads,
                ),
            }
        )
    )
    reason = (
        when(col("body").isNull(), "no body")
        .when(col("answer").isNull(), "no JSON object")
        .when(map_contains_key("answer", "error"), "error answer")
        .when(col("times").isNull(), "no hourly times")
        .when(exists("times", lambda time: time.isNull()), "unreadable time")
        .when(
            exists(lengths, lambda length: length != size("times")),
            "arrays of unequal length",
        )
        .when(size("series") == 0, "no recognised series")
    )
    # The generator blocks predicate pushdown. Each pushed-down filter would re-parse the body many times.
    return parsed.select(
        *_RESPONSE_COLUMNS,
        inline(array(struct("times", "series", reason.alias("reason")))),
    )


def weather_decode(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into long format: one row per model, variable, lead and valid time."""
    time_value_pairs = arrays_zip(
        "times", coalesce("values", array().cast("array<double>"))
    )
    return (
        parsed_responses.select(
            "*", inline(when(col("reason").isNull(), col("series")))
        )
        .select("*", inline(time_value_pairs).alias(TIME, "value"))
        .withColumn("value", finite_or_null(col("value")))
        .drop("times", "series", "values", "reason")
    )


def attach_sites(parsed_responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Give each parsed answer its site's zone and weight, and reject those of unlisted sites."""
    unlisted_reason = when(col("zone").isNull(), "unlisted site")
    joined = parsed_responses.join(
        sites.select("site", "zone", "weight"), "site", "left"
    )
    return joined.withColumn("reason", coalesce("reason", unlisted_reason))


def weather_rejects(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per rejected response, with the rejection reason."""
    return parsed_responses.filter(col("reason").isNotNull()).select(
        "response_id", "site", RETRIEVED, "reason"
    )


def candidate_runs(
    parsed_responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the non-null values on the requested days from `attach_sites` output, with each run's issue time."""
    forecasts = weather_decode(parsed_responses).withColumns(
        {
            DAY: delivery_date(col(TIME), settings.timezone),
            ISSUED: issue_time(col(TIME), col("lead_days")),
        }
    )
    is_candidate = col("value").isNotNull() & col(DAY).between(
        col("first_day"), col("last_day")
    )
    return forecasts.filter(is_candidate).drop("first_day", "last_day")


def weather_rows(
    candidates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the rows to ingest: the latest run issued by the deadline, per hour and retrieval."""
    return select_latest_eligible_runs(
        candidates, _FORECAST_VALUE_KEY, "response_id", settings
    )


def lead_summary(
    candidates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the selected leads, late run count and minimum deadline headroom per zone and horizon."""
    deadlines = {
        horizon.value: interval_deadline(
            col(TIME), col(DAY), replace(settings, horizon=horizon)
        )
        for horizon in Horizon
    }
    slot_aggregates, zone_aggregates = [], {}
    for horizon, deadline in deadlines.items():
        is_late = col(ISSUED) > deadline
        slot_aggregates += [
            count_if(is_late).alias(f"{horizon}_late"),
            F.min(when(~is_late, col("lead_days"))).alias(f"{horizon}_lead"),
        ]
        selected_lead = col(f"{horizon}_lead")
        zone_aggregates[horizon] = {
            "rows_kept": count(selected_lead),
            "rows_too_late": F.sum(f"{horizon}_late"),
            **{
                f"lead{lead}_rows": count_if(selected_lead == lead)
                for lead in settings.weather_leads
            },
            "min_headroom_hours": F.min(
                hours_between(issue_time(col(TIME), selected_lead), deadline)
            ),
        }
    return (
        candidates.groupBy(*_FORECAST_VALUE_KEY, "zone", DAY)
        .agg(*slot_aggregates)
        .groupBy("zone")
        .agg(unpivot_cases("horizon", zone_aggregates))
    )
