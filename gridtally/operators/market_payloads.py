"""Parse fetched CSV payloads into market log rows.

A *request* is identified by dataset, zone and retrieval time. It has one or more responses
(chunks), which may overlap; later chunks have higher response IDs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gridtally.functions.market_time import overlaps_day_range, delivery_date, instant
from gridtally.functions.parsing import parse_number, parse_offset_time
from gridtally.names import (
    DAY,
    DAY_AHEAD_PRICE,
    GENERATION,
    MARKET_DATASETS,
    RETRIEVED,
    TIME,
)
from gridtally.settings import ALL_DAYS, DEFAULT_SETTINGS, DayRange, Settings

REQUEST_KEY = ("zone", "dataset", RETRIEVED)

_LINE_COLUMNS = (*REQUEST_KEY, TIME, DAY, "response_id")
_UNNAMED_VARIABLE = "value"
# Direction labels in a 'technology|direction' header that count towards net generation.
_PRODUCTION_LABEL = "Actual Aggregated"
_CONSUMPTION_LABEL = "Actual Consumption"


def filter_responses_for_days(responses: DataFrame, days: DayRange) -> DataFrame:
    """Return the responses that affect the given days, using predicates that can be pushed down to the scan.

    This includes responses whose requested range overlaps `days`, plus later chunks of the same requests,
    which take precedence for a timestamp even outside their own requested range.
    """
    if days == ALL_DAYS:
        return responses
    overlapping = responses.filter(overlaps_day_range(days))
    min_response_id, min_retrieved_at, max_retrieved_at = overlapping.agg(
        F.min("response_id"), F.min(RETRIEVED), F.max(RETRIEVED)
    ).first()
    if min_retrieved_at is None:
        return overlapping
    is_candidate = (col("response_id") > min_response_id) & col(RETRIEVED).between(
        instant(min_retrieved_at), instant(max_retrieved_at)
    )
    later_chunks = responses.filter(~overlaps_day_range(days) & is_candidate)
    return overlapping.unionByName(
        later_chunks.join(
            overlapping.select(*REQUEST_KEY).distinct(), list(REQUEST_KEY), "left_semi"
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with parsed `header` and `lines` columns. Malformed lines get a null timestamp."""

    def parse_line(fields: Column) -> Column:
        timestamp = when(size(fields) == size("header"), parse_offset_time(fields[0]))
        return struct(timestamp.alias(TIME), fields.alias("fields"))

    raw_lines = split(when(col("error_text").isNull(), col("body")), r"\r?\n")
    data_lines = array_remove(F.slice("text", 2, size("text")), "")
    parsed_lines = transform(
        transform(data_lines, lambda line: split(line, ",")), parse_line
    )
    return (
        responses.withColumn("text", raw_lines)
        .withColumn("header", split(col("text")[0], ","))
        .withColumn("lines", coalesce(parsed_lines, array()))
        .drop("body", "text")
    )


def explode_lines(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per valid line, with its `position`, `header` and `fields`."""
    lines = parsed_responses.select(
        "*", posexplode_outer("lines").alias("position", "line")
    )
    return (
        lines.select("*", "line.*").drop("lines", "line").filter(col(TIME).isNotNull())
    )


def merge_chunks(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by request and timestamp, keeping the entire last line even if it has empty cells."""
    line = struct(
        "response_id", "position", "first_day", "last_day", "header", "fields"
    )
    return (
        lines.groupBy(*REQUEST_KEY, TIME)
        .agg(F.max(line).alias("line"))
        .select(*REQUEST_KEY, TIME, "line.*")
    )


def _variable_name(column_name: Column) -> Column:
    return (
        when(col("dataset") == DAY_AHEAD_PRICE, DAY_AHEAD_PRICE)
        .when(col("dataset") == GENERATION, substring_index(column_name, "|", 1))
        .when(column_name == "", _UNNAMED_VARIABLE)
        .otherwise(column_name)
    )


def _column_sign(column_name: Column, column_index: Column) -> Column:
    """Return the multiplier for a column's values: -1 for consumption, null for ignored columns, otherwise 1."""
    direction = when(
        column_name.contains("|"), regexp_replace(column_name, r"\A[^|]*\|", "")
    ).otherwise(_PRODUCTION_LABEL)
    return (
        when(col("dataset") == DAY_AHEAD_PRICE, when(column_index == 1, 1))
        .when(
            col("dataset") == GENERATION,
            when(direction == _PRODUCTION_LABEL, 1).when(
                direction == _CONSUMPTION_LABEL, -1
            ),
        )
        .otherwise(1)
    )


def clip_to_days(lines: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the delivery day, and set `fields` to null for lines outside their response's requested day range."""
    in_requested_range = col(DAY).between(col("first_day"), col("last_day"))
    lines_with_day = lines.withColumn(DAY, delivery_date(col(TIME), settings.timezone))
    return lines_with_day.withColumn("fields", when(in_requested_range, col("fields")))


def to_long(lines: DataFrame) -> DataFrame:
    """Unpivot lines into one row per numeric cell, with its `variable` and signed `value`.

    A line without numeric cells produces one row in which both are null. That row writes no data,
    but it still supersedes the lines of earlier chunks.
    """

    def parse_cell(cell: Column, column_index: Column) -> Column:
        column_name = col("header")[column_index]
        return struct(
            _variable_name(column_name).alias("variable"),
            (parse_number(cell) * _column_sign(column_name, column_index)).alias(
                "value"
            ),
        )

    numeric_cells = F.filter(
        transform("fields", parse_cell), lambda cell: cell["value"].isNotNull()
    )
    return lines.select(*_LINE_COLUMNS, inline_outer(numeric_cells))


def net_generation(cells: DataFrame) -> DataFrame:
    """Sum each technology's output and negated consumption. Other variables have only one cell per line."""
    return cells.groupBy(*_LINE_COLUMNS, "variable").agg(F.sum("value").alias("value"))


def market_rows(
    parsed_responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert parsed responses to candidate market log rows in a single shuffle, deduplicating repeated responses."""
    return net_generation(
        to_long(clip_to_days(merge_chunks(explode_lines(parsed_responses)), settings))
    )


def normalize_wide_table(
    wide_df: DataFrame,
    dataset: str,
    retrieved_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Convert a wide table to candidate market log rows, treating it as a single retrieval of `dataset`.

    The input has one row per `zone` and `valid_time_utc`. Its other columns are parsed like response columns.
    """
    if dataset not in MARKET_DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; choose from {MARKET_DATASETS}")
    header = [TIME, *[name for name in wide_df.columns if name not in ("zone", TIME)]]
    lines = wide_df.dropna(subset=["zone", TIME]).select(
        "zone",
        TIME,
        delivery_date(col(TIME), settings.timezone).alias(DAY),
        lit(dataset).alias("dataset"),
        instant(retrieved_at).alias(RETRIEVED),
        lit(0).cast("long").alias("response_id"),
        lit(header).alias("header"),
        array(*[col(f"`{name}`").cast("string") for name in header]).alias("fields"),
    )
    return net_generation(to_long(lines.distinct()))


def market_rejects(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per response that failed, is empty or has malformed lines, with the rejection reason."""
    timestamps = col("lines")[TIME]
    line_counts = parsed_responses.groupBy(
        "response_id", "dataset", "zone", RETRIEVED, "error_text"
    ).agg(
        F.max(size(timestamps)).cast("long").alias("line_count"),
        F.max(size(F.filter(timestamps, isnull))).cast("long").alias("lines_skipped"),
    )
    reason = (
        when(col("error_text").isNotNull(), "fetch failed")
        .when(col("line_count") == 0, "no data lines")
        .when(col("lines_skipped") == col("line_count"), "no readable line")
        .when(col("lines_skipped") > 0, "some lines skipped")
    )
    return line_counts.withColumn("reason", reason).filter(col("reason").isNotNull())


def ingest_summary(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each request: whether it failed, whether it published data, and how much data is ingested."""
    request_stats = (
        responses.select(
            *REQUEST_KEY,
            col("error_text").isNotNull().alias("failed"),
            explode(sequence("first_day", "last_day")).alias(DAY),
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            bool_or("failed").alias("failed"),
            count_distinct(DAY).alias("days_requested"),
        )
    )
    # Index each line's variables so that lines can be counted at index 0, avoiding a distinct count.
    cells = (
        market_rows(parse_responses(responses), settings)
        .groupBy(*REQUEST_KEY, TIME, DAY)
        .agg(posexplode_outer(collect_list("variable")).alias("place", "variable"))
    )
    is_first_variable = col("place") == 0
    ingest_stats = cells.groupBy(*REQUEST_KEY).agg(
        size(collect_set(when(is_first_variable, col(DAY))))
        .cast("long")
        .alias("days_written"),
        count("variable").alias("row_count"),
        count_if(is_first_variable).alias("intervals"),
        sort_array(collect_set("variable")).alias("variables"),
    )
    return request_stats.join(ingest_stats, list(REQUEST_KEY), "left").select(
        "dataset",
        "zone",
        RETRIEVED,
        "failed",
        col("row_count").isNotNull().alias("published"),
        "days_requested",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("days_written", "row_count", "intervals")
        ],
        concat_ws(",", "variables").alias("variables"),
    )
