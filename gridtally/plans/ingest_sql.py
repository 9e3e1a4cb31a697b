"""DuckDB SQL equivalents of the ingest queries."""

from gridtally.plans.common_sql import (
    format_each,
    day_ahead_deadline_sql,
    hours,
    local,
    number,
)

_BODY_LINES = r"""
WITH bodies AS (
    SELECT DISTINCT * EXCLUDE (body), regexp_split_to_array(body, '\r?\n') AS text
    FROM market_responses WHERE error_text IS NULL
), lines AS (
    SELECT * EXCLUDE (text), string_split(text[1], ',') AS header,
        unnest(text) AS line, generate_subscripts(text, 1) AS position
    FROM bodies
)
SELECT *, string_split(line, ',') AS fields,
    CASE WHEN len(fields) = len(header) AND regexp_full_match(fields[1], '[0-9-]{10} [0-9:]{8}[+-][0-9:]{5}')
        THEN timezone('UTC', TRY_CAST(fields[1] AS TIMESTAMPTZ)) END AS valid_time_utc
FROM lines WHERE position > 1 AND line <> ''
"""

LANDED_MARKET_ROWS = f"""
WITH last_lines AS (
    SELECT *, {local("valid_time_utc")}::DATE AS delivery_date FROM ({_BODY_LINES})
    WHERE valid_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, zone, retrieved_at_utc, valid_time_utc
        ORDER BY response_id DESC, position DESC) = 1
), cells AS (
    SELECT dataset, zone, retrieved_at_utc, valid_time_utc, delivery_date,
        unnest(header) AS name, unnest(fields) AS cell, generate_subscripts(header, 1) AS place
    FROM last_lines WHERE delivery_date BETWEEN first_day AND last_day
), numbers AS (
    SELECT *, {number("cell")} AS amount FROM cells WHERE place > 1 AND amount IS NOT NULL
)
SELECT dataset, zone, coalesce(nullif(name, ''), 'value') AS variable, valid_time_utc, retrieved_at_utc,
    amount AS value, delivery_date
FROM numbers WHERE dataset IN ('day_ahead_forecast', 'imbalance_price')
UNION ALL
SELECT dataset, zone, 'day_ahead_price', valid_time_utc, retrieved_at_utc, amount, delivery_date
FROM numbers WHERE dataset = 'day_ahead_price' AND place = 2
UNION ALL
SELECT dataset, zone, split_part(name, '|', 1), valid_time_utc, retrieved_at_utc,
    sum(CASE WHEN name LIKE '%|Actual Consumption' THEN -amount ELSE amount END), delivery_date
FROM numbers
WHERE dataset = 'actual_generation'
    AND (name NOT LIKE '%|%' OR split_part(name, '|', 2) IN ('Actual Aggregated', 'Actual Consumption'))
GROUP BY ALL
"""

_LANDED_DATASET = (
    f"SELECT * EXCLUDE (dataset) FROM ({LANDED_MARKET_ROWS}) WHERE dataset = "
)
INGEST_FORECAST = _LANDED_DATASET + "'day_ahead_forecast'"
INGEST_GENERATION = _LANDED_DATASET + "'actual_generation'"
INGEST_IMBALANCE_PRICE = _LANDED_DATASET + "'imbalance_price'"
INGEST_DAY_AHEAD_PRICE = _LANDED_DATASET + "'day_ahead_price'"

INGEST_SUMMARY = f"""
WITH asked AS (
    SELECT dataset, zone, retrieved_at_utc, bool_or(error_text IS NOT NULL) AS failed,
        count(DISTINCT day) AS days_requested
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM market_responses)
    GROUP BY ALL
), readable AS (
    SELECT dataset, zone, retrieved_at_utc, count(valid_time_utc) AS lines FROM ({_BODY_LINES}) GROUP BY ALL
)
SELECT dataset, zone, retrieved_at_utc, failed, coalesce(lines > 0, false) AS published, days_requested,
    count(DISTINCT delivery_date) AS days_written, count(value) AS row_count,
    count(DISTINCT valid_time_utc) AS intervals,
    coalesce(string_agg(DISTINCT variable, ',' ORDER BY variable), '') AS variables
FROM asked
LEFT JOIN readable USING (dataset, zone, retrieved_at_utc)
LEFT JOIN ({LANDED_MARKET_ROWS}) USING (dataset, zone, retrieved_at_utc)
GROUP BY ALL
"""

MARKET_REJECTS = f"""
WITH counted AS (
    SELECT r.*, count(line) AS line_count, count(line) - count(valid_time_utc) AS lines_skipped
    FROM (SELECT DISTINCT response_id, dataset, zone, retrieved_at_utc, error_text FROM market_responses) r
    LEFT JOIN ({_BODY_LINES}) USING (response_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN error_text IS NOT NULL THEN 'fetch failed' WHEN line_count = 0 THEN 'no data lines'
    WHEN lines_skipped = line_count THEN 'no readable line' ELSE 'some lines skipped' END AS reason
FROM counted WHERE line_count = 0 OR lines_skipped > 0
"""

_WEATHER_RESPONSE_ARRAYS = """
WITH answers AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS answer FROM weather_responses
), hourly AS (
    SELECT * EXCLUDE (answer), TRY_CAST(answer -> 'hourly' AS MAP(VARCHAR, JSON[])) AS arrays
    FROM answers WHERE json_type(answer) = 'OBJECT' AND NOT json_exists(answer, '$.error')
)
SELECT *, [try_strptime(entry ->> '$', '%Y-%m-%dT%H:%M') FOR entry IN arrays['time']] AS times
FROM hourly
WHERE list_count(times) = len(times) AND list_unique([len(entries) FOR entries IN map_values(arrays)]) = 1
"""

_DECODED_WEATHER = f"""
WITH wanted AS (
    SELECT *, variable || '_previous_day' || lead_days AS name
    FROM ({_WEATHER_RESPONSE_ARRAYS}), unnest(models) m(model), unnest([{format_each("'{0}'")}]) v(variable), unnest([1, 2]) l(lead_days)
), series AS (
    SELECT * EXCLUDE (arrays),
        coalesce(arrays[name || '_' || model], CASE WHEN len(models) = 1 THEN arrays[name] END) AS entries
    FROM wanted
), cube AS (
    SELECT * EXCLUDE (times, entries), unnest(times) AS valid_time_utc, unnest(entries) AS entry
    FROM series WHERE entries IS NOT NULL
)
SELECT response_id, model, variable, lead_days, valid_time_utc, site,
    CASE WHEN json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN entry::DOUBLE END AS value,
    retrieved_at_utc, first_day, last_day
FROM cube
"""

WEATHER_DECODE = f"SELECT * EXCLUDE (first_day, last_day) FROM ({_DECODED_WEATHER})"

_CANDIDATE_RUNS = f"""
SELECT c.*, zone, weight, {local("valid_time_utc")}::DATE AS delivery_date,
    valid_time_utc - to_hours(24 * lead_days) AS issue_time_utc
FROM ({_DECODED_WEATHER}) c JOIN weather_sites USING (site)
WHERE value IS NOT NULL AND delivery_date BETWEEN first_day AND last_day
"""

INGEST_WEATHER = f"""
SELECT site, model, variable, valid_time_utc, retrieved_at_utc, zone, value, lead_days, weight, delivery_date,
    issue_time_utc, valid_time_utc - INTERVAL 1 HOUR AS gate_closure_utc
FROM ({_CANDIDATE_RUNS})
WHERE issue_time_utc <= gate_closure_utc
QUALIFY row_number() OVER (PARTITION BY site, model, variable, valid_time_utc, retrieved_at_utc
    ORDER BY lead_days, response_id DESC) = 1
"""

WEATHER_LEAD_SUMMARY = f"""
WITH judged AS (
    SELECT *, CASE horizon WHEN 'intraday' THEN valid_time_utc - INTERVAL 1 HOUR
            ELSE {day_ahead_deadline_sql("delivery_date")} END AS deadline,
        issue_time_utc > deadline AS late
    FROM ({_CANDIDATE_RUNS}), unnest(['intraday', 'day_ahead']) h(horizon)
), chosen AS (
    SELECT *, NOT late AND row_number() OVER (
        PARTITION BY horizon, site, model, variable, valid_time_utc, retrieved_at_utc
        ORDER BY late, lead_days) = 1 AS kept
    FROM judged
)
SELECT zone, horizon, count(*) FILTER (kept) AS rows_kept, count(*) FILTER (late) AS rows_too_late,
    count(*) FILTER (kept AND lead_days = 1) AS lead1_rows, count(*) FILTER (kept AND lead_days = 2) AS lead2_rows,
    min({hours("issue_time_utc", "deadline")}) FILTER (kept) AS min_headroom_hours
FROM chosen GROUP BY ALL
"""

BACKFILL_RAW = f"""
WITH landed AS (
    SELECT * FROM ({LANDED_MARKET_ROWS}) UNION ALL BY NAME SELECT 'weather' AS dataset, * FROM ({INGEST_WEATHER})
), misplaced AS (
    SELECT zone FROM weather_sites JOIN bidding_zones USING (zone)
    WHERE round(sqrt((lat - centroid_lat) ^ 2 + (lon - centroid_lon) ^ 2), 2) > 6
)
SELECT dataset, zone, delivery_date, count(*) AS row_count, count(DISTINCT retrieved_at_utc) AS retrievals,
    count(DISTINCT variable) AS variables, count(DISTINCT valid_time_utc) AS intervals,
    dataset = 'weather' AND zone IN (SELECT zone FROM misplaced) AS blocked
FROM landed GROUP BY dataset, zone, delivery_date
"""

LAKE_STORE_AND_SCAN = """
SELECT zone, dataset,
    CASE WHEN count(value) > 0 THEN 'present' WHEN dataset LIKE '%price' THEN 'missing_optional'
        ELSE 'missing_required' END AS state,
    count(value) AS row_count, count(DISTINCT delivery_date) AS days,
    count(DISTINCT retrieved_at_utc) AS retrievals, min(valid_time_utc) AS first_time_utc,
    max(valid_time_utc) AS last_time_utc, sum(abs(value)) AS abs_value_sum
FROM (
    SELECT zone, unnest(['day_ahead_forecast', 'actual_generation', 'imbalance_price', 'day_ahead_price']) AS dataset
    FROM (SELECT DISTINCT zone FROM market_log)
) LEFT JOIN market_log USING (zone, dataset)
GROUP BY zone, dataset
"""
