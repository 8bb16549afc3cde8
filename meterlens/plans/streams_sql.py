"""DuckDB SQL for the expected output of the jobs in `streams` after all input is processed."""

from meterlens.plans.common_sql import (
    AREA_COLUMNS,
    AREA_SUMS,
    DATE_WINDOW,
    CALENDAR_FEATURES,
    EFFICIENCY,
    ERROR_METRICS,
    FALLBACK_INTERACTION,
    FORECAST_PAIRS,
    HISTORY_FEATURES,
    INTERACTIONS,
    VALID_DAYS,
    MODELS,
    NAMED_METERS,
    REPORTED_ERRORS,
    SHEET_ROWS,
    WIDE_CLOSINGS,
    expand_template,
)

_IMPUTED_METER_TEMPLATE = f"""
    CASE WHEN 5 * count(@) OVER (PARTITION BY plant_id) >= count(*) OVER (PARTITION BY plant_id) THEN coalesce(
        last_value(@ IGNORE NULLS) OVER ({DATE_WINDOW}), last_value(@ IGNORE NULLS) OVER ({DATE_WINDOW} DESC)
    ) END AS @"""

STREAM_DAILY_CLOSINGS = f"""
WITH {SHEET_ROWS}
SELECT plant_id, reading_date, sheet, heading, cell_value AS total_value, file_name, candidate_rows
FROM winner_cells WHERE cell_value IS NOT NULL
"""

STREAM_ROLLING_FEATURES = f"""
WITH {VALID_DAYS}
SELECT plant_id, reading_date, frio_kw, {HISTORY_FEATURES}, lead(frio_kw) OVER ({DATE_WINDOW}) AS next_frio_kw FROM kept
"""

STREAM_NEXT_DAY_FORECAST = f"""
WITH {SHEET_ROWS}, {WIDE_CLOSINGS}, {MODELS},
possible AS (SELECT *, {AREA_SUMS} FROM wide WHERE frio_kw < 40000),
filled AS (SELECT plant_id, reading_date, {AREA_COLUMNS}, {expand_template(_IMPUTED_METER_TEMPLATE, NAMED_METERS)} FROM possible),
last_days AS (
    SELECT *, {CALENDAR_FEATURES}, {HISTORY_FEATURES}, {EFFICIENCY}, {INTERACTIONS}, {FALLBACK_INTERACTION},
           count(*) OVER (PARTITION BY plant_id) AS history_days
    FROM filled QUALIFY history_days >= 30 AND reading_date = max(reading_date) OVER (PARTITION BY plant_id)
),
inputs AS (
    UNPIVOT (SELECT plant_id, COLUMNS(* EXCLUDE (plant_id, reading_date, history_days))::DOUBLE FROM last_days)
    ON COLUMNS(* EXCLUDE (plant_id)) INTO NAME feature VALUE x
)
SELECT plant_id, reading_date AS fecha, reading_date + 1 AS forecast_date, history_days, model_version,
       any_value(intercept) + sum(coef * (coalesce(x, 0) - center) / spread) AS prediccion_frio_kw
FROM last_days JOIN latest USING (plant_id) JOIN model_terms USING (model_path)
LEFT JOIN inputs USING (plant_id, feature)
GROUP BY ALL
"""

STREAM_FORECAST_ERRORS = f"""
WITH {FORECAST_PAIRS}
SELECT plant_id, model_version, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS pair_count,
       {ERROR_METRICS}, avg(miss) AS bias
FROM pairs GROUP BY ALL
"""

STREAM_FEED_QUALITY = f"""
WITH {SHEET_ROWS},
copies AS (SELECT plant_id, file_name, sheet, row_no, count(*) AS copies FROM sheet_rows GROUP BY ALL),
measured AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date,
           len([c FOR c IN cells IF c.cell_number IS NULL AND c.cell_text IS NULL]) AS blanks,
           len([c FOR c IN cells IF regexp_matches(c.cell_text, {REPORTED_ERRORS})]) AS errors,
           CASE WHEN contains(hora, '23:59') THEN reading_date END AS closed
    FROM dated JOIN copies USING (plant_id, file_name, sheet, row_no)
)
SELECT plant_id, received_date, sum(copies)::BIGINT AS deliveries, count(*) AS distinct_rows,
       coalesce(sum(blanks), 0)::BIGINT AS blank_cells, coalesce(sum(errors), 0)::BIGINT AS error_cells,
       count(closed) AS closing_rows, max(received_date - closed)::INT AS max_delay_days
FROM measured GROUP BY ALL
"""
