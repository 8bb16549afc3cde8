"""DuckDB reference queries for `exploration`."""

from meterlens.plans.common_sql import (
    AREA_COLUMNS,
    AREA_SUMS,
    DATE_WINDOW,
    DAY_CELLS,
    VALID_DAYS,
    REPORTED_ERRORS,
    pearson,
)

_BOX_STATS = """
    count(number) AS value_count, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median_value,
    quantile_cont(number, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"""
_OUTLIER_COUNT = "count(*) FILTER (number < lower_fence OR number > upper_fence)"
_MISSING_COUNT = "count(*) FILTER (number IS NULL AND text IS NULL)"
_PLANT_BOX_STATS = f"{DAY_CELLS}, boxes AS (SELECT plant_id, metric, {_BOX_STATS} FROM day_cells GROUP BY plant_id, metric)"
_SCOPED_DAYS = """scoped AS (
    SELECT *, 'all' AS day_scope FROM plant_days
    UNION ALL SELECT *, 'below_limit' FROM plant_days WHERE frio_kw < 40000
)"""
_RANKED_CORRELATIONS = f"""{DAY_CELLS},
correlations AS (
    SELECT plant_id, metric, count(mixed_value + frio_kw) AS pair_count,
           {pearson("mixed_value", "frio_kw")} AS pearson_r
    FROM day_cells WHERE metric != 'frio_kw' GROUP BY ALL
),
ranked AS (
    SELECT plant_id, metric,
           row_number() OVER (PARTITION BY plant_id ORDER BY round(abs(pearson_r), 9) DESC, metric)::INT AS corr_rank,
           pair_count, pearson_r
    FROM correlations WHERE pearson_r IS NOT NULL
)"""

PROFILE_DAILY_TABLE = f"""
WITH {_PLANT_BOX_STATS}
SELECT plant_id, metric, count(*) AS day_count, min(reading_date) AS first_date, max(reading_date) AS last_date,
       {_MISSING_COUNT} AS missing_cells, count(*) FILTER (regexp_matches(text, {REPORTED_ERRORS})) AS error_cells,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       CASE WHEN bool_and(is_numeric) THEN {_OUTLIER_COUNT} END AS outliers,
       {pearson("mixed_value", "frio_kw")} AS target_corr
FROM day_cells JOIN boxes USING (plant_id, metric) GROUP BY ALL
"""

DAILY_TABLE_OVERVIEW = """
SELECT plant_id, count(*) AS row_count, min(reading_date) AS first_date, max(reading_date) AS last_date,
       27 AS column_count, 23 AS numeric_columns, 4 AS text_columns
FROM plant_days GROUP BY plant_id
"""

NUMERIC_SUMMARY = f"""
WITH {DAY_CELLS}
SELECT metric, count(number) AS value_count, round_even(min(number), 2) AS min_value,
       round_even(max(number), 2) AS max_value, round_even(avg(number), 2) AS mean_value,
       round_even(stddev_samp(number), 2) AS std_value
FROM day_cells WHERE is_numeric GROUP BY metric
"""

MISSING_REPORT = f"""
WITH {DAY_CELLS},
counts AS (SELECT plant_id, metric, {_MISSING_COUNT} AS missing_cells, count(*) AS day_count FROM day_cells GROUP BY ALL)
SELECT plant_id, metric,
       row_number() OVER (PARTITION BY plant_id ORDER BY missing_cells DESC, metric)::INT AS missing_rank,
       missing_cells, 100 * missing_cells / day_count AS missing_pct,
       count(*) OVER (PARTITION BY plant_id)::INT AS affected_metrics
FROM counts WHERE missing_cells > 0 QUALIFY missing_rank <= 10
"""

MISSING_MAP = f"""
WITH {DAY_CELLS}
SELECT plant_id, date_trunc('month', reading_date)::DATE AS month_start, metric, count(*) AS day_count,
       {_MISSING_COUNT} AS missing_cells, {_MISSING_COUNT} / count(*) AS missing_share
FROM day_cells GROUP BY ALL
"""

IQR_OUTLIER_COUNTS = f"""
WITH {_PLANT_BOX_STATS},
counts AS (
    SELECT plant_id, metric, {_OUTLIER_COUNT} AS outliers, value_count, lower_fence, upper_fence
    FROM day_cells JOIN boxes USING (plant_id, metric) WHERE value_count > 0 GROUP BY ALL
)
SELECT plant_id, metric, row_number() OVER (PARTITION BY plant_id ORDER BY outliers DESC, metric)::INT AS outlier_rank,
       outliers, value_count, lower_fence, upper_fence
FROM counts QUALIFY outlier_rank <= 5
"""

FLEET_OUTLIERS = f"""
WITH {DAY_CELLS}, boxes AS (SELECT metric, {_BOX_STATS} FROM day_cells GROUP BY metric)
SELECT boxes.*, {_OUTLIER_COUNT} AS outliers FROM day_cells JOIN boxes USING (metric) WHERE value_count > 0 GROUP BY ALL
"""

SEASONAL_BOX_STATS = f"""
WITH {_SCOPED_DAYS},
periods AS (
    SELECT plant_id, day_scope, unnest(['month', 'weekday']) AS period_kind,
           unnest([month(reading_date), isodow(reading_date) - 1])::INT AS period_no, frio_kw AS number
    FROM scoped WHERE frio_kw IS NOT NULL
),
boxes AS (SELECT plant_id, day_scope, period_kind, period_no, {_BOX_STATS} FROM periods GROUP BY 1, 2, 3, 4)
SELECT plant_id, day_scope, period_kind, period_no, value_count, q1, median_value, q3,
       min(least(number, q1)) FILTER (number >= lower_fence) AS whisker_low,
       max(greatest(number, q3)) FILTER (number <= upper_fence) AS whisker_high, {_OUTLIER_COUNT} AS outliers
FROM periods JOIN boxes USING (plant_id, day_scope, period_kind, period_no) GROUP BY ALL
"""

COOLING_HISTOGRAM = f"""
WITH {_SCOPED_DAYS},
numbers AS (SELECT plant_id, day_scope, frio_kw AS number FROM scoped WHERE frio_kw IS NOT NULL),
spans AS (SELECT plant_id, day_scope, min(number) AS low, max(number) - low AS span, {_BOX_STATS} FROM numbers GROUP BY 1, 2),
sized AS (
    SELECT plant_id, day_scope, if(span = 0, low - 0.5, low) AS edge, if(span = 0, 1, span) AS width,
           if(span = 0, 1, greatest(
               ceil(log2(value_count) + 1), ceil(span * cbrt(value_count) / nullif(2 * (q3 - q1), 0))
           ))::BIGINT AS bin_count
    FROM spans
),
binned AS (
    SELECT *, least(floor((number - edge) * bin_count / width), bin_count - 1)::BIGINT AS bin_no
    FROM numbers JOIN sized USING (plant_id, day_scope)
)
SELECT plant_id, day_scope, bin_no, bin_count, edge + bin_no * width / bin_count AS bin_low,
       edge + (bin_no + 1) * width / bin_count AS bin_high, count(*) AS value_count
FROM binned GROUP BY ALL
"""

COOLING_DENSITY = f"""
WITH {VALID_DAYS},
spans AS (
    SELECT plant_id, min(frio_kw) AS low, max(frio_kw) AS high, stddev_samp(frio_kw) * pow(count(*), -0.2) AS bandwidth
    FROM kept GROUP BY plant_id HAVING low < high
),
grid AS (SELECT *, unnest(range(200))::INT AS point_no FROM spans),
points AS (SELECT *, low + point_no * (high - low) / 199 AS grid_kw FROM grid)
SELECT plant_id, point_no, grid_kw, bandwidth,
       avg(exp(-pow((grid_kw - frio_kw) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN kept USING (plant_id) GROUP BY ALL
"""

AREA_MEANS = f"""
WITH {_SCOPED_DAYS},
totals AS (
    SELECT plant_id, day_scope, unnest(['Elaboracion', 'Envasado', 'Bodega', 'Cocina', 'Servicios']) AS area,
           unnest([{AREA_COLUMNS}]) AS total
    FROM (SELECT *, {AREA_SUMS} FROM scoped)
),
means AS (SELECT plant_id, day_scope, area, count(*) AS day_count, avg(total) AS mean_kw FROM totals GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY plant_id, day_scope ORDER BY mean_kw DESC, area)::INT AS area_rank FROM means
"""

COOLING_TREND_SERIES = f"""
SELECT plant_id, reading_date, frio_kw, row_number() OVER ({DATE_WINDOW}) AS day_no,
       CASE WHEN frio_kw < 40000
            THEN row_number() OVER (PARTITION BY plant_id, frio_kw < 40000 ORDER BY reading_date) END AS kept_no,
       (reading_date - lag(reading_date) OVER ({DATE_WINDOW}))::INT AS days_since_previous
FROM plant_days ORDER BY plant_id, reading_date
"""

WEEKDAY_CORRELATION = f"""
SELECT plant_id, count(frio_kw) AS pair_count, {pearson("frio_kw", "isodow(reading_date)")} AS pearson_r
FROM plant_days GROUP BY plant_id
"""

CORRELATION_MATRIX = f"""
WITH {DAY_CELLS}
SELECT a.metric AS metric_a, b.metric AS metric_b, count(a.mixed_value + b.mixed_value) AS pair_count,
       {pearson("a.mixed_value", "b.mixed_value")} AS pearson_r
FROM day_cells a JOIN day_cells b USING (plant_id, reading_date) GROUP BY ALL
"""

TOP_CORRELATIONS = (
    f"WITH {_RANKED_CORRELATIONS} SELECT * FROM ranked WHERE corr_rank <= 15"
)

TOP_DRIVER_PAIRS = f"""
WITH {_RANKED_CORRELATIONS}
SELECT plant_id, reading_date, metric, mixed_value AS driver_value, frio_kw, frio_kw < 40000 AS below_limit
FROM day_cells JOIN ranked USING (plant_id, metric)
WHERE corr_rank = 1 AND mixed_value IS NOT NULL AND frio_kw IS NOT NULL
"""
