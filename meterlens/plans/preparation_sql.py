"""DuckDB SQL equivalents of the queries in `preparation`."""

from meterlens.plans.common_sql import (
    AREA_COLUMNS,
    AREA_SUMS,
    DATE_WINDOW,
    CALENDAR_FEATURES,
    DAY_CELLS,
    EFFICIENCY,
    FALLBACK_INTERACTION,
    HISTORY_FEATURES,
    INTERACTIONS,
    VALID_DAYS,
    NAMED_METERS,
    NUMERIC_DAYS,
    expand_template,
    split_name,
)

_CLEANED_CTES = f"""{DAY_CELLS},
kept_cells AS (
    SELECT * FROM day_cells WHERE frio_kw < 40000 AND metric != 'unnamed_11'
    QUALIFY 5 * count(plain_value) OVER (PARTITION BY metric) >= count(*) OVER (PARTITION BY metric)
),
neighbours AS (
    SELECT *, last_value(plain_value IGNORE NULLS) OVER (meter ORDER BY reading_date) AS earlier,
           last_value(plain_value IGNORE NULLS) OVER (meter ORDER BY reading_date DESC) AS later
    FROM kept_cells WINDOW meter AS (PARTITION BY plant_id, metric)
),
filled AS (
    SELECT *, coalesce(earlier, later, median(coalesce(earlier, later)) OVER (PARTITION BY metric)) AS filled_value
    FROM neighbours
),
cleaned AS (
    SELECT plant_id, reading_date, {expand_template("max(filled_value) FILTER (metric = '@') AS @", NAMED_METERS)}
    FROM filled GROUP BY plant_id, reading_date
)"""

OUTLIER_DAY_FILTER = """
SELECT plant_id, count(*) AS day_count, count(*) FILTER (frio_kw < 40000) AS kept_days,
       count(*) FILTER (frio_kw >= 40000) AS over_limit_days, count(*) FILTER (frio_kw IS NULL) AS null_days,
       max(frio_kw) FILTER (frio_kw < 40000) AS max_kept_kw
FROM plant_days GROUP BY plant_id
"""

COLUMN_PRUNING = f"""
WITH {DAY_CELLS}
SELECT plant_id, metric, bool_and(coalesce(number = 0, false)) AS all_zero,
       avg((number IS NULL AND text IS NULL)::INT) AS null_share,
       all_zero OR null_share > 0.5 AS dropped_at_ingest,
       avg((plain_value IS NULL)::INT) FILTER (frio_kw < 40000) AS clean_null_share,
       coalesce(clean_null_share > 0.8, false) OR contains(metric, 'unnamed') AS dropped_for_training
FROM day_cells GROUP BY plant_id, metric
"""

NULL_AUDIT = f"""
WITH {DAY_CELLS}
SELECT plant_id, count(DISTINCT reading_date) AS row_count, count(*) AS cell_count,
       count(*) - count(plain_value) AS null_cells
FROM day_cells GROUP BY plant_id
"""

CLEAN_DAILY_TABLE = f"WITH {_CLEANED_CTES} SELECT * FROM cleaned"

IMPUTATION_AUDIT = f"""
WITH {_CLEANED_CTES}
SELECT plant_id, metric, count(*) AS day_count, count(*) - count(plain_value) AS missing_before,
       count(earlier) FILTER (plain_value IS NULL) AS filled_forward,
       count(later) FILTER (earlier IS NULL) AS filled_backward,
       count(*) FILTER (earlier IS NULL AND later IS NULL) AS filled_median,
       count(*) - count(filled_value) AS missing_after
FROM filled GROUP BY ALL
"""

AREA_TOTALS = f"SELECT plant_id, reading_date, frio_kw, {AREA_SUMS} FROM plant_days"

LAG_ROLLING_FEATURES = f"WITH {VALID_DAYS} SELECT plant_id, reading_date, frio_kw, {CALENDAR_FEATURES}, {HISTORY_FEATURES} FROM kept"

CALENDAR_LAG_FEATURES = f"""
WITH {VALID_DAYS},
nearby AS (
    SELECT d.plant_id, d.reading_date, d.frio_kw, d.reading_date - o.reading_date AS age, o.frio_kw AS other
    FROM kept d
    JOIN kept o ON o.plant_id = d.plant_id AND o.reading_date BETWEEN d.reading_date - 29 AND d.reading_date + 1
)
SELECT plant_id, reading_date, frio_kw, max(other) FILTER (age = 1) AS lag_1, max(other) FILTER (age = 7) AS lag_7,
       if(count(*) FILTER (age BETWEEN 0 AND 6) = 7, avg(other) FILTER (age BETWEEN 0 AND 6), NULL) AS rolling_7,
       if(count(*) FILTER (age >= 0) = 30, avg(other) FILTER (age >= 0), NULL) AS rolling_30,
       (count(*) FILTER (age >= 0))::INT AS days_in_30, max(other) FILTER (age = -1) AS next_frio_kw
FROM nearby GROUP BY ALL
"""

NEXT_DAY_LABELS = f"""
WITH {VALID_DAYS},
labelled AS (
    SELECT plant_id, reading_date, frio_kw, {HISTORY_FEATURES}, lead(frio_kw) OVER ({DATE_WINDOW}) AS next_frio_kw,
           lead(reading_date) OVER ({DATE_WINDOW}) AS label_date
    FROM kept
)
SELECT *, (label_date - reading_date)::INT AS label_gap_days, {split_name("reading_date")} AS split_name,
       {split_name("label_date")} != split_name AS crosses_split
FROM labelled WHERE rolling_30 IS NOT NULL AND label_date IS NOT NULL
"""

EFFICIENCY_FEATURES = (
    f"WITH {NUMERIC_DAYS} SELECT plant_id, reading_date, {EFFICIENCY} FROM numeric_days"
)

INTERACTION_FEATURES = f"SELECT plant_id, reading_date, {INTERACTIONS}, {FALLBACK_INTERACTION} FROM plant_days"

FEATURE_TABLE = f"""
WITH {_CLEANED_CTES},
areas AS (SELECT plant_id, reading_date, {AREA_SUMS} FROM plant_days),
derived AS (
    SELECT plant_id, reading_date, {split_name("reading_date")} AS split_name, {expand_template("@", NAMED_METERS)},
           {AREA_COLUMNS}, {CALENDAR_FEATURES}, {HISTORY_FEATURES}, {EFFICIENCY}, {INTERACTIONS},
           lead(frio_kw) OVER ({DATE_WINDOW}) AS next_frio_kw
    FROM cleaned JOIN areas USING (plant_id, reading_date)
)
SELECT * FROM derived WHERE rolling_30 + ee_frio_por_hl + eficiencia_frio + next_frio_kw IS NOT NULL
"""
