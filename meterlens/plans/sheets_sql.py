"""DuckDB SQL equivalents of the queries in `sheets`."""

from meterlens.plans.common_sql import (
    REPORTED_ERRORS,
    SHEET_ROWS,
    WIDE_CLOSINGS,
    ascii_lower,
    normalize_decimal_separator,
    pearson,
    plain,
)

_IS_VOLUME = "contains(metric, 'Hl ') AND NOT contains(metric, 'Most')"
_IS_GOAL = "regexp_matches(lowered, 'meta|kpi|objetivo') AND regexp_matches(lowered, 'frio|ee|planta')"
_METRIC_NAME_COLUMNS = (
    f"sheet || '_' || heading AS metric, {ascii_lower('metric')} AS lowered"
)

DAILY_CLOSING_ROWS = f"""
WITH {SHEET_ROWS}
SELECT plant_id, file_name, sheet, row_no, hora, reading_date,
       regexp_full_match(trim(hora, ' '), '(?s)(.* )?23:59(:[0-9][0-9])?') AS true_close
FROM dated WHERE contains(hora, '23:59')
"""

SHEET_COVERAGE = f"""
WITH {SHEET_ROWS}
SELECT plant_id, file_name, sheet, count(*) AS row_count, count(c.reading_date) AS closing_rows,
       count(DISTINCT c.reading_date) AS closing_days, count(w.reading_date) AS winning_days,
       min(c.reading_date) AS first_date, max(c.reading_date) AS last_date
FROM dated
LEFT JOIN closings c USING (plant_id, file_name, sheet, row_no)
LEFT JOIN winners w USING (plant_id, file_name, sheet, row_no)
GROUP BY ALL
"""

LATEST_CLOSING_VALUES = f"""
WITH {SHEET_ROWS}
SELECT plant_id, reading_date, sheet, heading, cell_number, cell_text, file_name, row_no FROM winner_cells
"""

JOIN_SHEETS_WIDE = f"WITH {SHEET_ROWS}, {WIDE_CLOSINGS} SELECT * FROM wide"

OVERLAP_CONFLICTS = f"""
WITH {SHEET_ROWS},
candidates AS (
    SELECT * FROM closings
    QUALIFY row_number() OVER (PARTITION BY plant_id, sheet, reading_date, file_name ORDER BY row_no DESC) = 1
),
ranked AS (
    SELECT *, row_number() OVER (one_day ORDER BY file_name DESC) AS by_name,
           row_number() OVER (one_day ORDER BY received_at DESC, file_name DESC) AS by_time
    FROM candidates WINDOW one_day AS (PARTITION BY plant_id, sheet, reading_date)
)
SELECT plant_id, reading_date, sheet, heading, count(cell_number) AS file_count,
       min(cell_number) AS min_value, max(cell_number) AS max_value,
       max(cell_number) FILTER (by_name = 1) AS kept_value, max(cell_number) FILTER (by_time = 1) AS newest_value
FROM (SELECT *, unnest(cells, recursive := true) FROM ranked)
GROUP BY ALL HAVING count(DISTINCT cell_number) > 1
"""

MISSING_CLOSING_RUNS = f"""
WITH {SHEET_ROWS},
gaps AS (
    SELECT plant_id, sheet, reading_date + 1 AS gap_start,
           lead(reading_date) OVER (PARTITION BY plant_id, sheet ORDER BY reading_date) - 1 AS gap_end
    FROM winners
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       (SELECT count(DISTINCT reading_date)::INT FROM dated d
        WHERE d.plant_id = g.plant_id AND d.sheet = g.sheet AND reading_date BETWEEN gap_start AND gap_end
       ) AS days_with_readings
FROM gaps g WHERE gap_start <= gap_end
"""

SHEET_LAYOUT_DRIFT = f"""
WITH {SHEET_ROWS},
layouts AS (SELECT DISTINCT plant_id, sheet, file_name, heading FROM row_cells),
files AS (
    SELECT *, lag(file_name) OVER (PARTITION BY plant_id, sheet ORDER BY file_name) AS previous_file
    FROM (SELECT DISTINCT plant_id, sheet, file_name FROM dated) QUALIFY previous_file IS NOT NULL
),
own AS (
    SELECT plant_id, sheet, file_name, heading, previous_file
    FROM files JOIN layouts USING (plant_id, sheet, file_name)
),
inherited AS (
    SELECT f.plant_id, f.sheet, f.file_name, heading, previous_file
    FROM files f JOIN layouts l ON (l.plant_id, l.sheet, l.file_name) = (f.plant_id, f.sheet, previous_file)
)
SELECT *, 'added' AS change_kind FROM (FROM own EXCEPT FROM inherited)
UNION ALL SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM own)
"""

METER_ROLES = f"""
WITH {SHEET_ROWS}, named AS (SELECT DISTINCT plant_id, sheet, heading, {_METRIC_NAME_COLUMNS} FROM row_cells)
SELECT plant_id, sheet, heading, metric,
       contains(metric, 'Frio') AND contains(metric, '(Kw)') AS is_target,
       {_IS_VOLUME} AS is_volume,
       contains(metric, 'Mycom 7') AS is_compressor,
       nullif(array_to_string([area FOR area IN ['Elaboracion', 'Envasado', 'Bodega', 'Cocina', 'Servicios']
                               IF contains(metric, area) AND contains(metric, '(Kw)')], ','), '') AS areas,
       {_IS_GOAL} AS is_goal,
       contains(lowered, 'agua') AND contains(lowered, 'cond') AS is_condenser_water,
       contains(lowered, 'unnamed') AS is_unnamed
FROM named
"""

ERROR_TOKEN_COUNTS = f"""
WITH {SHEET_ROWS},
graded AS (
    SELECT 'heading' AS grain, sheet, heading, cell_text FROM row_cells
    UNION ALL SELECT 'sheet', sheet, '', cell_text FROM row_cells
    UNION ALL SELECT 'total', '', '', cell_text FROM row_cells
)
SELECT grain, sheet, heading, count(*) AS cell_count,
       count(*) FILTER (regexp_matches(cell_text, {REPORTED_ERRORS})) AS error_cells
FROM graded GROUP BY ALL
"""

PARSE_TEXT_CELLS = f"""
WITH {SHEET_ROWS}
SELECT plant_id, file_name, sheet, row_no, heading,
       regexp_matches(cell_text, '#(VALUE!|DIV/0!|REF!|N/A|NAME[?]|NUM!|NULL!)') AS is_error,
       {plain("cell_text")} AS plain_value, {plain(normalize_decimal_separator("cell_text"))} AS locale_value
FROM row_cells WHERE cell_text IS NOT NULL
"""

TOTALIZER_FAULTS = f"""
WITH {SHEET_ROWS},
readings AS (
    SELECT *, try_cast(trim(hora, ' ') AS TIME) AS clock FROM row_cells
    WHERE reading_date IS NOT NULL AND cell_number IS NOT NULL
      AND regexp_full_match(trim(hora, ' '), '([01][0-9]|2[0-3])(:[0-5][0-9]){{1,2}}')
      AND NOT regexp_matches({ascii_lower("heading")}, '/|meta|objetivo')
),
steps AS (
    SELECT *, lag(cell_number) OVER series - cell_number AS fall, row_number() OVER series AS step_no FROM readings
    WINDOW series AS (PARTITION BY plant_id, file_name, sheet, heading, reading_date ORDER BY clock, row_no)
)
SELECT plant_id, file_name, sheet, heading, reading_date, count(*) AS readings, count(*) FILTER (fall > 0) AS drops,
       max(fall) AS largest_drop, max(cell_number) AS peak_value, arg_max(cell_number, step_no) AS final_value
FROM steps GROUP BY ALL HAVING drops > 0
"""

PLANT_METER_CORRELATIONS = f"""
WITH {SHEET_ROWS}, totals AS (SELECT * FROM winner_cells WHERE cell_value IS NOT NULL)
SELECT plant_id, a.sheet AS sheet_a, a.heading AS heading_a, b.sheet AS sheet_b, b.heading AS heading_b,
       count(*) AS pair_count, {pearson("a.cell_value", "b.cell_value")} AS pearson_r
FROM totals a JOIN totals b USING (plant_id, reading_date)
WHERE (a.sheet, a.heading) < (b.sheet, b.heading)
GROUP BY ALL HAVING pair_count >= 2
"""

FILL_CLOSING_GAPS = f"""
WITH {SHEET_ROWS},
totals AS (SELECT * FROM winner_cells WHERE cell_value IS NOT NULL),
grid AS (
    SELECT * FROM (SELECT DISTINCT plant_id, reading_date FROM winners)
    JOIN (SELECT DISTINCT plant_id, sheet, heading FROM totals) USING (plant_id)
),
sourced AS (
    SELECT plant_id, reading_date, sheet, heading,
           coalesce(max(t.reading_date) OVER (meter ORDER BY reading_date),
                    min(t.reading_date) OVER meter) AS source_date
    FROM grid LEFT JOIN totals t USING (plant_id, reading_date, sheet, heading)
    WINDOW meter AS (PARTITION BY plant_id, sheet, heading)
)
SELECT plant_id, reading_date, sheet, heading, cell_value AS filled_value,
       CASE sign(source_date - reading_date) WHEN 0 THEN 'read' WHEN -1 THEN 'forward' ELSE 'backward' END AS origin,
       source_date
FROM sourced
JOIN (SELECT * RENAME (reading_date AS source_date) FROM totals) USING (plant_id, sheet, heading, source_date)
"""

NAMED_METER_FEATURES = f"""
WITH {SHEET_ROWS},
days AS (
    SELECT plant_id, reading_date,
           max(cell_value) FILTER (sheet = 'Consolidado EE' AND heading = 'Frio (Kw)') AS frio_kw,
           coalesce(sum(cell_value) FILTER ({_IS_VOLUME}), 0) AS hl_total,
           avg(cell_value) FILTER ({_IS_GOAL}) AS meta_frio_promedio
    FROM (SELECT *, {_METRIC_NAME_COLUMNS} FROM winner_cells) GROUP BY ALL
)
SELECT *, frio_kw / nullif(hl_total + 1e-6, 0) AS ee_frio_por_hl,
       CASE WHEN meta_frio_promedio IS NULL THEN ee_frio_por_hl
            ELSE meta_frio_promedio / nullif(frio_kw + 1e-6, 0) END AS eficiencia_frio
FROM days WHERE frio_kw < 40000
"""
