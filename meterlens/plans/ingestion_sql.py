"""DuckDB reference queries for `ingestion`."""

from meterlens.plans.common_sql import (
    NUMERIC_DAYS,
    SHEET_ROWS,
    WIDE_CLOSINGS,
    expand_template,
)
from meterlens.sources.tables import METERS, NUMERIC_METERS, TEXT_METERS

EXPORT_DAILY_CSV = f"""SELECT * REPLACE ({expand_template("nullif(@, '') AS @", TEXT_METERS)}) FROM plant_days"""

TABLE_FINGERPRINT = f"""
WITH texts AS (
    SELECT plant_id, concat_ws('|', reading_date::VARCHAR,
        {expand_template("coalesce(@::DECIMAL(38, 6)::VARCHAR, '<null>')", NUMERIC_METERS)},
        {expand_template("coalesce(@, '<null>')", TEXT_METERS)}) AS row_text
    FROM plant_days
)
SELECT plant_id, count(*) AS row_count, 27 AS column_count,
       sum(('0x' || left(md5(row_text), 15))::BIGINT)::VARCHAR AS fingerprint
FROM texts GROUP BY plant_id
"""

MERGE_CLOSINGS_INTO_DAILY = f"""
WITH {SHEET_ROWS}, {WIDE_CLOSINGS}, {NUMERIC_DAYS},
replaced AS (
    SELECT plant_id, reading_date, list(meter_column) AS closed FROM winners JOIN meters USING (sheet) GROUP BY ALL
),
arrived AS (SELECT * FROM wide JOIN replaced USING (plant_id, reading_date))
SELECT plant_id, reading_date, {expand_template("CASE WHEN list_contains(closed, '@') THEN a.@ ELSE d.@ END AS @", METERS)},
       CASE WHEN d.plant_id IS NULL THEN 'inserted' WHEN closed IS NULL THEN 'kept' ELSE 'updated' END AS merge_action
FROM numeric_days d FULL JOIN arrived a USING (plant_id, reading_date)
"""
