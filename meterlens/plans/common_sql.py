"""SQL fragments shared by the DuckDB reference queries.

The reference queries reimplement the business rules instead of importing them, so they act as an independent check.
"""

from collections.abc import Iterable

from meterlens.sources.tables import METERS, NUMERIC_METERS, TEXT_METERS

NAMED_METERS = tuple(name for name in METERS if name != "unnamed_11")
DATE_WINDOW = "PARTITION BY plant_id ORDER BY reading_date"
REPORTED_ERRORS = "'#VALUE!|#DIV/0!|#N/A|#REF!'"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def plain(expr: str) -> str:
    """Return SQL that parses a plain numeric string as a finite double, or null if it is invalid."""
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def normalize_decimal_separator(expr: str) -> str:
    """Return SQL that strips thousands separators and replaces the decimal comma with a point."""
    return f"replace(replace({expr}, '.', ''), ',', '.')"


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation over non-null pairs; null if either input is constant."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {pair_filter} > 1 AND count(DISTINCT {y}) {pair_filter} > 1 THEN corr({x}, {y}) END"


def split_name(date_expr: str) -> str:
    """Return SQL that assigns a date to the train, test or unused split."""
    return f"CASE WHEN year({date_expr}) <= 2022 THEN 'train' WHEN year({date_expr}) = 2023 THEN 'test' ELSE 'unused' END"


# Unpivot `plant_days` to one row per cell: the raw value, and the value parsed with and without decimal comma support.
_COMMA_AWARE = (
    f"CASE WHEN contains(@, ',') THEN {normalize_decimal_separator('@')} ELSE @ END"
)
_NUMERIC_CELLS = """
    SELECT plant_id, reading_date, frio_kw, '@' AS metric, @ AS number, NULL::VARCHAR AS text,
           @ AS plain_value, @ AS mixed_value, true AS is_numeric FROM plant_days"""
_TEXT_CELLS = f"""
    SELECT plant_id, reading_date, frio_kw, '@', NULL, @, {plain("@")}, {plain(_COMMA_AWARE)}, false
    FROM plant_days"""
DAY_CELLS = f"""day_cells AS (
    {expand_template(_NUMERIC_CELLS, NUMERIC_METERS, " UNION ALL")} UNION ALL {expand_template(_TEXT_CELLS, TEXT_METERS, " UNION ALL")}
)"""

VALID_DAYS = "kept AS (SELECT * FROM plant_days WHERE frio_kw < 40000)"

CALENDAR_FEATURES = """
    (isodow(reading_date) - 1)::INT AS day_of_week, month(reading_date)::INT AS month_no,
    (isodow(reading_date) > 5)::INT AS is_weekend"""

HISTORY_FEATURES = f"""
    lag(frio_kw, 1) OVER ({DATE_WINDOW}) AS lag_1,
    lag(frio_kw, 7) OVER ({DATE_WINDOW}) AS lag_7,
    CASE WHEN row_number() OVER ({DATE_WINDOW}) >= 7
         THEN avg(frio_kw) OVER ({DATE_WINDOW} ROWS 6 PRECEDING) END AS rolling_7,
    CASE WHEN row_number() OVER ({DATE_WINDOW}) >= 30
         THEN avg(frio_kw) OVER ({DATE_WINDOW} ROWS 29 PRECEDING) END AS rolling_30"""

AREA_COLUMNS = (
    "elaboracion_total, envasado_total, bodega_total, cocina_total, servicios_total"
)
AREA_SUMS = """
    coalesce(elaboracion_kw, 0) AS elaboracion_total,
    coalesce(envasado_kw, 0) + coalesce(envasado_latas_kw, 0) AS envasado_total,
    coalesce(bodega_kw, 0) + coalesce(bombas_bodega_kw, 0) AS bodega_total,
    coalesce(cocina_kw, 0) AS cocina_total,
    coalesce(servicios_kw, 0) AS servicios_total"""

EFFICIENCY = """
    coalesce(hl_envasado, 0) + coalesce(hl_filtrado, 0) AS hl_total,
    frio_kw / nullif(hl_total + 1e-6, 0) AS ee_frio_por_hl,
    list_avg([meta_frio, kpi_ee_planta, kpi_agua_planta]) AS meta_frio_promedio,
    CASE WHEN meta_frio_promedio IS NULL THEN ee_frio_por_hl
         ELSE meta_frio_promedio / nullif(frio_kw + 1e-6, 0) END AS eficiencia_frio"""

INTERACTIONS = "resto_serv_kw * mycom_7_kw AS inter_resto_x_mycom7, agua_cond * frio_kw AS inter_agua_cond_x_frio"

FALLBACK_INTERACTION = """
    CASE WHEN count(agua_cond) OVER (PARTITION BY plant_id) = 0
          AND (count(resto_serv_kw) OVER (PARTITION BY plant_id) = 0
               OR count(mycom_7_kw) OVER (PARTITION BY plant_id) = 0)
         THEN sala_maq_kw * frio_kw END AS inter_fallback"""

NUMERIC_DAYS = f"numeric_days AS (SELECT * REPLACE ({expand_template(plain('@') + ' AS @', TEXT_METERS)}) FROM plant_days)"

# CTEs for distinct sheet rows, their cells, closing rows, the latest closing per plant, sheet and date, and its cells.
SHEET_ROWS = f"""
dated AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_matches(dia, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(left(dia, 10) AS DATE) END AS reading_date
    FROM sheet_rows
),
row_cells AS (SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM dated),
closings AS (SELECT * FROM dated WHERE contains(hora, '23:59') AND reading_date IS NOT NULL),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY plant_id, sheet, reading_date) AS candidate_rows FROM closings
    QUALIFY row_number() OVER (PARTITION BY plant_id, sheet, reading_date ORDER BY file_name DESC, row_no DESC) = 1
),
winner_cells AS (
    SELECT *, coalesce(cell_number, {plain("cell_text")}) AS cell_value
    FROM (SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM winners)
)"""

WIDE_CLOSINGS = f"""wide AS (
    SELECT plant_id, reading_date, {expand_template("max(cell_value) FILTER (meter_column = '@') AS @", METERS)},
           count(DISTINCT sheet)::INT AS sheet_count
    FROM winners JOIN meters USING (sheet) LEFT JOIN winner_cells USING (plant_id, reading_date, sheet, heading)
    GROUP BY plant_id, reading_date
)"""

# CTEs for valid registry entries, exploded model terms, and the latest model per plant.
MODELS = r"""
valid_entries AS (SELECT * FROM model_registry WHERE regexp_full_match(model_version, 'v[0-9]+(\.[0-9]+)*')),
model_terms AS (
    SELECT model_path, intercept, generate_subscripts(terms, 1)::INT AS term_no, unnest(terms, recursive := true)
    FROM model_files
),
latest AS (
    SELECT plant_id, entry_id, model_version, model_path FROM valid_entries
    QUALIFY row_number() OVER (
        PARTITION BY plant_id
        ORDER BY string_split(model_version[2:], '.')::HUGEINT[] DESC, train_date DESC, entry_id DESC
    ) = 1
)"""

FORECAST_PAIRS = """
last_forecasts AS (
    SELECT * FROM forecast_log
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, model_version, fecha ORDER BY issued_at DESC, forecast_id DESC
    ) = 1
),
pairs AS (
    SELECT f.plant_id, model_version, reading_date, frio_kw AS actual, prediccion_frio_kw AS prediction,
           frio_kw - prediccion_frio_kw AS miss
    FROM last_forecasts f JOIN plant_days d ON d.plant_id = f.plant_id AND d.reading_date = f.fecha + 1
    WHERE prediccion_frio_kw IS NOT NULL AND frio_kw < 40000
)"""

ERROR_METRICS = "avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"
