"""DuckDB SQL equivalents of the queries in `operations`."""

from meterlens.plans.common_sql import (
    DATE_WINDOW,
    ERROR_METRICS,
    FORECAST_PAIRS,
    HISTORY_FEATURES,
    VALID_DAYS,
    MODELS,
    expand_template,
)
from meterlens.sources.tables import FEATURES

_FEATURE_VALUE = (
    "CASE feature " + expand_template("WHEN '@' THEN @", FEATURES, " ") + " END"
)
_PREDICTION = f"any_value(intercept) + sum(coef * (coalesce({_FEATURE_VALUE}, 0) - center) / spread)"
_PARAM_ENTRY_PATTERN = """''([^'']*)'': (''[^'']*''|[^ ,''"{}]+)"""

REGISTER_MODEL_VERSIONS = f"""
WITH {MODELS}
SELECT plant_id, model_version, entry_id, model_name, model_path, mae_val, rmse_val, r2_val, alpha, train_date,
       count(*) OVER (PARTITION BY plant_id, model_version) AS registrations, intercept IS NOT NULL AS has_file
FROM valid_entries LEFT JOIN model_files USING (model_path)
QUALIFY row_number() OVER (PARTITION BY plant_id, model_version ORDER BY train_date DESC, entry_id DESC) = 1
"""

RESOLVE_LATEST_MODEL = f"""
WITH {MODELS}
SELECT plant_id,
       CASE WHEN entry_id IS NULL THEN 'no_version' WHEN terms IS NULL THEN 'no_file' ELSE 'ok' END AS model_status,
       entry_id, model_version, model_path, len(terms)::INT AS term_count
FROM (SELECT DISTINCT plant_id FROM model_registry)
LEFT JOIN latest USING (plant_id) LEFT JOIN model_files USING (model_path)
"""

LIVE_MODEL_COEFFICIENTS = f"""
WITH {MODELS}
SELECT plant_id, model_version, feature,
       row_number() OVER (PARTITION BY plant_id ORDER BY abs(coef) DESC, feature)::INT AS coef_rank, coef
FROM latest JOIN model_terms USING (model_path) QUALIFY coef_rank <= 10
"""

ALIGN_FEATURES = f"""
WITH {MODELS}
SELECT plant_id, reading_date, term_no, feature, coalesce({_FEATURE_VALUE}, 0) AS feature_value, {_FEATURE_VALUE} IS NULL AS zero_filled
FROM model_rows JOIN latest USING (plant_id) JOIN model_terms USING (model_path)
"""

SCORE_BATCH = f"""
WITH {MODELS}
SELECT plant_id, reading_date AS fecha, '23:59' AS hora, reading_date + 1 AS forecast_date, model_version,
       {_PREDICTION} AS prediccion_frio_kw
FROM model_rows JOIN latest USING (plant_id) JOIN model_terms USING (model_path) GROUP BY ALL
"""

COMPARE_MODEL_VERSIONS = f"""
WITH {MODELS},
misses AS (
    SELECT plant_id, model_path, reading_date, any_value(next_frio_kw) - ({_PREDICTION}) AS miss
    FROM (SELECT DISTINCT plant_id, model_path FROM model_registry)
    JOIN model_terms USING (model_path) JOIN model_rows USING (plant_id)
    WHERE year(reading_date) = 2023 GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY round(mae, 6), model_path)::INT AS mae_rank
FROM (SELECT plant_id, model_path, count(*) AS test_rows, {ERROR_METRICS} FROM misses GROUP BY ALL)
"""

FORECAST_ACCURACY = f"""
WITH {FORECAST_PAIRS}
SELECT plant_id, model_version, count(*) AS pair_count, {ERROR_METRICS}, avg(miss) AS bias,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM pairs GROUP BY ALL
"""

RESIDUAL_HISTOGRAM = f"""
WITH {FORECAST_PAIRS},
spans AS (
    SELECT plant_id, if(min(miss) = max(miss), 0.5, 0) AS margin, min(miss) - margin AS low, max(miss) + margin AS high
    FROM pairs GROUP BY plant_id
),
bins AS (SELECT *, unnest(range(30))::INT AS bin_no FROM spans),
placed AS (
    SELECT plant_id, prediction, least(floor((miss - low) * 30 / (high - low)), 29)::INT AS bin_no
    FROM pairs JOIN spans USING (plant_id)
)
SELECT plant_id, bin_no, low + bin_no * (high - low) / 30 AS bin_low,
       low + (bin_no + 1) * (high - low) / 30 AS bin_high,
       count(prediction) AS pair_count, avg(prediction) AS mean_prediction
FROM bins LEFT JOIN placed USING (plant_id, bin_no) GROUP BY ALL
"""

NAIVE_BASELINE_ERRORS = f"""
WITH {VALID_DAYS},
series AS (
    SELECT plant_id, reading_date, frio_kw AS today, lag(frio_kw, 6) OVER ({DATE_WINDOW}) AS week_ago, {HISTORY_FEATURES},
           lead(frio_kw) OVER ({DATE_WINDOW}) AS next_frio_kw
    FROM kept
),
misses AS (
    SELECT plant_id, unnest(['today', 'week_ago', 'rolling_7', 'rolling_30']) AS baseline,
           next_frio_kw - unnest([today, week_ago, rolling_7, rolling_30]) AS miss
    FROM series WHERE year(reading_date) = 2023 AND rolling_30 IS NOT NULL AND next_frio_kw IS NOT NULL
)
SELECT plant_id, baseline, count(*) AS test_rows, {ERROR_METRICS} FROM misses GROUP BY ALL
"""

APPEND_EXPERIMENT_LOG = """
SELECT DISTINCT * REPLACE (nullif(model_name, '') AS model_name, nullif(params, '') AS params) FROM experiment_log
"""

EXPERIMENT_LEADERBOARD = """
WITH runs AS (SELECT DISTINCT * FROM experiment_log),
best AS (
    SELECT plant_id, model_name, run_id AS best_run_id, mae, rmse, r2 FROM runs WHERE mae IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id, model_name ORDER BY mae, logged_at DESC, run_id DESC) = 1
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY mae, model_name)::INT AS mae_rank FROM best)
SELECT * FROM (
    SELECT plant_id, model_name, count(*) AS run_count, count(*) - count(mae) AS failed_runs FROM runs GROUP BY ALL
) LEFT JOIN ranked USING (plant_id, model_name)
"""

EXPERIMENT_PARAM_EFFECTS = f"""
WITH runs AS (
    SELECT DISTINCT *, regexp_extract_all(params, '{_PARAM_ENTRY_PATTERN}', 1) AS names,
           regexp_extract_all(params, '{_PARAM_ENTRY_PATTERN}', 2) AS settings
    FROM experiment_log WHERE mae IS NOT NULL AND regexp_full_match(params, '[{{]{_PARAM_ENTRY_PATTERN}(, {_PARAM_ENTRY_PATTERN})*[}}]')
),
entries AS (
    SELECT *, unnest(names) AS param_name, unnest(settings) AS param_value, generate_subscripts(names, 1) AS entry_no
    FROM runs
),
last_entries AS (SELECT * FROM entries QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_id, param_name))
SELECT model_name, param_name, param_value, count(*) AS run_count, count(DISTINCT plant_id) AS plant_count,
       avg(mae) AS mean_mae, min(mae) AS best_mae
FROM last_entries GROUP BY ALL
"""
