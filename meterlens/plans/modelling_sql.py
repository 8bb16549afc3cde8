"""DuckDB reference queries for `modelling`. Fitted models are validated against NumPy instead."""

from meterlens.plans.common_sql import expand_template, split_name
from meterlens.sources.tables import FEATURES

_QUARTILES = """
    SELECT '@' AS feature, count(*) AS train_rows, quantile_cont(@, 0.25) AS q1, quantile_cont(@, 0.5) AS center,
           quantile_cont(@, 0.75) AS q3, if(q3 = q1, 1, q3 - q1) AS spread
    FROM model_rows WHERE year(reading_date) <= 2022 HAVING train_rows > 0"""

FIT_ROBUST_SCALER = expand_template(_QUARTILES, FEATURES, " UNION ALL")

STORE_SCALED_SPLITS = f"""
WITH scaler AS ({FIT_ROBUST_SCALER})
SELECT plant_id, reading_date, {split_name("reading_date")} AS split_name,
       {expand_template("(SELECT (@ - center) / spread FROM scaler WHERE feature = '@') AS @", FEATURES)}, next_frio_kw
FROM model_rows WHERE year(reading_date) <= 2023 AND EXISTS (FROM scaler)
"""
