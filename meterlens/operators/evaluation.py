"""Evaluation of predictions against actual meter readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    greatest,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from meterlens.config import (
    DATE,
    DAY_KEY,
    DEFAULT_SPLIT,
    LABEL,
    PLANT,
    PREDICTION,
    TARGET,
    Split,
)
from meterlens.functions.stats import is_non_constant
from meterlens.operators.columns import stack_variants
from meterlens.operators.distributions import RESIDUAL_BINS, histogram
from meterlens.operators.rows import dedup_keep_last, drop_incomplete_rows, filter_below
from meterlens.operators.series import (
    with_lag_features,
    next_day_target,
    with_rolling_means,
)

FORECAST_KEY = (PLANT, "model_version", DATE)
ISSUE_ORDER = ("issued_at", "forecast_id")


def compute_regression_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `pair_count`, `mae`, `rmse`, `bias` (actual - predicted) and `r2` (null for a constant label) per group."""
    label = col(LABEL)
    error = label - col(PREDICTION)
    mae = avg(F.abs(error))
    mse = avg(error * error)
    return predictions.groupBy(*by).agg(
        count(error).alias("pair_count"),
        mae.alias("mae"),
        # Rounding could otherwise push RMSE below MAE when all errors have the same magnitude.
        greatest(sqrt(mse), mae).alias("rmse"),
        avg(error).alias("bias"),
        when(is_non_constant(label), 1 - try_divide(mse, var_pop(label))).alias("r2"),
    )


def compute_holdout_errors(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the holdout row count (`test_rows`), `mae` and `rmse` per group."""
    return compute_regression_metrics(predictions, by).select(
        *by, col("pair_count").alias("test_rows"), "mae", "rmse"
    )


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add `residual`, the label minus the prediction."""
    return predictions.withColumn("residual", col(LABEL) - col(PREDICTION))


def residual_histogram(
    residuals: DataFrame, by: Sequence[str], bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Bin each group's residuals, with the mean prediction per bin to show where errors occur."""
    binned = histogram(residuals, "residual", by, bins, mean_prediction=avg(PREDICTION))
    return binned.withColumnRenamed("value_count", "pair_count")


def get_issued_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return logged forecasts keyed by target date, which is the day after the input date."""
    target_date = date_add("fecha", 1).alias(DATE)
    prediction = col("prediccion_frio_kw").alias(PREDICTION)
    return forecast_log.select(
        PLANT, "model_version", target_date, prediction, *ISSUE_ORDER
    )


def get_actual_readings(daily_df: DataFrame) -> DataFrame:
    """Return the target readings below the physical limit as labels for forecast evaluation."""
    return filter_below(daily_df).select(*DAY_KEY, col(TARGET).alias(LABEL))


def join_forecasts_to_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join the latest forecast per plant, model version and date to that date's actual reading.

    If the latest prediction is null, the key is dropped rather than falling back to an earlier forecast.
    """
    latest = dedup_keep_last(forecasts, FORECAST_KEY, ISSUE_ORDER)
    return latest.dropna(subset=[PREDICTION]).join(actuals, list(DAY_KEY))


def evaluate_naive_baselines(
    daily_df: DataFrame, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Compute per-plant holdout errors for the persistence, weekly seasonal naive and rolling mean baselines."""
    series = filter_below(daily_df).select(*DAY_KEY, TARGET)
    examples = drop_incomplete_rows(
        next_day_target(with_rolling_means(with_lag_features(series, lags=[6])))
    )
    baselines = stack_variants(
        today=col(TARGET),
        week_ago=col("lag_6"),
        rolling_7=col("rolling_7"),
        rolling_30=col("rolling_30"),
    )
    predictions = examples.where(split.is_test).select(
        PLANT, LABEL, baselines.alias("baseline", PREDICTION)
    )
    return compute_holdout_errors(predictions, [PLANT, "baseline"])
