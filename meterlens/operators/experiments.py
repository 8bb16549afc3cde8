"""Comparison of model families and hyperparameters from the experiment run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from meterlens.config import PLANT
from meterlens.operators.rows import dedup_keep_last, rank_within

# Hyperparameters are logged as {'name': value, ...}, where each value is a quoted string or an unquoted token.
_PARAM_ENTRY_PATTERN = r"""'([^']*+)': ('[^']*+'|[^ ,'"{}]++)"""
_PARAMS_PATTERN = rf"\A\{{{_PARAM_ENTRY_PATTERN}(?:, {_PARAM_ENTRY_PATTERN})*+\}}\z"


def build_leaderboard(runs: DataFrame) -> DataFrame:
    """Rank each plant's model families by the MAE of their best run, using the latest run when runs tie."""
    distinct_runs = runs.select(
        "run_id", PLANT, "model_name", "mae", "rmse", "r2", "logged_at"
    ).distinct()
    succeeded = isnotnull("mae")
    sort_key = when(succeeded, struct(-col("mae"), "logged_at", "run_id"))
    family_stats = distinct_runs.groupBy(PLANT, "model_name").agg(
        count("*").alias("run_count"),
        count_if(~succeeded).alias("failed_runs"),
        max_by(
            struct(col("run_id").alias("best_run_id"), "mae", "rmse", "r2"), sort_key
        ).alias("best"),
    )
    flattened = family_stats.select("*", "best.*").drop("best")
    ranked = rank_within(
        flattened, [PLANT], [asc_nulls_last("mae"), "model_name"], "mae_rank"
    )
    return ranked.withColumn("mae_rank", when(succeeded, col("mae_rank")))


def parse_params(runs: DataFrame) -> DataFrame:
    """Return one row per successful run and parameter. Skip malformed `params`; duplicate names keep the last value."""
    valid_runs = runs.where(
        col("mae").isNotNull() & col("params").rlike(_PARAMS_PATTERN)
    )
    names, values = (
        regexp_extract_all("params", lit(_PARAM_ENTRY_PATTERN), group)
        for group in (1, 2)
    )
    entries = arrays_zip(names.alias("param_name"), values.alias("param_value"))
    exploded = valid_runs.select("*", posexplode(entries).alias("position", "entry"))
    flattened = exploded.select(
        "run_id", PLANT, "model_name", "mae", "position", "entry.*"
    )
    return dedup_keep_last(flattened, ["run_id", "param_name"], ["position"]).drop(
        "position"
    )


def compute_param_effects(runs: DataFrame) -> DataFrame:
    """Aggregate holdout MAE by model family and hyperparameter value across all plants."""
    grouped = parse_params(runs).groupBy("model_name", "param_name", "param_value")
    return grouped.agg(
        count("*").alias("run_count"),
        count_distinct(PLANT).alias("plant_count"),
        avg("mae").alias("mean_mae"),
        F.min("mae").alias("best_mae"),
    )
