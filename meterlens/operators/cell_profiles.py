"""Data profiling for the long-format daily table. Each plant is profiled on its own meters only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    sort_array,
)

from meterlens.config import DATE, DAY_KEY, MONTH, PLANT, SERIES
from meterlens.functions.cells import (
    REPORTED_ERROR_TOKENS,
    has_error_token,
    mixed_number,
)
from meterlens.functions.names import AREA_TOTALS
from meterlens.functions.stats import pearson
from meterlens.operators.correlation import TOP_CORRELATIONS
from meterlens.operators.daily_cells import with_numeric_value, find_target_metric
from meterlens.operators.distributions import with_box_stats
from meterlens.operators.profiling import (
    rank_by_missing_count,
    rank_by_outlier_count,
    summary_aggs,
)
from meterlens.operators.rows import rank_within, with_month

_METER_KEY = (PLANT, "sheet", "metric")


def extract_meter_readings(cells: DataFrame) -> DataFrame:
    """Return meter cells with their numeric `value`, the `reading` used for correlations and the daily `target`."""
    targets = with_numeric_value(
        cells.where(col("metric") == find_target_metric(cells))
    )
    meters = with_numeric_value(cells.where(~col("metric").isin(*AREA_TOTALS)))
    readings = meters.withColumn(
        "reading", coalesce("cell_number", mixed_number(col("cell_text")))
    )
    return readings.join(
        targets.groupBy(*DAY_KEY).agg(F.max("value").alias("target")),
        list(DAY_KEY),
        "left",
    )


def profile_cells(cells: DataFrame) -> DataFrame:
    """Profile each plant's meters: coverage, spreadsheet errors, range, outliers and correlation with refrigeration."""
    is_error = has_error_token(col("cell_text"), REPORTED_ERROR_TOKENS)
    meter_stats = (
        extract_meter_readings(cells)
        .groupBy(*_METER_KEY)
        .agg(
            count_if(isnotnull("cell_number") | isnotnull("cell_text")).alias("filled"),
            count_if(is_error).alias("error_cells"),
            *(
                statistic.alias(name)
                for name, statistic in summary_aggs(col("value")).items()
            ),
            pearson(col("reading"), col("target")).alias("target_corr"),
            sort_array(collect_list("value")).alias("values"),
        )
    )
    profile = _get_plant_date_ranges(cells).join(with_box_stats(meter_stats), PLANT)
    return profile.withColumn("missing_cells", expr("day_count - filled")).drop(
        "values", "filled"
    )


def build_meter_chart_tables(
    cells: DataFrame, profile: DataFrame
) -> dict[str, DataFrame]:
    """Build the per-meter chart tables from the cells and their stored profile."""
    readings = extract_meter_readings(cells)
    rounded_aggs = (
        bround(statistic, 2).alias(name)
        for name, statistic in summary_aggs(col("value")).items()
    )
    correlations = profile.where("target_corr IS NOT NULL").select(
        *_METER_KEY, "target_corr"
    )
    candidates = correlations.where(col("metric") != find_target_metric(cells))
    top_corrs = rank_within(
        candidates,
        SERIES,
        [desc(F.abs("target_corr")), "metric"],
        "corr_rank",
        TOP_CORRELATIONS,
    )
    pairs = readings.join(
        top_corrs.where("corr_rank = 1"), list(_METER_KEY), "left_semi"
    )
    return {
        "overview": profile.groupBy(PLANT, "day_count", "first_date", "last_date").agg(
            count("*").alias("column_count"),
            count_if(col("value_count") > 0).alias("numeric_columns"),
        ),
        "numeric_summary": readings.groupBy("metric").agg(
            count("value").alias("value_count"), *rounded_aggs
        ),
        "missing_report": rank_by_missing_count(profile),
        "missing_map": _build_missing_map(cells, profile),
        "outliers": rank_by_outlier_count(profile),
        "top_correlations": top_corrs,
        "top_driver_pairs": pairs.select(
            *DAY_KEY, "metric", "reading", "target"
        ).dropna(),
    }


def _get_plant_date_ranges(cells: DataFrame) -> DataFrame:
    days = cells.select(*DAY_KEY).distinct().groupBy(PLANT)
    return days.agg(
        count("*").alias("day_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def _build_missing_map(cells: DataFrame, profile: DataFrame) -> DataFrame:
    day_counts = (
        with_month(cells)
        .groupBy(PLANT, MONTH)
        .agg(count_distinct(DATE).alias("day_count"))
    )
    non_null_counts = (
        with_month(cells.dropna(how="all", subset=["cell_number", "cell_text"]))
        .groupBy(*_METER_KEY, MONTH)
        .count()
    )
    counts = day_counts.join(profile.select(*_METER_KEY), PLANT).join(
        non_null_counts, [*_METER_KEY, MONTH], "left"
    )
    missing = expr("day_count - coalesce(count, 0)")
    return counts.withColumns(
        {"missing_cells": missing, "missing_share": missing / col("day_count")}
    ).drop("count")
