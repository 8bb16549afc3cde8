"""Meter data profiling: summary statistics, missing values and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile,
    posexplode_outer,
    stddev_samp,
    trunc,
    when,
    xxhash64,
)

from meterlens.config import DATE, SERIES, TARGET
from meterlens.functions.cells import (
    REPORTED_ERROR_TOKENS,
    has_error_token,
    mixed_number,
)
from meterlens.functions.quoting import col, quote_identifiers
from meterlens.functions.stats import iqr_bounds, pearson
from meterlens.operators.cleaning import coerce_numeric
from meterlens.operators.closings import ROW_KEY
from meterlens.operators.columns import (
    at_position,
    count_missing,
    null_flags,
    numeric_columns,
    aggregate_per_column,
    text_columns,
    get_value_columns,
)
from meterlens.operators.distributions import compute_iqr_outliers
from meterlens.operators.features import area_column, area_totals
from meterlens.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    merge_quantile_sketches,
    quantile_sketch,
)
from meterlens.operators.roles import STANDARD_ROLES, MeterRoles
from meterlens.operators.rows import rank_within, union_by_name
from meterlens.operators.skew import group_by_merge_bucket, repartition_by_size
from meterlens.session import create_small_dataframe

TOP_MISSING = 10
TOP_OUTLIERS = 5

_FLEET_OUTLIERS_SCHEMA = (
    "metric string, value_count long, q1 double, median_value double, q3 double, "
    "lower_fence double, upper_fence double, outliers long"
)
# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_DISTINCT_SKETCH_BITS = 14


def summary_aggs(value: Column) -> dict[str, Column]:
    """Return min, max, mean and sample standard deviation aggregates, keyed by output column name."""
    return {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
    }


def summarize_dataset(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report the row count, date range, and numeric and non-numeric column counts of a daily table."""
    column_count = len(get_value_columns(daily_df))
    numeric_count = len(numeric_columns(daily_df))
    return daily_df.groupBy(*by).agg(
        count("*").alias("row_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        lit(column_count).alias("column_count"),
        lit(numeric_count).alias("numeric_columns"),
        lit(column_count - numeric_count).alias("text_columns"),
    )


def numeric_summary(daily_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and sample stddev per numeric column, rounded half-even to two decimals."""
    # Append an all-null row so that an empty table still yields one row per column. It affects no statistic.
    padded = union_by_name(
        daily_df, daily_df.sparkSession.range(1, numPartitions=1).drop("id")
    )
    rounded_aggs = {
        name: bround(agg, 2) for name, agg in summary_aggs(F.col("value")).items()
    }
    return aggregate_per_column(
        padded, numeric_columns(daily_df), value_count=count("value"), **rounded_aggs
    )


def missing_report(
    daily_df: DataFrame, by: Sequence[str] = SERIES, top_n: int = TOP_MISSING
) -> DataFrame:
    """Report the columns with the most nulls per series, and the number of columns that contain nulls."""
    return rank_by_missing_count(
        count_missing(daily_df, get_value_columns(daily_df), by), by, top_n
    )


def rank_by_missing_count(
    counts: DataFrame, by: Sequence[str] = SERIES, top_n: int = TOP_MISSING
) -> DataFrame:
    """Return the `top_n` metrics per series, ranked by `missing_cells`."""
    missing_stats = counts.where("missing_cells > 0").withColumns(
        {
            "missing_pct": 100 * F.col("missing_cells") / F.col("day_count"),
            "affected_metrics": count("*").over(Window.partitionBy(*by)).cast("int"),
        }
    )
    ranked = rank_within(
        missing_stats, by, [desc("missing_cells"), "metric"], "missing_rank", top_n
    )
    return ranked.select(
        *by,
        "metric",
        "missing_rank",
        "missing_cells",
        "missing_pct",
        "affected_metrics",
    )


def missing_map(
    daily_df: DataFrame, by: Sequence[str] = SERIES, period: str = "month"
) -> DataFrame:
    """Compute each column's null fraction per 'day', 'week', 'month', 'quarter' or 'year'."""
    period_col = f"{period}_start"
    by_period = daily_df.withColumn(
        period_col, F.col(DATE) if period == "day" else trunc(DATE, period)
    )
    counts = count_missing(by_period, get_value_columns(daily_df), [*by, period_col])
    return counts.withColumn(
        "missing_share", F.col("missing_cells") / F.col("day_count")
    )


def count_iqr_outliers(daily_df: DataFrame, top_n: int = TOP_OUTLIERS) -> DataFrame:
    """Return the numeric columns with the most IQR outliers per plant."""
    return rank_by_outlier_count(
        compute_iqr_outliers(daily_df, numeric_columns(daily_df)), top_n
    )


def rank_by_outlier_count(box_stats: DataFrame, top_n: int = TOP_OUTLIERS) -> DataFrame:
    """Return the `top_n` metrics per plant, ranked by `outliers`."""
    ranked = rank_within(
        box_stats.where("value_count > 0"),
        SERIES,
        [desc("outliers"), "metric"],
        "outlier_rank",
        top_n,
    )
    return ranked.select(
        *SERIES,
        "metric",
        "outlier_rank",
        "outliers",
        "value_count",
        "lower_fence",
        "upper_fence",
    )


def compute_fleet_outliers(daily_df: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute quartiles, IQR fences and the exact count outside the fences per numeric column, across all plants."""
    quartiles = (approx_quantiles if approximate else exact_quantiles)(
        daily_df, numeric_columns(daily_df)
    )
    bounds = {name: iqr_bounds(q1, q3) for name, (_, (q1, _, q3)) in quartiles.items()}
    lower, upper = (
        at_position([fences[i] for fences in bounds.values()]) for i in (0, 1)
    )
    counts = aggregate_per_column(
        daily_df, list(bounds), outliers=count_if(~F.col("value").between(lower, upper))
    )
    rows = [
        (
            name,
            quartiles[name].count,
            *quartiles[name].values,
            *bounds[name],
            outlier_count,
        )
        for name, outlier_count in counts.collect()
    ]
    return create_small_dataframe(daily_df.sparkSession, rows, _FLEET_OUTLIERS_SCHEMA)


def area_means(
    daily_df: DataFrame, by: Sequence[str] = SERIES, roles: MeterRoles = STANDARD_ROLES
) -> DataFrame:
    """Rank plant areas by mean daily energy consumption."""
    totals = area_totals(daily_df, roles).withColumnsRenamed(
        {area_column(area): area for area in roles.areas}
    )
    means = aggregate_per_column(
        totals, list(roles.areas), by, day_count=count("*"), mean_kw=avg("value")
    )
    return rank_within(
        means.withColumnRenamed("metric", "area"),
        by,
        [desc("mean_kw"), "area"],
        "area_rank",
    )


def profile_daily(daily_df: DataFrame, target: str = TARGET) -> DataFrame:
    """Profile coverage, spreadsheet errors, range, outliers and target correlation per plant and meter.

    Text columns are parsed as numbers only for the correlation. Requires a single shuffle, by plant.
    """
    numeric_cols = numeric_columns(daily_df)
    text_cols = text_columns(daily_df)
    error_flags = [lit(False)] * len(numeric_cols) + [
        has_error_token(col(name), REPORTED_ERROR_TOKENS) for name in text_cols
    ]
    flagged = daily_df.withColumns(
        {
            "missing": null_flags([*numeric_cols, *text_cols]),
            "errors": array(error_flags),
        }
    )
    plant_window = Window.partitionBy(*SERIES)
    probabilities = lit([0.25, 0.75])
    quartiles = array(
        [
            percentile(name, probabilities).over(plant_window)
            for name in quote_identifiers(numeric_cols)
        ]
    )
    series = coerce_numeric(flagged, read=mixed_number).withColumn(
        "quartiles", quartiles
    )

    value = F.col("value")
    is_numeric = F.col("position") < len(numeric_cols)
    q1_q3 = at_position(F.col("quartiles"))
    numeric_aggs = summary_aggs(value) | {
        "outliers": count_if(~value.between(*iqr_bounds(q1_q3[0], q1_q3[1])))
    }
    return aggregate_per_column(
        series,
        [*numeric_cols, *text_cols],
        by=SERIES,
        keep=[DATE, target, "missing", "errors", "quartiles"],
        day_count=count("*"),
        first_date=F.min(DATE),
        last_date=F.max(DATE),
        missing_cells=count_if(at_position(F.col("missing"))),
        error_cells=count_if(at_position(F.col("errors"))),
        **{name: when(is_numeric, agg) for name, agg in numeric_aggs.items()},
        target_corr=pearson(value, col(target)),
    )


def profile_readings(sheet_rows: DataFrame) -> DataFrame:
    """Profile all raw readings per sheet and heading: range, zero count, and approximate quartiles and distinct count."""
    projected = sheet_rows.select(
        *ROW_KEY, F.col("cells.heading").alias("headings"), "cells.cell_number"
    )
    # Repartition first: sheet rows compress so well that deduplicating one file split would exhaust a task's memory.
    deduplicated = repartition_by_size(projected, ROW_KEY).distinct()
    cells = deduplicated.select(
        "sheet", "headings", posexplode_outer("cell_number").alias("position", "value")
    )
    value = F.col("value")
    quartiles = merge_quantile_sketches("ranks")
    readings = cells.where(value.isNotNull()).select(
        "sheet", at_position(F.col("headings")).alias("heading"), value
    )
    partial_aggs = group_by_merge_bucket(readings, "sheet", "heading").agg(
        count("*").alias("value_count"),
        count_if(value == 0).alias("zero_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        quantile_sketch(value).alias("ranks"),
        hll_sketch_agg(xxhash64(value), _DISTINCT_SKETCH_BITS).alias("distinct"),
    )
    return partial_aggs.groupBy("sheet", "heading").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("zero_count").alias("zero_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("q3"),
        hll_sketch_estimate(hll_union_agg("distinct")).alias("distinct_values"),
    )
