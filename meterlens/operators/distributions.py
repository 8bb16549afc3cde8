"""Statistics for box plots, histograms, density curves and Q-Q plots.

Unless noted otherwise, each group is at most one daily series, so its values fit in an array.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    cbrt,
    ceil,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    month,
    pandas_udf,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    weekday,
    when,
)

from meterlens.config import DATE, SERIES, TARGET
from meterlens.functions.literals import array_literal
from meterlens.functions.quoting import alias_columns, col, quote_identifiers
from meterlens.functions.stats import iqr_bounds, normal_quantile, sorted_quantile
from meterlens.operators.columns import at_position, stack_variants
from meterlens.operators.quantiles import approx_quantiles
from meterlens.operators.rows import is_below
from meterlens.operators.skew import Shards

RESIDUAL_BINS = 30
DENSITY_POINTS = 200

_ROWS_PER_SHARD = 1_000_000
_KERNEL_BATCH_SIZE = 512


def with_day_scopes(df: DataFrame, column: str = TARGET) -> DataFrame:
    """Emit every row with `day_scope` 'all', and again with 'below_limit' if it is below the physical limit."""
    scopes = when(is_below(column), lit(["all", "below_limit"])).otherwise(lit(["all"]))
    return df.withColumn("day_scope", explode(scopes))


def _collect_sorted_values(
    df: DataFrame, column: str, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Collect each group's non-null values into a sorted array, along with their min and max."""
    value = col(column)
    grouped = df.where(value.isNotNull()).groupBy(*by)
    return grouped.agg(
        sort_array(collect_list(value)).alias("values"),
        *_min_max_aggs(value),
        *alias_columns(extra_aggs),
    )


def _min_max_aggs(value: Column) -> tuple[Column, Column]:
    return F.min(value).alias("smallest"), F.max(value).alias("greatest")


def with_box_stats(df: DataFrame) -> DataFrame:
    """Add quartiles, IQR fences, and value and outlier counts from the sorted `values` array."""
    values = F.col("values")
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"))
    outliers = F.filter(
        values, lambda value: ~value.between(F.col("lower_fence"), F.col("upper_fence"))
    )
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    return (
        df.withColumns(
            {
                name: sorted_quantile(values, probability)
                for name, probability in quartiles.items()
            }
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper})
        .withColumns(
            {
                "value_count": size(values).cast("long"),
                "outliers": size(outliers).cast("long"),
            }
        )
    )


def compute_iqr_outliers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = SERIES
) -> DataFrame:
    """Compute exact IQR fences per series and column, and count the values strictly outside them."""
    arrays = array(
        [sort_array(collect_list(name)) for name in quote_identifiers(columns)]
    )
    series = df.repartition(*by).groupBy(*by).agg(arrays.alias("arrays"))
    box_stats = with_box_stats(
        series.select(*by, posexplode_outer("arrays").alias("position", "values"))
    )
    metric = at_position(columns).alias("metric")
    return box_stats.select(
        *by, metric, "outliers", "value_count", "lower_fence", "upper_fence"
    )


def compute_seasonal_box_stats(
    df: DataFrame, column: str = TARGET, by: Sequence[str] = SERIES
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per series, by month of year and by day of week."""
    periods = stack_variants(month=month(DATE), weekday=weekday(DATE))
    by_period = df.select(*by, col(column), periods.alias("period_kind", "period_no"))
    keys = [*by, "period_kind", "period_no"]
    min_inlier = array_min(
        F.filter("values", lambda value: value >= F.col("lower_fence"))
    )
    max_inlier = array_max(
        F.filter("values", lambda value: value <= F.col("upper_fence"))
    )
    whiskers = least(min_inlier, "q1").alias("whisker_low"), greatest(
        max_inlier, "q3"
    ).alias("whisker_high")
    box_stats = with_box_stats(_collect_sorted_values(by_period, column, keys))
    return box_stats.select(
        *keys, "value_count", "q1", "median_value", "q3", *whiskers, "outliers"
    )


def _with_range(df: DataFrame) -> DataFrame:
    """Derive `low` and `width` from `smallest` and `greatest`. Constant groups get a range of width 1."""
    min_value = F.col("smallest")
    max_value = F.col("greatest")
    return df.withColumns(
        {
            "low": when(min_value == max_value, min_value - 0.5).otherwise(min_value),
            "width": when(min_value == max_value, 1.0).otherwise(max_value - min_value),
        }
    )


def _bin_index(value: Column) -> Column:
    bin_count = F.col("bin_count")
    return least(
        floor((value - F.col("low")) * bin_count / F.col("width")), bin_count - 1
    )


def _bin_edges() -> tuple[Column, Column]:
    def edge_at(index: Column) -> Column:
        return F.col("low") + index * F.col("width") / F.col("bin_count")

    return edge_at(F.col("bin_no")).alias("bin_low"), edge_at(
        F.col("bin_no") + 1
    ).alias("bin_high")


def compute_histogram(
    df: DataFrame, column: str = TARGET, by: Sequence[str] = SERIES
) -> DataFrame:
    """Return the non-empty bins per series, using the larger of the Sturges and Freedman-Diaconis bin counts."""
    n = F.col("value_count")
    # The bit length of n - 1 equals ceil(log2(n)) and avoids floating-point error at powers of two.
    sturges = length(F.bin(n - 1)) + 1
    freedman_diaconis = ceil(
        try_divide(F.col("width") * cbrt(n), 2 * (F.col("q3") - F.col("q1")))
    )
    bin_count = when(F.col("smallest") == F.col("greatest"), 1).otherwise(
        greatest(sturges, freedman_diaconis)
    )
    return (
        _with_range(with_box_stats(_collect_sorted_values(df, column, by)))
        .withColumn("bin_count", bin_count)
        .withColumn("value", explode_outer("values"))
        .groupBy(
            *by, _bin_index(F.col("value")).alias("bin_no"), "bin_count", "low", "width"
        )
        .agg(count("*").alias("value_count"))
        .select(*by, "bin_no", "bin_count", *_bin_edges(), "value_count")
    )


def histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    bins: int = RESIDUAL_BINS,
    rows_per_shard: int = _ROWS_PER_SHARD,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute equal-width bins per group, including empty bins, with `value_count` and any extra aggregates.

    The last bin includes its upper edge. Groups can be any size. The input is scanned more than once,
    so persist it first if it is expensive to compute.
    """
    value = col(column)
    non_null = df.where(value.isNotNull())
    ranges = _with_range(non_null.groupBy(*by).agg(*_min_max_aggs(value))).withColumn(
        "bin_count", lit(bins)
    )
    joined = Shards(non_null, by, rows_per_shard).join(non_null, ranges, df.columns)
    binned = joined.groupBy(*by, _bin_index(value).cast("int").alias("bin_no"))
    counts = binned.agg(count("*").alias("value_count"), *alias_columns(extra_aggs))
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
    filled = all_bins.join(counts, [*by, "bin_no"], "left").fillna({"value_count": 0})
    return filled.select(*by, "bin_no", *_bin_edges(), "value_count", *extra_aggs)


def estimate_density(
    df: DataFrame,
    column: str = TARGET,
    by: Sequence[str] = SERIES,
    num_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on an evenly spaced grid for each non-constant series.

    Kernel sums run in NumPy to avoid creating a row for every (value, grid point) pair.
    """

    @pandas_udf("array<double>")
    def kde_udf(values: pd.Series, grid: pd.Series, bandwidth: pd.Series) -> pd.Series:
        return pd.Series(
            [_evaluate_gaussian_kde(*args) for args in zip(values, grid, bandwidth)],
            dtype=object,
        )

    low, high = F.col("smallest"), F.col("greatest")
    grid = transform(
        sequence(lit(0), lit(num_points - 1)),
        lambda i: low + i * (high - low) / (num_points - 1),
    )
    return (
        _collect_sorted_values(
            df, column, by, bandwidth=stddev_samp(col(column)) * F.pow(count("*"), -0.2)
        )
        .where(low < high)
        .withColumn("grid", grid)
        .withColumn("densities", kde_udf("values", "grid", "bandwidth"))
        .select("*", posexplode_outer("densities").alias("point_no", "density"))
        .select(
            *by,
            "point_no",
            get("grid", "point_no").alias("grid_kw"),
            "bandwidth",
            "density",
        )
    )


def _evaluate_gaussian_kde(
    values: np.ndarray, grid: np.ndarray, bandwidth: float
) -> np.ndarray:
    total = np.zeros(len(grid))
    for batch in np.array_split(values, math.ceil(len(values) / _KERNEL_BATCH_SIZE)):
        total += np.exp(-0.5 * np.square((grid[:, None] - batch) / bandwidth)).sum(
            axis=1
        )
    return total / (len(values) * bandwidth * math.sqrt(2 * math.pi))


def qq_points(
    df: DataFrame, column: str = TARGET, by: Sequence[str] = SERIES
) -> DataFrame:
    """Return a Q-Q point per value, against a normal distribution with the series' mean and standard deviation."""
    groups = _collect_sorted_values(df, column, by, **_normal_fit_aggs(col(column)))
    points = groups.select("*", posexplode_outer("values").alias("position", column))
    ranked = points.withColumn("value_rank", F.col("position").cast("long") + 1)
    fitted = _with_normal_line(
        ranked, share=F.col("value_rank") / (F.col("value_count") + 1)
    )
    return fitted.select(*by, "value_rank", col(column), "normal_z", "line_kw")


def compute_qq_grid(df: DataFrame, column: str = TARGET) -> DataFrame:
    """Compute normal Q-Q points at approximate percentiles 1 to 99 over an entire column of any size."""
    quantiles = approx_quantiles(
        df, [column], [percent / 100 for percent in range(1, 100)]
    )
    percentiles = array_literal(quantiles[column].values if quantiles else [])
    points = df.agg(*alias_columns(_normal_fit_aggs(col(column)))).select(
        "*", posexplode(percentiles).alias("position", column)
    )
    fitted = _with_normal_line(
        points.withColumn("percent_no", F.col("position") + 1),
        share=F.col("percent_no") / 100,
    )
    return fitted.select(
        "percent_no", "value_count", col(column), "normal_z", "line_kw"
    )


def _normal_fit_aggs(value: Column) -> dict[str, Column]:
    return {
        "value_count": count(value),
        "mean": avg(value),
        "deviation": stddev_pop(value),
    }


def _with_normal_line(points: DataFrame, share: Column) -> DataFrame:
    return (
        points.withColumn("share", share)
        .withColumn("normal_z", normal_quantile(F.col("share")))
        .withColumn("line_kw", F.col("mean") + F.col("deviation") * F.col("normal_z"))
    )
