"""Exploratory queries on the daily table: ranges, missing values, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from meterlens.config import DAY_KEY, PLANT, TARGET
from meterlens.functions.cells import mixed_number
from meterlens.jobs.exports import write_profile
from meterlens.models.per_plant import compute_vif_per_plant
from meterlens.operators import correlation, distributions, profiling
from meterlens.operators.cleaning import coerce_numeric
from meterlens.operators.rows import filter_below
from meterlens.operators.series import build_trend_series
from meterlens.sources.tables import METERS, NUMERIC_METERS, load_table
from meterlens.sources.workspace import new_run_dir

_SCOPE_KEY = (PLANT, "day_scope")


def _load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "plant_days")


def _load_numeric_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_numeric(_load_days(spark, data_dir), read=mixed_number)


def _load_scoped_cooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cooling readings with and without out-of-range days, repartitioning by plant before duplicating rows."""
    return distributions.with_day_scopes(
        _load_days(spark, data_dir).select(*DAY_KEY, TARGET).repartition(PLANT)
    )


def profile_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the profiling report for each plant and meter."""
    return write_profile(_load_days(spark, data_dir), new_run_dir(spark, "profile"))


def daily_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, date range and column types of each plant's daily table."""
    return profiling.summarize_dataset(_load_days(spark, data_dir), [PLANT])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide range, mean and standard deviation of each numeric meter."""
    return profiling.numeric_summary(_load_days(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten meters with the most missing values per plant."""
    return profiling.missing_report(_load_days(spark, data_dir))


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing values per plant, month and meter."""
    return profiling.missing_map(_load_days(spark, data_dir))


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five meters with the most outliers per plant, with their IQR bounds."""
    return profiling.count_iqr_outliers(_load_days(spark, data_dir))


def fleet_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet-wide outliers per meter using exact quartiles."""
    return profiling.compute_fleet_outliers(_load_days(spark, data_dir))


def approx_fleet_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet-wide outliers per meter using approximate quartiles."""
    return profiling.compute_fleet_outliers(
        _load_days(spark, data_dir), approximate=True
    )


def seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's cooling box plot statistics by month and weekday, with and without out-of-range days."""
    return distributions.compute_seasonal_box_stats(
        _load_scoped_cooling(spark, data_dir), by=_SCOPE_KEY
    )


def cooling_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cooling load histograms per plant, with and without out-of-range days."""
    return distributions.compute_histogram(
        _load_scoped_cooling(spark, data_dir), by=_SCOPE_KEY
    )


def cooling_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each plant's cooling load."""
    return distributions.estimate_density(filter_below(_load_days(spark, data_dir)))


def cooling_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points per plant, one for each cooling reading."""
    return distributions.qq_points(filter_below(_load_days(spark, data_dir)))


def approx_qq_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for fleet-wide cooling load using approximate percentiles."""
    return distributions.compute_qq_grid(filter_below(_load_days(spark, data_dir)))


def area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's areas by mean daily energy use, with and without out-of-range days."""
    return profiling.area_means(
        distributions.with_day_scopes(_load_days(spark, data_dir)), _SCOPE_KEY
    )


def cooling_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's cooling load in date order for trend charts."""
    return build_trend_series(_load_days(spark, data_dir))


def weekday_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between cooling load and day of week per plant."""
    return correlation.weekday_correlation(_load_days(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide pairwise correlations between meters."""
    return correlation.correlation_matrix(_load_numeric_days(spark, data_dir), METERS)


def plant_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors per plant for meters with no missing values."""
    return compute_vif_per_plant(_load_days(spark, data_dir), NUMERIC_METERS)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 meters most strongly correlated with cooling load per plant."""
    return correlation.top_correlations(_load_numeric_days(spark, data_dir), METERS)


def top_driver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each plant's daily cooling load with the reading of its most correlated meter."""
    return correlation.top_driver_pairs(_load_numeric_days(spark, data_dir), METERS)
