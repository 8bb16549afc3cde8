"""Data cleaning and feature engineering queries for the daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterlens.config import (
    DAY_KEY,
    HISTORY_ROWS,
    INGEST_MAX_MISSING,
    LABEL,
    PLANT,
    SPLIT,
    TARGET,
)
from meterlens.functions.names import UNNAMED
from meterlens.jobs.prepare import write_feature_table
from meterlens.operators import cleaning, columns, features, series
from meterlens.operators.rows import filter_below
from meterlens.sources.tables import METERS, load_table
from meterlens.sources.workspace import new_run_dir, store

_NAMED_METERS = tuple(name for name in METERS if not UNNAMED.matches(name))


def _load_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "plant_days")


def _load_valid_cooling(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_below(_load_plant_days(spark, data_dir)).select(*DAY_KEY, TARGET)


def outlier_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the physically plausible days and return per-plant counts of kept and dropped days."""
    daily_df = _load_plant_days(spark, data_dir)
    store(filter_below(daily_df), new_run_dir(spark, "possible-days"))
    return cleaning.build_day_filter_report(daily_df)


def column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which meter columns to drop per plant because they are sparse, all zero or unnamed."""
    return cleaning.build_pruning_report(_load_plant_days(spark, data_dir))


def pruned_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace error tokens with null and drop columns that are unnamed, all zero or sparse across all plants."""
    return (
        _load_plant_days(spark, data_dir)
        .transform(cleaning.null_error_tokens)
        .transform(columns.drop_unnamed_columns)
        .transform(columns.drop_zero_columns)
        .transform(columns.drop_sparse_columns, INGEST_MAX_MISSING)
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plant's null cells after numeric coercion and before imputation."""
    return cleaning.audit_nulls(
        cleaning.coerce_numeric(_load_plant_days(spark, data_dir)), [PLANT]
    )


def clean_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid days with numeric, imputed meter values. Dropped meters remain as all-null columns."""
    cleaned_df, _ = cleaning.clean_daily(_load_plant_days(spark, data_dir))
    return columns.align_columns(cleaned_df, _NAMED_METERS, fill=None)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per plant and meter, broken down by imputation method."""
    return cleaning.audit_imputation(_load_plant_days(spark, data_dir))


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cooling load and the energy totals of the five plant areas."""
    return features.area_totals(_load_plant_days(spark, data_dir)).drop(
        *(name for name in METERS if name != TARGET)
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features plus row-based lags and rolling means of the cooling load."""
    return features.history_features(
        features.calendar_features(_load_valid_cooling(spark, data_dir))
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling means and the label over calendar-day windows, so they are null across date gaps."""
    history_df = features.history_features(
        _load_valid_cooling(spark, data_dir), calendar=True
    )
    days_in_window = (
        count("*").over(series.calendar_range_window(1 - HISTORY_ROWS, 0)).cast("int")
    )
    return series.next_day_target(
        history_df.withColumn("days_in_30", days_in_window), calendar=True
    )


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete cooling-only examples, split by year, flagging labels that cross a date gap or split boundary."""
    return features.build_labelled_series(_load_plant_days(spark, data_dir))


def efficiency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cooling efficiency relative to each plant's production volume and goals."""
    return features.efficiency_features(
        cleaning.coerce_numeric(_load_plant_days(spark, data_dir))
    ).drop(*METERS)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction terms between related meters, with a fallback for plants that lack them."""
    return features.interaction_features(
        _load_plant_days(spark, data_dir), fallback=True
    ).drop(*METERS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all candidate features, labelled and split by year. Dropped columns remain as all-null columns."""
    features_df = write_feature_table(
        _load_plant_days(spark, data_dir), new_run_dir(spark, "features")
    )
    output_columns = [*_NAMED_METERS, *features.DERIVED_FEATURES, LABEL]
    return columns.align_columns(
        features_df, output_columns, fill=None, keys=[*DAY_KEY, SPLIT]
    )
