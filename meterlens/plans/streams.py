"""Queries that backfill a streaming job from the stored tables and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.workspace import new_run_dir
from meterlens.streaming.base import IncrementalJob
from meterlens.streaming.closings import DailyClosings, WorkbookArrivals
from meterlens.streaming.features import RollingFeatures
from meterlens.streaming.feeds import replay_table
from meterlens.streaming.forecasts import ForecastErrors, NextDayForecast
from meterlens.streaming.quality import FeedQuality


def _run_backfill(
    job_class: type[IncrementalJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class.for_tables(spark, new_run_dir(spark, job_class.__name__), data_dir)
    return job.catch_up(job.subscribe(partial(replay_table, spark, data_dir)))


def stream_daily_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each plant's daily totals, handling late, duplicate and corrected sheet rows."""
    return _run_backfill(DailyClosings, spark, data_dir)


def stream_workbook_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each plant's daily cooling load as workbooks are uploaded."""
    return _run_backfill(WorkbookArrivals, spark, data_dir)


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling means and labels, updating them for late-arriving days."""
    return _run_backfill(RollingFeatures, spark, data_dir)


def stream_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each plant's next-day forecast as its sheet rows arrive."""
    return _run_backfill(NextDayForecast, spark, data_dir)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly forecast error metrics per plant and model version as forecasts and readings arrive."""
    return _run_backfill(ForecastErrors, spark, data_dir)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily data quality metrics per plant: duplicate rows, blank cells, error cells and arrival delay."""
    return _run_backfill(FeedQuality, spark, data_dir)
