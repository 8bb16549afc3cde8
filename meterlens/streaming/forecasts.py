"""Streaming forecasts, and error metrics that update as actual readings arrive."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from meterlens.config import DATE, DAY_KEY, LABEL, MONTH, PLANT, PREDICTION
from meterlens.jobs.daily_data import infer_meter_roles
from meterlens.jobs.forecast import resolve_and_save_models
from meterlens.jobs.merge import DailyTable
from meterlens.models.store import load_registry
from meterlens.operators.cleaning import CleaningParams
from meterlens.operators.closings import filter_catalog_sheets, closing_rows
from meterlens.operators.evaluation import (
    FORECAST_KEY,
    ISSUE_ORDER,
    get_actual_readings,
    get_issued_forecasts,
    compute_regression_metrics,
)
from meterlens.operators.features import get_model_input_columns, build_scoring_examples
from meterlens.operators.registry import filter_usable_models, with_fleet_fallback
from meterlens.operators.rows import (
    left_join_columns,
    dedup_keep_last,
    rank_within,
    union_by_name,
    with_month,
)
from meterlens.operators.scoring import format_forecasts, predict
from meterlens.sources.catalog import Meter, load_catalog
from meterlens.sources.keyed_table import build_date_range_filter
from meterlens.streaming.base import StreamSource, IncrementalJob


class NextDayForecast(IncrementalJob):
    """Forecasts the day after each plant's latest reading, using the resolved `models`.

    As in the batch job, meter roles are inferred from catalog names. The `cleaning` parameters
    saved during data preparation ensure the same preprocessing as in training.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Sequence[Meter],
        models: DataFrame,
        cleaning: CleaningParams | None = None,
    ):
        super().__init__(spark, folder)
        self.models = models
        self.roles = infer_meter_roles(catalog)
        self.cleaning = cleaning
        self.daily = DailyTable(spark, folder, catalog)
        forecast_schema = (
            f"{PLANT} long, fecha date, forecast_date date, history_days long, model_version string, "
            "prediccion_frio_kw double"
        )
        self.forecasts = self._table("forecasts", forecast_schema, [PLANT])

    @classmethod
    def for_tables(
        cls,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        models_dir: str | None = None,
        cleaning: CleaningParams | None = None,
    ) -> Self:
        """Create the job from the catalog in `data_dir` and the latest models in `models_dir` (default: `data_dir`)."""
        models = resolve_and_save_models(
            *load_registry(spark, models_dir or data_dir), folder
        )
        return cls(spark, folder, load_catalog(spark, data_dir), models, cleaning)

    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return the `sheet_rows` stream."""
        return source("sheet_rows")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge the closing rows into the daily table, then rescore the affected plants.

        Any late reading can push a meter over the missing-days threshold, so each plant's full series is used.
        """
        self._advance(
            version, (self.daily.days, self.daily.changed_days(batch_df, version))
        )

        plants_df = (
            closing_rows(filter_catalog_sheets(batch_df, self.daily.catalog))
            .select(PLANT)
            .distinct()
        )
        days_df = self.daily.days.read(
            version + 1, self.daily.days.in_buckets_of(plants_df), among=plants_df
        )
        examples_df = build_scoring_examples(
            days_df.select(*DAY_KEY, *self.daily.meters), self.roles, self.cleaning
        )
        latest_df = rank_within(examples_df, [PLANT], [desc(DATE)], "recency", top=1)
        scored_df = predict(
            latest_df,
            filter_usable_models(with_fleet_fallback(self.models, plants_df)),
            get_model_input_columns(examples_df),
        )
        # If a correction leaves a plant with too little history, the left join overwrites its forecast with nulls.
        forecasts_df = left_join_columns(
            plants_df, format_forecasts(scored_df, "history_days"), [PLANT]
        )
        self._advance(version, (self.forecasts, forecasts_df))

    def result(self) -> DataFrame:
        """Return one forecast per plant that has a usable model and enough history."""
        return self.forecasts.read().where("fecha IS NOT NULL")


class ForecastErrors(IncrementalJob):
    """Maintains monthly forecast error metrics per plant and model version."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_fields = f"{PLANT} long, {MONTH} date, {DATE} date"
        forecast_schema = f"{key_fields}, model_version string, {PREDICTION} double, issued_at timestamp, forecast_id long"
        self.forecasts = self._table(
            "forecasts", forecast_schema, [*FORECAST_KEY, MONTH], DATE
        )
        self.actuals = self._table(
            "actuals", f"{key_fields}, {LABEL} double", [*DAY_KEY, MONTH], DATE
        )
        metrics_schema = f"{PLANT} long, model_version string, {MONTH} date, pair_count long, mae double, rmse double, bias double"
        self.errors = self._table(
            "errors", metrics_schema, [PLANT, "model_version", MONTH]
        )

    @staticmethod
    def events(forecast_log_df: DataFrame, days_df: DataFrame) -> DataFrame:
        """Union the forecast and reading streams. A forecast and its actual reading may arrive in either order."""
        return with_month(
            union_by_name(
                get_issued_forecasts(forecast_log_df), get_actual_readings(days_df)
            )
        )

    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return the combined stream of issued forecasts and daily totals."""
        return self.events(source("forecast_log"), source("plant_days"))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Upsert forecasts and actuals, then recompute the metrics for each affected plant and month.

        Metrics use all stored forecast-actual pairs for the month, so a reissued forecast replaces the earlier one.
        """
        month_filter = build_date_range_filter(batch_df, MONTH)
        issued_df = dedup_keep_last(
            batch_df.where("forecast_id IS NOT NULL"), self.forecasts.keys, ISSUE_ORDER
        )
        latest_df = self.forecasts.news(
            issued_df, version, month_filter, later_by=ISSUE_ORDER
        )
        readings_df = (
            batch_df.where("forecast_id IS NULL")
            .groupBy(*self.actuals.keys)
            .agg(F.max(LABEL).alias(LABEL))
        )
        self._advance(version, (self.forecasts, latest_df), (self.actuals, readings_df))

        affected_keys_df = batch_df.select(PLANT, MONTH)
        forecasts_df, actuals_df = (
            table.read(version + 1, month_filter, affected_keys_df)
            for table in (self.forecasts, self.actuals)
        )
        metrics_df = compute_regression_metrics(
            left_join_columns(forecasts_df, actuals_df, self.actuals.keys),
            self.errors.keys,
        )
        self._advance(version, (self.errors, metrics_df))

    def result(self) -> DataFrame:
        """Return one row per plant, model version and month with at least one forecast-actual pair."""
        return self.errors.read().where("pair_count > 0")
