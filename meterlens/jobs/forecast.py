"""Generate forecasts with each plant's registered model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from meterlens.config import HISTORY_ROWS, PLANT
from meterlens.errors import ModelNotFoundError, NoClosingRowsError
from meterlens.jobs.ingest import read_closings
from meterlens.operators.cleaning import CleaningParams
from meterlens.operators.closings import filter_catalog_sheets, pivot_closings
from meterlens.operators.features import get_model_input_columns, build_scoring_examples
from meterlens.operators.registry import (
    LATEST,
    resolve_models,
    filter_usable_models,
    with_fleet_fallback,
)
from meterlens.operators.roles import STANDARD_ROLES, MeterRoles
from meterlens.operators.scoring import (
    format_forecasts,
    predict,
    count_zero_filled_features,
)
from meterlens.session import run_in_parallel
from meterlens.sources.catalog import Meter
from meterlens.sources.csv_tables import read_table_csv, write_table_csv
from meterlens.sources.workbooks import FILE_PREFIX
from meterlens.sources.workspace import report_findings, store


def resolve_and_save_models(
    registry: DataFrame, files: DataFrame, output_dir: str, version: str = LATEST
) -> DataFrame:
    """Resolve each plant's model once and write the result to `models` for traceability."""
    models = resolve_models(registry, files, version)
    if version != LATEST and filter_usable_models(models).isEmpty():
        raise ModelNotFoundError(f"no plant has a usable model of version {version}")
    return store(models, f"{output_dir}/models")


def report_zero_filled(
    examples: DataFrame, models: DataFrame, features: Sequence[str], output_dir: str
) -> None:
    """Warn about features that a plant's model requires but that are missing from its examples."""
    report_findings(
        count_zero_filled_features(examples, filter_usable_models(models), features),
        f"{output_dir}/zero_filled",
        "features of plants' models are filled with 0",
    )


def _find_skipped_plants(
    plants: DataFrame, examples: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the plants that cannot be scored, with the reason for each."""
    with_examples = examples.select(PLANT, lit(True).alias("has_examples")).distinct()
    status = col("model_status")
    reason = (
        when(status.isNull(), "not registered")
        .when(status != "ok", status)
        .when(isnull("has_examples"), f"fewer than {HISTORY_ROWS} days")
    )
    statuses = (
        plants.select(PLANT)
        .distinct()
        .join(with_examples, PLANT, "left")
        .join(models, PLANT, "left")
    )
    return statuses.select(PLANT, reason.alias("reason")).where("reason IS NOT NULL")


def score_examples(
    examples: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    output_dir: str,
    plants: DataFrame | None = None,
) -> DataFrame:
    """Score prepared examples, write `forecasts` as CSV, and report any skipped `plants`.

    `models` must already be resolved. A plant with no registered model falls back to the fleet model, if any.
    Each model's stored scaler is applied without refitting.
    """
    spark = examples.sparkSession
    path = f"{output_dir}/forecasts"
    plants = examples if plants is None else plants
    models = with_fleet_fallback(models, plants)
    forecasts = format_forecasts(
        predict(examples, filter_usable_models(models), features)
    )
    skipped = _find_skipped_plants(plants, examples, models)
    run_in_parallel(
        spark,
        lambda: write_table_csv(forecasts, path),
        lambda: report_findings(
            skipped, f"{output_dir}/skipped_plants", "plants get no forecast"
        ),
        lambda: report_zero_filled(examples, models, features, output_dir),
    )
    return read_table_csv(spark, path, forecasts.schema)


def forecast_next_day(
    workbooks: DataFrame,
    catalog: Sequence[Meter],
    registry: DataFrame,
    files: DataFrame,
    output_dir: str,
    version: str = LATEST,
    roles: MeterRoles = STANDARD_ROLES,
    cleaning: CleaningParams | None = None,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Score new workbooks, producing a next-day forecast for each day with enough history.

    Pass the `cleaning` parameters saved during preparation to clean meters exactly as in training.
    """
    closings, models = run_in_parallel(
        workbooks.sparkSession,
        lambda: read_closings(workbooks, output_dir, prefix),
        lambda: resolve_and_save_models(registry, files, output_dir, version),
    )
    if closings.isEmpty():
        raise NoClosingRowsError(
            "no workbook has a dated closing row, so there is nothing to forecast from"
        )
    days = pivot_closings(filter_catalog_sheets(closings, catalog), catalog)
    examples = store(
        build_scoring_examples(days, roles, cleaning), f"{output_dir}/examples"
    )
    return score_examples(
        examples,
        models,
        get_model_input_columns(examples),
        output_dir,
        plants=workbooks,
    )
