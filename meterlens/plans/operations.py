"""Queries for production models: the model registry, forecasting, and the forecast and experiment logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from meterlens.config import DEFAULT_SPLIT, PLANT, PREDICTION
from meterlens.jobs import forecast
from meterlens.models.store import ModelStore, load_registry
from meterlens.operators import evaluation, experiments, registry, scoring
from meterlens.sources.catalog import load_catalog
from meterlens.sources.experiment_log import append_runs, read_experiment_log
from meterlens.sources.tables import FEATURES, load_table
from meterlens.sources.workspace import materialize, report_findings, new_run_dir


def _load_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_forecasts_to_actuals(
        evaluation.get_issued_forecasts(load_table(spark, data_dir, "forecast_log")),
        evaluation.get_actual_readings(load_table(spark, data_dir, "plant_days")),
    )


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register one record per plant and valid version, and report whether each model file exists."""
    entries_df, files_df = load_registry(spark, data_dir)
    model_store = ModelStore(spark, new_run_dir(spark, "models"))
    model_store.register(entries_df)
    return registry.with_model_files(model_store.registry.read(), files_df).select(
        *registry.VERSION_KEY,
        "entry_id",
        "model_name",
        "model_path",
        "mae_val",
        "rmse_val",
        "r2_val",
        "alpha",
        "train_date",
        "registrations",
        "has_file",
    )


def resolve_latest_model(
    spark: SparkSession, data_dir: str, version: str = registry.LATEST
) -> DataFrame:
    """Resolve each plant's numerically highest or requested model version and report whether it can be loaded."""
    run_dir = new_run_dir(spark, "resolved-models")
    models_df = forecast.resolve_and_save_models(
        *load_registry(spark, data_dir), run_dir, version
    )
    status_df = models_df.withColumn("term_count", array_size("terms")).drop(
        "intercept", "terms"
    )
    report_findings(
        status_df.where("model_status != 'ok'"),
        f"{run_dir}/unusable",
        f"plants cannot load version '{version}'",
    )
    return status_df


def live_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest coefficients by magnitude in each plant's latest model."""
    return scoring.get_top_coefficients(
        registry.filter_usable_models(
            registry.resolve_models(*load_registry(spark, data_dir))
        )
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each example to the feature order of its plant's model, filling missing features with 0."""
    examples_df = load_table(spark, data_dir, "model_rows")
    run_dir = new_run_dir(spark, "aligned")
    models_df = forecast.resolve_and_save_models(
        *load_registry(spark, data_dir), run_dir
    )
    forecast.report_zero_filled(examples_df, models_df, FEATURES, run_dir)
    return scoring.align_features(
        examples_df, registry.filter_usable_models(models_df), FEATURES
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plant's prepared examples with its latest model."""
    run_dir = new_run_dir(spark, "forecasts")
    models_df = forecast.resolve_and_save_models(
        *load_registry(spark, data_dir), run_dir
    )
    return forecast.score_examples(
        load_table(spark, data_dir, "model_rows"), models_df, FEATURES, run_dir
    )


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate next-day forecasts directly from each plant's workbooks using its latest model."""
    entries_df, files_df = load_registry(spark, data_dir)
    workbooks_df = load_table(spark, data_dir, "workbooks")
    catalog = load_catalog(spark, data_dir)
    return forecast.forecast_next_day(
        workbooks_df, catalog, entries_df, files_df, new_run_dir(spark, "forecasts")
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's stored models by error on the hold-out year."""
    test_df = load_table(spark, data_dir, "model_rows").where(DEFAULT_SPLIT.is_test)
    return scoring.compare_stored_models(
        test_df, *load_registry(spark, data_dir), FEATURES
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate issued forecasts against actual readings per plant and model version."""
    return evaluation.compute_regression_metrics(
        _load_forecast_pairs(spark, data_dir), registry.VERSION_KEY
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of residuals for each plant's issued forecasts."""
    residuals_df = evaluation.with_residuals(_load_forecast_pairs(spark, data_dir))
    materialized_df = materialize(
        residuals_df.select(PLANT, "forecast_id", PREDICTION, "residual")
    )
    return evaluation.residual_histogram(materialized_df, [PLANT])


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out errors for naive baselines that repeat recent cooling load, as a benchmark for models."""
    return evaluation.evaluate_naive_baselines(
        load_table(spark, data_dir, "plant_days")
    )


def append_experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trials to the append-only CSV log without duplicates and return the log."""
    path = new_run_dir(spark, "experiment-log")
    append_runs(load_table(spark, data_dir, "experiment_log"), path)
    return read_experiment_log(spark, path)


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's model families by their best trial."""
    return experiments.build_leaderboard(load_table(spark, data_dir, "experiment_log"))


def experiment_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hold-out error for each hyperparameter value tried."""
    return experiments.compute_param_effects(
        load_table(spark, data_dir, "experiment_log")
    )
