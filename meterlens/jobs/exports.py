"""Export the daily table, its profile and its fingerprints for downstream teams."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from meterlens.config import DATE, PLANT, TARGET
from meterlens.functions.cells import mixed_number
from meterlens.jobs.daily_data import DailyData
from meterlens.models.per_plant import compute_vif_per_plant
from meterlens.operators import cell_profiles, correlation, distributions, profiling
from meterlens.operators.cleaning import coerce_numeric
from meterlens.operators.columns import numeric_columns
from meterlens.operators.provenance import compute_table_fingerprint
from meterlens.operators.rows import filter_below
from meterlens.operators.series import build_trend_series
from meterlens.session import run_in_parallel
from meterlens.sources.catalog import Meter
from meterlens.sources.csv_tables import DATE_HEADER, read_table_csv, write_table_csv
from meterlens.sources.daily_csv import write_daily_files
from meterlens.sources.workspace import store, write_json


def export_daily_csv(
    days: DataFrame, catalog: Sequence[Meter], output_dir: str
) -> DataFrame:
    """Write the daily table to `daily_csv` with its spreadsheet headers, then read it back and return it."""
    path = f"{output_dir}/daily_csv"
    header = {DATE: DATE_HEADER} | {meter.column: meter.metric for meter in catalog}
    write_table_csv(days.toDF(*(header.get(name, name) for name in days.columns)), path)
    return read_table_csv(days.sparkSession, path, days.schema)


def write_profile(days: DataFrame, output_dir: str, target: str = TARGET) -> DataFrame:
    """Profile each plant's meters and write the result to `profile`."""
    return store(profiling.profile_daily(days, target), f"{output_dir}/profile")


def export_all_meters(data: DailyData, output_dir: str) -> DataFrame:
    """Write `daily_csv`: one file per plant with its own meters if a long table exists, otherwise the wide table."""
    if data.cells is None:
        return export_daily_csv(data.days, data.catalog, output_dir)
    write_daily_files(data.cells, f"{output_dir}/daily_csv")
    return data.cells


def profile_all_meters(data: DailyData, output_dir: str) -> DataFrame:
    """Write `profile`, using the long table if available so that each plant's own meters are covered."""
    if data.cells is None:
        return write_profile(data.days, output_dir, data.roles.target)
    return store(cell_profiles.profile_cells(data.cells), f"{output_dir}/profile")


def explore(data: DailyData, output_dir: str) -> DataFrame:
    """Write the profile and each exploratory chart's table to folders named after them, and return the profile.

    The correlation matrix and variance inflation factors cover the meters available to the fleet models.
    """
    days = data.days
    roles = data.roles
    profile = profile_all_meters(data, output_dir)
    target = roles.target
    scope_keys = [PLANT, "day_scope"]
    scoped_days = distributions.with_day_scopes(days, target)
    valid_days = filter_below(days, target)
    numeric_days = coerce_numeric(days, read=mixed_number)
    meters = numeric_columns(numeric_days)
    tables = {
        "overview": profiling.summarize_dataset(days, [PLANT]),
        "numeric_summary": profiling.numeric_summary(days),
        "missing_report": profiling.missing_report(days),
        "missing_map": profiling.missing_map(days),
        "outliers": profiling.count_iqr_outliers(days),
        "trend": build_trend_series(days, target),
        "seasons": distributions.compute_seasonal_box_stats(
            scoped_days, target, scope_keys
        ),
        "histogram": distributions.compute_histogram(scoped_days, target, scope_keys),
        "density": distributions.estimate_density(valid_days, target),
        "qq_points": distributions.qq_points(valid_days, target),
        "weekday_correlation": correlation.weekday_correlation(days, target),
        "correlation_matrix": correlation.correlation_matrix(numeric_days, meters),
        "top_correlations": correlation.top_correlations(numeric_days, meters, target),
        "top_driver_pairs": correlation.top_driver_pairs(numeric_days, meters, target),
        "variance_inflation": compute_vif_per_plant(days, numeric_columns(days)),
        "area_means": profiling.area_means(scoped_days, scope_keys, roles),
    }
    if data.cells is not None:
        tables |= cell_profiles.build_meter_chart_tables(data.cells, profile)
    run_in_parallel(
        days.sparkSession,
        *(
            partial(store, table, f"{output_dir}/{name}")
            for name, table in tables.items()
        ),
    )
    return profile


def write_fingerprints(days: DataFrame, output_dir: str) -> DataFrame:
    """Write each plant's fingerprint and the current timestamp to `fingerprints` as JSON."""
    path = f"{output_dir}/fingerprints"
    fingerprints = compute_table_fingerprint(days)
    write_json(fingerprints.withColumn("taken_at", current_timestamp()), path)
    return days.sparkSession.read.schema(fingerprints.schema).json(path)
