"""Queries over the sheet rows sent by on-site collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline

from meterlens.config import DAY_KEY
from meterlens.operators import (
    closings,
    correlation,
    counters,
    features,
    profiling,
    sheet_audits,
)
from meterlens.sources.catalog import load_catalog
from meterlens.sources.tables import load_table


def _load_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sheet_rows")


def _load_deduplicated_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    return closings.deduplicate_closings(_load_sheet_rows(spark, data_dir))


def daily_closing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing rows (daily totals) with their dates, flagging suspect closing times."""
    return sheet_audits.flag_closing_rows(_load_sheet_rows(spark, data_dir))


def sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with a closing row per file and sheet, before and after deduplication across files."""
    return sheet_audits.compute_sheet_coverage(_load_sheet_rows(spark, data_dir))


def latest_closing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated closing cells per plant, sheet and day, with their source file and row number."""
    return _load_deduplicated_closings(spark, data_dir).select(
        *DAY_KEY, "sheet", inline("cells"), "file_name", "row_no"
    )


def join_sheets_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the closing readings of all catalog sheets to one row per plant and day."""
    catalog = load_catalog(spark, data_dir)
    closings_df = closings.deduplicate_closings(
        closings.filter_catalog_sheets(_load_sheet_rows(spark, data_dir), catalog)
    )
    return closings.pivot_closings(
        closings_df, catalog, sheet_count=count("*").cast("int")
    )


def overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals that conflict across a plant's files, with the retained and most recently received values."""
    return sheet_audits.find_overlap_conflicts(_load_sheet_rows(spark, data_dir))


def missing_closing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a sheet has no closing rows, which leave gaps in the daily table."""
    return sheet_audits.find_closing_gaps(_load_sheet_rows(spark, data_dir))


def sheet_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: meters added to or removed from a sheet between consecutive files."""
    return sheet_audits.detect_schema_drift(_load_sheet_rows(spark, data_dir))


def meter_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each plant's meters into roles based on their names."""
    return sheet_audits.classify_meters(_load_sheet_rows(spark, data_dir))


def error_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spreadsheet error tokens across all plants per meter, per sheet and in total."""
    return sheet_audits.error_token_counts(_load_sheet_rows(spark, data_dir))


def parse_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each text cell into an error flag, a plain number and a decimal-comma number."""
    return sheet_audits.parse_text_cells(_load_sheet_rows(spark, data_dir))


def totalizer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a cumulative counter decreased, so its closing reading is not the daily total."""
    return counters.find_totalizer_faults(_load_sheet_rows(spark, data_dir))


def plant_meter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the daily totals of each plant's meters, including sub-meters."""
    return correlation.correlate_meters(
        closings.extract_closing_values(_load_deduplicated_closings(spark, data_dir))
    )


def fill_closing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill each meter over its plant's dates, recording each value's source date."""
    return closings.fill_meter_gaps(_load_deduplicated_closings(spark, data_dir))


def named_meter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production volume and efficiency, identifying volume and goal meters by name."""
    return features.build_named_meter_features(
        _load_deduplicated_closings(spark, data_dir)
    )


def approx_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter's raw readings with approximate statistics to detect constant or stuck meters."""
    return profiling.profile_readings(_load_sheet_rows(spark, data_dir))
