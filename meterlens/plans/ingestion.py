"""Queries that ingest source files and maintain or export the daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from meterlens.jobs import exports, ingest
from meterlens.jobs.merge import DailyTable
from meterlens.operators import file_audits
from meterlens.sources.catalog import load_catalog
from meterlens.sources.daily_csv import parse_csv_records
from meterlens.sources.tables import load_table
from meterlens.sources.workbooks import to_sheet_rows, read_workbooks, workbook_cells
from meterlens.sources.workspace import new_run_dir


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all non-empty cells from the meter workbooks, regardless of sheet layout."""
    decoded_df = ingest.decode_workbooks(
        load_table(spark, data_dir, "workbooks"), new_run_dir(spark, "workbook-cells")
    )
    return workbook_cells(decoded_df)


def workbook_meter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter sheet rows in the on-site collector format, exploded to one row per reading.

    A sheet row without readings produces one row with a null `heading`.
    """
    sheet_rows_df = to_sheet_rows(
        read_workbooks(load_table(spark, data_dir, "workbooks"))
    )
    return sheet_rows_df.select("*", inline_outer("cells")).drop("cells")


def workbook_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded sheet's validity, any rejection reason, and the days with closing readings."""
    return file_audits.audit_sheets(
        read_workbooks(load_table(spark, data_dir, "workbooks"))
    )


def build_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each plant's daily totals from overlapping workbooks, adding area totals and dropping unusable meters."""
    return ingest.build_daily_table(
        load_table(spark, data_dir, "workbooks"), new_run_dir(spark, "daily-table")
    )


def read_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from the plants' daily CSV exports, quarantining invalid records."""
    return ingest.load_daily_files(
        load_table(spark, data_dir, "daily_files"), new_run_dir(spark, "daily-files")
    )


def import_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the plants' overlapping daily CSV exports and return every field of each retained record."""
    cells_df = ingest.import_daily_files(
        load_table(spark, data_dir, "daily_files"), new_run_dir(spark, "imported-days")
    )
    return cells_df.where("metric IS NOT NULL")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, dates, column types and cooling load column of each daily CSV export."""
    return file_audits.summarize_files(
        parse_csv_records(load_table(spark, data_dir, "daily_files"))
    )


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily table to CSV with its spreadsheet headers and read it back."""
    daily_df = load_table(spark, data_dir, "plant_days")
    return exports.export_daily_csv(
        daily_df, load_catalog(spark, data_dir), new_run_dir(spark, "daily-export")
    )


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a checksum of each plant's daily table for change detection, independent of row order."""
    return exports.write_fingerprints(
        load_table(spark, data_dir, "plant_days"), new_run_dir(spark, "fingerprints")
    )


def merge_closings_into_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the closing readings from all sheet rows into the stored daily table and return the result."""
    table = DailyTable(
        spark, new_run_dir(spark, "merged-days"), load_catalog(spark, data_dir)
    )
    table.seed(load_table(spark, data_dir, "plant_days"))
    table.merge(load_table(spark, data_dir, "sheet_rows"))
    return table.read()
