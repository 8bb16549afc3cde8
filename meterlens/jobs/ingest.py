"""Ingest source files into the daily table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, current_timestamp

from meterlens.config import DAY_KEY
from meterlens.jobs.daily_data import DAILY_CELLS_TABLE
from meterlens.operators.closings import (
    UPLOAD_PRECEDENCE,
    deduplicate_closings,
    find_undated_closing_rows,
)
from meterlens.operators.daily_cells import daily_cells, extract_export_cells
from meterlens.operators.provenance import checksum
from meterlens.session import run_in_parallel
from meterlens.sources.daily_csv import (
    explode_csv_cells,
    parse_csv_records,
    get_rejected_records,
    write_daily_files,
)
from meterlens.sources.workbooks import (
    FILE_PREFIX,
    find_duplicate_headings,
    to_sheet_rows,
    read_closing_rows,
    read_workbooks,
    get_workbook_errors,
)
from meterlens.sources.workspace import materialize, report_findings, store, write_json


def _report_unreadable(decoded: DataFrame, output_dir: str) -> None:
    report_findings(
        get_workbook_errors(decoded),
        f"{output_dir}/unreadable",
        "files or sheets could not be read",
    )


def decode_workbooks(workbooks: DataFrame, output_dir: str) -> DataFrame:
    """Decode each sheet once into the `sheet_cells` table, and report unreadable files and sheets."""
    sheet_cells = read_workbooks(workbooks).drop(
        "uploaded_at", "is_meter_sheet", "headings"
    )
    decoded = store(sheet_cells, f"{output_dir}/sheet_cells")
    _report_unreadable(decoded, output_dir)
    return decoded


def read_closings(
    workbooks: DataFrame, output_dir: str, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Read closing rows, deduplicate by plant, sheet and date, and report skipped input and renamed headings."""
    decoded = materialize(read_closing_rows(workbooks, prefix))
    rows = to_sheet_rows(decoded)
    undated = find_undated_closing_rows(rows).drop("cells", "received_at")
    closings, *_ = run_in_parallel(
        workbooks.sparkSession,
        lambda: materialize(deduplicate_closings(rows, UPLOAD_PRECEDENCE)),
        lambda: _report_unreadable(decoded, output_dir),
        lambda: report_findings(
            undated, f"{output_dir}/undated", "closing rows have no valid date"
        ),
        lambda: report_findings(
            find_duplicate_headings(decoded),
            f"{output_dir}/renamed",
            "sheets have headings that clash",
        ),
    )
    return closings


def build_daily_table(
    workbooks: DataFrame, output_dir: str, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Build each plant's pruned daily table from overlapping workbooks.

    Writes the table in long format to `daily_cells` and as one file per plant to `daily_csv`,
    along with a `checksum`. Returns the long table.
    """
    cells = store(
        daily_cells(read_closings(workbooks, output_dir, prefix)),
        f"{output_dir}/{DAILY_CELLS_TABLE}",
    )
    summary = cells.agg(
        count_distinct(*DAY_KEY).alias("row_count"),
        count_distinct("sheet", "metric").alias("column_count"),
        checksum(cells.columns).alias("checksum"),
        current_timestamp().alias("written_at"),
    )
    run_in_parallel(
        workbooks.sparkSession,
        lambda: write_daily_files(cells, f"{output_dir}/daily_csv"),
        lambda: write_json(summary, f"{output_dir}/checksum"),
    )
    return cells


def _read_and_quarantine_records(files: DataFrame, output_dir: str) -> DataFrame:
    records = parse_csv_records(files)
    report_findings(
        get_rejected_records(records),
        f"{output_dir}/quarantine",
        "CSV records were rejected",
    )
    return records


def load_daily_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return the cells of exported daily tables; invalid records go to `quarantine` with their file and reason."""
    return explode_csv_cells(_read_and_quarantine_records(files, output_dir))


def import_daily_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Merge overlapping exports into the long-format `daily_cells` table; invalid records go to `quarantine`."""
    return store(
        extract_export_cells(_read_and_quarantine_records(files, output_dir)),
        f"{output_dir}/{DAILY_CELLS_TABLE}",
    )
