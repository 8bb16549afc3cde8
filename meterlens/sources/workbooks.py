"""Distributed reader for .xlsx workbooks.

Zip archives are not splittable, so the unit of work is one file, and a task holds one sheet in memory
at a time. Tasks only extract raw cells, which are interpreted downstream in Spark. Spark cannot push
filters down into this scan, so the reader has its own option to skip hourly rows.
"""

import math
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, transform
from pyspark.sql.pandas.types import from_arrow_schema

from meterlens.config import CLOSING_TIME
from meterlens.functions.cells import get_cell_by_heading
from meterlens.functions.dates import SECONDS_PER_DAY, serial_clock, serial_date
from meterlens.session import spread
from meterlens.sources.files import scan_files
from meterlens.sources.xlsx import Cell, Sheet, read_sheets

# File naming convention for meter workbooks, and the headings of a meter sheet's date and time columns.
FILE_PREFIX = "Totalizadores"
FILE_SUFFIX = ".xlsx"
DAY_HEADING = "DIA"
TIME_HEADING = "HORA"

_CELL_TYPE = pa.struct(
    {
        "col_no": pa.int32(),
        "heading": pa.string(),
        "cell_number": pa.float64(),
        "cell_text": pa.string(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "plant_id": pa.int64(),
        "file_name": pa.string(),
        "uploaded_at": pa.timestamp("us", "UTC"),
        "sheet": pa.string(),
        "is_meter_sheet": pa.bool_(),
        "problem": pa.string(),
        "headings": pa.list_(pa.string()),
        "row_no": pa.int32(),
        "cells": pa.list_(_CELL_TYPE),
    }
)
_ROWS_PER_BATCH = 5000


def scan_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the .xlsx files under `path` into the `workbooks` table schema."""
    files_df = scan_files(spark, path, f"*{FILE_SUFFIX}")
    return files_df.toDF(
        "workbook_id", "plant_id", "file_name", "uploaded_at", "file_bytes"
    )


def read_workbooks(workbooks: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Decode the workbooks whose name starts with `prefix` into one row per non-empty sheet row.

    Each sheet also emits a metadata row with a null `row_no`, so empty and malformed sheets still appear.
    Only that row has `headings` and any error in `problem`. An unreadable file has a null `sheet`.
    """
    return _scan(workbooks, prefix, lambda sheet: sheet)


def read_closing_rows(
    workbooks: DataFrame,
    prefix: str = FILE_PREFIX,
    sheets: Collection[str] | None = None,
) -> DataFrame:
    """Like `read_workbooks`, but keep only the closing rows of meter sheets, optionally limited to `sheets`.

    Every sheet is still checked for corruption. If headings still collide after suffixing, as
    `A, A, A.1` do, the cells of the later column get an additional suffix.
    """

    def keep_closing_rows(sheet: Sheet) -> Sheet:
        if (
            not _is_meter_sheet(sheet)
            or sheets is not None
            and sheet.name not in sheets
        ):
            return sheet._replace(rows={})
        time_col_no = sheet.headings.index(TIME_HEADING) + 1
        closing_rows = {
            row_no: cells
            for row_no, cells in sheet.rows.items()
            if CLOSING_TIME in _format_row_time(cells, time_col_no)
        }
        return sheet._replace(
            headings=_deduplicate_headings(sheet.headings), rows=closing_rows
        )

    return _scan(workbooks, prefix, keep_closing_rows)


def _scan(
    workbooks: DataFrame, prefix: str, transform_sheet: Callable[[Sheet], Sheet]
) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _decode_rows(batches, transform_sheet):
            rows.append(row)
            if len(rows) == _ROWS_PER_BATCH:
                yield _to_record_batch(rows)
                rows = []
        yield _to_record_batch(rows)

    file_name = col("file_name")
    matching_df = workbooks.where(
        file_name.startswith(prefix) & file_name.endswith(FILE_SUFFIX)
    )
    files_df = matching_df.select(
        "workbook_id", "plant_id", "file_name", "uploaded_at", "file_bytes"
    )
    return spread(files_df).mapInArrow(decode, from_arrow_schema(_DECODED_SCHEMA))


def _decode_rows(
    batches: Iterator[pa.RecordBatch], transform_sheet: Callable[[Sheet], Sheet]
) -> Iterator[tuple]:
    for batch in batches:
        for file_row in zip(*batch.columns):
            *file_metadata, content = (value.as_py() for value in file_row)
            for sheet in read_sheets(content):
                sheet_metadata, transformed = (
                    *file_metadata,
                    sheet.name,
                    _is_meter_sheet(sheet),
                ), transform_sheet(sheet)
                yield *sheet_metadata, sheet.problem, sheet.headings, None, None
                for row_no, cells in transformed.rows.items():
                    named_cells = [
                        (col_no, transformed.headings[col_no - 1], number, text)
                        for col_no, number, text in cells
                    ]
                    yield *sheet_metadata, None, None, row_no, named_cells


def _is_meter_sheet(sheet: Sheet) -> bool:
    return DAY_HEADING in sheet.headings and TIME_HEADING in sheet.headings


def _format_row_time(cells: list[Cell], time_col_no: int) -> str:
    """Format a row's time the same way as `extract_date_and_time`, or return an empty string if it is missing."""
    _, number, text = next(
        (cell for cell in cells if cell[0] == time_col_no), (time_col_no, None, "")
    )
    if number is None:
        return text
    minutes, seconds = divmod(
        math.floor(number % 1 * SECONDS_PER_DAY + 0.5) % SECONDS_PER_DAY, 60
    )
    return f"{minutes // 60:02}:{minutes % 60:02}:{seconds:02}"


def _deduplicate_headings(headings: list[str]) -> list[str]:
    used_names, unique_names = set(headings), {}
    for name in headings:
        if name in unique_names:
            while name in used_names:
                name += ".1"
            used_names.add(name)
        unique_names[name] = None
    return list(unique_names)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_DECODED_SCHEMA)))


def workbook_cells(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded rows into one row per non-empty data cell."""
    return decoded_df.select(
        "workbook_id", "plant_id", "sheet", "row_no", inline("cells")
    )


def get_workbook_errors(decoded_df: DataFrame) -> DataFrame:
    """Return the unreadable files (null `sheet`) and sheets, with their errors."""
    return decoded_df.where("problem IS NOT NULL").select(
        "workbook_id", "plant_id", "file_name", "sheet", "problem"
    )


def filter_meter_sheets(decoded_df: DataFrame) -> DataFrame:
    """Keep the data rows of sheets with date and time columns, dropping notes and lookup sheets."""
    return decoded_df.where("row_no IS NOT NULL AND is_meter_sheet")


def find_duplicate_headings(decoded_df: DataFrame) -> DataFrame:
    """Return the meter sheets that still have duplicate headings after suffixing."""
    duplicates_df = decoded_df.where(
        "is_meter_sheet AND size(array_distinct(headings)) < size(headings)"
    )
    return duplicates_df.select(
        "workbook_id", "plant_id", "file_name", "sheet", "headings"
    )


def extract_date_and_time(decoded_df: DataFrame) -> DataFrame:
    """Move the date and time cells into the string columns `dia` and `hora`, converting Excel serial numbers."""
    date_cell = get_cell_by_heading(DAY_HEADING)
    time_cell = get_cell_by_heading(TIME_HEADING)
    reading_cells = F.filter(
        "cells", lambda cell: ~cell["heading"].isin(DAY_HEADING, TIME_HEADING)
    )
    return decoded_df.withColumns(
        {
            "dia": coalesce(
                date_cell["cell_text"],
                serial_date(date_cell["cell_number"]).cast("string"),
            ),
            "hora": coalesce(
                time_cell["cell_text"], serial_clock(time_cell["cell_number"])
            ),
            "cells": transform(reading_cells, lambda cell: cell.dropFields("col_no")),
        }
    )


def to_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert meter sheets to the `sheet_rows` format, so both sources can use the same operators."""
    rows_df = extract_date_and_time(filter_meter_sheets(decoded_df))
    received_at = col("uploaded_at").alias("received_at")
    return rows_df.select(
        "workbook_id",
        "plant_id",
        "file_name",
        "sheet",
        "row_no",
        "dia",
        "hora",
        "cells",
        received_at,
    )
