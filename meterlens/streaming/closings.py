"""Streaming daily totals that handle late, duplicate and corrected sheet rows and workbooks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit

from meterlens.config import DATE, DAY_KEY, PLANT, TARGET
from meterlens.functions.names import ENERGY_SHEET, TARGET_HEADING
from meterlens.operators.closings import (
    CLOSING_KEY,
    FILE_PRECEDENCE,
    ROW_KEY,
    UPLOAD_PRECEDENCE,
    LATEST_CLOSING_SCHEMA,
    closing_rows,
    extract_closing_values,
    filter_closing_rows,
    with_reading_date,
    get_cell_value,
)
from meterlens.operators.rows import dedup_keep_last
from meterlens.sources.keyed_table import build_date_range_filter
from meterlens.sources.tables import SCHEMAS
from meterlens.sources.workbooks import (
    read_closing_rows,
    extract_date_and_time,
    get_workbook_errors,
)
from meterlens.sources.workspace import materialize
from meterlens.streaming.base import StreamSource, IncrementalJob

log = logging.getLogger(__name__)


class DailyClosings(IncrementalJob):
    """Maintains the highest-precedence closing row per plant, sheet and date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        seen_schema = (
            f"{PLANT} long, file_name string, sheet string, row_no int, {DATE} date"
        )
        self.seen = self._table("seen", seen_schema, [*ROW_KEY, DATE], DATE)
        self.winners = self._table(
            "winners",
            f"{LATEST_CLOSING_SCHEMA}, candidate_rows long",
            CLOSING_KEY,
            DATE,
        )
        self.quarantine = self._table("quarantine", SCHEMAS["sheet_rows"], ROW_KEY)

    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return the `sheet_rows` stream."""
        return source("sheet_rows")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge unseen closing rows with the stored ones by file precedence, and quarantine undated rows."""
        incoming_df = materialize(
            with_reading_date(filter_closing_rows(batch_df)).distinct()
        )
        date_filter = build_date_range_filter(incoming_df, DATE)
        dated_df = incoming_df.where(isnotnull(DATE))
        undated_df = incoming_df.where(isnull(DATE))
        new_df = self.seen.news(dated_df, version, date_filter)
        existing_df = self.winners.read(
            version, date_filter, among=dated_df.select(*CLOSING_KEY)
        )
        candidates_df = existing_df.unionByName(
            new_df.withColumn("candidate_rows", lit(1)).select(existing_df.columns)
        )
        latest_df = dedup_keep_last(
            candidates_df,
            CLOSING_KEY,
            FILE_PRECEDENCE,
            candidate_rows=F.sum("candidate_rows"),
        )
        self._advance(
            version,
            (self.seen, new_df),
            (self.winners, latest_df),
            (self.quarantine, undated_df),
        )

    def result(self) -> DataFrame:
        """Return one row per value in each selected closing row."""
        values_df = extract_closing_values(self.winners.read()).withColumnRenamed(
            "value", "total_value"
        )
        return values_df.select(
            *DAY_KEY, "sheet", "heading", "total_value", "file_name", "candidate_rows"
        )


class WorkbookArrivals(IncrementalJob):
    """Maintains each plant's daily refrigeration series from workbook uploads, which must have unique IDs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        source_fields = "workbook_id long, file_name string"
        series_schema = f"{PLANT} long, {DATE} date, {TARGET} double, {source_fields}, row_no int, workbook_count long"
        self.series = self._table("series", series_schema, DAY_KEY, DATE)
        error_schema = f"{PLANT} long, {source_fields}, sheet string, problem string"
        self.unreadable = self._table(
            "unreadable", error_schema, ["workbook_id", "sheet"]
        )

    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return the `workbooks` stream."""
        return source("workbooks")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Upsert the energy sheet's closing rows by upload precedence, and record read errors from all sheets."""
        decoded_df = materialize(
            extract_date_and_time(
                read_closing_rows(batch_df, sheets={ENERGY_SHEET})
            ).drop("headings")
        )
        reading = get_cell_value(TARGET_HEADING).alias(TARGET)
        closings_df = closing_rows(decoded_df).select(
            *DAY_KEY, *UPLOAD_PRECEDENCE, reading
        )
        per_workbook_df = dedup_keep_last(
            closings_df, [*DAY_KEY, "workbook_id"], ["row_no"], workbook_count=lit(1)
        )
        existing_df = self.series.read(
            version,
            build_date_range_filter(closings_df, DATE),
            among=closings_df.select(*DAY_KEY),
        )
        candidates_df = existing_df.unionByName(per_workbook_df)
        series_df = dedup_keep_last(
            candidates_df,
            DAY_KEY,
            UPLOAD_PRECEDENCE,
            workbook_count=F.sum("workbook_count"),
        )
        errors_df = get_workbook_errors(decoded_df)
        self._advance(version, (self.series, series_df), (self.unreadable, errors_df))
        if not errors_df.isEmpty():
            log.warning(
                "batch %d skipped unreadable files or sheets; see %s",
                version,
                self.unreadable.path,
            )

    def result(self) -> DataFrame:
        """Return one row per plant and date that has a closing row."""
        return self.series.read().select(
            *DAY_KEY, TARGET, "workbook_id", "workbook_count"
        )
