"""Content summaries and data quality audits for the workbooks and CSV files delivered by plants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from meterlens.config import DATE, PLANT
from meterlens.functions.cells import plain_number
from meterlens.functions.dates import is_closing_time
from meterlens.functions.names import REFRIGERATION
from meterlens.operators.closings import with_reading_date
from meterlens.sources.daily_csv import valid_fields
from meterlens.sources.workbooks import extract_date_and_time


def audit_sheets(decoded: DataFrame) -> DataFrame:
    """Report the validation status, closing row counts and closing date range per workbook and sheet."""
    rows = with_reading_date(extract_date_and_time(decoded))
    flagged = rows.withColumn(
        "closes", col("is_meter_sheet") & is_closing_time(col("hora"))
    )
    closing_date = when(col("closes"), col(DATE))
    sheet_stats = flagged.groupBy("workbook_id", "sheet", PLANT, "is_meter_sheet").agg(
        count("problem").alias("problems"),
        count(closing_date).alias("closing_rows"),
        count_if(col("closes") & isnull(DATE)).alias("undated_rows"),
        F.min(closing_date).alias("first_date"),
        F.max(closing_date).alias("last_date"),
    )
    status = (
        when(isnull("sheet"), "bad_file")
        .when(col("problems") > 0, "bad_sheet")
        .when(~col("is_meter_sheet"), "not_meter_sheet")
        .when(col("closing_rows") == 0, "no_closing")
        .otherwise("ok")
    )
    stat_cols = ("closing_rows", "undated_rows", "first_date", "last_date")
    return sheet_stats.select(
        "workbook_id", "sheet", PLANT, status.alias("sheet_status"), *stat_cols
    ).fillna({"sheet": ""})


def summarize_files(records: DataFrame) -> DataFrame:
    """Report the row counts, date range, numeric and text column counts, and target column per CSV file."""
    fields = records.select(
        "*", posexplode_outer(valid_fields()).alias("position", "field")
    )
    position = col("position")
    field = col("field")
    is_text = (position > 0) & (field != "") & plain_number(field).isNull()
    # Search the header once per file rather than once per field.
    is_file_start = (coalesce("record_no", lit(1)) == 1) & (
        coalesce(position, lit(0)) == 0
    )
    meter_names = when(is_file_start, F.slice("header", 2, size("header")))
    valid_date = when(isnull("rejection"), col(DATE))

    # Pre-aggregate by text field position so that counting text columns does not need a distinct count.
    partial_aggs = fields.groupBy(
        "file_id",
        PLANT,
        when(is_text, position).alias("text_position"),
        get(F.filter(meter_names, REFRIGERATION.on), 0).alias("target_column"),
    ).agg(
        count_if(position == 0).alias("row_count"),
        count("rejection").alias("rejected_rows"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
        F.max(coalesce(array_size("header") - 1, lit(0))).alias("column_count"),
    )
    return partial_aggs.groupBy("file_id", PLANT).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("rejected_rows").alias("rejected_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("column_count").alias("column_count"),
        (F.max("column_count") - count("text_position"))
        .cast("int")
        .alias("numeric_columns"),
        count("text_position").cast("int").alias("text_columns"),
        F.max("target_column").alias("target_column"),
    )
