"""Reduce cumulative sheet rows to one closing reading per plant, sheet and day."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_prepend,
    coalesce,
    count,
    explode,
    get,
    lead,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from meterlens.config import DATE, DAY_KEY, PLANT
from meterlens.functions.cells import get_cell_by_heading, cell_value
from meterlens.functions.dates import is_closing_time, leading_date
from meterlens.functions.names import AREA_TOTALS, metric_name
from meterlens.functions.quoting import col, quote_identifiers
from meterlens.operators.columns import get_value_columns
from meterlens.operators.rows import dedup_keep_last
from meterlens.operators.series import date_ordered_window, full_series_window
from meterlens.sources.catalog import Meter
from meterlens.sources.tables import CELLS_TYPE

SHEET_KEY = (PLANT, "file_name", "sheet")
ROW_KEY = (*SHEET_KEY, "row_no")
CLOSING_KEY = (PLANT, "sheet", DATE)
METER_KEY = (PLANT, "sheet", "heading")

# Deduplication order: keep the last file by name, then its last row, since later rows are corrections.
FILE_PRECEDENCE = ("file_name", "row_no")
UPLOAD_PRECEDENCE = ("file_name", "workbook_id", "row_no")

LATEST_CLOSING_SCHEMA = f"{PLANT} long, sheet string, {DATE} date, file_name string, row_no int, cells {CELLS_TYPE}"


def closing_date() -> Column:
    """Return the reading date for closing rows and null for all other rows."""
    return when(is_closing_time(F.col("hora")), leading_date(F.col("dia")))


def get_cell_value(heading: str) -> Column:
    """Return the value of the cell with exactly this heading, or null if the row has none."""
    return cell_value(get_cell_by_heading(heading))


def filter_closing_rows(df: DataFrame, exact: bool = False) -> DataFrame:
    """Keep the rows recorded at closing time. They already hold the daily totals, so readings are never summed."""
    return df.where(is_closing_time(F.col("hora"), exact))


def with_reading_date(df: DataFrame) -> DataFrame:
    """Add `reading_date`, parsed from the date cell. Invalid dates become null."""
    return df.withColumn(DATE, leading_date(F.col("dia")))


def closing_rows(df: DataFrame, exact: bool = False) -> DataFrame:
    """Return the closing rows that have a valid date."""
    return with_reading_date(filter_closing_rows(df, exact)).where(
        F.col(DATE).isNotNull()
    )


def find_undated_closing_rows(df: DataFrame) -> DataFrame:
    """Return the closing rows with a missing or invalid date, for quarantine."""
    return filter_closing_rows(df).where(leading_date(F.col("dia")).isNull())


def deduplicate_closings(
    df: DataFrame, precedence: Sequence[str] = FILE_PRECEDENCE, exact: bool = False
) -> DataFrame:
    """Keep the last closing row by `precedence` per plant, sheet and date, including its blank cells."""
    candidates_df = closing_rows(df, exact).select(*CLOSING_KEY, *precedence, "cells")
    return dedup_keep_last(candidates_df, CLOSING_KEY, precedence)


def extract_closing_values(closings_df: DataFrame) -> DataFrame:
    """Explode cells into `heading` and `value` rows, keeping only numbers and plain numeric strings."""
    cells_df = closings_df.withColumn("cell", explode("cells"))
    values_df = cells_df.withColumns(
        {"heading": F.col("cell.heading"), "value": cell_value(F.col("cell"))}
    )
    return values_df.where("value IS NOT NULL").drop("cells", "cell")


def filter_catalog_sheets(df: DataFrame, catalog: Sequence[Meter]) -> DataFrame:
    """Keep rows from the sheets that the catalog references. An area total depends on all sheets."""
    if any(meter.is_area_total for meter in catalog):
        return df
    return df.where(F.col("sheet").isin(sorted({meter.sheet for meter in catalog})))


def area_share(total: Meter) -> Column:
    """Sum the numeric cells of one sheet row that contribute to an area total."""

    def add_cell(acc: Column, cell: Column) -> Column:
        in_area = AREA_TOTALS[total.metric].on(
            metric_name(F.col("sheet"), cell["heading"])
        )
        return acc + coalesce(when(in_area, cell["cell_number"]), lit(0.0))

    return coalesce(aggregate("cells", lit(0.0), add_cell), lit(0.0))


def pivot_closings(
    closings_df: DataFrame, catalog: Sequence[Meter], **aggregations: Column
) -> DataFrame:
    """Pivot the closing rows of all sheets to one row per plant and day, with a column per catalog meter.

    A single aggregation replaces a chain of outer joins, so more sheets add no shuffles.
    `aggregations` are additional aggregate expressions over each day's deduplicated closing rows.
    """
    # array_position() returns 0 for a missing heading, so prepend a null at index 0.
    readings = array_prepend(transform("cells", cell_value), lit(None).cast("double"))
    parsed_df = closings_df.withColumns(
        {"headings": F.col("cells.heading"), "readings": readings}
    )
    in_sheet = {
        sheet: F.col("sheet") == sheet for sheet in {meter.sheet for meter in catalog}
    }

    def aggregate_meter(meter: Meter) -> Column:
        if meter.is_area_total:
            return F.sum(area_share(meter))
        value = get("readings", array_position("headings", meter.heading))
        return F.max(when(in_sheet[meter.sheet], value))

    daily_df = parsed_df.groupBy(*DAY_KEY).agg(
        *map(aggregate_meter, catalog), *aggregations.values()
    )
    return daily_df.toDF(*DAY_KEY, *(meter.column for meter in catalog), *aggregations)


def join_sheets(
    sheets: Mapping[str, DataFrame], join_keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Full outer join the per-sheet daily tables, renaming value columns to `sheet_column`."""

    def prefix_columns(sheet: str, df: DataFrame) -> DataFrame:
        return df.select(
            *quote_identifiers(join_keys),
            *(
                col(name).alias(f"{sheet}_{name}")
                for name in get_value_columns(df, join_keys)
            ),
        )

    prefixed_dfs = [prefix_columns(sheet, df) for sheet, df in sheets.items()]
    return reduce(
        lambda joined_df, df: joined_df.join(df, list(join_keys), "full"), prefixed_dfs
    )


def fill_meter_gaps(closings_df: DataFrame) -> DataFrame:
    """Fill every meter across all of its plant's dates, recording each value's origin and source date.

    Each reading is forward-filled up to the meter's next reading, and the first reading is also
    backward-filled. Only those ranges are exploded, so the cost is proportional to the output size,
    and a plant with many meters is partitioned by meter and by day.
    """
    dates_df = closings_df.select(*DAY_KEY).distinct()
    dates_df = dates_df.withColumns(
        {
            "day_no": row_number().over(date_ordered_window()),
            "day_count": count("*").over(full_series_window()),
        }
    )

    meter_window = date_ordered_window(METER_KEY)
    ranges_df = extract_closing_values(
        closings_df.join(dates_df, list(DAY_KEY))
    ).select(
        *METER_KEY,
        F.col("value").alias("filled_value"),
        F.col(DATE).alias("source_date"),
        when(row_number().over(meter_window) == 1, 1)
        .otherwise(F.col("day_no"))
        .alias("first_day"),
        coalesce(
            lead("day_no").over(meter_window) - 1, F.col("day_count").cast("int")
        ).alias("last_day"),
    )
    filled_df = ranges_df.withColumn(
        "day_no", explode(sequence("first_day", "last_day"))
    ).join(dates_df, [PLANT, "day_no"])
    source_date = F.col("source_date")
    reading_date = F.col(DATE)
    origin = (
        when(source_date == reading_date, "read")
        .when(source_date < reading_date, "forward")
        .otherwise("backward")
    )
    return filled_df.select(
        *DAY_KEY,
        "sheet",
        "heading",
        "filled_value",
        origin.alias("origin"),
        "source_date",
    )
