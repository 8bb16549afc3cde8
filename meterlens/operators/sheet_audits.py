"""Data quality checks on raw sheet rows. Duplicate deliveries of a row are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    expr,
    get,
    grouping,
    inline,
    inline_outer,
    lag,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    row_number,
    shiftright,
    struct,
    when,
)

from meterlens.config import DATE, DAY_KEY, PLANT
from meterlens.functions import names
from meterlens.functions.cells import (
    REPORTED_ERROR_TOKENS,
    get_cell_by_heading,
    has_error_token,
    locale_number,
    plain_number,
)
from meterlens.functions.dates import is_closing_time
from meterlens.operators.closings import (
    CLOSING_KEY,
    ROW_KEY,
    SHEET_KEY,
    closing_rows,
    filter_closing_rows,
    with_reading_date,
)
from meterlens.operators.rows import dedup_keep_last, union_by_name
from meterlens.operators.series import date_ordered_window
from meterlens.operators.skew import with_previous_row


def _count_distinct_rows(rows: DataFrame, *by: str) -> DataFrame:
    """Return partial `row_count`s per sheet and `by` that sum to the distinct row count.

    Row numbers are encoded in 64-bit bitmaps, which deduplicates them and shuffles up to 64 rows as one.
    """
    bitmap_buckets = rows.groupBy(
        *SHEET_KEY, *by, shiftright("row_no", 6).alias("word_no")
    )
    return bitmap_buckets.agg(
        bit_count(bit_or(expr("shiftleft(1L, row_no & 63)"))).alias("row_count")
    )


def flag_closing_rows(rows: DataFrame) -> DataFrame:
    """Return each candidate closing row with its date and a flag for an exact closing time match."""
    closings = (
        with_reading_date(filter_closing_rows(rows))
        .select(*ROW_KEY, "hora", DATE)
        .distinct()
    )
    return closings.withColumn("true_close", is_closing_time(col("hora"), exact=True))


def compute_sheet_coverage(rows: DataFrame) -> DataFrame:
    """Count rows, days with a closing row, and days not superseded by another file, per file and sheet."""
    closings = closing_rows(rows)
    daily_counts = closings.groupBy(*SHEET_KEY, DATE).agg(
        count_distinct("row_no").alias("closing_rows")
    )
    selected_files = closings.groupBy(*CLOSING_KEY).agg(
        F.max("file_name").alias("file_name")
    )
    combined = union_by_name(
        _count_distinct_rows(rows),
        daily_counts,
        selected_files.withColumnRenamed(DATE, "won_date"),
    )
    return combined.groupBy(*SHEET_KEY).agg(
        F.sum("row_count").alias("row_count"),
        coalesce(F.sum("closing_rows"), lit(0)).alias("closing_rows"),
        count(DATE).alias("closing_days"),
        count("won_date").alias("winning_days"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def find_overlap_conflicts(rows: DataFrame) -> DataFrame:
    """Find daily totals that conflict across a plant's files, with the kept and most recently received values.

    Both sides of the join are aggregated over files first, so a day may be exported any number of times.
    """
    closings = closing_rows(rows).select(
        *CLOSING_KEY, "file_name", "row_no", "received_at", "cells"
    )
    candidates = dedup_keep_last(closings, [*CLOSING_KEY, "file_name"], ["row_no"])
    cells = candidates.select(*CLOSING_KEY, inline_outer("cells"))
    value_ranges = cells.groupBy(*CLOSING_KEY, "heading").agg(
        count("cell_number").alias("file_count"),
        F.min("cell_number").alias("min_value"),
        F.max("cell_number").alias("max_value"),
    )
    selected_cells = candidates.groupBy(*CLOSING_KEY).agg(
        max_by("cells", "file_name").alias("kept"),
        max_by("cells", struct("received_at", "file_name")).alias("newest"),
    )
    conflicts = value_ranges.where("min_value < max_value").join(
        selected_cells, list(CLOSING_KEY)
    )
    values = (
        get_cell_by_heading(col("heading"), column)["cell_number"].alias(
            f"{column}_value"
        )
        for column in ("kept", "newest")
    )
    return conflicts.select(
        *DAY_KEY, "sheet", "heading", "file_count", "min_value", "max_value", *values
    )


def find_closing_gaps(rows: DataFrame) -> DataFrame:
    """Find each sheet's runs of days with no closing row, and count the days in each run that have readings."""
    days = (
        with_reading_date(rows)
        .groupBy(*CLOSING_KEY)
        .agg(bool_or(is_closing_time(col("hora"))).alias("closed"))
    )
    window = date_ordered_window([PLANT, "sheet"])
    closing_days = (
        days.dropna(subset=[DATE])
        .withColumn("day_no", row_number().over(window))
        .where("closed")
    )
    previous_date = lag(DATE).over(window)
    previous_day_no = lag("day_no").over(window)
    gaps = closing_days.select(
        PLANT,
        "sheet",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub(DATE, 1).alias("gap_end"),
        (datediff(DATE, previous_date) - 1).alias("gap_days"),
        (col("day_no") - previous_day_no - 1).alias("days_with_readings"),
    )
    return gaps.where("gap_days > 0")


def detect_schema_drift(rows: DataFrame) -> DataFrame:
    """Find the headings added to or removed from each sheet since the previous file, in file name order."""
    row_layouts = rows.select(
        *SHEET_KEY, col("cells.heading").alias("headings")
    ).distinct()
    headings = row_layouts.select(
        *SHEET_KEY, explode_outer("headings").alias("heading")
    )
    # The set collected per file and sheet is bounded by the spreadsheet column limit.
    layouts = headings.groupBy(*SHEET_KEY).agg(collect_set("heading").alias("headings"))
    layout_pairs = with_previous_row(layouts, [PLANT, "sheet"], "file_name").where(
        "previous IS NOT NULL"
    )
    differences = layout_pairs.withColumns(
        {
            "previous_file": col("previous.file_name"),
            "added": array_except("headings", "previous.headings"),
            "removed": array_except("previous.headings", "headings"),
        }
    )
    changes = differences.unpivot(
        [*SHEET_KEY, "previous_file"], ["added", "removed"], "change_kind", "changed"
    )
    heading = explode("changed").alias("heading")
    return changes.select(
        PLANT, "sheet", "file_name", heading, "previous_file", "change_kind"
    )


def classify_meters(rows: DataFrame) -> DataFrame:
    """Return each plant's meters with the roles inferred from their names."""
    layouts = rows.select(
        PLANT, "sheet", col("cells.heading").alias("headings")
    ).distinct()
    meters = layouts.select(
        PLANT, "sheet", explode("headings").alias("heading")
    ).distinct()
    metric = col("metric")
    areas = concat_ws(
        ",", *(when(rule.on(metric), area) for area, rule in names.AREA_RULES.items())
    )
    return meters.withColumn(
        "metric", names.metric_name(col("sheet"), col("heading"))
    ).withColumns(
        {
            "is_target": names.REFRIGERATION.on(metric),
            "is_volume": names.VOLUME.on(metric),
            "is_compressor": names.COMPRESSOR.on(metric),
            "areas": nullif(areas, lit("")),
            "is_goal": names.GOAL.on(metric),
            "is_condenser_water": names.CONDENSER_WATER.on(metric),
            "is_unnamed": names.UNNAMED.on(metric),
        }
    )


def error_token_counts(
    rows: DataFrame, tokens: Sequence[str] = REPORTED_ERROR_TOKENS
) -> DataFrame:
    """Count cells and error cells per meter, per sheet and in total."""
    # Most rows share a layout and have no errors, so aggregate them before exploding their cells.
    texts = col("cells.cell_text")
    error_row_texts = when(has_error_token(array_join(texts, " "), tokens), texts)
    row_patterns = rows.select(
        *ROW_KEY, col("cells.heading").alias("headings"), error_row_texts.alias("texts")
    )
    cells = _count_distinct_rows(row_patterns, "headings", "texts").select(
        "sheet",
        "row_count",
        "texts",
        posexplode_outer("headings").alias("position", "heading"),
    )
    is_error = has_error_token(get("texts", "position"), tokens)
    # A zero-count placeholder row makes the rollup emit a grand total even when there are no cells.
    placeholder = rows.sparkSession.range(1, numPartitions=1).toDF("row_count")
    padded = cells.where("heading IS NOT NULL").unionByName(
        placeholder, allowMissingColumns=True
    )
    grain = (
        when(grouping("sheet") == 1, "total")
        .when(grouping("heading") == 1, "sheet")
        .otherwise("heading")
    )
    totals = padded.rollup("sheet", "heading").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("cell_count"),
        F.sum(when(is_error, col("row_count")).otherwise(0)).alias("error_cells"),
    )
    filtered_totals = totals.where("cell_count > 0 OR grain = 'total'")
    return filtered_totals.select(
        "grain", "sheet", "heading", "cell_count", "error_cells"
    ).fillna("")


def parse_text_cells(rows: DataFrame) -> DataFrame:
    """Check each text cell for error tokens and parse it as both a plain and a locale-formatted number."""
    cells = rows.select(*ROW_KEY, inline("cells")).where("cell_text IS NOT NULL")
    text = col("cell_text")
    return cells.select(
        *ROW_KEY,
        "heading",
        has_error_token(text).alias("is_error"),
        plain_number(text).alias("plain_value"),
        locale_number(text).alias("locale_value"),
    ).distinct()
