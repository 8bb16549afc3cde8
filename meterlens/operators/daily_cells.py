"""The daily table in long format: one row per plant, date and metric, so each plant can have its own meters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from meterlens.config import DAY_KEY, INGEST_MAX_MISSING, PLANT, TRAINING_MAX_MISSING
from meterlens.functions.cells import cell_value, plain_number
from meterlens.functions.names import (
    AREA_TOTALS,
    ENERGY_SHEET,
    ENERGY_UNIT,
    REFRIGERATION,
    TARGET_HEADING,
    metric_name,
)
from meterlens.operators.rows import dedup_keep_last, filter_below, union_by_name
from meterlens.operators.series import full_series_window
from meterlens.sources.catalog import NO_SHEET, Meter
from meterlens.sources.daily_csv import valid_fields

# Deduplication order for overlapping exports: keep the last file by name, then its last record for the date.
EXPORT_PRECEDENCE = ("file_name", "file_id", "record_no")


def daily_cells(
    closings_df: DataFrame, max_missing: float = INGEST_MAX_MISSING
) -> DataFrame:
    """Return the non-empty cells of the deduplicated closing rows plus five area totals.

    A metric is dropped for a plant if it is 0 on all the plant's dates or its null ratio exceeds `max_missing`.
    """
    daily_df = _compute_area_totals(closings_df).withColumn(
        "day_count", count("*").over(full_series_window())
    )
    totals_df = daily_df.unpivot(
        [*DAY_KEY, "day_count"], list(AREA_TOTALS), "metric", "cell_number"
    )
    readings_df = _with_metric_names(
        closings_df.join(daily_df.select(*DAY_KEY, "day_count"), list(DAY_KEY))
    )
    cells_df = union_by_name(
        readings_df.dropna(how="all", subset=["cell_number", "cell_text"]),
        totals_df.withColumn("sheet", lit(NO_SHEET)),
    )
    metric_window = Window.partitionBy(PLANT, "sheet", "metric")
    day_count = col("day_count")
    all_zero = count_if(col("cell_number") == 0).over(metric_window) == day_count
    too_sparse = (day_count - count("*").over(metric_window)) / day_count > max_missing
    filtered_df = cells_df.withColumn("useless", all_zero | too_sparse).where(
        "NOT useless"
    )
    return filtered_df.select(*DAY_KEY, "sheet", "metric", "cell_number", "cell_text")


def _with_metric_names(closings_df: DataFrame) -> DataFrame:
    cells_df = closings_df.select("*", inline_outer("cells"))
    return cells_df.withColumn("metric", metric_name(col("sheet"), col("heading")))


def _compute_area_totals(closings_df: DataFrame) -> DataFrame:
    # A cheap substring check avoids evaluating the five name rules for most cells.
    energy_metric = when(col("metric").contains(ENERGY_UNIT), col("metric"))
    totals = (
        coalesce(
            F.sum(when(rule.on(energy_metric), col("cell_number"))), lit(0.0)
        ).alias(name)
        for name, rule in AREA_TOTALS.items()
    )
    return _with_metric_names(closings_df).groupBy(*DAY_KEY).agg(*totals)


def extract_export_cells(records_df: DataFrame) -> DataFrame:
    """Build the long-format daily table from CSV exports, keeping the last valid record per plant and date in full.

    Blank fields are kept as null cells, so a date with no values still appears in the output. If a
    column name is duplicated, the first occurrence is used.
    """
    candidates_df = records_df.select(
        *DAY_KEY, *EXPORT_PRECEDENCE, "header", valid_fields().alias("fields")
    )
    flagged_df = candidates_df.withColumn("is_valid", isnotnull("fields"))
    deduplicated_df = dedup_keep_last(
        flagged_df, DAY_KEY, ["is_valid", *EXPORT_PRECEDENCE]
    )
    fields_df = deduplicated_df.select(
        *DAY_KEY, "header", posexplode("fields").alias("position", "field")
    )
    name = get("header", "position")
    field = col("field")
    is_meter = (col("position") > 0) & (
        array_position("header", name) == col("position") + 1
    )
    return fields_df.select(
        *DAY_KEY,
        when(name.isin(*AREA_TOTALS), NO_SHEET)
        .otherwise(regexp_extract(name, r"\A([^_]+)_", 1))
        .alias("sheet"),
        when(is_meter, name).alias("metric"),
        plain_number(field).alias("cell_number"),
        when(plain_number(field).isNull() & (field != ""), field).alias("cell_text"),
    )


def with_numeric_value(cells_df: DataFrame) -> DataFrame:
    """Add `value` from `cell_number`, falling back to `cell_text` if it parses as a plain number."""
    return cells_df.withColumn("value", cell_value(struct("cell_number", "cell_text")))


def discover_catalog(cells_df: DataFrame) -> list[Meter]:
    """Build a catalog of the distinct metrics, sorted by sheet and name."""
    metrics = (
        cells_df.where("metric IS NOT NULL")
        .select("sheet", "metric")
        .distinct()
        .collect()
    )
    return [Meter.named(*metric) for metric in sorted(metrics)]


def find_target_metric(cells_df: DataFrame) -> str | None:
    """Return the refrigeration metric's name: the default if present, otherwise the first to match the name rule."""
    is_non_default = col("metric") != f"{ENERGY_SHEET}_{TARGET_HEADING}"
    candidates_df = (
        cells_df.select("sheet", "metric")
        .distinct()
        .where(REFRIGERATION.on(col("metric")))
    )
    return candidates_df.agg(
        min_by("metric", struct(is_non_default, "sheet", "metric"))
    ).first()[0]


def compute_metric_coverage(
    cells_df: DataFrame, max_missing: float = TRAINING_MAX_MISSING
) -> DataFrame:
    """Compute each metric's `missing_share` over the fleet's valid days, and whether it is `modelled`.

    This applies the cleaning step's sparsity threshold in long format, so a meter that only a few plants
    have never needs a fleet-wide column. Area totals are always modelled.
    """
    target = find_target_metric(cells_df)
    values_df = with_numeric_value(cells_df)
    is_target = col("metric").eqNullSafe(target)
    valid_days_df = (
        (filter_below(values_df.where(is_target), "value") if target else cells_df)
        .select(*DAY_KEY)
        .distinct()
    )
    day_count = valid_days_df.count()
    flagged_df = values_df.where("metric IS NOT NULL").join(
        valid_days_df.withColumn("possible", lit(True)), list(DAY_KEY), "left"
    )
    null_ratio = try_divide(
        day_count - count_if(col("possible") & isnotnull("value")), lit(day_count)
    )
    coverage_df = flagged_df.groupBy("sheet", "metric").agg(
        coalesce(null_ratio, lit(1.0)).alias("missing_share")
    )
    has_min_coverage = col("missing_share") <= max_missing
    return coverage_df.withColumn(
        "modelled", has_min_coverage | is_target | col("metric").isin(*AREA_TOTALS)
    )


def pivot_cells(cells_df: DataFrame, catalog: Sequence[Meter]) -> DataFrame:
    """Pivot to one row per plant and date, with a numeric column per catalog meter. Missing area totals become 0."""
    values_df = with_numeric_value(cells_df).select(
        *DAY_KEY, concat_ws("\0", "sheet", "metric").alias("meter"), "value"
    )
    # A pivot aggregates twice; partitioning by day first lets both steps share one shuffle.
    grouped = values_df.repartition(*DAY_KEY).groupBy(*DAY_KEY)
    pivoted_df = grouped.pivot(
        "meter", [f"{meter.sheet}\0{meter.metric}" for meter in catalog]
    ).max("value")
    renamed_df = pivoted_df.toDF(*DAY_KEY, *(meter.column for meter in catalog))
    return renamed_df.fillna(
        {meter.column: 0.0 for meter in catalog if meter.is_area_total}
    )
