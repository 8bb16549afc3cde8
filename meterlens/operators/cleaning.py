"""Numeric parsing and imputation for the daily table, with data quality reports on the changes."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    assert_true,
    coalesce,
    concat,
    count,
    count_if,
    element_at,
    every,
    get,
    isnull,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

from meterlens.config import (
    DAY_KEY,
    INGEST_MAX_MISSING,
    PLANT,
    SERIES,
    TARGET,
    TRAINING_MAX_MISSING,
)
from meterlens.functions.cells import (
    ERROR_TOKENS,
    has_error_token,
    locale_number,
    plain_number,
)
from meterlens.functions.literals import array_literal
from meterlens.functions.names import UNNAMED
from meterlens.functions.quoting import col, quote_identifier
from meterlens.operators.columns import (
    at_position,
    null_flags,
    aggregate_per_column,
    text_columns,
    get_value_columns,
)
from meterlens.operators.quantiles import exact_quantiles
from meterlens.operators.rows import filter_below, is_below
from meterlens.operators.series import (
    date_ordered_window,
    fill_gaps,
    full_series_window,
)
from meterlens.session import run_in_parallel
from meterlens.sources.workspace import materialize

log = logging.getLogger(__name__)

# Temporary array column that flags which meters in a row were null before imputation.
_WAS_MISSING = "was_missing"


def _map_text_columns(
    df: DataFrame, columns: Sequence[str] | None, read: Callable[[Column], Column]
) -> DataFrame:
    selected_columns = [
        name for name in text_columns(df) if columns is None or name in columns
    ]
    return df.withColumns({name: read(col(name)) for name in selected_columns})


def null_error_tokens(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = ERROR_TOKENS,
) -> DataFrame:
    """Replace strings that contain a spreadsheet error token with null, leaving other strings unchanged."""
    return _map_text_columns(
        df, columns, lambda text: when(~has_error_token(text, tokens), text)
    )


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    read: Callable[[Column], Column] = plain_number,
) -> DataFrame:
    """Parse string columns to doubles with `read`. Unparseable values, including error tokens, become null."""
    return _map_text_columns(df, columns, read)


def parse_locale_number(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse string columns formatted like '1.234,5' to doubles. Numeric columns are left unchanged."""
    return coerce_numeric(df, columns, locale_number)


def compute_fleet_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column over all rows, omitting all-null columns."""
    return {
        name: median.values[0]
        for name, median in exact_quantiles(df, columns, [0.5]).items()
    }


def fill_constants(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill nulls in each column with its entry in `fill_values`."""
    return df.withColumns(
        {
            name: coalesce(quote_identifier(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def median_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact median over all rows."""
    return fill_constants(df, compute_fleet_medians(df, columns))


def audit_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows, value cells and null cells in each group."""
    columns = get_value_columns(df, (*DAY_KEY, *by))
    nulls_in_row = size(array_remove(null_flags(columns), False))
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        (count("*") * len(columns)).alias("cell_count"),
        coalesce(F.sum(nulls_in_row), lit(0)).alias("null_cells"),
    )


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails the job on a null in these columns. It needs no extra pass over the data."""
    flags = null_flags(columns)
    first_null_column = element_at(
        array_literal(columns), array_position(flags, True).cast("int")
    )
    assertion = assert_true(
        ~array_contains(flags, True),
        concat(first_null_column, lit(" still has a null")),
    )
    return df.where(assertion.isNull())


def nullify_sparse_meters(
    df: DataFrame, meters: Sequence[str], max_missing: float = TRAINING_MAX_MISSING
) -> DataFrame:
    """Set a meter to null in every series where it is too sparse to impute (null ratio above `max_missing`)."""
    series_window = full_series_window()
    day_count = count("*").over(series_window)

    def nullify_if_sparse(value: Column) -> Column:
        return when(
            (day_count - count(value).over(series_window)) / day_count <= max_missing,
            value,
        )

    return df.withColumns({name: nullify_if_sparse(col(name)) for name in meters})


@dataclass(frozen=True)
class CleaningParams:
    """Fitted cleaning parameters. Scoring reuses them to keep preprocessing consistent with training."""

    kept_days: int
    removed_days: int
    kept_meters: list[str]
    dropped_meters: list[str]
    medians: dict[str, float]

    def apply(self, daily_df: DataFrame, target: str = TARGET) -> DataFrame:
        """Clean new data without refitting. Missing meter columns are filled with their fitted medians."""
        missing_columns = {
            name: lit(None).cast("double")
            for name in self.kept_meters
            if name not in daily_df.columns
        }
        valid_df = filter_below(
            coerce_numeric(
                daily_df.drop(*self.dropped_meters).withColumns(missing_columns)
            ),
            target,
        )
        return fill_constants(fill_gaps(valid_df, self.kept_meters), self.medians)


def clean_daily(
    daily_df: DataFrame,
    target: str = TARGET,
    max_missing: float = TRAINING_MAX_MISSING,
    all_medians: bool = False,
    before_filling: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, CleaningParams]:
    """Parse strings, filter out days with an invalid target, drop unnamed and sparse meters, and impute nulls.

    Nulls are forward-filled, then backward-filled, within each plant. A meter with no values for a plant
    is filled with the fleet median. Medians are computed only for those meters unless `all_medians` is
    set, which is required to clean other plants later.

    The table is parsed and shuffled once, and then checkpointed. The `before_filling` hook may add columns
    to the valid rows before imputation; its windows over a plant's series reuse that shuffle.
    """
    meters = get_value_columns(daily_df)
    valid_df = filter_below(coerce_numeric(daily_df), target).withColumn(
        _WAS_MISSING, null_flags(meters)
    )
    filled_df = materialize(
        fill_gaps(before_filling(valid_df) if before_filling else valid_df, meters)
    )
    null_counts_df = aggregate_per_column(
        filled_df,
        meters,
        keep=[_WAS_MISSING],
        days=count("*"),
        before=count_if(at_position(F.col(_WAS_MISSING))),
        after=count_if(isnull("value")),
    )
    null_counts, day_count = run_in_parallel(
        daily_df.sparkSession, null_counts_df.collect, daily_df.count
    )
    valid_day_count = null_counts[0].days if null_counts else 0
    sparse_meters = {
        row.metric for row in null_counts if row.before / valid_day_count > max_missing
    }
    dropped_meters = [
        name for name in meters if name in sparse_meters or UNNAMED.matches(name)
    ]
    kept_meters = [name for name in meters if name not in dropped_meters]
    log.warning(
        "removed %d of %d days; dropped columns: %s",
        day_count - valid_day_count,
        day_count,
        dropped_meters,
    )

    meters_with_nulls = {row.metric for row in null_counts if row.after}
    medians = compute_fleet_medians(
        filled_df,
        [name for name in kept_meters if all_medians or name in meters_with_nulls],
    )
    cleaned_df = require_non_null(
        fill_constants(filled_df.drop(_WAS_MISSING, *dropped_meters), medians),
        kept_meters,
    )
    return cleaned_df, CleaningParams(
        valid_day_count,
        day_count - valid_day_count,
        kept_meters,
        dropped_meters,
        medians,
    )


def audit_imputation(daily_df: DataFrame, target: str = TARGET) -> DataFrame:
    """Count nulls before and after cleaning, and cells filled by each method, per plant and retained meter."""
    meters = get_value_columns(daily_df)

    def add_audit_columns(valid_df: DataFrame) -> DataFrame:
        return valid_df.withColumns(
            {
                "gaps": F.col(_WAS_MISSING),
                "days_before": row_number().over(date_ordered_window()) - 1,
            }
        )

    cleaned_df, params = clean_daily(daily_df, target, before_filling=add_audit_columns)
    was_missing = get(
        "gaps",
        at_position([meters.index(name) for name in params.kept_meters]).cast("int"),
    )
    missing_count = count_if(was_missing)
    leading_null_count = F.min(when(~was_missing, F.col("days_before"))).cast("long")
    return aggregate_per_column(
        cleaned_df,
        params.kept_meters,
        by=SERIES,
        keep=["gaps", "days_before"],
        day_count=count("*"),
        missing_before=missing_count,
        filled_forward=coalesce(missing_count - leading_null_count, lit(0)),
        filled_backward=coalesce(leading_null_count, lit(0)),
        filled_median=when(leading_null_count.isNull(), missing_count).otherwise(0),
        missing_after=count_if(isnull("value")),
    )


def build_day_filter_report(daily_df: DataFrame, target: str = TARGET) -> DataFrame:
    """Count, per plant, the days that pass the physical limit filter and the days rejected for each reason."""
    is_valid = is_below(target)
    return daily_df.groupBy(*SERIES).agg(
        count("*").alias("day_count"),
        count_if(is_valid).alias("kept_days"),
        count_if(~is_valid).alias("over_limit_days"),
        count_if(is_valid.isNull()).alias("null_days"),
        F.max(when(is_valid, col(target))).alias("max_kept_kw"),
    )


def _text_marker(text: Column) -> Column:
    """Map numeric strings to 1 and other strings to NaN, so both count as non-null and non-zero."""
    return when(plain_number(text).isNotNull(), 1.0).when(text.isNotNull(), math.nan)


def build_pruning_report(daily_df: DataFrame, target: str = TARGET) -> DataFrame:
    """Report whether ingestion and training would drop each plant's meters, based only on that plant's data."""
    flagged_df = coerce_numeric(daily_df, read=_text_marker).withColumn(
        "possible", is_below(target)
    )
    value = F.col("value")
    is_valid = F.col("possible")
    stats_df = aggregate_per_column(
        flagged_df.repartition(*SERIES),
        get_value_columns(daily_df),
        by=SERIES,
        keep=["possible"],
        all_zero=every(value.eqNullSafe(0)),
        null_share=count_if(value.isNull()) / count("*"),
        clean_null_share=try_divide(
            count_if(is_valid & (value.isNull() | value.isNaN())), count_if(is_valid)
        ),
    )
    too_sparse = coalesce(F.col("clean_null_share") > TRAINING_MAX_MISSING, lit(False))
    return stats_df.select(
        PLANT,
        "metric",
        "all_zero",
        "null_share",
        (F.col("all_zero") | (F.col("null_share") > INGEST_MAX_MISSING)).alias(
            "dropped_at_ingest"
        ),
        "clean_null_share",
        (too_sparse | UNNAMED.on(F.col("metric"))).alias("dropped_for_training"),
    )
