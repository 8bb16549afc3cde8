"""Window operators for daily time series.

Every function expects at most one row per `keys` and date, so window size is bounded by the date range.
They all use the same partitioning, so chaining them requires only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    datediff,
    desc,
    first,
    lag,
    last,
    lead,
    unix_date,
    when,
)

from meterlens.config import DATE, LABEL, LAGS, ROLLING_WINDOWS, SERIES, TARGET
from meterlens.functions.quoting import col, quote_identifier, quote_identifiers
from meterlens.operators.rows import is_below


def date_ordered_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(quote_identifiers(keys)).orderBy(DATE)


def expanding_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window over the entire series, ordered by date."""
    # With a range frame all columns share one pass; with a row frame, first() makes one pass per column.
    return date_ordered_window(keys).rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def calendar_range_window(
    start: int, end: int, keys: Sequence[str] = SERIES
) -> WindowSpec:
    """Return a window over the rows dated `start` to `end` days after the current row."""
    return (
        Window.partitionBy(quote_identifiers(keys))
        .orderBy(unix_date(DATE))
        .rangeBetween(start, end)
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Fill nulls with the previous non-null value, with no limit on gap length."""
    window = expanding_window(keys)
    return df.withColumns(
        {
            name: last(quote_identifier(name), ignorenulls=True).over(window)
            for name in columns
        }
    )


def backward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Fill nulls with the next non-null value.

    Sorts by descending date because Spark would rescan a forward-looking frame for every row.
    """
    descending_window = Window.partitionBy(quote_identifiers(keys)).orderBy(desc(DATE))
    window = descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: last(quote_identifier(name), ignorenulls=True).over(window)
            for name in columns
        }
    )


def fill_gaps(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Forward fill, then backward fill. One sort is enough because only leading nulls need the backward fill."""
    expanding = expanding_window(keys)
    full_series = full_series_window(keys)

    def fill_nulls(name: str) -> Column:
        return coalesce(
            last(name, ignorenulls=True).over(expanding),
            first(name, ignorenulls=True).over(full_series),
        )

    return df.withColumns(
        {name: fill_nulls(quote_identifier(name)) for name in columns}
    )


def _shift(column: str, offset: int, keys: Sequence[str], calendar: bool) -> Column:
    """Return the value `offset` rows (or calendar days) later, or earlier if `offset` is negative."""
    if calendar:
        return F.max(col(column)).over(calendar_range_window(offset, offset, keys))
    return (lead if offset > 0 else lag)(col(column), abs(offset)).over(
        date_ordered_window(keys)
    )


def with_lag_features(
    df: DataFrame,
    column: str = TARGET,
    lags: Sequence[int] = LAGS,
    keys: Sequence[str] = SERIES,
    calendar: bool = False,
) -> DataFrame:
    """Add `lag_n`, the value n rows earlier; with `calendar`, exactly n days earlier or null."""
    return df.withColumns(
        {f"lag_{n}": _shift(column, -n, keys, calendar) for n in lags}
    )


def with_rolling_means(
    df: DataFrame,
    column: str = TARGET,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
    keys: Sequence[str] = SERIES,
    calendar: bool = False,
) -> DataFrame:
    """Add `rolling_n`, the mean of the n rows (or days) ending at the current row; null unless all n are non-null."""

    def rolling_mean(n: int) -> Column:
        window = (
            calendar_range_window(1 - n, 0, keys)
            if calendar
            else date_ordered_window(keys).rowsBetween(1 - n, 0)
        )
        return when(count(col(column)).over(window) == n, avg(col(column)).over(window))

    return df.withColumns({f"rolling_{n}": rolling_mean(n) for n in window_sizes})


def next_day_target(
    df: DataFrame,
    column: str = TARGET,
    label: str = LABEL,
    horizon: int = 1,
    keys: Sequence[str] = SERIES,
    calendar: bool = False,
) -> DataFrame:
    """Add the label: the value `horizon` rows later; with `calendar`, exactly that many days later or null."""
    return df.withColumn(label, _shift(column, horizon, keys, calendar))


def build_trend_series(
    df: DataFrame, column: str = TARGET, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return a date-ordered series for trend charts, numbered both including and excluding invalid readings."""
    is_valid = is_below(column)
    # Range partitioning by series key satisfies both the window and the final sort, so there is one shuffle.
    partitioned = df.select(*keys, DATE, col(column)).repartitionByRange(*keys)
    numbered = partitioned.withColumns(
        {
            "day_no": count("*").over(expanding_window(keys)),
            "kept_no": when(is_valid, count_if(is_valid).over(expanding_window(keys))),
            "days_since_previous": datediff(
                DATE, lag(DATE).over(date_ordered_window(keys))
            ),
        }
    )
    return numbered.orderBy(*keys, DATE)
