"""Filtering, deduplicating and combining rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import max_by, row_number, struct, trunc

from meterlens.config import (
    DATE,
    DAY_KEY,
    DEFAULT_SPLIT,
    MONTH,
    SPLIT,
    TARGET,
    TARGET_LIMIT_KW,
    Split,
)
from meterlens.functions.quoting import alias_columns, col, quote_identifiers


def is_below(column: str = TARGET, limit: float = TARGET_LIMIT_KW) -> Column:
    """Check whether a reading is below the physical limit; null if the reading is null."""
    return col(column) < limit


def filter_below(
    df: DataFrame, column: str = TARGET, limit: float = TARGET_LIMIT_KW
) -> DataFrame:
    """Keep the rows strictly below the limit. Nulls are dropped; zeros and negatives are kept."""
    return df.where(is_below(column, limit))


def drop_incomplete_rows(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop the rows with a null in any column, or in any of `subset`."""
    return df.dropna(subset=quote_identifiers(df.columns if subset is None else subset))


def temporal_split(df: DataFrame, split: Split = DEFAULT_SPLIT) -> DataFrame:
    """Add `split_name` ('train', 'test' or 'unused') based on each row's date."""
    return df.withColumn(SPLIT, split.name_of())


def with_month(df: DataFrame) -> DataFrame:
    """Add `month_start`, the first day of the row's month."""
    return df.withColumn(MONTH, trunc(DATE, "month"))


def dedup_keep_last(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on `by`, keeping the entire row that sorts last by `order`, including its nulls.

    Map-side aggregation leaves one row per group and task before the shuffle, so groups can be any
    size. `aggregates` are computed per group; each adds a column or replaces one of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in by and name not in aggregates
    ]
    last_row = max_by(
        struct(quote_identifiers(value_columns)), struct(quote_identifiers(order))
    )
    deduplicated = df.groupBy(quote_identifiers(by)).agg(
        last_row.alias("last_row"), *alias_columns(aggregates)
    )
    return deduplicated.select(
        *quote_identifiers(by), "last_row.*", *quote_identifiers(aggregates)
    )


def union_by_name(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def left_join_columns(
    df: DataFrame, other: DataFrame, on: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Left join a DataFrame with one row per join key; unmatched rows get nulls."""
    return df.join(other, list(on), "left")


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, keeping the first `top` rows if given. Intended for small groups."""
    ranked = df.withColumn(
        name,
        row_number().over(Window.partitionBy(quote_identifiers(by)).orderBy(*order)),
    )
    return ranked if top is None else ranked.where(col(name) <= top)
