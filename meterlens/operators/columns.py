"""Select, drop and reshape the columns of a wide table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    stack,
    try_divide,
)
from pyspark.sql.types import NumericType, StringType

from meterlens.config import DAY_KEY, LABEL, SPLIT, TARGET, TRAINING_MAX_MISSING
from meterlens.functions.literals import array_literal
from meterlens.functions.names import UNNAMED, NameRule
from meterlens.functions.quoting import (
    alias_columns,
    quote_identifier,
    quote_identifiers,
)


def get_value_columns(df: DataFrame, keys: Sequence[str] = DAY_KEY) -> list[str]:
    """Return the names of all non-key columns."""
    return [name for name in df.columns if name not in keys]


def numeric_columns(df: DataFrame, keys: Sequence[str] = DAY_KEY) -> list[str]:
    """Return the names of the non-key numeric columns."""
    return [
        name
        for name in get_value_columns(df, keys)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def text_columns(df: DataFrame, keys: Sequence[str] = DAY_KEY) -> list[str]:
    """Return the names of the non-key string columns."""
    return [
        name
        for name in get_value_columns(df, keys)
        if isinstance(df.schema[name].dataType, StringType)
    ]


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return array(quote_identifiers(columns)).cast("array<double>")


def null_flags(columns: Sequence[str]) -> Column:
    """Return a boolean array that flags which of the columns are null."""
    return array([isnull(name) for name in quote_identifiers(columns)])


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of `position` (the index in `columns`) and `value`."""
    return df.select(
        *quote_identifiers(keep),
        posexplode(to_double_array(columns)).alias("position", "value")
    )


def stack_variants(**variants: Column) -> Column:
    """Generate a (name, value) row for each variant. Unlike `unpivot`, this preserves the input partitioning."""
    stack_args = (arg for name, value in variants.items() for arg in (lit(name), value))
    return stack(lit(len(variants)), *stack_args)


def at_position(values: Column | Sequence[str] | Sequence[float]) -> Column:
    """Return the element of an array or list at an unpivoted row's `position`."""
    return get(
        values if isinstance(values, Column) else array_literal(values), "position"
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    **aggregations: Column
) -> DataFrame:
    """Return one row per group and numeric column (`metric`), aggregating its `value` and the `keep` columns.

    Unpivoting first makes the number of aggregate expressions independent of the column count, so
    whole-stage code generation applies to a table of any width.
    """
    aggregated_df = (
        stack_columns(df, columns, [*by, *keep])
        .groupBy(*quote_identifiers(by), "position")
        .agg(*alias_columns(aggregations))
    )
    return aggregated_df.select(
        *quote_identifiers(by), at_position(columns).alias("metric"), *aggregations
    )


def count_missing(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `day_count` and `missing_cells` per group and column (`metric`). Columns may be of any type."""
    counts_df = df.groupBy(quote_identifiers(by)).agg(
        count("*").alias("day_count"),
        array([count(name) for name in quote_identifiers(columns)]).alias("present"),
    )
    stacked_df = counts_df.select(
        *quote_identifiers(by),
        "day_count",
        posexplode_outer("present").alias("position", "present")
    )
    missing_count = (col("day_count") - col("present")).alias("missing_cells")
    return stacked_df.select(
        *quote_identifiers(by),
        at_position(columns).alias("metric"),
        "day_count",
        missing_count
    )


def select_by_name(
    df: DataFrame, rule: NameRule, first: bool = False, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Select the keys and the columns whose names match the rule, or only the first match if `first` is set."""
    matches = [name for name in get_value_columns(df, keys) if rule.matches(name)]
    return df.select(quote_identifiers([*keys, *(matches[:1] if first else matches)]))


def select_numeric(df: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    """Select the keys and the numeric columns."""
    return df.select(quote_identifiers([*keys, *numeric_columns(df, keys)]))


def drop_zero_columns(df: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    """Drop the numeric columns that are 0 in every row; a null counts as non-zero."""
    zero_flags_df = aggregate_per_column(
        df, numeric_columns(df, keys), all_zero=every(col("value").eqNullSafe(0))
    )
    return df.drop(*(row.metric for row in zero_flags_df.collect() if row.all_zero))


def drop_sparse_columns(
    df: DataFrame,
    max_missing: float = TRAINING_MAX_MISSING,
    keys: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Drop the columns whose null ratio is strictly above `max_missing`."""
    counts_df = count_missing(df, get_value_columns(df, keys))
    sparse_df = counts_df.where(try_divide("missing_cells", "day_count") > max_missing)
    return df.drop(*(row.metric for row in sparse_df.collect()))


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that had no heading in their sheet."""
    return df.drop(*filter(UNNAMED.matches, df.columns))


def select_training_columns(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str = LABEL,
    exclude: Sequence[str] = (TARGET,),
    keys: Sequence[str] = (*DAY_KEY, SPLIT),
) -> DataFrame:
    """Select keys, features and label. By default, features are all other columns except the same-day target."""
    candidates = get_value_columns(df, (*keys, label)) if features is None else features
    return df.select(
        quote_identifiers(
            [*keys, *(name for name in candidates if name not in exclude), label]
        )
    )


def align_columns(
    df: DataFrame,
    columns: Sequence[str],
    fill: float | None = 0.0,
    keys: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Select the keys and `columns` in that order, adding missing columns with the constant `fill`."""
    fill_value = lit(fill).cast("double")
    return df.select(
        *quote_identifiers(keys),
        *(
            quote_identifier(name) if name in df.columns else fill_value.alias(name)
            for name in columns
        )
    )
