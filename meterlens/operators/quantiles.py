"""Column-wide quantiles.

Spark's exact `percentile` collects all of a column's values in one task. This module first uses KLL
sketches to narrow each quantile to a small value range, then sorts only the values in that range.
That takes two passes for up to 400 million rows, and one more per factor of 200. The final pass
uses exact counts, so the result is deterministic even though the sketches are randomized.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from meterlens.functions.literals import array_literal
from meterlens.operators.columns import at_position, stack_columns
from meterlens.operators.skew import group_by_merge_bucket

QUARTILES = (0.25, 0.5, 0.75)

# A sketch of this size has a normalized rank error of about 1/7,000, well within one grid step.
_SKETCH_SIZE = 8192
_GRID_STEPS = 1000
_MAX_SORTED_VALUES = 2_000_000


class Quantiles(NamedTuple):
    """A column's value count and its quantiles, in the requested order."""

    count: int
    values: tuple[float, ...]


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate doubles into a KLL sketch of bounded size."""
    return kll_sketch_agg_double(value, _SKETCH_SIZE)


def merge_quantile_sketches(
    sketch: Column | str, shares: Sequence[float] = QUARTILES
) -> Column:
    """Aggregate sketches into an array of approximate quantiles, or null if all sketches are empty."""
    merged = kll_merge_agg_double(sketch, _SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(merged, array_literal(shares))
    return when(kll_sketch_get_n_double(merged) > 0, quantiles)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float] = QUARTILES
) -> dict[str, Quantiles]:
    """Compute approximate quantiles in a single pass, omitting columns with no values."""
    buckets = group_by_merge_bucket(_stack_non_null_values(df, columns), "position")
    sketches = buckets.agg(
        F.count("*").alias("n"), quantile_sketch("value").alias("sketch")
    )
    merged = sketches.groupBy("position").agg(
        F.sum("n"), merge_quantile_sketches("sketch", shares)
    )
    return {
        columns[position]: Quantiles(count, tuple(values))
        for position, count, values in sorted(merged.collect())
    }


@dataclass(frozen=True)
class _Search:
    """Search state for one quantile: the closed range expected to contain the two values to interpolate."""

    column: str
    share: float
    count: int = 0
    low: float = -math.inf
    high: float = math.inf
    most_between: float = math.inf

    @property
    def interval(self) -> tuple[str, float, float]:
        return self.column, self.low, self.high

    @property
    def rank(self) -> float:
        """The quantile's zero-based fractional rank among the sorted values."""
        return self.share * (self.count - 1)

    def narrowed(self, sketch: Row) -> "_Search":
        """Tighten both bounds to the grid points around the quantile, with a one-step safety margin."""
        search = replace(self, count=sketch.n, most_between=0)
        if not sketch.between:
            return search
        steps_per_rank = _GRID_STEPS / sketch.between
        low_step = min(
            math.floor((math.floor(search.rank) - sketch.up_to) * steps_per_rank) - 1,
            _GRID_STEPS,
        )
        high_step = max(
            math.ceil((math.ceil(search.rank) + 1 - sketch.up_to) * steps_per_rank) + 1,
            0,
        )
        return replace(
            search,
            low=sketch.grid[low_step] if low_step >= 0 else self.low,
            high=sketch.grid[high_step] if high_step <= _GRID_STEPS else self.high,
            most_between=(min(high_step, _GRID_STEPS) - max(low_step, 0) + 1)
            / steps_per_rank,
        )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float] = QUARTILES,
    max_sorted_values: int = _MAX_SORTED_VALUES,
) -> dict[str, Quantiles]:
    """Compute exact, linearly interpolated quantiles, ignoring NaN and omitting columns with no values."""
    searches = [
        _Search(column, probability) for column in columns for probability in shares
    ]
    while any(search.most_between > max_sorted_values for search in searches):
        searches = _narrow_search_ranges(df, searches)
    if not searches:
        return {}
    by_column = {
        column: list(group)
        for column, group in groupby(searches, lambda search: search.column)
    }
    # Retry with new sketches in the extremely unlikely case that one is off by a full grid step.
    return _resolve_exact_quantiles(df, by_column) or exact_quantiles(
        df, columns, shares, max_sorted_values
    )


def _stack_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack_columns(df, columns).dropna(subset=["value"])


def _narrow_search_ranges(df: DataFrame, searches: Sequence[_Search]) -> list[_Search]:
    """Narrow each range by sketching the values strictly inside it; drop searches on columns with no values."""
    intervals = list(dict.fromkeys(search.interval for search in searches))
    columns, lows, highs = zip(*intervals)
    value = col("value")
    low = at_position(lows)
    high = at_position(highs)
    interior_value = when((value > low) & (value < high), value)
    classified = _stack_non_null_values(df, columns).select(
        "position", (value <= low).alias("is_low"), interior_value.alias("inside")
    )
    partial_sketches = group_by_merge_bucket(classified, "position").agg(
        F.count("*").alias("n"),
        count_if("is_low").alias("up_to"),
        F.count("inside").alias("between"),
        quantile_sketch("inside").alias("sketch"),
    )
    grid = merge_quantile_sketches(
        "sketch", [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
    )
    totals = (F.sum(name).alias(name) for name in ("n", "up_to", "between"))
    sketches = partial_sketches.groupBy("position").agg(*totals, grid.alias("grid"))
    by_interval = {intervals[row.position]: row for row in sketches.collect()}
    return [
        search.narrowed(by_interval[search.interval])
        for search in searches
        if search.interval in by_interval
    ]


def _resolve_exact_quantiles(
    df: DataFrame, searches: Mapping[str, Sequence[_Search]]
) -> dict[str, Quantiles] | None:
    """Compute quantiles from cumulative counts of distinct values; return None if any is outside its range.

    Out-of-range values are first clamped up to the next range, or to infinity. This leaves few
    distinct values while preserving the rank of every in-range value.
    """
    by_probability = list(
        zip(
            *(
                sorted(group, key=lambda search: search.share)
                for group in searches.values()
            )
        )
    )
    lows = [at_position([search.low for search in group]) for group in by_probability]
    highs = [at_position([search.high for search in group]) for group in by_probability]
    ranks = [
        at_position([float(search.rank) for search in group])
        for group in by_probability
    ]

    value = col("value")
    count = col("count")
    cum_count = col("through")
    clamp_exprs = (
        when(value <= high, greatest(value, low))
        for low, high in zip(lows, highs, strict=True)
    )
    clamped_value = coalesce(*clamp_exprs, lit(math.inf))
    clamped = _stack_non_null_values(df, list(searches)).withColumns(
        {"value": clamped_value, "in_place": clamped_value == value}
    )
    window = Window.partitionBy("position").orderBy("value", "in_place")
    ranked = (
        clamped.groupBy("position", "value", "in_place")
        .count()
        .withColumn("through", F.sum(count).over(window))
    )
    is_neighbour = reduce(
        or_,
        (
            (cum_count > floor(rank)) & (cum_count - count <= ceil(rank))
            for rank in ranks
        ),
    )
    neighbours = sorted(ranked.where(is_neighbour).collect())
    if not all(row.in_place for row in neighbours):
        return None

    def interpolate(position: int, rank: float) -> float:
        lower, upper = (
            next(
                row.value
                for row in neighbours
                if row.position == position and row.through > integer_rank
            )
            for integer_rank in (math.floor(rank), math.ceil(rank))
        )
        return lower + (upper - lower) * (rank % 1)

    return {
        column: Quantiles(
            group[0].count,
            tuple(interpolate(position, search.rank) for search in group),
        )
        for position, (column, group) in enumerate(searches.items())
    }
