"""Pearson correlations over pairwise-complete observations.

Rows are never exploded into meter pairs. Pairwise sums are computed with matrix products within each task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    collect_list,
    element_at,
    greatest,
    isnotnull,
    least,
    struct,
    unix_date,
    when,
)

from meterlens.config import DATE, DAY_KEY, PLANT, SERIES, TARGET
from meterlens.functions.literals import array_literal
from meterlens.functions.quoting import col
from meterlens.functions.stats import pearson
from meterlens.operators.closings import METER_KEY
from meterlens.operators.columns import to_double_array, aggregate_per_column
from meterlens.operators.rows import drop_incomplete_rows, is_below, rank_within
from meterlens.operators.skew import Shards, explode_shards
from meterlens.operators.summaries import tree_aggregate
from meterlens.session import create_small_dataframe
from meterlens.sources.workspace import materialize

TOP_CORRELATIONS = 15

_METERS_PER_BLOCK = 128
_METER_PAIR_SCHEMA = (
    f"{PLANT} long, sheet_a string, heading_a string, sheet_b string, heading_b string, "
    "pair_count long, pearson_r double"
)
# A sum of squares that shrinks below this fraction when centered indicates catastrophic cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4


def _compute_shifted_sums(
    values: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Shift each column by its upper median, then sum values and squares over each `other` column's non-NaN rows."""
    valid_mask = ~np.isnan(values)
    shift = np.nan_to_num(
        np.sort(values, axis=0)[valid_mask.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    shifted = np.where(valid_mask, values - shift, 0.0)
    other_mask = (~np.isnan(other)).astype(float)
    return shift, shifted, shifted.T @ other_mask, np.square(shifted).T @ other_mask


def compute_pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each column pair's count, two means, two centered sums of squares and centered sum of cross products.

    NaN marks a missing value. If a column is constant over a pair's complete rows, its mean is exactly
    that constant and its sum of squares is exactly 0.
    """
    shift_a, a, sum_a, sum_sq_a = _compute_shifted_sums(left, right)
    shift_b, b, sum_b, sum_sq_b = _compute_shifted_sums(right, left)
    sum_b, sum_sq_b = sum_b.T, sum_sq_b.T
    count = (~np.isnan(left)).T.astype(float) @ (~np.isnan(right)).astype(float)
    mean_a = sum_a / np.maximum(count, 1)
    mean_b = sum_b / np.maximum(count, 1)
    m2_a = sum_sq_a - sum_a * mean_a
    m2_b = sum_sq_b - sum_b * mean_b
    moments = np.stack(
        [
            count,
            mean_a + shift_a[:, None],
            mean_b + shift_b,
            m2_a,
            m2_b,
            a.T @ b - sum_a * mean_b,
        ]
    )
    for i, j in np.argwhere(
        (m2_a < _CANCELLATION_THRESHOLD * sum_sq_a)
        | (m2_b < _CANCELLATION_THRESHOLD * sum_sq_b)
    ):
        complete_mask = ~np.isnan(left[:, i] + right[:, j])
        (pair_mean_a, x), (pair_mean_b, y) = _center_values(
            left[complete_mask, i]
        ), _center_values(right[complete_mask, j])
        moments[1:, i, j] = pair_mean_a, pair_mean_b, x @ x, y @ y, x @ y
    return moments


def _center_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    mean = values[0] + (values - values[0]).mean()
    return mean, values - mean


def merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    count = first[0] + second[0]
    weight = second[0] / np.maximum(count, 1)
    means = np.where(first[0] > 0, first[1:3], second[1:3])
    delta_a, delta_b = deltas = second[1:3] - means
    correction = (
        np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
        * first[0]
        * weight
    )
    return np.concatenate(
        [count[None], means + deltas * weight, first[3:] + second[3:] + correction]
    )


def _pearson_from_moments(moments: np.ndarray) -> np.ndarray:
    """Compute Pearson's r from moments, returning NaN where either column is constant."""
    scale = np.sqrt(moments[3]) * np.sqrt(moments[4])
    return np.clip(
        np.divide(moments[5], scale, out=np.full_like(scale, np.nan), where=scale > 0),
        -1,
        1,
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the whole table's correlation matrix in one pass, with one row per ordered pair of numeric columns."""
    moments_by_group = tree_aggregate(
        df, columns, lambda batch: compute_pairwise_moments(batch, batch), merge_moments
    )
    moments = moments_by_group.get(0, np.zeros((6, len(columns), len(columns))))
    r = _pearson_from_moments(moments)

    def get_coefficient(i: int, j: int) -> float | None:
        if np.isnan(r[i, j]):
            return None
        return 1.0 if i == j else r[min(i, j), max(i, j)]

    pairs = [
        (a, b, int(moments[0, i, j]), get_coefficient(i, j))
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    return create_small_dataframe(
        df.sparkSession,
        pairs,
        "metric_a string, metric_b string, pair_count long, pearson_r double",
    )


def correlate_meters(
    values_df: DataFrame, meters_per_block: int = _METERS_PER_BLOCK
) -> DataFrame:
    """Correlate each pair of a plant's meters that share at least two dates, given daily values in long format.

    The number of meters per plant is unbounded, so they are sharded into blocks. Each pair of blocks
    is one tile of the plant's correlation matrix and is processed within a single task.
    """
    reading = struct(unix_date(DATE).alias("day"), "value")
    series_df = materialize(
        values_df.groupBy(*METER_KEY).agg(collect_list(reading).alias("days"))
    )
    blocks_df = Shards(series_df, [PLANT], meters_per_block).assign(
        series_df, METER_KEY
    )
    tiles_df = blocks_df.withColumn("partner", explode_shards()).withColumns(
        {"block_a": least("shard", "partner"), "block_b": greatest("shard", "partner")}
    )
    return tiles_df.groupBy(PLANT, "block_a", "block_b").applyInArrow(
        _correlate_tile, _METER_PAIR_SCHEMA
    )


def _correlate_tile(key: tuple[pa.Scalar, ...], meters: pa.Table) -> pa.Table:
    _, block_a, block_b = (part.as_py() for part in key)
    meters = meters.sort_by([("sheet", "ascending"), ("heading", "ascending")])
    series = meters["days"].combine_chunks()
    days, values = (field.to_numpy() for field in series.flatten().flatten())
    unique_days, day_indices = np.unique(days, return_inverse=True)
    matrix = np.full((len(unique_days), len(meters)), np.nan)
    matrix[day_indices, pc.list_parent_indices(series).to_numpy()] = values

    left, right = (
        np.flatnonzero(meters["shard"].to_numpy() == block)
        for block in (block_a, block_b)
    )
    moments = compute_pairwise_moments(matrix[:, left], matrix[:, right])
    has_min_observations = moments[0] >= 2
    i, j = np.nonzero(
        np.triu(has_min_observations, 1) if block_a == block_b else has_min_observations
    )
    indices_a = np.minimum(left[i], right[j])
    indices_b = np.maximum(left[i], right[j])
    return pa.table(
        {
            PLANT: meters[PLANT].take(indices_a),
            "sheet_a": meters["sheet"].take(indices_a),
            "heading_a": meters["heading"].take(indices_a),
            "sheet_b": meters["sheet"].take(indices_b),
            "heading_b": meters["heading"].take(indices_b),
            "pair_count": moments[0, i, j].astype(np.int64),
            "pearson_r": pa.array(
                _pearson_from_moments(moments)[i, j], from_pandas=True
            ),
        }
    )


def weekday_correlation(
    df: DataFrame, column: str = TARGET, by: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the correlation between a column and the weekday number for each series."""
    value = col(column)
    weekday = F.weekday(DATE).cast("double")
    return df.groupBy(*by).agg(
        F.count(value).alias("pair_count"), pearson(value, weekday).alias("pearson_r")
    )


def _repartition_with_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with a null target and repartition by plant.

    Shuffling wide rows moves far fewer bytes than shuffling partial aggregates for each of their cells.
    """
    return df.where(col(target).isNotNull()).repartition(*SERIES)


def top_correlations(
    df: DataFrame,
    columns: Sequence[str],
    target: str = TARGET,
    top: int = TOP_CORRELATIONS,
) -> DataFrame:
    """Return each plant's top columns, ranked by absolute correlation with the target."""
    correlations_df = aggregate_per_column(
        _repartition_with_target(df, target),
        [name for name in columns if name != target],
        by=SERIES,
        keep=[DATE, target],
        pair_count=F.count(when(isnotnull("value"), F.col(DATE))),
        pearson_r=pearson(F.col("value"), col(target)),
    )
    # Round to nine decimals so that ties are broken by metric name rather than floating-point error.
    sort_keys = [F.round(F.abs("pearson_r"), 9).desc(), "metric"]
    ranked_df = rank_within(
        correlations_df.where("pair_count >= 2 AND pearson_r IS NOT NULL"),
        SERIES,
        sort_keys,
        "corr_rank",
        top,
    )
    return ranked_df.select(*SERIES, "metric", "corr_rank", "pair_count", "pearson_r")


def top_driver_pairs(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Return the daily values of the target and each plant's most correlated column, for a scatter plot.

    Both sides of the join read the same columns from the same shuffle, so Spark reuses the exchange.
    """
    position = array_position(array_literal(columns), F.col("metric")).cast("int")
    top_driver_df = top_correlations(df, columns, target, top=1).select(
        *SERIES, "metric", position.alias("place")
    )
    value = element_at(to_double_array(columns), F.col("place"))
    pairs_df = (
        _repartition_with_target(df, target)
        .join(top_driver_df, list(SERIES))
        .select(
            *DAY_KEY,
            "metric",
            value.alias("driver_value"),
            col(target),
            is_below(target).alias("below_limit"),
        )
    )
    return drop_incomplete_rows(pairs_df)
