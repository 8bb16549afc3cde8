"""Lag and rolling features that are recomputed when data arrives late."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterlens.config import (
    DATE,
    DAY_KEY,
    HISTORY_ROWS,
    LABEL,
    LAGS,
    PLANT,
    ROLLING_WINDOWS,
    TARGET,
)
from meterlens.operators.features import history_features
from meterlens.operators.rows import filter_below
from meterlens.operators.series import next_day_target
from meterlens.sources.tables import fields
from meterlens.sources.workspace import materialize
from meterlens.streaming.base import StreamSource, IncrementalJob

_VALUE_COLUMNS = (
    TARGET,
    *(f"lag_{n}" for n in LAGS),
    *(f"rolling_{n}" for n in ROLLING_WINDOWS),
    LABEL,
)
_STATE_SCHEMA = "days array<int>, readings array<double>"
_CONTEXT_SCHEMA = f"{PLANT} long, day int, {TARGET} double, revised boolean"
_LOOKBACK_ROWS = HISTORY_ROWS - 1


class RollingFeatures(IncrementalJob):
    """Maintains lags, rolling means and labels for each plant's refrigeration series.

    Feature windows are row-based, so no fixed date range bounds the rows a late reading affects. Each plant's
    raw series (12 bytes per day) is therefore kept as keyed state, and stored features are never read back.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{PLANT} long, {DATE} date, {fields(_VALUE_COLUMNS, 'double')}"
        self.features = self._table("features", schema, DAY_KEY)

    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return a stream of the days affected by new daily totals, plus the context rows their features need."""
        readings_df = filter_below(source("plant_days")).select(
            PLANT, unix_date(DATE).alias("day"), TARGET
        )
        return readings_df.groupBy(PLANT).applyInPandasWithState(
            _update_series_state,
            _CONTEXT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Recompute and upsert the features of the affected days."""
        # Force evaluation: state is only saved when the batch is computed, which replaying a committed batch would skip.
        days_df = materialize(batch_df).withColumn(DATE, date_from_unix_date("day"))
        self._advance(
            version,
            (
                self.features,
                next_day_target(history_features(days_df)).where("revised"),
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per plant and date with a plausible reading."""
        return self.features.read()


def _update_series_state(
    key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a plant's new readings into its state, and emit the affected rows with their context rows."""
    new_readings = {
        day: reading
        for batch in batches
        for day, reading in zip(batch["day"], batch[TARGET])
    }
    existing_readings = dict(zip(*state.get)) if state.exists else {}
    days, readings = map(list, zip(*sorted((existing_readings | new_readings).items())))
    state.update((days, readings))

    # A new reading affects the previous row's label and the following rows' lags and rolling means.
    revised_mask = _dilate_mask(
        np.isin(days, list(new_readings)), before=1, after=_LOOKBACK_ROWS
    )
    context_mask = _dilate_mask(revised_mask, before=_LOOKBACK_ROWS, after=1)
    yield pd.DataFrame(
        {PLANT: key[0], "day": days, TARGET: readings, "revised": revised_mask}
    )[context_mask]


def _dilate_mask(mask: np.ndarray, before: int, after: int) -> np.ndarray:
    """Extend each True value to the `before` preceding and `after` following rows."""
    return (
        np.convolve(mask, np.ones(before + 1 + after))[before : before + len(mask)] > 0
    )
