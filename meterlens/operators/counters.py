"""Check that cumulative meters are monotonically non-decreasing within each day.

The number of readings per counter and day is unbounded, so no task is required to hold them all. Sheet
rows are range-partitioned, sorted and split at batch boundaries. Each batch computes one partial
aggregate (a *segment*) per counter and day, and the few that can affect the result are merged in order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from meterlens.config import DATE, PLANT
from meterlens.functions.dates import clock_time
from meterlens.functions.names import CUMULATIVE
from meterlens.operators.closings import SHEET_KEY, with_reading_date

_SHEET_DAY_KEY = (*SHEET_KEY, DATE)
_COUNTER_DAY_KEY = (*SHEET_KEY, "heading", DATE)
_SEGMENT_SCHEMA = (
    f"{PLANT} long, file_name string, sheet string, {DATE} date, clock string, row_no int, last_row_no int, "
    "heading string, readings long, drops long, largest_drop double, peak_value double, first_value double, "
    "final_value double"
)


def find_totalizer_faults(df: DataFrame) -> DataFrame:
    """Find the days on which a cumulative meter decreased, which invalidates its closing total."""
    readings_df = with_reading_date(df).select(
        *_SHEET_DAY_KEY,
        clock_time(col("hora")).alias("clock"),
        "row_no",
        "cells.heading",
        "cells.cell_number",
    )
    # A leading hash sorts faster than string keys, and a trailing partition ID lets duplicate rows span partitions.
    keyed_df = readings_df.withColumns(
        {"day_hash": xxhash64(*_SHEET_DAY_KEY), "source": spark_partition_id()}
    )
    sort_keys = ("day_hash", *_SHEET_DAY_KEY, "clock", "row_no", "source")
    sorted_df = (
        keyed_df.dropna(subset=[DATE, "clock"])
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments_df = sorted_df.mapInArrow(_summarize_segments, _SEGMENT_SCHEMA)
    return _merge_segments(segments_df.where(CUMULATIVE.on(col("heading")))).where(
        "drops > 0"
    )


def _merge_segments(segments_df: DataFrame) -> DataFrame:
    """Merge segments per counter and day, accounting for decreases and duplicate rows at segment boundaries."""
    sort_keys = ("clock", "row_no", "readings")
    counter_window = Window.partitionBy(*_COUNTER_DAY_KEY).orderBy(*sort_keys)
    boundaries_df = segments_df.withColumns(
        {
            "seam_drop": lag("final_value").over(counter_window) - col("first_value"),
            "seam_repeats": lag("last_row_no").over(counter_window) == col("row_no"),
        }
    )
    return boundaries_df.groupBy(*_COUNTER_DAY_KEY).agg(
        (F.sum("readings") - count_if("seam_repeats")).alias("readings"),
        (F.sum("drops") + count_if(col("seam_drop") > 0)).alias("drops"),
        F.max(greatest("largest_drop", "seam_drop")).alias("largest_drop"),
        F.max("peak_value").alias("peak_value"),
        max_by("final_value", struct(*sort_keys)).alias("final_value"),
    )


def _summarize_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield segments with a decrease, plus those of each batch's first and last day, which may span batches."""
    for batch in batches:
        deduplicated = batch.filter(
            _differs_from_previous(batch, [*_SHEET_DAY_KEY, "row_no"])
        )
        day_ids = _differs_from_previous(deduplicated, _SHEET_DAY_KEY).cumsum()
        segments = _summarize_counters(deduplicated, day_ids)
        segments = segments[
            (segments["drops"] > 0) | segments["day_no"].isin(day_ids[[0, -1]])
        ]
        first_rows = deduplicated.select([*_SHEET_DAY_KEY, "clock", "row_no"]).take(
            segments["first_row"].to_numpy()
        )
        summary_columns = (
            "readings",
            "drops",
            "largest_drop",
            "peak_value",
            "first_value",
            "final_value",
        )
        yield pa.record_batch(
            {
                **dict(zip(first_rows.column_names, first_rows.columns, strict=True)),
                "last_row_no": deduplicated["row_no"].take(
                    segments["last_row"].to_numpy()
                ),
                "heading": pa.array(segments["heading"].astype(object), pa.string()),
                **{name: pa.array(segments[name]) for name in summary_columns},
            }
        )


def _summarize_counters(batch: pa.RecordBatch, day_ids: np.ndarray) -> pd.DataFrame:
    """Aggregate readings by day and heading. The batch must be sorted and deduplicated."""
    row_indices = pc.list_parent_indices(batch["heading"]).to_numpy()
    cells = pd.DataFrame(
        {
            "row": row_indices,
            "day_no": day_ids[row_indices],
            "heading": batch["heading"].flatten().dictionary_encode().to_pandas(),
            "number": batch["cell_number"].flatten().to_pandas(),
        }
    ).dropna()
    group_keys = ["day_no", "heading"]
    decrease = -cells.groupby(group_keys, observed=True)["number"].diff()
    return (
        cells.assign(fall=decrease, is_drop=decrease > 0)
        .groupby(group_keys, observed=True, as_index=False)
        .agg(
            first_row=("row", "first"),
            last_row=("row", "last"),
            readings=("number", "size"),
            drops=("is_drop", "sum"),
            largest_drop=("fall", "max"),
            peak_value=("number", "max"),
            first_value=("number", "first"),
            final_value=("number", "last"),
        )
    )


def _differs_from_previous(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
    return np.append(True, np.any(changes, axis=0))
