"""The meter catalog, which maps each daily table column to its source sheet and heading."""

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlens.functions.names import AREA_TOTALS
from meterlens.sources.tables import METERS, load_table

# Sentinel for metrics with no source sheet, such as computed totals.
NO_SHEET = ""


class Meter(NamedTuple):
    """A daily table column and its source sheet and heading."""

    column: str
    sheet: str
    heading: str

    @property
    def metric(self) -> str:
        """The meter's heading, prefixed with its sheet name if it has one."""
        return (
            self.heading if self.sheet == NO_SHEET else f"{self.sheet}_{self.heading}"
        )

    @property
    def is_area_total(self) -> bool:
        """Whether this entry is the computed sum of an area's energy meters."""
        return self.sheet == NO_SHEET and self.heading in AREA_TOTALS

    @classmethod
    def named(cls, sheet: str, metric: str) -> "Meter":
        """Create a meter with a sanitized column name derived only from its exact sheet and heading.

        Stable names let saved models resolve their inputs when other meters are added or removed. The
        hash suffix prevents collisions between names that differ only in case or punctuation.
        """
        meter = cls(
            metric.lower(), sheet, metric.removeprefix(f"{sheet}_") if sheet else metric
        )
        digest = hashlib.sha256(f"{sheet}\0{meter.heading}".encode()).hexdigest()[:10]
        column = "_".join(["m", *re.findall("[a-z0-9]+", meter.column), digest])
        return meter if meter.is_area_total else meter._replace(column=column)


def read_catalog(meters_df: DataFrame) -> list[Meter]:
    """Collect a `meters` table, listing standard meters in schema order, then the rest by sheet and name."""
    column_order = {name: index for index, name in enumerate(METERS)}
    catalog = [
        Meter(*row)
        for row in meters_df.select("meter_column", "sheet", "heading")
        .distinct()
        .collect()
    ]
    return sorted(
        catalog,
        key=lambda meter: (
            column_order.get(meter.column, len(column_order)),
            meter.sheet,
            meter.metric,
        ),
    )


def load_catalog(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> list[Meter]:
    """Load the catalog from `data_dir`. If `columns` is given, return only those entries, in that order."""
    meters_by_column = {
        meter.column: meter
        for meter in read_catalog(load_table(spark, data_dir, "meters"))
    }
    return [
        meters_by_column[name]
        for name in (meters_by_column if columns is None else columns)
    ]
