"""Data quality metrics for the sheet row stream: duplicates, blank cells, error cells and arrival delay."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
)

from meterlens.config import PLANT
from meterlens.functions.cells import REPORTED_ERROR_TOKENS, has_error_token
from meterlens.functions.dates import utc_date
from meterlens.operators.closings import ROW_KEY, closing_date
from meterlens.operators.rows import union_by_name
from meterlens.sources.keyed_table import build_date_range_filter
from meterlens.sources.tables import fields
from meterlens.sources.workspace import materialize
from meterlens.streaming.base import StreamSource, IncrementalJob

_RECEIVED_DATE = "received_date"
_KEY_COLUMNS = (PLANT, _RECEIVED_DATE)
_COUNT_COLUMNS = (
    "deliveries",
    "distinct_rows",
    "blank_cells",
    "error_cells",
    "closing_rows",
)


class FeedQuality(IncrementalJob):
    """Incrementally aggregate data quality metrics per plant and UTC received date.

    Duplicates keep their original received timestamp, so deduplication only scans the batch's received dates.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        key_schema = f"{PLANT} long, {_RECEIVED_DATE} date"
        seen_schema = f"{key_schema}, file_name string, sheet string, row_no int"
        self.seen = self._table(
            "seen", seen_schema, [*ROW_KEY, _RECEIVED_DATE], _RECEIVED_DATE
        )
        quality_schema = (
            f"{key_schema}, {fields(_COUNT_COLUMNS, 'long')}, max_delay_days int"
        )
        self.quality = self._table(
            "quality", quality_schema, _KEY_COLUMNS, _RECEIVED_DATE
        )

    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return the stream of sheet rows."""
        return source("sheet_rows")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch into the stored metrics. Only the delivery count includes duplicates."""
        metrics_df = materialize(_compute_row_metrics(batch_df))
        date_filter = build_date_range_filter(metrics_df, _RECEIVED_DATE)
        new_df = self.seen.news(metrics_df, version, date_filter)
        stored_df = self.quality.read(
            version, date_filter, among=metrics_df.select(*_KEY_COLUMNS)
        )
        union_df = union_by_name(
            stored_df,
            metrics_df.select(*_KEY_COLUMNS, "deliveries"),
            new_df.drop("deliveries"),
        )
        totals_df = union_df.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_delay_days").alias("max_delay_days"),
        )
        self._advance(version, (self.seen, new_df), (self.quality, totals_df))

    def result(self) -> DataFrame:
        """Return one row of metrics for each plant and date with deliveries."""
        return self.quality.read()


def _count_cells_where(condition: Callable[[Column], Column]) -> Column:
    return coalesce(array_size(F.filter("cells", condition)), lit(0))


def _compute_row_metrics(batch_df: DataFrame) -> DataFrame:
    """Compute metrics for each distinct row. Cells are counted before grouping to avoid shuffling them."""
    dated_df = batch_df.withColumns(
        {_RECEIVED_DATE: utc_date(col("received_at")), "closed": closing_date()}
    )
    metrics_df = dated_df.select(
        *ROW_KEY,
        _RECEIVED_DATE,
        lit(1).alias("distinct_rows"),
        _count_cells_where(
            lambda cell: cell["cell_number"].isNull() & cell["cell_text"].isNull()
        ).alias("blank_cells"),
        _count_cells_where(
            lambda cell: has_error_token(cell["cell_text"], REPORTED_ERROR_TOKENS)
        ).alias("error_cells"),
        isnotnull("closed").cast("int").alias("closing_rows"),
        datediff(_RECEIVED_DATE, "closed").alias("max_delay_days"),
    )
    return metrics_df.groupBy(metrics_df.columns).agg(count("*").alias("deliveries"))
