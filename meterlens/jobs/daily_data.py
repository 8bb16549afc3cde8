"""The daily table produced by ingestion and consumed by profiling, preparation and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlens.errors import NoClosingRowsError
from meterlens.operators.columns import get_value_columns
from meterlens.operators.daily_cells import (
    discover_catalog,
    compute_metric_coverage,
    pivot_cells,
)
from meterlens.operators.roles import MeterRoles
from meterlens.session import run_in_parallel, create_small_dataframe
from meterlens.sources.catalog import Meter, load_catalog
from meterlens.sources.tables import SCHEMAS, table_path
from meterlens.sources.workspace import exists, materialize, report_findings, store

DAILY_CELLS_TABLE = "daily_cells"


def infer_meter_roles(catalog: Sequence[Meter]) -> MeterRoles:
    """Infer each column's role from its spreadsheet name."""
    return MeterRoles.from_names({meter.column: meter.metric for meter in catalog})


@dataclass(frozen=True)
class DailyData:
    """A table with one row per plant and date, and the catalog that maps its columns to meters.

    After ingestion, `cells` holds every meter of every plant in long format, and `days` holds the inputs to
    the fleet's models: the area totals over all these meters, and the meters retained by cleaning.
    """

    days: DataFrame
    catalog: Sequence[Meter]
    cells: DataFrame | None = None

    @classmethod
    def publish(cls, cells: DataFrame, output_dir: str) -> "DailyData":
        """Write `plant_days` and `meters` alongside a long-format daily table, and report its `unmodelled` meters."""
        if cells.isEmpty():
            raise NoClosingRowsError("the input holds no dated daily total")
        spark = cells.sparkSession
        coverage = materialize(compute_metric_coverage(cells))
        catalog = discover_catalog(coverage.where("modelled"))
        sparse_meters = coverage.where("NOT modelled").drop("modelled")
        daily_df, *_ = run_in_parallel(
            spark,
            lambda: store(
                pivot_cells(cells, catalog), table_path(output_dir, "plant_days")
            ),
            lambda: store(
                create_small_dataframe(spark, catalog, SCHEMAS["meters"]).coalesce(1),
                table_path(output_dir, "meters"),
            ),
            lambda: report_findings(
                sparse_meters,
                f"{output_dir}/unmodelled",
                f"meters are too rare to be features and stay in {DAILY_CELLS_TABLE}",
            ),
        )
        return cls(daily_df, catalog, cells)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "DailyData":
        """Read the `plant_days` and `meters` tables from `data_dir`, plus the long-format table if it exists."""
        daily_df = spark.read.parquet(table_path(data_dir, "plant_days"))
        cells = (
            spark.read.parquet(f"{data_dir}/{DAILY_CELLS_TABLE}")
            if exists(spark, f"{data_dir}/{DAILY_CELLS_TABLE}")
            else None
        )
        return cls(
            daily_df, load_catalog(spark, data_dir, get_value_columns(daily_df)), cells
        )

    @property
    def roles(self) -> MeterRoles:
        """Each column's role, inferred from its spreadsheet name."""
        return infer_meter_roles(self.catalog)

    def with_every_meter(self) -> "DailyData":
        """Pivot `cells`, if present, to one column per meter across all plants, excluding area totals."""
        if self.cells is None:
            return self
        catalog = [
            meter for meter in discover_catalog(self.cells) if not meter.is_area_total
        ]
        return DailyData(pivot_cells(self.cells, catalog), catalog, self.cells)
