"""Incrementally update a stored daily table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    nvl2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from meterlens.config import DATE, DAY_KEY, PLANT
from meterlens.functions.quoting import quote_identifiers
from meterlens.operators.cleaning import coerce_numeric
from meterlens.operators.closings import (
    FILE_PRECEDENCE,
    ROW_KEY,
    area_share,
    filter_catalog_sheets,
    deduplicate_closings,
    find_undated_closing_rows,
    pivot_closings,
)
from meterlens.session import run_in_parallel
from meterlens.sources.catalog import Meter
from meterlens.sources.keyed_table import KeyedTable, build_date_range_filter
from meterlens.sources.tables import SCHEMAS, fields
from meterlens.sources.workspace import materialize

_CLOSED_BY_TYPE = (
    "map<string, struct<file_name: string, row_no: int, area_shares: array<double>>>"
)


class DailyTable:
    """A stored daily table that supports upserts.

    Each day tracks the source file and row number of each sheet's closing row, which makes merges
    idempotent and order-independent. It also tracks each row's contribution to the catalog's area
    totals, so those totals reflect the merged sheets rather than the seed data.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: Sequence[Meter]):
        self.catalog = catalog
        self.meters = quote_identifiers(meter.column for meter in catalog)
        schema = f"{PLANT} long, {DATE} date, {fields(self.meters, 'double')}, seeded boolean, closed_by {_CLOSED_BY_TYPE}"
        self.days = KeyedTable(
            spark, f"{folder}/days", schema, DAY_KEY, sorted_by=DATE, bucketed_by=PLANT
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["sheet_rows"], ROW_KEY
        )

    def seed(self, days: DataFrame) -> None:
        """Write an existing daily table as version 1, unless that version already exists."""
        lineage_columns = {
            "seeded": lit(True),
            "closed_by": lit(None).cast(_CLOSED_BY_TYPE),
        }
        self.days.upsert(coerce_numeric(days).withColumns(lineage_columns), version=1)

    def merge(self, rows: DataFrame) -> None:
        """Upsert the closing readings from the given sheet rows, writing only the days that change."""
        undated = find_undated_closing_rows(filter_catalog_sheets(rows, self.catalog))
        run_in_parallel(
            rows.sparkSession,
            lambda: self.quarantine.upsert(undated.distinct()),
            lambda: self.days.upsert(self.changed_days(rows)),
        )

    def read(self) -> DataFrame:
        """Return the current table, with each day's `merge_action` relative to the seed data."""
        action = (
            when(~col("seeded"), "inserted")
            .when(isnull("closed_by"), "kept")
            .otherwise("updated")
        )
        return self.days.read().select(
            *DAY_KEY, *self.meters, action.alias("merge_action")
        )

    def changed_days(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Return the new state of each day where `rows` add or supersede a sheet's closing row as of `version`."""
        closings = deduplicate_closings(filter_catalog_sheets(rows, self.catalog))
        totals = [meter for meter in self.catalog if meter.is_area_total]
        shares = (
            array(*map(area_share, totals)).cast("array<double>").alias("area_shares")
        )
        sources = map_from_entries(
            collect_list(struct("sheet", struct(*FILE_PRECEDENCE, shares)))
        )
        incoming = materialize(
            pivot_closings(
                closings.repartition(*DAY_KEY), self.catalog, closed_by=sources
            )
        )
        existing = self.days.read(version, build_date_range_filter(incoming, DATE))
        joined = incoming.alias("new").join(
            existing.alias("old"), list(DAY_KEY), "left"
        )

        previous = col("old.closed_by")
        updates = col("won")
        updates_expr = map_filter(
            "new.closed_by",
            lambda sheet, source: previous[sheet].isNull() | (source > previous[sheet]),
        )
        closed_by = coalesce(
            map_zip_with(updates, previous, lambda _, new, old: coalesce(new, old)),
            updates,
        )
        update_by_sheet = {
            sheet: updates[sheet] for sheet in {meter.sheet for meter in self.catalog}
        }

        def merge_reading(meter: Meter, name: str) -> Column:
            if not meter.is_area_total:
                return nvl2(
                    update_by_sheet[meter.sheet], f"new.{name}", f"old.{name}"
                ).alias(meter.column)
            sheet_shares = transform(
                map_values(closed_by),
                lambda source: source["area_shares"][totals.index(meter)],
            )
            return aggregate(
                sort_array(sheet_shares), lit(0.0), lambda acc, x: acc + x
            ).alias(meter.column)

        readings = map(merge_reading, self.catalog, self.meters)
        changed = joined.withColumn("won", updates_expr).where(size(updates) > 0)
        seeded = coalesce("seeded", lit(False)).alias("seeded")
        return changed.select(*DAY_KEY, *readings, seeded, closed_by.alias("closed_by"))
