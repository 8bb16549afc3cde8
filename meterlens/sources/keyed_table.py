"""Upserts on plain Parquet, for clusters without a transactional table format."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterlens.functions.quoting import quote_identifiers
from meterlens.operators.rows import dedup_keep_last
from meterlens.session import create_small_dataframe
from meterlens.sources.workspace import SUCCESS_MARKER_OPTIONS, list_dir, is_complete

# Every 8th version compacts the previous 7, every 64th the previous 63, and so on.
_COMPACTION_INTERVAL = 8
_MAX_DATE_RANGES = 16
_NUM_BUCKETS = 32


def _count_upserts_in_version(version: int) -> int:
    """Return the number of upserts stored in this version's directory."""
    num_upserts = 1
    while version % (num_upserts * _COMPACTION_INTERVAL) == 0:
        num_upserts *= _COMPACTION_INTERVAL
    return num_upserts


def _get_covering_versions(base_version: int, version: int) -> Iterator[int]:
    """Yield the minimal set of versions containing all upserts in (base_version, version], newest first."""
    while version > base_version:
        yield version
        version -= _count_upserts_in_version(version)


def build_date_range_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate that covers all values of `date_col` in `df` with a bounded number of ranges.

    Range predicates enable Parquet data skipping. If there are too many ranges, the closest ones are merged.
    """
    dates = df.agg(sort_array(collect_set(date_col))).first()[0]
    if not dates:
        return lit(False)
    day_diffs = {
        i: (curr - prev).days for i, (prev, curr) in enumerate(pairwise(dates), 1)
    }
    gap_indices = sorted(
        (i for i, days in day_diffs.items() if days > 1),
        key=day_diffs.get,
        reverse=True,
    )
    index_ranges = pairwise(
        [0, *sorted(gap_indices[: _MAX_DATE_RANGES - 1]), len(dates)]
    )
    return reduce(
        or_,
        (
            col(date_col).between(dates[start], dates[end - 1])
            for start, end in index_ranges
        ),
    )


def _null_safe_join_conditions(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> list[Column]:
    """Build null-safe equality conditions on the join keys of two aliased DataFrames."""
    return [
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in keys
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer Parquet table with one current row per key.

    An upsert writes only the changed rows to a new `version=N` directory, and a read returns the
    latest row per key. A version is visible once its write is committed and is immutable afterwards,
    so an interrupted write leaves the previous version readable. `sorted_by` names a date column to
    sort files by, so lookups of recent dates can skip data using Parquet statistics. `bucketed_by`
    names a key column to hash-partition by, so lookups of a few keys can prune the other buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    sorted_by: str | None = None
    bucketed_by: str | None = None

    def in_buckets_of(self, df: DataFrame) -> Column:
        """Build a partition filter for the buckets that the rows of `df` hash to."""
        return col("bucket").isin(df.agg(collect_set(self._bucket())).first()[0])

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        dir_names = [
            name
            for name in list_dir(self.spark, self.path)
            if name.startswith("version=")
        ]
        versions = sorted(
            (int(name.removeprefix("version=")) for name in dir_names), reverse=True
        )
        return next(
            (
                version
                for version in versions
                if is_complete(self.spark, self._folder(version))
            ),
            0,
        )

    def read(
        self,
        version: int | None = None,
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest.

        `where` is a predicate on key columns and `among` is a DataFrame of keys to look up.
        Superseded rows are removed with an anti join, so a large table with few changes since
        its last compaction is read without a shuffle.
        """
        versions = list(
            _get_covering_versions(0, self.version() if version is None else version)
        )
        df = self._scan(versions, where).alias("stored")
        if among is not None:
            df = df.join(
                among.distinct().alias("wanted"),
                _null_safe_join_conditions(among.columns, "stored", "wanted"),
                "left_semi",
            )
        if len(versions) > 1:
            is_superseded = [
                *_null_safe_join_conditions(self.keys, "stored", "changed"),
                col("stored.version") < col("changed.version"),
            ]
            df = df.join(
                self._scan(versions[:-1], where).alias("changed"),
                is_superseded,
                "left_anti",
            )
        return self._in_table_order(df)

    def news(
        self, df: DataFrame, version: int, where: Column, later_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows whose key is absent at `version`, or that sort after the stored row by `later_by`.

        Only stored rows matching `where` are compared.
        """
        join_conditions = _null_safe_join_conditions(self.keys, "stored", "arrived")
        if later_by:
            stored_order, incoming_order = (
                struct([f"{alias}.{name}" for name in later_by])
                for alias in ("stored", "arrived")
            )
            join_conditions.append(stored_order >= incoming_order)
        history_df = self._scan(list(_get_covering_versions(0, version)), where)
        return df.alias("arrived").join(
            history_df.alias("stored"), join_conditions, "left_anti"
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, which must be unique by key.

        Callers that may retry, such as streaming jobs, should pass `version` to make the write
        idempotent: an already committed version is left unchanged.
        """
        if version is None:
            version = self.version() + 1
        elif is_complete(self.spark, self._folder(version)):
            return
        df = self._in_table_order(df)
        if versions_to_compact := list(
            _get_covering_versions(
                version - _count_upserts_in_version(version), version - 1
            )
        ):
            combined_df = df.withColumn("version", lit(version)).unionByName(
                self._scan(versions_to_compact)
            )
            df = self._in_table_order(
                dedup_keep_last(combined_df, self.keys, ["version"])
            )
        partition_cols = ["bucket"] if self.bucketed_by else []
        if self.bucketed_by:
            df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, self.sorted_by)
        df.write.mode("overwrite").partitionBy(partition_cols).options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(self._folder(version))

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.bucketed_by), lit(_NUM_BUCKETS)).cast("int")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _scan(self, versions: Sequence[int], where: Column | None = None) -> DataFrame:
        schema = f"{self.schema}, version int" + (
            ", bucket int" if self.bucketed_by else ""
        )
        if not versions:
            return create_small_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )
        return df if where is None else df.where(where)

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return df.select(quote_identifiers(StructType.fromDDL(self.schema).names))
