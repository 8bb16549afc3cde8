"""Skew handling for groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from meterlens.functions.quoting import quote_identifiers
from meterlens.operators.rows import dedup_keep_last
from meterlens.sources.workspace import materialize

# Split at most this many of the largest groups, to bound the size of the broadcast lookup. Any
# other group holds less than 1/100,000 of all rows and is processed in full as a single shard.
_MAX_SPLIT_GROUPS = 100_000
_MERGE_BUCKETS = 256
# Spark skips buffering shuffle rows up to this many partitions, so let tasks grow 4x before adding more.
_UNBUFFERED_PARTITIONS = 200
_TASK_ROWS = 250_000


class Shards:
    """Key salting proportional to group size: large groups get several shards, all others get one."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], rows_per_shard: int):
        group_sizes = rows.groupBy(*keys).count().where(col("count") > rows_per_shard)
        largest = group_sizes.orderBy(desc("count"), *keys).limit(_MAX_SPLIT_GROUPS)
        shard_counts = largest.select(
            *keys, ceil(col("count") / rows_per_shard).cast("int").alias("shards")
        )
        large_groups = shard_counts.toArrow()
        self.keys = list(keys)
        self.splits_a_group = len(large_groups) > 0
        self._large_groups = rows.sparkSession.createDataFrame(
            large_groups, shard_counts.schema
        )

    def assign(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row to one `shard` of its group's `shards`, using a hash that is stable across retries."""
        return self._with_shard_count(rows).withColumn(
            "shard", pmod(xxhash64(*quote_identifiers(by)), "shards").cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every `shard` of its group."""
        return (
            self._with_shard_count(rows)
            .withColumn("shard", explode_shards())
            .drop("shards")
        )

    def join(self, rows: DataFrame, lookup: DataFrame, by: Sequence[str]) -> DataFrame:
        """Perform a salted many-to-one join of `rows` to `lookup`, which has one row per group."""
        joined = self.assign(rows, by).join(
            self.replicate(lookup), [*self.keys, "shard"]
        )
        return joined.drop("shard", "shards")

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self._large_groups), self.keys, "left").fillna(
            {"shards": 1}
        )


def explode_shards() -> Column:
    """Generate one row per shard ID, from 0 to `shards` - 1."""
    return explode(sequence(lit(0), col("shards") - 1))


def group_by_merge_bucket(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys and a bucket of input partitions, as the first stage of a two-stage merge of large sketches.

    In a single-stage merge, one task would have to fetch a key's sketch from every map task.
    """
    return rows.withColumn("branch", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "branch"
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by nearly unique keys, scaling the partition count with the row count to bound partition size."""
    num_partitions = math.ceil(rows.count() / _TASK_ROWS)
    if num_partitions <= 1:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(
            parallelism,
            min(num_partitions, _UNBUFFERED_PARTITIONS),
            math.ceil(num_partitions / 4),
        ),
        *keys,
    )


def _with_range_partition_id(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range partition the rows and add the partition ID as `range_no`.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*by, *order).withColumn("range_no", spark_partition_id())
    )


def with_previous_row(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add `previous`, a struct of the preceding row in the group; `order` must be unique within a group.

    This is `lag` for groups of any size: a group's last row in each range partition is copied into its next one.
    """
    partitioned = _with_range_partition_id(df, by, [order])
    last_rows = dedup_keep_last(partitioned, [*by, "range_no"], [order])
    next_range = lead("range_no").over(Window.partitionBy(*by).orderBy("range_no"))
    boundary_rows = last_rows.withColumns(
        {"range_no": next_range, "lent": lit(True)}
    ).where("range_no IS NOT NULL")
    combined = partitioned.withColumn("lent", lit(False)).unionByName(boundary_rows)
    values = struct([name for name in df.columns if name not in by])
    previous = lag(values).over(Window.partitionBy(*by, "range_no").orderBy(order))
    return (
        combined.withColumn("previous", previous)
        .where("NOT lent")
        .drop("range_no", "lent")
    )


def rank_in_large_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number to groups of any size, offsetting each range partition by the preceding row count."""
    partitioned = _with_range_partition_id(materialize(df), by, order)
    cum_count = F.sum("count").over(Window.partitionBy(*by).orderBy("range_no"))
    offsets = (
        partitioned.groupBy(*by, "range_no")
        .count()
        .withColumn("before", (cum_count - col("count")).cast("int"))
    )
    local_rank = row_number().over(Window.partitionBy(*by, "range_no").orderBy(*order))
    return partitioned.join(offsets, [*by, "range_no"]).select(
        *df.columns, (col("before") + local_rank).alias(name)
    )
