"""Tree aggregation of arbitrarily large tables into small NumPy summaries."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from meterlens.functions.quoting import col

# Partition summaries are merged on the executors into at most this many per group before they are collected.
_MERGE_BUCKETS = 32
_SCHEMA = "group long, shape array<long>, summary array<double>"


def tree_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[np.ndarray], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    group: Column | None = None,
) -> dict[int, np.ndarray]:
    """Aggregate each group in one pass, without shuffling the input rows.

    `summarize` turns a batch of rows, with NaN for null, into an array whose size does not depend
    on the batch, and `merge` combines two such arrays. `group` is a low-cardinality integer
    expression, such as a month; if omitted, all rows are in group 0.
    """

    def merge_by_key(
        summaries: Iterable[tuple[int, np.ndarray]],
    ) -> dict[int, np.ndarray]:
        merged: dict[int, np.ndarray] = {}
        for key, summary in summaries:
            merged[key] = merge(merged[key], summary) if key in merged else summary
        return merged

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            group_ids, *values = (
                array.to_numpy(zero_copy_only=False) for array in batch.columns
            )
            matrix = np.column_stack(values)
            for key in np.unique(group_ids):
                yield int(key), summarize(matrix[group_ids == key])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_summaries(merge_by_key(summarize_batches(batches)))

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_summaries(merge_by_key(_deserialize_summaries(batches)))

    values = (
        col(name).cast("double").alias(f"value_{index}")
        for index, name in enumerate(columns)
    )
    rows = df.select(
        (lit(0) if group is None else group).cast("long").alias("group"), *values
    )
    partition_summaries = rows.mapInArrow(aggregate_partition, _SCHEMA).withColumn(
        "branch", spark_partition_id() % _MERGE_BUCKETS
    )
    bucket_summaries = partition_summaries.repartition("branch").mapInArrow(
        merge_bucket, _SCHEMA
    )
    return merge_by_key(_deserialize_summaries(bucket_summaries.toArrow().to_batches()))


def _serialize_summaries(summaries: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for key, summary in summaries.items():
        yield pa.record_batch(
            {
                "group": [key],
                "shape": [list(summary.shape)],
                "summary": [summary.ravel()],
            }
        )


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for key, shape, summary in zip(
            batch["group"], batch["shape"], batch["summary"]
        ):
            yield key.as_py(), summary.values.to_numpy().reshape(shape.as_py())
