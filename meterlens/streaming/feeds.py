"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.tables import SCHEMAS, load_table, read_table, table_path
from meterlens.sources.workspace import new_run_dir

MAX_FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3


def read_table_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of an input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def follow_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table from `data_dir`, picking up new files as they arrive."""
    return read_table_stream(spark, table_path(data_dir, table), table)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in several micro-batches to backfill a streaming job.

    A table with at least `batches` files is streamed in place. Otherwise it is first copied into smaller files.
    """
    df = load_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    if len(df.inputFiles()) < batches:
        path = new_run_dir(spark, f"replay-{table}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = read_table(spark, path, table)
    return read_table_stream(
        spark,
        path,
        table,
        min(math.ceil(len(df.inputFiles()) / batches), MAX_FILES_PER_BATCH),
    )
