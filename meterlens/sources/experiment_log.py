"""The append-only CSV log of model trials."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, make_timestamp, sort_array

from meterlens.functions.dates import utc_date
from meterlens.session import create_small_dataframe
from meterlens.sources.csv_tables import CSV_OPTIONS, ROWS_PER_FILE, read_table_csv
from meterlens.sources.tables import SCHEMAS
from meterlens.sources.workspace import exists, materialize

_SCHEMA = SCHEMAS["experiment_log"]


class Trial(NamedTuple):
    """Hyperparameters and holdout metrics for one model trained on all plants."""

    model_name: str
    params: Mapping[str, Any]
    mae: float | None
    rmse: float | None
    r2: float | None


def filter_runs_by_year(runs_df: DataFrame, year: int) -> DataFrame:
    """Filter runs to one UTC year. A timestamp range allows Parquet predicate pushdown; a computed year does not."""
    start, end = (
        make_timestamp(*map(lit, (boundary_year, 1, 1, 0, 0, 0, "UTC")))
        for boundary_year in (year, year + 1)
    )
    return runs_df.where((col("logged_at") >= start) & (col("logged_at") < end))


def append_runs(runs_df: DataFrame, path: str) -> None:
    """Append runs that are not already in the log, one year at a time in ascending order.

    The log is partitioned by UTC year, and a redelivered run keeps its timestamp, so deduplication
    only needs to check the target partition. Existing files are never modified.
    """
    spark = runs_df.sparkSession
    years = runs_df.agg(
        sort_array(collect_set(F.year(utc_date(col("logged_at")))))
    ).first()[0]
    for year in years:
        partition_path = f"{path}/year={year}"
        new_runs_df = filter_runs_by_year(runs_df, year).dropDuplicates(["run_id"])
        if exists(spark, partition_path):
            new_runs_df = materialize(
                new_runs_df.join(
                    read_table_csv(spark, partition_path, _SCHEMA),
                    "run_id",
                    "left_anti",
                )
            )
            if new_runs_df.isEmpty():
                continue
        new_runs_df.write.mode("append").options(
            **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        ).csv(partition_path)


def log_experiments(spark: SparkSession, trials: Iterable[Trial], path: str) -> None:
    """Log completed trials with new run IDs and the current timestamp."""
    now = datetime.now(UTC)
    runs = [
        (uuid.uuid4().int >> 65, None, name, str(dict(params)), mae, rmse, r2, now)
        for name, params, mae, rmse, r2 in trials
    ]
    append_runs(create_small_dataframe(spark, runs, _SCHEMA), path)


def read_experiment_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all logged runs, or return an empty DataFrame if the log does not exist."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], _SCHEMA)
    return read_table_csv(spark, path, _SCHEMA).drop("year")
