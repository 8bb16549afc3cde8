"""Base class for incremental jobs with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlens.errors import MissingCheckpointError
from meterlens.session import run_in_parallel
from meterlens.sources.keyed_table import KeyedTable
from meterlens.sources.workspace import exists

# Maps an input table name to its streaming DataFrame.
StreamSource = Callable[[str], DataFrame]


class IncrementalJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    Micro-batch N reads version N of the tables and writes version N + 1. A batch replayed after a
    restart therefore sees the same input and state as before, and completes any unfinished writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def for_tables(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        """Create the job, loading any static tables it needs from `data_dir`."""
        return cls(spark, folder)

    @abstractmethod
    def subscribe(self, source: StreamSource) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Process a micro-batch, advancing the tables from `version` to `version + 1`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job with a trigger such as `processingTime="1 hour"`."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        # Without the checkpoint, batch IDs restart at 0 and new data would be skipped as replays of committed versions.
        if not exists(self.spark, checkpoint_dir) and not self.result().isEmpty():
            raise MissingCheckpointError(
                f"{checkpoint_dir} is missing; restore it, or backfill the job into a new folder"
            )
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", checkpoint_dir
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, keys: Sequence[str], sorted_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, sorted_by)

    def _advance(self, version: int, *upserts: tuple[KeyedTable, DataFrame]) -> None:
        run_in_parallel(
            self.spark,
            *(partial(table.upsert, df, version + 1) for table, df in upserts),
        )
