"""DataFrame helpers shared by the corpus operators: document keys, result columns and intermediate tables."""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from meterlens.sources.workspace import new_run_dir

BATCH_BYTES = 6 << 20
# Applied while writing a table: Python tasks get small Arrow batches, and shuffle files are deleted right afterwards.
_LOW_RESOURCE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SMALL_BYTES_PER_CORE = 4 << 20


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def add_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> list[Column]:
    """Return the composite key (id and text hash) that identifies documents even when ids are null or duplicated."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def join_documents(
    docs: DataFrame, annotations: DataFrame, how: str, name: str | None = None
) -> DataFrame:
    """Join documents with annotations that are unique on `document_key`, adding them as the struct column `name`."""
    right_id_col = temp_column_name()
    right_hash_col = temp_column_name()
    left_hash_col = temp_column_name()
    keyed_annotations = annotations.select(
        col("doc_id").alias(right_id_col),
        col("text_hash").alias(right_hash_col),
        struct("*").alias(name or temp_column_name()),
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id_col)) & (
        col(left_hash_col) == col(right_hash_col)
    )
    # Hashing before the join lets Spark prune the text from the shuffle when nothing else needs it.
    hashed_docs = docs.withColumn(left_hash_col, xxhash64(text_or_empty()))
    return hashed_docs.join(keyed_annotations, join_condition, how).drop(
        right_id_col, right_hash_col, left_hash_col
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on id and text, keeping the row whose JSON representation sorts first.

    If all ids are unique, which is checked on the id column alone, no text is read or shuffled.
    """
    if docs.groupBy("doc_id").agg(count("*").alias("n")).where("n > 1").isEmpty():
        return docs
    min_row = min_by(struct("*"), to_json(struct("*")))
    return docs.groupBy(*document_key()).agg(min_row.alias("row")).select("row.*")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; return large inputs unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(cores)
        if size_bytes < cores * _SMALL_BYTES_PER_CORE
        and 0 < len(df.inputFiles()) < cores
        else df
    )


@contextmanager
def _use_low_resource_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    try:
        for name, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path, clean up its shuffle files, and read it back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing between a broadcast join and a shuffle join.
    """
    with _use_low_resource_conf(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Materialise a table that a returned result depends on, in a new directory under `spark.checkpoint.dir`."""
    return write_table(df, new_run_dir(df.sparkSession, name))


class Scratch:
    """Context manager for intermediate tables in a new directory under `spark.checkpoint.dir`, deleted on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_run_dir(spark, name)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame in the scratch directory and return the stored table."""
        return write_table(df, self.path())
