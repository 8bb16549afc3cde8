"""Read and write train and test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlens.config import SPLIT


def write_splits(df: DataFrame, path: str) -> None:
    """Write the dataset partitioned by split, overwriting all existing partitions.

    Features and label are stored in the same row as their plant and date, so they stay aligned.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        SPLIT
    ).parquet(path)


def load_split(spark: SparkSession, path: str, split_name: str) -> DataFrame:
    """Load one split, using partition pruning to skip the others."""
    return spark.read.parquet(path).where(col(SPLIT) == split_name)
