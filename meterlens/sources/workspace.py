"""Helpers for accessing the cluster's shared file system and writing job tables and reports."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlens.session import is_local

log = logging.getLogger(__name__)

# Write options that force a _SUCCESS marker even if the cluster has disabled them.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary directory is used. On a cluster,
    a `file:` path is assumed to be a mount shared by all nodes.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="meterlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique run path under the shared directory."""
    return f"{get_shared_dir(spark)}/meterlens/{name}-{uuid.uuid4().hex}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check whether a Spark write to `path` using `SUCCESS_MARKER_OPTIONS` completed successfully."""
    return exists(spark, f"{path}/_SUCCESS")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting existing output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage, using the shared directory to survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_json(df: DataFrame, path: str) -> None:
    """Write records as JSON Lines with UTC timestamps, overwriting existing output."""
    df.write.mode("overwrite").options(
        timeZone="UTC", ignoreNullFields=False, **SUCCESS_MARKER_OPTIONS
    ).json(path)


def report_findings(findings_df: DataFrame, path: str, description: str) -> int:
    """Write findings as JSON Lines, log a warning if there are any, and return their count."""
    observation = Observation()
    write_json(findings_df.observe(observation, F.count("*").alias("findings")), path)
    count = observation.get["findings"]
    if count:
        log.warning("%d %s; see %s", count, description, path)
    return count
