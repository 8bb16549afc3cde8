"""Read whole files as rows, for non-splittable formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

SINGLE_PLANT_ID = 0


def scan_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Recursively read the files under `path` that match `glob`, one row per file.

    The columns are file_id, plant_id, file_name, modified_at and content. The plant ID is parsed
    from a `plant_id=N` directory in the file's path and defaults to `SINGLE_PLANT_ID`.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob, recursiveFileLookup=True)
        .load(path)
    )
    plant_id = regexp_extract("path", "/plant_id=(-?[0-9]+)/", 1).try_cast("long")
    return files_df.select(
        xxhash64("path").alias("file_id"),
        coalesce(plant_id, lit(SINGLE_PLANT_ID)).alias("plant_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "content",
    )
