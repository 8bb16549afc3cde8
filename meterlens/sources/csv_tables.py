"""Read and write CSV with headers. Values round-trip exactly, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DATE_HEADER = "Date"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Multiline CSV is not splittable, so cap the rows per file to keep reads parallel.
ROWS_PER_FILE = 250_000


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a directory of CSV files with headers, overwriting existing output."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_table_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with headers, applying `schema` by column position."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
