"""Read and write the plants' daily CSV exports, where each file has its own schema.

Spark's CSV reader requires a single schema for all files. Instead, each file is loaded as one row
of text and split into records and fields by regular expressions in the JVM, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    ifnull,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from meterlens.config import DATE, DAY_KEY, PLANT
from meterlens.functions.cells import plain_number
from meterlens.functions.dates import exact_date
from meterlens.session import spread
from meterlens.sources.csv_tables import DATE_HEADER
from meterlens.sources.files import scan_files

# A field is an optional quoted part and then anything up to a comma, LF or CRLF.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# A record may follow a byte-order mark and empty lines.
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"

_FILE_COLUMNS = ("file_id", "plant_id", "file_name")
# Spark's CSV writer also requires a single schema, so exports use the text writer, which produces part-*.txt files.
_FILE_GLOB = "{*.csv,part-*.txt}"


def scan_daily_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the UTF-8 CSV files at `path` into the `daily_files` schema."""
    text = make_valid_utf8(col("content").cast("string"))
    return scan_files(spark, path, _FILE_GLOB).select(
        *_FILE_COLUMNS, text.alias("csv_text")
    )


def _unquote_field(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(regexp_replace(quoted_text, '""', '"'), suffix)
    ).otherwise(field)


def _fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1),
        _unquote_field,
    )


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse each file into one row per data record, with its `header`, `fields` and `reading_date`.

    `rejection` holds the reason a record is invalid. A file with no data records yields one row with
    a null `record_no`, so it still appears in file-level reports.
    """
    records_df = spread(files_df).select(
        *_FILE_COLUMNS, regexp_extract_all("csv_text", lit(_RECORD), 1).alias("records")
    )
    data_records = posexplode_outer(F.slice("records", 2, size("records"))).alias(
        "position", "record"
    )
    rejection_reason = (
        when(col("record").isNull(), None)
        .when(col("reading_date").isNull(), "invalid date")
        .when(size("fields") > size("header"), "more fields than the header")
    )
    return (
        records_df.withColumn("header", _fields(get("records", 0)))
        .select(*_FILE_COLUMNS, "header", data_records)
        .withColumn("fields", _fields(col("record")))
        .withColumn("reading_date", exact_date(get("fields", 0)))
        .withColumns({"record_no": col("position") + 1, "rejection": rejection_reason})
        .drop("position")
    )


def valid_fields() -> Column:
    """Return `fields` for valid records, otherwise null. A filter would be pushed down and parse each record twice."""
    return when(col("rejection").isNull(), col("fields"))


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw invalid records with their source file and rejection reason."""
    return records_df.where("rejection IS NOT NULL").select(
        *_FILE_COLUMNS, "record_no", "rejection", "record"
    )


def explode_csv_cells(records_df: DataFrame) -> DataFrame:
    """Explode valid records into one row per non-empty meter field, parsing plain numbers into `cell_number`."""
    fields_df = records_df.select(
        "*", posexplode(valid_fields()).alias("position", "raw_text")
    )
    return fields_df.where("position > 0 AND raw_text != ''").select(
        "file_id",
        "record_no",
        (col("position") + 1).alias("col_no"),
        "plant_id",
        "reading_date",
        get("header", "position").alias("metric"),
        "raw_text",
        plain_number(col("raw_text")).alias("cell_number"),
    )


def write_daily_files(cells_df: DataFrame, path: str) -> None:
    """Write a long-format daily table as one CSV file per `plant_id=N` partition, each with its own header.

    `scan_daily_files` reads the output. Meters are never collected into a global list, so there is no limit on their number.
    """
    meter_key = [PLANT, "sheet", "metric"]
    column_window = Window.partitionBy(PLANT).orderBy("sheet", "metric")
    columns_df = (
        cells_df.where("metric IS NOT NULL")
        .select(meter_key)
        .distinct()
        .withColumns(
            {
                "place": row_number().over(column_window),
                "width": F.count("*").over(Window.partitionBy(PLANT)),
            }
        )
    )
    text = coalesce("cell_text", col("cell_number").cast("string"))
    readings_df = cells_df.join(columns_df, meter_key, "left").select(
        *DAY_KEY, "place", "width", text.alias("text")
    )
    # Give the header record a null date so it sorts first.
    headers_df = columns_df.select(
        PLANT, lit(None).alias(DATE), "place", "width", col("metric").alias("text")
    )
    field = when(
        isnotnull("place"), struct("place", _quote_field(col("text")).alias("text"))
    )
    records_df = (
        readings_df.unionByName(headers_df)
        .groupBy(*DAY_KEY)
        .agg(
            sort_array(collect_list(field)).alias("fields"),
            (F.max("width") - F.max("place")).alias("trailing"),
        )
    )

    def repeat_delimiter(count: Column) -> Column:
        return repeat(lit(","), count.cast("int"))

    def prepend_delimiters(cell: Column, index: Column) -> Column:
        return concat_ws(
            "",
            repeat_delimiter(
                cell["place"] - ifnull(get("fields", index - 1)["place"], lit(0))
            ),
            cell["text"],
        )

    date_field = coalesce(col(DATE).cast("string"), lit(DATE_HEADER))
    record = concat_ws(
        "",
        date_field,
        transform("fields", prepend_delimiters),
        repeat_delimiter(col("trailing")),
    )
    lines_df = (
        records_df.select(*DAY_KEY, record.alias("record"))
        .repartition(PLANT)
        .sortWithinPartitions(*DAY_KEY)
    )
    lines_df.drop(DATE).write.mode("overwrite").partitionBy(PLANT).text(path)


def _quote_field(text: Column) -> Column:
    quote = lit('"')
    return when(
        text.rlike('[",\r\n]'), concat(quote, replace(text, quote, lit('""')), quote)
    ).otherwise(text)
