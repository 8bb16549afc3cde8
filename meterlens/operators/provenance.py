"""Checksums and lineage. Row hashes are summed, so checksums are independent of row order and partitioning."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    count_distinct,
    current_timestamp,
    format_string,
    lit,
    md5,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, StructField

from meterlens.config import (
    DATE,
    DAY_KEY,
    DEFAULT_SPLIT,
    LABEL,
    PLANT,
    SERIES,
    SPLIT,
    Split,
)
from meterlens.functions.quoting import col, quote_identifiers
from meterlens.operators.columns import (
    to_double_array,
    null_flags,
    stack_variants,
    get_value_columns,
)
from meterlens.operators.rows import temporal_split
from meterlens.session import run_in_parallel, create_small_dataframe
from meterlens.sources.workspace import write_json

_MANIFEST_SCHEMA = (
    f"{SPLIT} string, split_rule string, row_count long, plant_count long, first_date date, last_date date, "
    "feature_count int, features string, x_checksum string, y_checksum string"
)
_EMPTY_CHECKSUM = "0" * 32
_NULL_TEXT = "<null>"


def _format_decimal(value: Column) -> Column:
    """Format a double as an engine-independent string: six decimals, no exponent, no negative zero."""
    formatted = coalesce(
        value.try_cast("decimal(38, 6)").cast("string"), format_string("%.6f", value)
    )
    return when(value.isNull(), _NULL_TEXT).otherwise(formatted)


def _serialize_row(fields: Sequence[StructField]) -> Column:
    """Serialize a row as a '|'-delimited string. Consecutive fractional columns share one formatting expression."""
    parts = []
    for is_fractional, field_group in groupby(
        fields, lambda field: isinstance(field.dataType, FractionalType)
    ):
        names = [field.name for field in field_group]
        if is_fractional:
            parts.append(transform(to_double_array(names), _format_decimal))
        else:
            parts += [
                coalesce(col(name).cast("string"), lit(_NULL_TEXT)) for name in names
            ]
    return concat_ws("|", *parts)


def _exact_sum(hashes: Column) -> Column:
    return F.sum(hashes.cast("decimal(38, 0)")).cast("string")


def compute_table_fingerprint(
    daily_df: DataFrame, by: Sequence[str] = SERIES
) -> DataFrame:
    """Compute a portable content fingerprint per group by summing the first 60 bits of each row's MD5."""
    serialized = _serialize_row(
        [field for field in daily_df.schema if field.name not in by]
    )
    hashed = daily_df.select(
        *by, conv(md5(serialized).substr(1, 15), 16, 10).cast("long").alias("row_hash")
    )
    return hashed.groupBy(*by).agg(
        count("*").alias("row_count"),
        lit(len(get_value_columns(daily_df))).alias("column_count"),
        _exact_sum(F.col("row_hash")).alias("fingerprint"),
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of `columns` that is sensitive to a single-bit change in any value."""
    # xxhash64 skips nulls, so hash the null positions as well.
    hash_sum = _exact_sum(xxhash64(*quote_identifiers(columns), null_flags(columns)))
    return coalesce(md5(concat(count("*"), lit(":"), hash_sum)), lit(_EMPTY_CHECKSUM))


def lineage_manifest(
    examples: DataFrame, features: Sequence[str], split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Build a manifest of the train and test sets: split rule, shape, dates, features, and input and label checksums."""
    features = sorted(features)
    grouped = temporal_split(examples.where(split.is_used), split).groupBy(SPLIT)
    split_stats = grouped.agg(
        count("*").alias("row_count"),
        count_distinct(PLANT).alias("plant_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        checksum([*DAY_KEY, *features]).alias("x_checksum"),
        checksum([*DAY_KEY, LABEL]).alias("y_checksum"),
    )
    stats_by_split = {name: stats for name, *stats in split_stats.collect()}
    rows = []
    for name, rule in split.rules.items():
        *summary, x_checksum, y_checksum = stats_by_split.get(
            name, [0, 0, None, None, _EMPTY_CHECKSUM, _EMPTY_CHECKSUM]
        )
        rows.append(
            (
                name,
                rule,
                *summary,
                len(features),
                ",".join(features),
                x_checksum,
                y_checksum,
            )
        )
    return create_small_dataframe(examples.sparkSession, rows, _MANIFEST_SCHEMA)


def write_lineage(
    manifest: DataFrame,
    output_dir: str,
    job_name: str,
    output_paths: Sequence[str] = (),
    steps: Mapping[str, str] | None = None,
) -> None:
    """Write the manifest and job metadata to `lineage` and the checksums to `checksums`, both as JSON."""
    lineage_path = f"{output_dir}/lineage"
    checksums_path = f"{output_dir}/checksums"
    lineage = manifest.withColumns(
        {
            "run_at": current_timestamp(),
            "job": lit(job_name),
            "shape": array("row_count", "feature_count"),
            "output_files": lit([*output_paths, lineage_path, checksums_path]),
            **{step: lit(rule) for step, rule in (steps or {}).items()},
        }
    )
    unpivoted = manifest.select(
        SPLIT,
        stack_variants(x=F.col("x_checksum"), y=F.col("y_checksum")).alias(
            "side", "checksum"
        ),
    )
    checksums = unpivoted.select(
        concat_ws("_", "side", SPLIT).alias("part"), "checksum"
    )
    run_in_parallel(
        manifest.sparkSession,
        lambda: write_json(lineage.coalesce(1), lineage_path),
        lambda: write_json(checksums.coalesce(1), checksums_path),
    )
