"""Validate and sort model versions of the form v1.10.0."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

VERSION_PATTERN = r"v[0-9]++(?:\.[0-9]++)*+"


def is_valid_version(version: Column) -> Column:
    """Return whether the text is exactly 'v' followed by dot-separated groups of digits; false for null."""
    return coalesce(version.rlike(rf"\A{VERSION_PATTERN}\z"), lit(False))


def version_sort_key(version: Column) -> Column:
    """Return a key that sorts versions numerically by component, or null for an invalid version.

    Components are compared by length and then by digits, so large numbers cannot overflow.
    """
    components = regexp_extract_all(version, lit("0*([0-9]+)"), 1)
    return when(
        is_valid_version(version),
        transform(
            components,
            lambda digits: struct(length(digits).alias("size"), digits.alias("digits")),
        ),
    )
