"""Parse numbers and detect formula errors in spreadsheet text."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, get, lit, replace, when

# Error values that a spreadsheet displays when a formula fails.
ERROR_TOKENS = ("#VALUE!", "#DIV/0!", "#REF!", "#N/A", "#NAME?", "#NUM!", "#NULL!")
# The subset counted in data quality reports.
REPORTED_ERROR_TOKENS = ("#VALUE!", "#DIV/0!", "#N/A", "#REF!")

# Possessive quantifiers keep matching linear in the length of the text.
_PLAIN_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def has_error_token(text: Column, tokens: Sequence[str] = ERROR_TOKENS) -> Column:
    """Return whether the text contains a spreadsheet error token (case-sensitive)."""
    return text.rlike("|".join(re.escape(token) for token in tokens))


def plain_number(text: Column) -> Column:
    """Parse text as a finite decimal number, returning null if it is invalid.

    The regex is checked first because a bare cast also accepts '12d', '3f', 'NaN' and 'inf', and
    incurs the cost of an exception for every string it rejects.
    """
    value = text.try_cast("double")
    return when(text.rlike(_PLAIN_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def _normalise_decimal_separator(text: Column) -> Column:
    return replace(replace(text, lit("."), lit("")), lit(","), lit("."))


def locale_number(text: Column) -> Column:
    """Parse a number with dots as thousands separators and a decimal comma: '1.234,5' becomes 1234.5."""
    return plain_number(_normalise_decimal_separator(text))


def mixed_number(text: Column) -> Column:
    """Parse text as a locale-formatted number if it contains a comma, otherwise as a plain number."""
    return plain_number(
        when(text.contains(","), _normalise_decimal_separator(text)).otherwise(text)
    )


def get_cell_by_heading(heading: Column | str, cells_col: str = "cells") -> Column:
    """Return the row's first cell whose heading matches exactly, or null if there is none."""
    return get(
        cells_col, array_position(f"{cells_col}.heading", heading).cast("int") - 1
    )


def cell_value(cell: Column) -> Column:
    """Return a cell's numeric value, falling back to parsing its text as a plain number."""
    return coalesce(cell["cell_number"], plain_number(cell["cell_text"]))
