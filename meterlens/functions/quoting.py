"""Referring to columns by their exact names. Spreadsheet names hold dots, quotes and spaces."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """A column name as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Several column names as identifiers."""
    return [quote_identifier(name) for name in names]


def col(name: str) -> Column:
    """The column with exactly this name, even if it holds a dot."""
    return F.col(quote_identifier(name))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Each expression under its name."""
    return [expression.alias(name) for name, expression in expressions.items()]
