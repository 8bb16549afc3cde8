"""Array literals with one value per meter or feature."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence[str] | Sequence[float]) -> Column:
    """Build an array literal of strings or doubles.

    lit() makes one JVM call per element. JSON needs only one, and Spark constant-folds it to the same literal.
    """
    element_type = (
        "string" if any(isinstance(value, str) for value in values) else "double"
    )
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
