"""Literals and quoted identifiers for generated expressions.

Every ``Column`` method call is a round trip to the JVM, so expressions repeated across
dozens of features or classes are built as a SQL string and parsed once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal, which may be empty."""
    return F.expr(f"CAST(array({', '.join(map(sql_double, values))}) AS array<double>)")
