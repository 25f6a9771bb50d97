"""Writing Spark SQL expression text.

Operators that touch every column of a wide table build their expressions as
SQL text and hand the whole projection to Spark in one call
(``selectExpr``). Built from Python ``Column`` objects, the same projection
costs one round trip to the JVM per function call, which for a 45-column cast
plan takes seconds before any data is read.
"""

from __future__ import annotations

import datetime as dt


def ident(name: str) -> str:
    """A quoted column name, safe for any characters."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal(value) -> str:
    """A Spark SQL literal for a string, number, boolean, date or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(float(value)) if isinstance(value, float) else str(value)
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return string(str(value))


def in_list(values) -> str:
    """``(v1, v2, ...)`` for an ``IN`` test."""
    return "(" + ", ".join(literal(v) for v in values) + ")"
