"""Helpers for formatting SQL identifiers and literals.

Wide column lists are built as SQL expressions, because every ``Column`` method is a call into
the JVM and a few thousand of them take longer than the query itself.
"""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a lossless SQL double literal. Infinities and null are supported."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_sql(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"
