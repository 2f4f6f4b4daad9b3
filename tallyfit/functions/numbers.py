"""Predicates for detecting missing or non-finite numeric values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyfit.functions.literals import quoted


def all_finite_sql(*columns: str) -> str:
    """Return the :func:`all_finite` predicate as a SQL string."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    predicates = (
        f"{c} IS NOT NULL AND abs({c}) < double('inf')" for c in map(quoted, columns)
    )
    return f"({' AND '.join(predicates)})"


def all_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    return expr(all_finite_sql(*columns))
