"""Rollups, cubes and other grouping sets from a single scan.

Spark's built-in grouping sets replicate every input row once per set. This module pre-aggregates to
the finest grain, so only the partial aggregates are replicated and merged into subtotals.
"""

from collections.abc import Sequence
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count,
    grouping_id,
    lit,
    try_divide,
)

from tallyfit.sources.tables import literal_table

# Maps each function to its (partial aggregate, merge aggregate) pairs.
_PARTIAL_AGGREGATES = {
    "count": [(count, F.sum)],
    "sum": [(F.sum, F.sum)],
    "min": [(F.min, F.min)],
    "max": [(F.max, F.max)],
    "avg": [(F.sum, F.sum), (count, F.sum)],
}


class Measure(NamedTuple):
    """The "count", "sum", "min", "max" or "avg" of a column's non-null values."""

    function: str
    column: str


def rollup(*dimensions: str) -> list[tuple[str, ...]]:
    """Return a grouping set for every prefix of the dimensions, from longest to empty."""
    return [dimensions[:depth] for depth in reversed(range(len(dimensions) + 1))]


def cube(*dimensions: str) -> list[tuple[str, ...]]:
    """Return a grouping set for every subset of the dimensions."""
    sizes = reversed(range(len(dimensions) + 1))
    return list(chain.from_iterable(combinations(dimensions, size) for size in sizes))


def compute_subtotals(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]], **measures: Measure
) -> DataFrame:
    """Return one row per grouping set and group, with the row count ``n`` and the measures.

    A rolled-up dimension is null, but null is also a valid dimension value. ``grouping_id``
    distinguishes them: it has one bit per dimension, most significant first, which is set if the
    dimension is rolled up. ``depth`` counts the remaining dimensions. The empty grouping set
    produces a grand total row even for empty input.
    """
    dimensions = list(dict.fromkeys(chain.from_iterable(grouping_sets)))
    if (
        unsupported := {measure.function for measure in measures.values()}
        - _PARTIAL_AGGREGATES.keys()
    ):
        raise ValueError(f"Cannot merge {sorted(unsupported)} from cells")
    partial_aggs = [count("*").alias("_n")]
    final_aggs = []
    for name, (function, column) in measures.items():
        merged_partials = []
        for partial_fn, merge_fn in _PARTIAL_AGGREGATES[function]:
            merged_partials.append(merge_fn(f"_part_{len(partial_aggs)}"))
            partial_aggs.append(partial_fn(column).alias(f"_part_{len(partial_aggs)}"))
        final_aggs.append(_finalize_aggregate(function, merged_partials).alias(name))

    placeholder = literal_table(rows.sparkSession, [(0,)], "_n bigint")
    partials = (
        rows.groupBy(*dimensions)
        .agg(*partial_aggs)
        .unionByName(placeholder, allowMissingColumns=True)
    )
    totals = partials.groupingSets(grouping_sets, *dimensions).agg(
        grouping_id().alias("grouping_id"), F.sum("_n").alias("n"), *final_aggs
    )
    depth = len(dimensions) - bit_count("grouping_id")
    return totals.withColumn("depth", depth).filter("n > 0 OR depth = 0")


def _finalize_aggregate(function: str, merged_partials: Sequence[Column]) -> Column:
    if function == "avg":
        return try_divide(*merged_partials)
    return (
        coalesce(*merged_partials, lit(0))
        if function == "count"
        else merged_partials[0]
    )
