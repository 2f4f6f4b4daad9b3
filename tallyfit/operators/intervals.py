"""Range joins and range sums, implemented as equi-joins on bins.

Positions are integers, such as epoch seconds. Intervals include both endpoints, so any 64-bit
value can be used. A bin is a position shifted right by ``_shift`` bits. A null key, position or
endpoint matches nothing, and neither does an interval that ends before it starts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from tallyfit.functions.literals import array_sql, quoted
from tallyfit.operators.joins import inner_join, lookup, semi_join
from tallyfit.sources.scratch import materialize, materialize_result

# The bin width grows by a factor of 2^4 per level.
_LEVEL_BITS = 4
_LAST_CHILD = 2**_LEVEL_BITS - 1
_MAX_SHIFT = 60


class Span(NamedTuple):
    """The names of an interval's inclusive start and end columns."""

    first: str
    last: str

    @property
    def is_proper(self) -> Column:
        """Whether the interval is non-empty."""
        return col(self.first) <= col(self.last)

    @property
    def reach(self) -> str:
        """SQL for the distance between the endpoints, capped at the maximum bigint."""
        first, last = (f"bigint({quoted(endpoint)})" for endpoint in self)
        return f"coalesce(try_subtract({last}, {first}), {2**63 - 1})"


def range_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, span: Span
) -> DataFrame:
    """Join each point to every interval with the same keys that contains its position ``at``.

    There is no bin width to tune. Each interval is assigned to a few bins of about its own length,
    and each point probes one bin per width in use, so it is compared only with nearby intervals,
    once each. Apart from the join keys, the tables must not share a column name.
    """
    shift_expr = f"{_LEVEL_BITS} * floor((log2({span.reach} + 1D) + 2) / {_LEVEL_BITS})"
    first_bin, last_bin = (
        f"shiftright(bigint({quoted(endpoint)}), _shift)" for endpoint in span
    )
    binned_intervals = materialize(
        intervals.filter(span.is_proper)
        .selectExpr("*", f"int(least({shift_expr}, {_MAX_SHIFT})) AS _shift")
        .selectExpr("*", f"explode(sequence({first_bin}, {last_bin})) AS _bin")
    )
    shifts = [
        str(shift)
        for (shift,) in binned_intervals.frame.select("_shift").distinct().collect()
    ]
    probe_df = points.selectExpr(
        "*", f"explode(CAST({array_sql(shifts)} AS array<int>)) AS _shift"
    )
    probe_df = probe_df.selectExpr(
        "*", f"shiftright(bigint({quoted(at)}), _shift) AS _bin"
    )
    candidates_df = inner_join(
        probe_df, binned_intervals, [*keys, "_shift", "_bin"]
    ).drop("_shift", "_bin")
    return candidates_df.filter(col(at).between(col(span.first), col(span.last)))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Join overlapping intervals with the same keys, returning each pair once.

    Two intervals overlap if and only if one contains the other's start.
    """
    left = left.filter(left_span.is_proper)
    right = right.filter(right_span.is_proper)
    left_starts_in_right = range_join(left, right, keys, left_span.first, right_span)
    right_starts_in_left = range_join(right, left, keys, right_span.first, left_span)
    right_starts_later = col(right_span.first) > col(left_span.first)
    return left_starts_in_right.unionByName(
        right_starts_in_left.filter(right_starts_later)
    )


def range_totals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    span: Span,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each amount over the points in each interval, or null if there are none.

    Equivalent to aggregating a :func:`range_join`, but without generating the joined pairs, whose
    number is quadratic when a key has many overlapping intervals. Points are pre-aggregated into
    bins of every width, and each interval is decomposed into the largest bins that fit, at most 30
    per width. Nothing is subtracted, so an extreme value cannot corrupt the sums of intervals that
    do not contain it.
    """
    totals = materialize_result(_totals, points, intervals, keys, at, span, amounts)
    return lookup(intervals, totals, [*keys, *span])


def _totals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    span: Span,
    amounts: Mapping[str, Column],
) -> DataFrame:
    distinct_intervals = materialize(
        intervals.select(*keys, *span).filter(span.is_proper).distinct()
    ).frame
    (max_length,) = distinct_intervals.agg(
        expr(f"coalesce(max({span.reach}), 0)")
    ).first()
    shifts = range(0, (max_length + 1).bit_length(), _LEVEL_BITS)
    shifts_expr = f"explode({array_sql(map(str, shifts))}) AS _shift"
    sums = [F.sum(quoted(name)).alias(name) for name in amounts]

    # Only the parent bins at an interval's two endpoints can partially overlap it.
    first, last = (f"bigint({quoted(endpoint)})" for endpoint in span)
    low_bits_mask = "(shiftleft(1L, _shift) - 1)"
    boundary_bins_df = distinct_intervals.selectExpr("*", shifts_expr).selectExpr(
        "*",
        f"shiftright({first}, _shift) + int(({first} & {low_bits_mask}) != 0) AS _lowest",
        f"shiftright({last}, _shift) - int(({last} & {low_bits_mask}) != {low_bits_mask}) AS _highest",
        f"explode(array_distinct(array({_parent(first)}, {_parent(last)}))) AS _parent",
    )

    amount_columns = (amount.alias(name) for name, amount in amounts.items())
    projected_df = points.select(
        *keys, col(at).cast("bigint").alias("_at"), *amount_columns
    )
    coarse_binned_df = projected_df.withColumn(
        "_parent", expr(_parent("_at", shifts[-1]))
    )
    candidates_df = semi_join(
        coarse_binned_df,
        boundary_bins_df.filter(f"_shift = {shifts[-1]}"),
        [*keys, "_parent"],
    )
    bin_totals = materialize(
        candidates_df.selectExpr("*", shifts_expr)
        .groupBy(*keys, "_shift", expr("shiftright(_at, _shift) AS _bin"))
        .agg(*sums)
        .withColumn("_parent", shiftright("_bin", _LEVEL_BITS))
    )

    parent_contained = (
        f"(_bin & ~{_LAST_CHILD}) >= _lowest AND (_bin | {_LAST_CHILD}) <= _highest"
    )
    covering_bins_df = inner_join(
        boundary_bins_df, bin_totals, [*keys, "_shift", "_parent"]
    )
    covering_bins_df = covering_bins_df.filter(
        f"_bin BETWEEN _lowest AND _highest AND NOT ({parent_contained})"
    )
    return covering_bins_df.groupBy(*keys, *span).agg(*sums)


def _parent(position: str, shift: int | str = "_shift") -> str:
    # Shift in two steps, because Spark treats a shift by 64 as a shift by 0.
    return f"shiftright(shiftright({position}, {shift}), {_LEVEL_BITS})"
