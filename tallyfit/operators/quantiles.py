"""Exact order statistics and quantiles without sorting or shuffling the rows.

Each pass builds a histogram with a bounded number of buckets and records each bucket's min and max.
A target rank is resolved when it is the first or last in its bucket, or the bucket has one distinct
value; otherwise the next pass subdivides only that bucket. Low-cardinality columns take one pass,
and a column of doubles takes at most five.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit, when

from tallyfit.functions.literals import double

_BUCKETS_PER_OCTAVE = 256
_BUCKETS_PER_SPAN = 4096
# The first pass uses log-scale buckets (narrower near 0), so it does not need the value range.
# Adding 1075 makes the logarithm of the smallest double positive.
_MAGNITUDE_BUCKET = (
    "CASE WHEN value = 0 THEN 0 ELSE bigint(signum(value))"
    f" * floor((log2(abs(value)) + 1075) * {_BUCKETS_PER_OCTAVE}) END"
)


@dataclass(frozen=True)
class OrderStatistics:
    """A group's row count and its values at the requested 1-based ranks."""

    count: int
    values: dict[int, float]


@dataclass(frozen=True)
class _Span:
    """A group's value range from ``low`` to ``high``, covering ranks ``first`` to ``last``."""

    group: tuple
    low: float
    high: float
    first: int
    last: int


def order_statistics(
    rows: DataFrame,
    value: str,
    groups: Sequence[str],
    ranks: Callable[[int], Iterable[int]],
) -> dict[tuple, OrderStatistics]:
    """Return each group's values at ``ranks(count)``. Requires few groups and finite values."""
    values_df = rows.select(*groups, col(value).cast("double").alias("value"))
    histograms = _count_buckets(
        values_df.withColumn("bucket", expr(_MAGNITUDE_BUCKET)), groups
    )
    results = {
        group: OrderStatistics(sum(b["n"] for b in buckets), {})
        for group, buckets in histograms.items()
    }
    target_ranks = {group: set(ranks(stats.count)) for group, stats in results.items()}
    spans = [
        span
        for group, buckets in histograms.items()
        for span in _buckets_to_spans(group, buckets, 1)
    ]
    while unresolved := [
        s
        for s in spans
        if not _resolve_ranks(s, target_ranks[s.group], results[s.group])
    ]:
        histograms = _count_buckets(
            _bucketize_spans(values_df, groups, unresolved), ["span"]
        )
        spans = [
            subspan
            for span_id, span in enumerate(unresolved)
            for subspan in _buckets_to_spans(
                span.group, histograms[(span_id,)], span.first
            )
        ]
    return results


def compute_quantiles(
    rows: DataFrame, value: str, groups: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, list[float]]:
    """Return each group's quantiles, linearly interpolated at ``probability * (count - 1)``."""

    def get_bounding_ranks(probability: float, count: int) -> tuple[int, int]:
        position = probability * (count - 1)
        return math.floor(position) + 1, math.ceil(position) + 1

    def interpolate(probability: float, stats: OrderStatistics) -> float:
        low, high = (
            stats.values[rank] for rank in get_bounding_ranks(probability, stats.count)
        )
        return low + (probability * (stats.count - 1) % 1) * (high - low)

    results = order_statistics(
        rows,
        value,
        groups,
        lambda count: [r for p in probabilities for r in get_bounding_ranks(p, count)],
    )
    return {
        group: [interpolate(p, stats) for p in probabilities]
        for group, stats in results.items()
    }


def _count_buckets(
    values_df: DataFrame, keys: Sequence[str]
) -> dict[tuple, list[dict]]:
    """Return the count, min and max of each key's buckets, in ascending bucket order."""
    counts = values_df.groupBy(*keys, "bucket").agg(
        expr("count(*) AS n"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    sorted_counts = counts.toArrow().sort_by(
        [(name, "ascending") for name in (*keys, "bucket")]
    )
    grouped = groupby(
        sorted_counts.to_pylist(), lambda bucket: tuple(bucket[key] for key in keys)
    )
    return {key: list(buckets) for key, buckets in grouped}


def _buckets_to_spans(
    group: tuple, buckets: list[dict], first_rank: int
) -> Iterable[_Span]:
    for bucket in buckets:
        yield _Span(
            group,
            bucket["low"],
            bucket["high"],
            first_rank,
            first_rank + bucket["n"] - 1,
        )
        first_rank += bucket["n"]


def _resolve_ranks(span: _Span, ranks: set[int], stats: OrderStatistics) -> bool:
    """Record ranks determined by the span's bounds; return whether all its ranks are resolved."""
    ranks_in_span = [rank for rank in ranks if span.first <= rank <= span.last]
    for rank in ranks_in_span:
        if rank == span.first or span.low == span.high:
            stats.values[rank] = span.low
        elif rank == span.last:
            stats.values[rank] = span.high
    return all(rank in stats.values for rank in ranks_in_span)


def _bucketize_spans(
    values_df: DataFrame, groups: Sequence[str], spans: Sequence[_Span]
) -> DataFrame:
    """Assign each value its span index and an equal-width bucket within that span.

    Values outside all spans get nulls. A filter would be pushed down and evaluate the value once
    per span.
    """

    def build_bucket_expr(span_id: int, span: _Span) -> Column:
        low, high = double(span.low), double(span.high)
        in_span = expr(f"value BETWEEN {low} AND {high}")
        for name, key in zip(groups, span.group, strict=True):
            in_span &= equal_null(name, lit(key))
        bucket = f"floor((value - {low}) / ({high} - {low}) * {_BUCKETS_PER_SPAN})"
        return when(in_span, expr(f"struct({span_id} AS span, {bucket} AS bucket)"))

    bucketed = values_df.withColumn(
        "place", coalesce(*(build_bucket_expr(*item) for item in enumerate(spans)))
    )
    return bucketed.select("place.*", "value")
