"""Local quadratic regression (Cleveland, 1979) over series of any length, in Spark SQL.

The fit at each day uses three quarters of its series, so joining days to observations would take
quadratic time. However, on either side of that day, every sum the fit needs is a sum of a single
polynomial of degree 13. The observations in a segment of days can therefore be replaced exactly by
14 weighted nodes. These nodes are precomputed for all aligned segments of 1, 2, 4, ... days, and
any neighbourhood decomposes into a few dozen segments. The variance of a fit is a similar sum, of
degree 22.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyfit.functions.literals import array_sql, double
from tallyfit.operators.joins import lookup
from tallyfit.operators.running import with_running_totals
from tallyfit.sources.scratch import Measured, materialize, materialize_result

SPAN = 0.75

_FIT_DEGREE = 13
_VARIANCE_DEGREE = 22
_LEVELS_EXPR = "explode(sequence(0, 31)) AS level"
_POINT_KEYS = ["factor", "x"]
_SEGMENT_KEYS = ["factor", "level", "stretch"]


def fit_local_quadratic(observed: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``fitted``, the local quadratic fit, to the evaluation points in ``places``.

    ``places`` must be unique by ``factor`` and ``x``, and cheap to recompute. ``observed`` has
    ``factor``, an integer ``day`` that is unique within each factor, and ``value``. The fit is null
    where fewer than three observations have nonzero weight.
    """
    return lookup(
        places, materialize_result(_compute_local_fits, observed, places), _POINT_KEYS
    )


def compute_local_influences(observed: DataFrame, places: DataFrame) -> Measured:
    """Compute ``fitted`` and the observations' influence for each evaluation point with a fit.

    A fit is a weighted sum of the values. The influence of a value is its tricube weight times
    ``c0 + c1 * t + c2 * t^2``, where ``t = day - x - centre``. ``kernel`` is the array of ``x``,
    the radius, ``centre`` and those coefficients. ``leverage`` is the influence of a value at the
    evaluation point itself. ``spread`` is the sum of squared influences, which is the variance of
    the fit relative to the variance of a single value.
    """
    return materialize_result(_compute_local_fits, observed, places, True)


def _compute_local_fits(
    observed: DataFrame, places: DataFrame, with_influences: bool = False
) -> DataFrame:
    nodes = _chebyshev_nodes(_VARIANCE_DEGREE if with_influences else _FIT_DEGREE)
    segments = materialize(_aggregate_segments(observed, nodes))

    def explode_weighted_nodes(neighbourhoods_df: DataFrame) -> DataFrame:
        return (
            lookup(_explode_into_segments(neighbourhoods_df), segments, _SEGMENT_KEYS)
            .selectExpr("*", "posexplode(counts) AS (node, count)")
            .selectExpr(
                "*",
                f"middle - x + half * {array_sql(map(double, nodes))}[node] AS offset",
            )
            .selectExpr("*", "pow(1 - pow(abs(offset) / radius, 3), 3) AS weight")
        )

    # Centre on the weighted mean so that the moments stay accurate far from the observations.
    centred_df = materialize(
        explode_weighted_nodes(_find_neighbourhoods(observed, places))
        .groupBy(*_POINT_KEYS, "radius", "first", "end")
        .agg(
            expr("sum(count) AS support"),
            expr("sum(weight * count) AS mass"),
            expr(
                "try_divide(sum(weight * count * offset), sum(weight * count)) AS centre"
            ),
        )
        .filter("support > 2.5")
    ).frame

    def with_weighted_means(fits_df: DataFrame, **terms: str) -> DataFrame:
        nodes_df = explode_weighted_nodes(fits_df).selectExpr(
            "*", "offset - centre t", "totals[node] total"
        )
        mean_exprs = (
            f"sum(weight * {term}) / sum(weight * count) AS {name}"
            for name, term in terms.items()
        )
        return nodes_df.groupBy(*fits_df.columns).agg(*map(expr, mean_exprs))

    # The quadratic is expanded in the orthogonal polynomials 1, t and t * (t - tilt) - t2.
    moments_df = with_weighted_means(
        centred_df,
        t2="count * t * t",
        t3="count * t * t * t",
        y="total",
        yt="total * t",
    )
    linear_fits_df = moments_df.selectExpr(
        "*", "try_divide(t3, t2) AS tilt", "try_divide(yt, t2) AS slope"
    )
    # Fit the quadratic term to the residuals of the linear fit. Deriving it from higher moments
    # would lose precision when an isolated observation lies far from a cluster.
    quadratic_term = "(t * (t - tilt) - t2)"
    residual = "(total - count * (y + slope * t))"
    linear_influence = "(1 - try_divide(centre * t, t2))"
    squared_influences = {
        "wll": f"count * weight * {linear_influence} * {linear_influence}",
        "wlq": f"count * weight * {linear_influence} * {quadratic_term}",
        "wqq": f"count * weight * {quadratic_term} * {quadratic_term}",
    }
    quadratic_fits_df = with_weighted_means(
        materialize(linear_fits_df).frame,
        q=f"count * {quadratic_term}",
        qt=f"count * {quadratic_term} * t",
        qq=f"count * {quadratic_term} * {quadratic_term}",
        rt=f"{residual} * t",
        rq=f"{residual} * {quadratic_term}",
        **(squared_influences if with_influences else {}),
    )
    # q, qt and rt correct for rounding error; they would be 0 in exact arithmetic.
    quadratic_at_x = "centre * (centre + tilt + try_divide(qt, t2)) - t2 - q"
    linear_fit = "y - centre * (slope + try_divide(rt, t2))"
    fitted = f"{linear_fit} + try_divide(rq, qq) * ({quadratic_at_x}) AS fitted"
    if not with_influences:
        return quadratic_fits_df.selectExpr(*_POINT_KEYS, fitted)
    coefficients = ("1 - bend * t2", "-try_divide(centre, t2) - bend * tilt", "bend")
    kernel = array_sql(
        ["x", "radius", "centre", *(f"({c}) / mass" for c in coefficients)]
    )
    return quadratic_fits_df.selectExpr(
        "*", f"try_divide({quadratic_at_x}, qq) AS bend"
    ).selectExpr(
        *_POINT_KEYS,
        fitted,
        f"{kernel} AS kernel",
        "(1 + try_divide(centre * centre, t2) + bend * bend * qq) / mass AS leverage",
        "(wll + bend * (2 * wlq + bend * wqq)) / mass AS spread",
    )


def _chebyshev_nodes(degree: int) -> list[float]:
    """Return the Chebyshev nodes on [-1, 1] for numerically stable interpolation of ``degree``."""
    return [math.cos(math.pi * (i + 0.5) / (degree + 1)) for i in range(degree + 1)]


def _aggregate_segments(observed: DataFrame, nodes: list[float]) -> DataFrame:
    """Compute per-node ``counts`` and ``totals`` for each non-empty segment of ``2**level`` days.

    The nodes span only the range of observed days. Outside that range the polynomial may be far
    larger, and its rounding errors would dominate the sum.
    """

    def sum_at_nodes(amount: str) -> Column:
        sums = []
        for node in nodes:
            denominator = double(
                math.prod(node - other for other in nodes if other != node)
            )
            numerator = (
                f"coalesce(try_divide(distances, t - {double(node)}), {denominator})"
            )
            sums.append(f"sum({amount} * {numerator}) / {denominator}")
        return expr(array_sql(sums))

    segmented_df = observed.selectExpr("*", _LEVELS_EXPR)
    segmented_df = segmented_df.selectExpr(
        "*", "shiftright(bigint(day), level) AS stretch"
    )
    extents_df = segmented_df.groupBy(*_SEGMENT_KEYS).agg(
        expr("(double(max(day)) + min(day)) / 2 AS middle"),
        expr("(double(max(day)) - min(day)) / 2 AS half"),
    )
    return (
        lookup(segmented_df, materialize(extents_df), _SEGMENT_KEYS)
        .selectExpr("*", "(day - middle) / greatest(half, 0.5D) AS t")
        .selectExpr(
            "*", " * ".join(f"(t - {double(node)})" for node in nodes) + " AS distances"
        )
        .groupBy(*_SEGMENT_KEYS, "middle", "half")
        .agg(sum_at_nodes("1").alias("counts"), sum_at_nodes("value").alias("totals"))
    )


def _find_neighbourhoods(observed: DataFrame, places: DataFrame) -> DataFrame:
    """Return each evaluation point's ``radius`` and the day range ``[first, end)`` inside it.

    The nearest neighbours form a sliding window of consecutive observations. It advances by one
    whenever the point passes the midpoint between the window's first observation and the one
    following its last.
    """
    unit_counts_df = observed.selectExpr("factor", "day", "1L AS n")
    ranked_df = with_running_totals(unit_counts_df, ["factor"], ["day"], ["n"])
    window_size = f"greatest(floor({double(SPAN)} * total_n), 1)"
    # Each observation starts one window, ends another, and immediately follows a third.
    window_indices = f"array(running_n - 1, running_n - {window_size}, running_n - {window_size} - 1)"
    bound_names = ("low", "high", "next")
    bound_exprs = (
        f"max(IF(role = {role}, day, NULL)) AS {name}"
        for role, name in enumerate(bound_names)
    )
    windows = materialize(
        ranked_df.selectExpr(
            "factor",
            "bigint(day)",
            f"posexplode({window_indices}) AS (role, running_moves)",
        )
        .filter("running_moves >= 0")
        .groupBy("factor", "running_moves")
        .agg(*map(expr, bound_exprs))
        .filter("high IS NOT NULL")
    )
    midpoints_df = windows.frame.dropna().selectExpr(
        "factor", "(low + next) / 2 AS x", "1L AS moves"
    )
    events_df = midpoints_df.union(places.selectExpr(*_POINT_KEYS, "0L"))
    points_df = with_running_totals(
        events_df, ["factor"], ["x", "moves"], ["moves"]
    ).filter("moves = 0")
    return lookup(points_df, windows, ["factor", "running_moves"]).selectExpr(
        *_POINT_KEYS,
        "greatest(x - low, high - x) AS radius",
        "low + int(x - low >= high - x) AS first",
        "high + int(high - x < x - low) AS end",
    )


def _explode_into_segments(neighbourhoods_df: DataFrame) -> DataFrame:
    """Explode each neighbourhood into the fewest aligned segments that cover each side of ``x``."""
    split = "least(greatest(floor(x) + 1, first), end)"
    sides = f"array(array(first, {split}), array({split}, end))"
    # Segments a to b - 1 fit at this level. The next level covers all but those without a sibling.
    unpaired = "array(IF(a % 2 = 0, NULL, a), IF(b % 2 = 0, NULL, b - 1))"
    return (
        neighbourhoods_df.selectExpr("*", f"explode({sides}) AS side")
        .selectExpr("*", _LEVELS_EXPR)
        .selectExpr(
            "*", "-shiftright(-side[0], level) AS a", "shiftright(side[1], level) AS b"
        )
        .filter("a < b")
        .selectExpr("*", f"explode({unpaired}) AS stretch")
        .filter("stretch IS NOT NULL")
    )
