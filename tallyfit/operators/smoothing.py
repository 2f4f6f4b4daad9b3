"""Time series smoothing.

A series table has ``factor``, ``period`` and ``value``, with one row per factor and week or year.
Curves and their standard errors are computed across the cluster by
:mod:`tallyfit.operators.local_regression`. For a spline, Spark aggregates the series into a few
sums per segment. Python receives only fixed-size summaries, which it uses to solve a system of ten
equations or to compute a quantile.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, pandas_udf

from tallyfit.functions.literals import array_sql
from tallyfit.operators.frames import lead, position, with_window_frames
from tallyfit.operators.joins import lookup
from tallyfit.operators.local_regression import (
    compute_local_influences,
    fit_local_quadratic,
)
from tallyfit.sources.scratch import materialize, materialize_result
from tallyfit.sources.tables import literal_table

# With at least this many observations, confidence bands use a spline instead of local regression.
SPLINE_MIN_OBSERVATIONS = 1000

_SPLINE_KNOTS = 10
_SPLINE_PENALTIES = np.logspace(-10, 6, 161)
# Number of runs of consecutive observations used for the degrees-of-freedom correction.
_RUNS = 64

# The confidence band is ``trend`` +/- ``quantile * std_error``.
_ESTIMATES_SCHEMA = (
    "factor string, point int, x double, method string,"
    " trend double, std_error double, quantile double"
)


def trend(series: DataFrame, points: int = 80) -> DataFrame:
    """Evaluate a local quadratic regression at evenly spaced days ``x`` across each series."""
    observed = materialize(_to_observations(series)).frame
    return fit_local_quadratic(
        observed, _build_grid(observed, points)
    ).withColumnRenamed("fitted", "trend")


def smooth(series: DataFrame) -> DataFrame:
    """Return rows with a non-null period, adding the local quadratic fit as ``smooth``."""
    observed = materialize(_to_observations(series)).frame
    return fit_local_quadratic(
        observed, observed.selectExpr("*", "double(day) AS x")
    ).selectExpr(
        "factor", "date_from_unix_date(day) AS period", "value", "fitted AS smooth"
    )


def trend_with_band(
    series: DataFrame,
    points: int = 80,
    level: float = 0.95,
    spline_from: int = SPLINE_MIN_OBSERVATIONS,
) -> DataFrame:
    """Like :func:`trend`, with the standard error and a pointwise confidence band.

    ``method`` is "loess" for a short series, and "spline" (a penalized cubic regression spline)
    for one with at least ``spline_from`` observations. Both work at any length. The band is null
    if the fit has no residual degrees of freedom or is undefined at any observation.
    """
    if spline_from < _SPLINE_KNOTS:
        raise ValueError(f"A spline needs at least {_SPLINE_KNOTS} observations")
    observed = materialize(_to_observations(series)).frame
    stats = materialize(
        observed.groupBy("factor").agg(expr("count(*) n"), expr("avg(value) mean"))
    )
    enriched = lookup(observed, stats, ["factor"])
    use_spline = col("n") >= spline_from
    estimates = literal_table(series.sparkSession, [], _ESTIMATES_SCHEMA)
    for fit_fn, condition in ((_fit_loess, ~use_spline), (_fit_spline, use_spline)):
        if not stats.frame.where(condition).isEmpty():
            result = materialize_result(
                fit_fn, enriched.where(condition), points, level
            )
            estimates = estimates.unionByName(result.frame)
    margin = col("quantile") * col("std_error")
    bounds = {"lower": col("trend") - margin, "upper": col("trend") + margin}
    return estimates.withColumns(bounds).drop("quantile")


def _fit_loess(observed: DataFrame, points: int, level: float) -> DataFrame:
    """Compute the LOESS fit, its standard error and the t quantile (Cleveland and Devlin, 1988)."""

    @pandas_udf("double")
    def compute_t_quantile(freedom: pd.Series, runs: pd.Series) -> pd.Series:
        corrected_dofs = map(_satterthwaite_dof, freedom, map(np.stack, runs))
        return pd.Series(
            [_student_t_quantile(level, dof) for dof in corrected_dofs], dtype=float
        )

    join_keys = ["factor", "x"]
    grid = _build_grid(observed, points)
    data_points = observed.selectExpr("*", "double(day) AS x")
    fits = compute_local_influences(
        observed, grid.select(join_keys).union(data_points.select(join_keys)).distinct()
    )
    residual_stats = materialize(
        _compute_residual_stats(lookup(data_points, fits, join_keys))
    ).frame.select(
        "factor", "variance", compute_t_quantile("freedom", "runs").alias("quantile")
    )
    return lookup(
        lookup(grid, fits, join_keys), materialize(residual_stats), ["factor"]
    ).selectExpr(
        *grid.columns,
        "'loess' AS method",
        "fitted AS trend",
        "sqrt(variance * spread) AS std_error",
        "quantile",
    )


def _compute_residual_stats(fits: DataFrame) -> DataFrame:
    """Compute the residual ``variance`` and degrees of ``freedom`` per series, where defined.

    ``runs`` holds the row count and midpoint kernel of each run of consecutive observations.
    """
    return (
        with_window_frames(fits, ["factor"], ["day"], rank=position())
        .selectExpr("*", f"(rank - 0.5D) * {_RUNS} / n AS along")
        .groupBy("factor", floor("along"))
        .agg(
            expr("count(*) AS rows"),
            expr("count_if(fitted IS NULL) AS undefined"),
            expr("sum(pow(value - fitted, 2)) AS squares"),
            expr("sum(1 - 2 * leverage + spread) AS share"),
            expr("min_by(kernel, struct(abs(along % 1 - 0.5), rank)) AS kernel"),
        )
        .groupBy("factor")
        .agg(
            expr("sum(undefined) AS undefined"),
            expr("sum(share) AS freedom"),
            expr("try_divide(sum(squares), sum(share)) AS variance"),
            expr("sort_array(collect_list(array(double(rows)) || kernel)) AS runs"),
        )
        .where("undefined = 0 AND freedom > 1e-9")
    )


def _satterthwaite_dof(freedom: float, runs: np.ndarray) -> float:
    """Return Satterthwaite's degrees of freedom, correcting for the smoother not being a projection.

    The correction is about 0.5 at any series length. It is a sum over pairs of observations,
    evaluated by the midpoint rule. This is exact for up to ``_RUNS`` observations, and otherwise
    accurate to about 1e-5 of the band's width.
    """
    counts, x, radius, centre, c0, c1, c2 = runs.T[:, :, None]
    weight = np.maximum(1 - (np.abs(x.T - x) / radius) ** 3, 0) ** 3
    t = x.T - x - centre
    hat = np.sqrt(counts * counts.T) * weight * (c0 + t * (c1 + t * c2))
    explained = hat + hat.T - hat @ hat.T
    return freedom**2 / (freedom - np.trace(explained) + np.sum(explained**2))


def _fit_spline(observed: DataFrame, points: int, level: float) -> DataFrame:
    """Compute the penalized spline fit, its standard error and the normal quantile."""

    def fit_series(key: tuple, segments: pd.DataFrame) -> pd.DataFrame:
        knot_days = segments["knots"][0]
        steps = np.arange(points)
        x = knot_days[0] + (knot_days[-1] - knot_days[0]) * steps / (points - 1)
        fitted, std_error = _solve_spline(segments, x)
        grid = pd.DataFrame(
            {"factor": key[0], "point": steps + 1, "x": x, "method": "spline"}
        )
        quantile = NormalDist().inv_cdf((1 + level) / 2)
        return grid.assign(trend=fitted, std_error=std_error, quantile=quantile)

    return (
        _compute_piecewise_sums(observed)
        .groupBy("factor")
        .applyInPandas(fit_series, _ESTIMATES_SCHEMA)
    )


def _compute_piecewise_sums(observed: DataFrame) -> DataFrame:
    """Compute a cubic spline's sufficient statistics: power sums for each segment between knots.

    The knots are evenly spaced quantiles of the days, and the values are mean-centred.
    """
    ranked = with_window_frames(
        observed, ["factor"], ["day"], rank=position(), following=lead("day")
    )
    num_segments = _SPLINE_KNOTS - 1
    knot_ranks = (
        f"transform(sequence(0, {num_segments}), k -> 1 + k * (n - 1) / {num_segments})"
    )
    knots = (
        ranked.selectExpr(
            "*", f"explode(filter({knot_ranks}, place -> floor(place) = rank)) AS place"
        )
        .selectExpr(
            "factor", "day + coalesce((place - rank) * (following - day), 0) AS knot"
        )
        .groupBy("factor")
        .agg(expr("sort_array(collect_list(knot)) AS knots"))
    )
    return (
        lookup(observed, materialize(knots), ["factor"])
        .selectExpr(
            "*", "greatest(size(filter(knots, knot -> knot < day)) - 1, 0) AS piece"
        )
        .selectExpr(
            "*", "(day - knots[piece]) / (knots[piece + 1] - knots[piece]) AS along"
        )
        .groupBy("factor", "mean", "knots", "piece")
        .agg(
            expr(array_sql(f"sum(pow(along, {k}))" for k in range(7))).alias("powers"),
            expr(
                array_sql(f"sum((value - mean) * pow(along, {k}))" for k in range(4))
            ).alias("sums"),
            expr("sum(pow(value - mean, 2)) AS squares"),
        )
    )


def _to_observations(series: DataFrame) -> DataFrame:
    valid_df = series.where("period IS NOT NULL")
    return valid_df.selectExpr("factor", "unix_date(period) AS day", "value")


def _build_grid(observed: DataFrame, points: int) -> DataFrame:
    """Build a grid of evenly spaced days ``x`` per series, skipping single-observation series."""
    return materialize(
        observed.groupBy("factor")
        .agg(expr("double(min(day)) AS first"), expr("double(max(day)) AS last"))
        .where("first < last")
        .selectExpr("*", f"explode(sequence(1, {points})) AS point")
        .selectExpr(
            "factor",
            "point",
            f"first + (last - first) * (point - 1) / {points - 1} AS x",
        )
    ).frame


def _student_t_quantile(level: float, freedom: float) -> float:
    """Return t such that P(|T| < t) = ``level``, by integrating over atan(t / sqrt(freedom))."""
    edges = np.linspace(0, np.pi / 2, 100_001)
    mass = np.cumsum(np.cos((edges[:-1] + edges[1:]) / 2) ** (freedom - 1))
    return math.sqrt(freedom) * math.tan(np.interp(level * mass[-1], mass, edges[1:]))


def _solve_spline(
    segments: pd.DataFrame, x_eval: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted values and standard errors at ``x_eval`` from the per-segment sums.

    The penalty maximizes the restricted likelihood (Wood, 2017, sections 5.3.1 and 6.2.6).
    """
    knot_days = segments["knots"][0]
    power_sums = np.stack(segments["powers"])
    knots, x_eval = (
        (x - knot_days[0]) / (knot_days[-1] - knot_days[0]) for x in (knot_days, x_eval)
    )
    # Each basis function is cubic within a segment, so four values determine it.
    offsets = np.linspace(0, 1, 4)
    nodes = (knots[:-1, None] + np.outer(np.diff(knots), offsets))[segments["piece"]]
    basis, roughness = _natural_spline_matrices(knots, nodes.ravel())
    cubics = np.linalg.inv(np.vander(offsets, increasing=True)) @ basis.reshape(
        *nodes.shape, -1
    )
    products = power_sums[:, np.add.outer(range(4), range(4))]
    gram = np.einsum("pia,pij,pjb->ab", cubics, products, cubics)
    moments = np.einsum("pia,pi->a", cubics, np.stack(segments["sums"]))
    # A straight line has no roughness, so two coefficients are unpenalized.
    dof = power_sums[:, 0].sum() - 2
    penalty_rank = _SPLINE_KNOTS - 2

    def fit_with_penalty(penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
        system = gram + penalty * roughness
        coefficients = np.linalg.solve(system, moments)
        loss = segments["squares"].sum() - coefficients @ moments
        variance = max(loss / dof, np.finfo(float).tiny)
        complexity = np.linalg.slogdet(system)[1] - penalty_rank * math.log(penalty)
        return (
            dof * math.log(variance) + complexity,
            coefficients,
            variance * np.linalg.inv(system),
        )

    _, coefficients, covariance = min(
        map(fit_with_penalty, _SPLINE_PENALTIES), key=lambda fit: fit[0]
    )
    eval_basis, _ = _natural_spline_matrices(knots, x_eval)
    std_error = np.sqrt(np.sum(eval_basis @ covariance * eval_basis, axis=1))
    return segments["mean"][0] + eval_basis @ coefficients, std_error


def _natural_spline_matrices(
    knots: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis matrix at ``x`` and the roughness matrix, in terms of values at the knots."""
    widths = np.diff(knots)
    identity = np.eye(len(knots))
    slope_changes = np.diff(np.diff(identity, axis=0) / widths[:, None], axis=0)
    off_diag = np.diag(widths[1:-1] / 6, 1)
    inner_curvature = np.linalg.solve(
        np.diag((widths[:-1] + widths[1:]) / 3) + off_diag + off_diag.T, slope_changes
    )
    curvature = np.pad(inner_curvature, ((1, 1), (0, 0)))
    segment = np.clip(np.searchsorted(knots, x) - 1, 0, len(widths) - 1)
    width = widths[segment, None]
    offsets = (x[:, None] - knots[segment, None]) / width
    basis = sum(
        weight * identity[knot] + (weight**3 - weight) * width**2 / 6 * curvature[knot]
        for weight, knot in ((1 - offsets, segment), (offsets, segment + 1))
    )
    return basis, slope_changes.T @ inner_curvature
