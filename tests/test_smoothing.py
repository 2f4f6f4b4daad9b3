"""Tests for trends against weighted least squares and confidence bands against their definition."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import unix_date

from tallyfit.operators.smoothing import (
    _student_t_quantile,
    smooth,
    trend,
    trend_with_band,
)
from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.effects import smooth_time_effects
from tallyfit.plans.ratings.explore import (
    archive_trend_bands,
    smooth_trends,
    trend_confidence_bands,
)
from tallyfit.sources.tables import literal_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, collect_tuples

EPOCH = date(1970, 1, 1)


def make_series_df(spark, **series_by_factor):
    rows = [
        (factor, EPOCH + timedelta(int(day)), float(value))
        for factor, (days, values) in series_by_factor.items()
        for day, value in zip(days, values, strict=True)
    ]
    return literal_table(spark, rows, "factor string, period date, value double")


def test_trend_reproduces_quadratic(spark):
    days = np.array([-900, -40, 0, 7, 14, 90, 200, 210, 700, 5000])
    quadratic = np.poly1d([2e-6, -1e-3, 3])
    trend_pdf = trend(make_series_df(spark, a=(days, quadratic(days)))).toPandas()
    assert trend_pdf["x"].tolist() == pytest.approx(np.linspace(-900, 5000, 80))
    assert trend_pdf["trend"].tolist() == pytest.approx(
        quadratic(trend_pdf["x"]), abs=1e-8
    )


def test_smooth_handles_long_series_with_outlier_dates(spark):
    days = np.r_[-(2**31) + 5, np.arange(-10_000, 10_000) * 7, 18_146_747, 18_146_754]
    values = np.sin(days / 9000) + np.random.default_rng(3).normal(0, 0.1, len(days))
    pairs = zip(days.tolist(), values.tolist(), strict=True)
    df = literal_table(spark, pairs, "d int, value double")
    smoothed_df = smooth(
        df.selectExpr("'a' AS factor", "date_from_unix_date(d) AS period", "value")
    )
    fitted = dict(smoothed_df.selectExpr("unix_date(period)", "smooth").collect())
    assert len(fitted) == len(days)
    for day in [*days[1::997].tolist(), 18_146_747]:
        assert fitted[day] == pytest.approx(
            brute_force.loess(days, values, day), abs=1e-9
        )


def test_trend_stays_linear_across_large_gap(spark):
    days = [*range(16_500, 19_400, 7), 18_146_747]
    df = literal_table(
        spark, [(day, 3 + day / 1e7) for day in days], "d int, value double"
    )
    series_df = df.selectExpr(
        "'a' AS factor", "date_from_unix_date(d) AS period", "value"
    )
    trend_pdf = trend(series_df).toPandas()
    assert trend_pdf["trend"].tolist() == pytest.approx(
        3 + trend_pdf["x"] / 1e7, abs=1e-5
    )


def test_archive_trend_bands_use_spline(spark, medium_dir):
    bands = archive_trend_bands(spark, medium_dir).collect()
    assert [row.method for row in bands] == ["spline"] * 80
    assert all(0.5 < row.lower < row.trend < row.upper < 5 for row in bands)


def test_short_series_have_no_trend(spark):
    short_df = make_series_df(spark, one=([0], [1]), four=(range(4), [1, 3, 2, 5]))
    assert set(collect_tuples(trend(short_df).select("factor", "trend"))) == {
        ("four", None)
    }
    assert set(collect_tuples(trend_with_band(short_df).select("factor", "upper"))) == {
        ("four", None)
    }
    assert collect_tuples(smooth(short_df).select("smooth")) == [(None,)] * 5


def test_rating_trends_match_reference_loess(spark, awkward_dir):
    select_sql = "SELECT factor, period - DATE '1970-01-01' AS day, mean_rating"
    means = collect_tuples(
        run_sql(f"{select_sql} FROM ({sql.MEAN_SERIES}) WHERE day NOTNULL", awkward_dir)
    )
    expected = []
    for factor in ("week", "year"):
        x, y = zip(*(row[1:] for row in means if row[0] == factor), strict=True)
        grid = enumerate(np.linspace(min(x), max(x), 80).tolist(), start=1)
        expected += [
            (factor, point, x0, brute_force.loess(x, y, x0)) for point, x0 in grid
        ]
    assert_same_rows(smooth_trends(spark, awkward_dir), expected)
    bands_df = trend_confidence_bands(spark, awkward_dir).where(
        "lower < trend AND trend < upper"
    )
    assert_same_rows(bands_df.select("factor", "point", "x", "trend"), expected)


def test_smooth_time_effects_match_reference_loess(spark, awkward_dir):
    effects = collect_tuples(run_sql(sql.REGULARIZED_EFFECTS, awkward_dir))
    expected = []
    for factor in ("week", "year"):
        effect_by_date = {
            np.datetime64(v.zfill(4), "D"): b
            for f, v, _, b in effects
            if f == factor and v
        }
        effect_by_day = {
            int(period.astype(int)): effect for period, effect in effect_by_date.items()
        }
        x, y = list(effect_by_day), list(effect_by_day.values())
        expected += [
            (factor, day, b, brute_force.loess(x, y, day))
            for day, b in effect_by_day.items()
        ]
    smoothed_df = smooth_time_effects(spark, awkward_dir)
    assert_same_rows(smoothed_df.withColumn("period", unix_date("period")), expected)


def test_loess_band_matches_linear_smoother_formula(spark):
    days = np.arange(25) * 7
    values = np.random.default_rng(1).normal(size=25)
    band_pdf = trend_with_band(
        make_series_df(spark, a=(days, values)), points=25
    ).toPandas()
    hat = np.array(
        [[brute_force.loess(days, unit, x0) for unit in np.eye(25)] for x0 in days]
    )
    variance = np.sum((values - hat @ values) ** 2) / np.sum((np.eye(25) - hat) ** 2)
    assert band_pdf["std_error"].tolist() == pytest.approx(
        np.sqrt(variance * (hat**2).sum(axis=1))
    )
    residual_cov = (np.eye(25) - hat) @ (np.eye(25) - hat).T
    dof = np.trace(residual_cov) ** 2 / np.trace(residual_cov @ residual_cov)
    # Interpolate the tabulated 97.5% quantiles of Student's t distribution.
    t_critical = np.interp(dof, [19, 20, 21, 22], [2.0930, 2.0860, 2.0796, 2.0739])
    multipliers = (band_pdf["upper"] - band_pdf["trend"]) / band_pdf["std_error"]
    assert multipliers.tolist() == pytest.approx([t_critical] * 25, abs=2e-4)


def compute_smoother_matrix(days, eval_points):
    """Return the LOESS smoother matrix, with one weighted least-squares fit per evaluation point."""
    rows = []
    for x0 in eval_points:
        distances = np.abs(days - x0)
        bandwidth = np.sort(distances)[3 * len(days) // 4 - 1]
        sqrt_weights = np.maximum(1 - (distances / bandwidth) ** 3, 0) ** 1.5
        design = np.vander((days - x0) / bandwidth, 3, increasing=True)
        rows.append(np.linalg.pinv(sqrt_weights[:, None] * design)[0] * sqrt_weights)
    return np.array(rows)


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "task_rows": 5000}])
def test_loess_bands_match_full_hat_matrix_across_series_lengths(
    spark, set_limits, limits
):
    set_limits(**limits)
    rng = np.random.default_rng(4)
    days_by_factor = {
        "few": np.array([0, 3, 4, 9, 20, 21, 40, 90, 91]),
        "just_over_the_runs": np.arange(65) * 7,
        "uneven": np.unique(rng.lognormal(6, 1, 100).astype(int)),
        "outlier": np.r_[np.arange(150) * 7, 40_000],
        "paused": np.r_[np.arange(300), np.arange(5000, 6200)],
    }
    series = {
        name: (days, rng.normal(size=len(days)))
        for name, days in days_by_factor.items()
    }
    bands_pdf = trend_with_band(
        make_series_df(spark, **series), spline_from=10**9
    ).toPandas()
    for name, (days, values) in series.items():
        band_pdf = bands_pdf[bands_pdf["factor"] == name]
        weights = compute_smoother_matrix(days, band_pdf["x"])
        residual_matrix = np.eye(len(days)) - compute_smoother_matrix(days, days)
        residual_cov = residual_matrix @ residual_matrix.T
        variance = np.sum((residual_matrix @ values) ** 2) / np.trace(residual_cov)
        std_errors = np.sqrt(variance * np.sum(weights**2, axis=1))
        t_critical = _student_t_quantile(
            0.95, np.trace(residual_cov) ** 2 / np.sum(residual_cov**2)
        )
        assert band_pdf["method"].tolist() == ["loess"] * 80
        assert band_pdf["trend"].tolist() == pytest.approx(
            weights @ values, rel=1e-7, abs=1e-9
        )
        assert band_pdf["std_error"].tolist() == pytest.approx(std_errors, rel=1e-7)
        margins = band_pdf["upper"] - band_pdf["trend"]
        assert margins.tolist() == pytest.approx(t_critical * std_errors, rel=2e-5)


def test_interpolating_fit_has_no_confidence_band(spark):
    band_pdf = trend_with_band(
        make_series_df(spark, a=([0, 1, 3, 7, 15, 31], [2, 1, 4, 3, 6, 5]))
    ).toPandas()
    assert band_pdf["trend"].notna().all() and band_pdf["upper"].isna().all()
    assert trend_with_band(make_series_df(spark)).collect() == []


@pytest.mark.parametrize(("length", "method"), [(120, "loess"), (1000, "spline")])
def test_confidence_band_coverage_is_near_95_percent(spark, length, method):
    rng = np.random.default_rng(2)
    days = np.arange(length) * 7
    true_curve = np.poly1d([2 / days[-1] ** 2, -1.5 / days[-1], 3])
    noisy_series = {
        f"s{i}": (days, true_curve(days) + rng.normal(0, 0.2, length))
        for i in range(40)
    }
    bands_pdf = trend_with_band(make_series_df(spark, **noisy_series)).toPandas()
    assert set(bands_pdf["method"]) == {method}
    covered = (bands_pdf["lower"] <= true_curve(bands_pdf["x"])) & (
        true_curve(bands_pdf["x"]) <= bands_pdf["upper"]
    )
    assert 0.92 < covered.mean() < 0.985


def test_spline_from_sufficient_statistics_matches_direct_fit(
    spark, set_limits, monkeypatch
):
    set_limits(task_rows=5000)
    monkeypatch.setattr("tallyfit.operators.smoothing._SPLINE_PENALTIES", [1e-16])
    rng = np.random.default_rng(3)
    days = np.sort(rng.choice(9000, 1200, replace=False))
    values = 3 + np.sin(days / 900) + rng.normal(0, 0.3, 1200)
    band_pdf = trend_with_band(make_series_df(spark, a=(days, values))).toPandas()

    def build_spline_basis(x):
        knots = np.quantile(days, np.linspace(0, 1, 10))
        cubic_terms = np.maximum(x[:, None] - knots[:-1], 0) ** 3 / (
            knots[-1] - knots[:-1]
        )
        return np.column_stack(
            [x**0, x / 1e4, (cubic_terms[:, :-1] - cubic_terms[:, -1:]) / 1e8]
        )

    weights = build_spline_basis(band_pdf["x"].to_numpy()) @ np.linalg.pinv(
        build_spline_basis(days)
    )
    [rss] = np.linalg.lstsq(build_spline_basis(days), values)[1]
    assert band_pdf["trend"].tolist() == pytest.approx(weights @ values)
    std_errors = np.sqrt(rss / (len(days) - 2) * (weights**2).sum(axis=1))
    assert band_pdf["std_error"].tolist() == pytest.approx(std_errors)
