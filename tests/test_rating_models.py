"""Tests for the effects model, penalty tuning, joint ridge, recommendations and genre clusters."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyfit.models.clusters import with_set_clusters
from tallyfit.models.effects import EffectsModel, fit_grid
from tallyfit.models.recommend import recommend_unseen_items
from tallyfit.models.ridge import fit_joint_ridge
from tallyfit.models.shrinkage import LAMBDAS
from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.effects import joint_ridge_effects, make_effects_estimator
from tallyfit.plans.ratings.evaluate import tune_factor_lambdas
from tallyfit.plans.ratings.genres import clustered_genre_model, genre_clusters
from tallyfit.plans.ratings.prepare import FACTORS
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import live_tables
from tallyfit.sources.tables import literal_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, collect_tuples


@pytest.fixture
def six_ratings(spark):
    rows = [
        (1, 10, 5.0),
        (1, 20, 3.0),
        (2, 10, 4.0),
        (2, 20, 2.0),
        (3, 10, 3.0),
        (3, 30, 1.0),
    ]
    return literal_table(spark, rows, "user int, item int, rating double")


def test_regularized_effects_match_hand_computed_values(six_ratings):
    model = make_effects_estimator(["item", "user"], regParam=1).fit(six_ratings)
    items = [
        ("item", "10", 3, 3 / 4),
        ("item", "20", 2, -1 / 3),
        ("item", "30", 1, -1.0),
    ]
    users = [
        ("user", "1", 2, 19 / 36),
        ("user", "2", 2, -5 / 36),
        ("user", "3", 2, -7 / 12),
    ]
    assert (model.mu, model.n) == (3, 6)
    assert_same_rows(model.levels(), items + users)


def test_published_model_returns_null_effect_for_unseen_level(
    spark, six_ratings, tmp_path
):
    make_effects_estimator(["item", "user"]).fit(six_ratings).publish(str(tmp_path))
    pairs_df = literal_table(spark, [(3, 20), (9, 10)], "user int, item int")
    expected = [(3, 20, -0.5, -0.5, 2.0, 2.0), (9, 10, 1.0, None, None, 4.0)]
    assert_same_rows(
        EffectsModel.published(spark, str(tmp_path)).transform(pairs_df), expected
    )


def test_fit_grid_matches_separate_fits(six_ratings):
    candidates = [(0.0, 0.0), (0.0, 2.5), (4.0, 2.5), (math.inf, 1.0)]
    grid = fit_grid(six_ratings, "rating", ["item", "user"], candidates, mu=3.5)
    rows = six_ratings.toArrow().to_pylist()
    errors = grid.rmse(six_ratings)
    for candidate in candidates:
        fitted = brute_force.effects(rows, ["item", "user"], candidate, 3.5)
        expected = [
            (f, str(level), b) for f in fitted for level, b in fitted[f].items()
        ]
        assert_same_rows(grid.model(candidate).levels().drop("n"), expected)
        squared_errors = brute_force.compute_residuals(rows, fitted, 3.5) ** 2
        assert errors[candidate] == pytest.approx(math.sqrt(squared_errors.mean()))


def test_pre_aggregation_preserves_effects(spark):
    factors = ["a", "b", "c", "d"]
    factor_exprs = [f"nullif(pmod(hash(id, '{f}'), 3), 0) AS {f}" for f in factors]
    df = spark.range(500).selectExpr(*factor_exprs, "double(id % 5) AS rating")
    fitted = brute_force.effects(df.toArrow().to_pylist(), factors, [2] * 4, 2)
    expected = [
        (f, level and str(level), b) for f in factors for level, b in fitted[f].items()
    ]
    assert_same_rows(
        make_effects_estimator(factors, regParam=2).fit(df).levels().drop("n"), expected
    )


def test_tuned_lambdas_are_coordinate_wise_optimal(spark, awkward_dir):
    query = f"FROM ({sql.TIDY_RATINGS}) JOIN ({sql.THREE_WAY_SPLIT}) USING (row_key)"
    rows = run_sql(query, awkward_dir).to_pylist()
    train, test = (
        [row for row in rows if row["split"] == name] for name in ("train", "test")
    )
    mu = np.mean([row["rating"] for row in train])

    def compute_rmse(penalties):
        fitted = brute_force.effects(train, FACTORS, penalties, mu)
        return math.sqrt(np.mean(brute_force.compute_residuals(test, fitted, mu) ** 2))

    result = tune_factor_lambdas(spark, awkward_dir).orderBy("position").collect()
    lambdas = [row.lam for row in result]
    assert tuple(row.factor for row in result) == FACTORS
    assert result[0].rmse == pytest.approx(compute_rmse(lambdas))
    assert result[0].shared_rmse == pytest.approx(
        min(compute_rmse([lam] * 5) for lam in LAMBDAS)
    )
    assert result[0].rmse <= result[0].shared_rmse
    candidates = (
        [*lambdas[:i], lam, *lambdas[i + 1 :]] for i in range(5) for lam in LAMBDAS
    )
    assert min(map(compute_rmse, candidates)) >= result[0].rmse - 1e-4


def test_joint_ridge_matches_closed_form_solution(six_ratings):
    df = six_ratings.selectExpr("*", "item > 10 AS genre")
    factors = ["item", "user", "genre"]
    initial_model = make_effects_estimator(factors, regParam=2).fit(df)
    tables_before = live_tables()
    fit = fit_joint_ridge(
        df, "rating", initial_model, {"item": ["genre"]}, tolerance=1e-4
    )
    assert fit.iterations > 2 and len(live_tables() - tables_before) == len(factors)
    effects = fit.model.levels().collect()
    x = np.array(
        [[str(r[e.factor]).lower() == e.level for e in effects] for r in df.collect()]
    )
    y = np.array([row.rating - 3 for row in df.collect()])
    expected = np.linalg.solve(
        x.T @ x.astype(float) + 2 * np.eye(len(effects)), x.T @ y
    )
    assert fit.converged
    assert [e.effect for e in effects] == pytest.approx(expected, abs=5e-4)


def test_joint_ridge_reports_non_convergence_at_max_iterations(six_ratings):
    initial_model = make_effects_estimator(["item", "user"], regParam=0.1).fit(
        six_ratings
    )
    assert not fit_joint_ridge(
        six_ratings, "rating", initial_model, {}, 1e-9, max_iterations=1
    ).converged


def test_joint_effects_are_near_coordinate_wise_optimum(spark, awkward_dir, tmp_path):
    cast_exprs = ", ".join(f"{factor}::VARCHAR AS {factor}" for factor in FACTORS)
    rows = run_sql(
        f"SELECT rating, {cast_exprs} FROM ({sql.TIDY_RATINGS})", awkward_dir
    ).to_pylist()
    mu = np.mean([row["rating"] for row in rows])
    levels = collect_tuples(joint_ridge_effects(spark, awkward_dir, str(tmp_path)))
    joint_effects = {
        factor: {level: b for f, level, _, b in levels if f == factor}
        for factor in FACTORS
    }
    residuals = brute_force.compute_residuals(rows, joint_effects, mu)
    for factor, level, n, effect in levels:
        partial_residuals = residuals[[row[factor] == level for row in rows]] + effect
        assert len(partial_residuals) == n
        assert effect == pytest.approx(partial_residuals.sum() / (n + 5), abs=0.01)

    def compute_objective(fitted):
        squared_norm = sum(
            b**2 for effects in fitted.values() for b in effects.values()
        )
        return (
            np.sum(brute_force.compute_residuals(rows, fitted, mu) ** 2)
            + 5 * squared_norm
        )

    assert compute_objective(joint_effects) < compute_objective(
        brute_force.effects(rows, FACTORS, [5] * 5, mu)
    )
    assert CommitFolder(spark, str(tmp_path)).read("convergence").first().converged


@pytest.mark.parametrize(("count", "shortlist"), [(10, 40), (40, 256)])
def test_recommends_top_unseen_items_for_long_histories(spark, count, shortlist):
    rng = random.Random(3)
    scores = {
        item: rng.randint(0, 30) / 10 + rng.random() * 1e-12 for item in range(200)
    }
    ranking = sorted(scores, key=lambda item: (-round(scores[item], 9), item))
    histories = [
        [],
        ranking,
        ranking[:-3],
        ranking[:32],
        ranking[:100],
        ranking[1:70] * 2,
        [999],
    ]
    histories += [rng.sample(ranking, size) for size in (5, 120, 185)]
    seen = [(user, item) for user, items in enumerate(histories) for item in items]
    recommendations_df = recommend_unseen_items(
        spark.range(len(histories)).toDF("user_id"),
        literal_table(spark, scores.items(), "item_id bigint, score double"),
        literal_table(
            spark, [*seen, (None, 1), (1, None), (77, 1)], "user_id long, item_id long"
        ),
        count,
        shortlist,
    )
    expected = [
        (user, rank, item, scores[item])
        for user, items in enumerate(histories)
        for rank, item in enumerate(
            [i for i in ranking if i not in items][:count], start=1
        )
    ]
    assert_same_rows(recommendations_df, expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_genre_clusters_are_compact_and_consistent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    item_genres = {
        item: frozenset(name.strip(" ").lower() for name in (genres or "").split("|"))
        - {""}
        for item, genres in collect_tuples(
            run_sql("SELECT item_id, genres FROM movies", data_dir)
        )
    }
    result = collect_tuples(genre_clusters(spark, data_dir))
    assert {item: n for item, n, _ in result} == {
        item: len(genres) for item, genres in item_genres.items()
    }
    clusters_by_genre_set = defaultdict(set)
    for item, n, cluster in result:
        assert cluster in range(1, 11) if n else cluster is None
        clusters_by_genre_set[item_genres[item]].add(cluster)
    assert all(len(clusters) == 1 for clusters in clusters_by_genre_set.values())

    vocabulary = sorted(frozenset().union(*item_genres.values()))
    x = np.array(
        [
            [name in item_genres[item] for name in vocabulary]
            for item, n, _ in result
            if n
        ]
    )
    cluster_ids, labels = np.unique(
        [cluster for _, n, cluster in result if n], return_inverse=True
    )
    centroids = np.array(
        [x[labels == cluster].mean(axis=0) for cluster in range(len(cluster_ids))]
    )
    sq_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(x)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    assert assigned_sq_distances.sum() <= 0.7 * ((x - x.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("sets", [[["a"]], [["a"], ["a", "b"]]])
def test_assigns_one_cluster_per_distinct_set_for_small_inputs(spark, sets):
    df = literal_table(
        spark, [(names,) for names in [[], *sets, *sets]], "names array<string>"
    )
    clusters = {row.cluster for row in with_set_clusters(df, "names").collect()}
    assert clusters == {None, *range(1, len(sets) + 1)}


def test_model_variants_match_reference_fits(spark, awkward_dir):
    clusters = {
        row.item_id: row.cluster for row in genre_clusters(spark, awkward_dir).collect()
    }
    query = f"FROM ({sql.TIDY_RATINGS}) JOIN ({sql.THREE_WAY_SPLIT}) USING (row_key)"
    rows = run_sql(query, awkward_dir).to_pylist()
    rows = [row | {"cluster": clusters.get(row["item_id"])} for row in rows]
    train, test = (
        [row for row in rows if row["split"] == name] for name in ("train", "test")
    )
    mu = np.mean([row["rating"] for row in train])

    def evaluate(genre_factors, blend=None):
        factors = ["item_id", "user_id", "week", *genre_factors, "year"]
        fitted = brute_force.effects(train, factors, [5] * len(factors), mu)
        for factor in ("week", "year") if blend else ():
            periods = [level for level in fitted[factor] if level]
            days = [
                (v if factor == "week" else date(v, 1, 1)).toordinal() for v in periods
            ]
            effects = [fitted[factor][v] for v in periods]
            counts = Counter(row[factor] for row in train)
            for level, day, effect in zip(periods, days, effects, strict=True):
                smoothed = brute_force.loess(days, effects, day)
                fitted[factor][level] = blend(effect, smoothed, counts[level])
        rmse = math.sqrt(np.mean(brute_force.compute_residuals(test, fitted, mu) ** 2))
        return (
            sum(len(fitted[f]) for f in genre_factors),
            blend is not None,
            len(test),
            rmse,
        )

    metrics = {
        "original": evaluate(["genres"]),
        "smooth time": evaluate(["genres"], lambda _, smoothed, n: smoothed),
        "clustered genres": evaluate(["cluster"]),
        "clustered genres and smooth time": evaluate(
            ["cluster"], lambda _, smoothed, n: smoothed
        ),
        "shrunk toward clusters and curves": evaluate(
            ["cluster", "genres"],
            lambda effect, smoothed, n: effect + smoothed * 5 / (n + 5),
        ),
    }
    expected = [
        (name, *row, row[-1] - metrics["original"][-1]) for name, row in metrics.items()
    ]
    assert_same_rows(clustered_genre_model(spark, awkward_dir), expected)
