"""The rating queries restated in plain DuckDB SQL, with no thought of scale.

A constant named after a query states that query's result, and expects the input tables as views
under their names. The tests compare the two. The rest are fragments that the statements share.
"""

_FACTORS = ("item_id", "user_id", "week", "genres", "year")

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
DECIMAL_PATTERN = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_TITLE_PATTERN = r"'(?s)^(.*) \(([0-9]{4})\) *$'"
_NAME_EXPR = f"CASE WHEN regexp_matches(title, {_TITLE_PATTERN}) THEN regexp_extract(title, {_TITLE_PATTERN}, 1) END"
_YEAR_EXPR = f"try_cast(regexp_extract(title, {_TITLE_PATTERN}, 2) AS INTEGER)"
WEEK_EXPR = "DATE '1970-01-01' + try_cast(floor((ts::DOUBLE + 43200) / 604800) * 7 + 3 AS INTEGER)"

VALID_RATINGS = "SELECT * FROM ratings WHERE isfinite(rating)"
VALID_EVENTS = "SELECT DISTINCT * FROM rating_feed WHERE isfinite(rating)"


def trimmed_fields_sql(separator: str) -> str:
    """The fields of ``line`` without the white space around them."""
    return (
        f"[trim(field, {_WHITESPACE}) FOR field IN string_split(line, '{separator}')]"
    )


def fact_table_sql(ratings: str, movies: str = "SELECT * FROM movies") -> str:
    """The ratings with title, year, genres and week."""
    return f"""
    SELECT r.*, {_NAME_EXPR} AS title, {_YEAR_EXPR} AS year, genres, {WEEK_EXPR} AS week
    FROM ({ratings}) r LEFT JOIN ({movies}) m USING (item_id)"""


def _holdout_sql(rows: str, seed: int) -> str:
    """The rows of a named table with ``stratum``, ``holdout`` and whether they are ``known``."""
    return f"""
    WITH breaks AS (
        SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM {rows}
    ), strata AS (
        SELECT *, greatest(1, (SELECT count(*) FROM breaks WHERE edge < rating))::INT AS stratum
        FROM {rows}
    ), drawn AS (
        SELECT *,
            row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || row_key), row_key)
                <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS holdout
        FROM strata
    )
    SELECT *, bool_or(NOT holdout) OVER (PARTITION BY user_id)
        AND bool_or(NOT holdout) OVER (PARTITION BY item_id) AS known
    FROM drawn"""


def _split_ctes(facts: str) -> str:
    """Common table expressions ``facts``, ``splits``, ``train``, ``test`` and ``mean``."""
    return f"""
    facts AS MATERIALIZED ({facts}),
    outer_draw AS MATERIALIZED ({_holdout_sql("facts", 1)}),
    pool AS (
        SELECT * EXCLUDE (stratum, holdout, known) FROM outer_draw WHERE NOT (holdout AND known)
    ),
    splits AS MATERIALIZED (
        SELECT *, IF(holdout, IF(known, 'test', 'dropped'), 'train') AS split
        FROM ({_holdout_sql("pool", 2)})
        UNION ALL
        SELECT *, 'validation' FROM outer_draw WHERE holdout AND known
    ),
    train AS (SELECT * FROM splits WHERE split = 'train'),
    test AS (SELECT * FROM splits WHERE split = 'test'),
    mean AS (SELECT avg(rating) AS mu FROM train)"""


def _fit_ctes(name: str, rows: str, settings: str) -> str:
    """Common table expressions ``<name>_<factor>`` for each row of ``lam`` and ``omitted``."""
    steps = [f"""{name}_0 AS (
            SELECT r.*, lam, omitted, rating - mu AS residual FROM {rows} r, ({settings}), mean
        )"""]
    for position, factor in enumerate(_FACTORS):
        steps.append(f"""
        {name}_{factor} AS MATERIALIZED (
            SELECT lam, omitted, {factor} AS level, count(*) AS n,
                IF(omitted = '{factor}', 0, sum(residual) / (count(*) + lam)) AS effect
            FROM {name}_{position} GROUP BY lam, omitted, {factor}
        ), {name}_{position + 1} AS MATERIALIZED (
            SELECT r.* REPLACE (residual - effect AS residual)
            FROM {name}_{position} r JOIN {name}_{factor} e
                ON r.lam = e.lam AND r.omitted = e.omitted AND {factor} IS NOT DISTINCT FROM level
        )""")
    return ",".join(steps)


def _at(lam: str) -> str:
    return f"SELECT CAST({lam} AS DOUBLE) AS lam, 'none' AS omitted"


def _score(name: str, rows: str, settings: str) -> str:
    """The rows with ``b_<factor>``, ``n_<factor>`` and both predictions, for each setting."""
    joins = "".join(f"""
        LEFT JOIN {name}_{f} e_{f} ON e_{f}.lam = s.lam AND e_{f}.omitted = s.omitted
            AND r.{f} IS NOT DISTINCT FROM e_{f}.level""" for f in _FACTORS)
    return f"""
    SELECT r.*, s.*, mu, {", ".join(f"e_{f}.effect AS b_{f}, e_{f}.n AS n_{f}" for f in _FACTORS)},
        mu + {" + ".join(f"b_{f}" for f in _FACTORS)} AS prediction,
        mu + {" + ".join(f"coalesce(b_{f}, 0)" for f in _FACTORS)} AS prediction_filled
    FROM {rows} r CROSS JOIN ({settings}) s CROSS JOIN mean {joins}"""


def _levels(name: str, factors: tuple[str, ...] = _FACTORS) -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS factor, level::VARCHAR AS level, n, effect FROM {name}_{f}"
        for f in factors
    )


def _rmse_sql(prediction: str = "prediction_filled") -> str:
    return f"sqrt(avg((rating - ({prediction})) ** 2))"


def _level_means_sql(facts: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{f}' AS factor, {f}::VARCHAR AS level, count(*) AS n, avg(rating) AS mean_rating
        FROM {facts} GROUP BY {f}"""
        for f in _FACTORS
    )


def _stepwise_rmse_sql(scored: str) -> str:
    def step(count: int, added: str) -> str:
        used = _FACTORS[:count]
        unseen = " OR ".join(["false", *(f"b_{f} IS NULL" for f in used)])
        prediction = " + ".join(["mu", *(f"coalesce(b_{f}, 0)" for f in used)])
        return f"""
        SELECT {count + 1} AS step, '{added}' AS added, count(*) AS n,
            count(*) FILTER ({unseen}) AS n_unseen, {_rmse_sql(prediction)} AS rmse
        FROM {scored} WHERE lam = 0"""

    return " UNION ALL ".join(step(*each) for each in enumerate(["mu", *_FACTORS]))


def _model_selection_ctes(facts: str) -> str:
    """Common table expressions up to ``curve``, ``ladder`` and the scored ``validation`` rows."""
    grid = "SELECT range / 4 AS lam, 'none' AS omitted FROM range(41)"
    best = "SELECT * FROM chosen"
    return f"""
    {_split_ctes(facts)},
    {_fit_ctes("grid", "train", grid)},
    scored AS MATERIALIZED ({_score("grid", "test", grid)}),
    ladder AS ({_stepwise_rmse_sql("scored")}),
    curve AS MATERIALIZED (
        SELECT lam, {_rmse_sql()} AS rmse FROM ({grid}) LEFT JOIN scored USING (lam) GROUP BY lam
    ),
    chosen AS MATERIALIZED (SELECT lam, 'none' AS omitted FROM curve ORDER BY rmse, lam LIMIT 1),
    {_fit_ctes("final", "(SELECT * FROM splits WHERE split <> 'validation')", best)},
    validation AS ({_score("final", "(SELECT * FROM splits WHERE split = 'validation')", best)})"""


_STORED_FACTS_CTES = f"facts AS ({fact_table_sql(VALID_RATINGS)}), mean AS (SELECT avg(rating) AS mu FROM facts)"
_STORED_MODEL_CTES = f"{_STORED_FACTS_CTES}, {_fit_ctes('model', 'facts', _at('5'))}"
_STORED_SPLIT_CTES = _split_ctes(fact_table_sql(VALID_RATINGS))

SCORED_EVENTS = f"""
WITH {_STORED_MODEL_CTES}, events AS ({fact_table_sql("SELECT DISTINCT * FROM rating_feed")})
{_score("model", "events", _at("5"))}
"""

PARSE_RATING_LINES = f"""
WITH fields AS (SELECT line_no, {trimmed_fields_sql("::")} AS f FROM rating_lines)
SELECT line_no,
    len(f) = 4 AND regexp_full_match(f[1], '[0-9]{{1,18}}')
        AND regexp_full_match(f[2], '[0-9]{{1,18}}') AND regexp_full_match(f[3], {DECIMAL_PATTERN})
        AND regexp_full_match(f[4], '-?[0-9]{{1,10}}') AS ok,
    IF(ok, f[1], NULL)::BIGINT AS user_id, IF(ok, f[2], NULL)::BIGINT AS item_id,
    IF(ok, f[3], NULL)::DOUBLE AS rating, IF(ok, f[4], NULL)::BIGINT AS ts
FROM fields
"""

PARSE_MOVIE_LINES = f"""
WITH fields AS (
    SELECT line_no, string_split(line, '::') AS f, trim(f[1], {_WHITESPACE}) AS id FROM movie_lines
)
SELECT line_no, IF(regexp_full_match(id, '[0-9]{{1,18}}'), id, NULL)::BIGINT AS item_id,
    coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM fields
"""

_ACCEPTED_LINES = f"SELECT line_no AS row_key, * FROM ({PARSE_RATING_LINES}) WHERE ok"
_DEDUPLICATED_MOVIES = f"""
SELECT * FROM ({PARSE_MOVIE_LINES})
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
"""

RATING_INGEST_JOB = f"""
SELECT row_key, user_id, item_id, rating, title, year, genres, week
FROM ({fact_table_sql(_ACCEPTED_LINES, _DEDUPLICATED_MOVIES)})
"""

_RESULTS = f"""
SELECT step,
    IF(step = 1, 'Average',
        array_to_string(['Movie', 'User', 'Time', 'Genre', 'Publish'][:step - 1], ' + ')
            || ' Effect'
    ) || ' Model' AS method,
    0::DOUBLE AS lam, n, rmse
FROM ladder
UNION ALL
SELECT 7, 'Regularized Movie + User + Time + Genre + Year Effect Model', lam,
    (SELECT count(*) FROM test), rmse
FROM chosen JOIN curve USING (lam)
UNION ALL
SELECT 8, 'Final RMSE on Validation Set', (SELECT lam FROM chosen), count(*), {_rmse_sql()}
FROM validation
"""

RATING_MODEL_JOB = f"WITH {_model_selection_ctes(RATING_INGEST_JOB)} {_RESULTS}"

RATING_LEADERBOARD = (
    f"WITH {_model_selection_ctes(fact_table_sql(VALID_RATINGS))} {_RESULTS}"
)

RATING_REPORT_JOB = f"""
WITH {_model_selection_ctes(RATING_INGEST_JOB)},
markers AS (SELECT factor, avg(mean_rating) AS mu FROM ({_level_means_sql("facts")}) GROUP BY factor)
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'validation') AS n_validation,
    (SELECT mu FROM markers WHERE factor = 'item_id') AS item_mu,
    (SELECT mu FROM markers WHERE factor = 'user_id') AS user_mu,
    (SELECT mu FROM markers WHERE factor = 'week') AS week_mu,
    (SELECT mu FROM markers WHERE factor = 'genres') AS genres_mu,
    (SELECT mu FROM markers WHERE factor = 'year') AS year_mu,
    (SELECT lam FROM chosen) AS best_lambda,
    (SELECT rmse FROM ladder WHERE step = 1) AS baseline_rmse,
    (SELECT min(rmse) FROM curve) AS regularized_rmse,
    (SELECT {_rmse_sql()} FROM validation) AS validation_rmse
FROM splits
"""

EXTRACT_TITLE_YEAR = f"""
SELECT item_id, {_NAME_EXPR} AS name, {_YEAR_EXPR} AS year, make_date(nullif(year, 0), 1, 1) AS release_date
FROM movies
"""

TIDY_RATINGS = f"SELECT * EXCLUDE (ts) FROM ({fact_table_sql(VALID_RATINGS)})"

RATING_AUDIT = f"""
UNPIVOT (
    SELECT count(*) AS "rows",
        count(*) FILTER (user_id IS NULL) AS missing_user,
        count(*) FILTER (r.item_id IS NULL) AS missing_item,
        count(*) FILTER (ts IS NULL) AS missing_ts,
        count(*) FILTER (isfinite(rating) IS NOT TRUE) AS missing_rating,
        count(*) FILTER (r.item_id IS NOT NULL AND m.item_id IS NULL) AS unknown_movie,
        count(*) FILTER (m.item_id IS NOT NULL AND {_YEAR_EXPR} IS NULL) AS no_year,
        count(*) - count(DISTINCT (user_id, r.item_id, rating, ts)) AS repeated_content,
        count(*) FILTER (user_id IS NOT NULL AND r.item_id IS NOT NULL)
            - count(DISTINCT (user_id, r.item_id))
                FILTER (user_id IS NOT NULL AND r.item_id IS NOT NULL) AS repeated_pair
    FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
) ON COLUMNS(*) INTO NAME measure VALUE n
"""

KNOWN_FEED_RATINGS = f"""
SELECT event_id, user_id, item_id, rating, ts FROM ({VALID_EVENTS}) e
WHERE EXISTS (FROM ({VALID_RATINGS}) r WHERE r.user_id IS NOT DISTINCT FROM e.user_id)
    AND EXISTS (FROM ({VALID_RATINGS}) r WHERE r.item_id IS NOT DISTINCT FROM e.item_id)
"""

SPLIT_BY_QUANTILE = f"""
WITH rated AS ({VALID_RATINGS}) SELECT row_key, stratum, holdout FROM ({_holdout_sql("rated", 1)})
"""

HOLDOUT_RETURN_UNSEEN = f"""
WITH rated AS ({VALID_RATINGS})
SELECT row_key, user_id, item_id, IF(holdout AND known, 'validation', 'train') AS split,
    holdout AND NOT known AS returned
FROM ({_holdout_sql("rated", 1)})
"""

THREE_WAY_SPLIT = f"WITH {_split_ctes(VALID_RATINGS)} SELECT row_key, split FROM splits"

SPLIT_SIZES = f"""
WITH {_split_ctes(VALID_RATINGS)}
SELECT split, count(row_key) AS n,
    count(DISTINCT [user_id]) FILTER (row_key IS NOT NULL) AS n_users,
    count(DISTINCT [item_id]) FILTER (row_key IS NOT NULL) AS n_items, avg(rating) AS mean_rating
FROM (VALUES ('train'), ('test'), ('validation'), ('dropped')) names(split)
LEFT JOIN splits USING (split)
GROUP BY split
"""

RATING_OVERVIEW = f"""
SELECT count(*) AS n_ratings, count(DISTINCT [user_id]) AS n_users,
    count(DISTINCT [item_id]) AS n_items, avg(rating) AS mean_rating
FROM ({VALID_RATINGS})
"""

FACTOR_GROUP_MEANS = (
    f"WITH facts AS ({fact_table_sql(VALID_RATINGS)}) {_level_means_sql('facts')}"
)

MEAN_OF_GROUP_MEANS = f"""
SELECT factor, count(*) AS n_levels, avg(mean_rating) AS mean_of_means,
    min(mean_rating) AS min_mean, max(mean_rating) AS max_mean,
    (SELECT avg(rating) FROM ({VALID_RATINGS})) AS overall_mean
FROM ({FACTOR_GROUP_MEANS}) GROUP BY factor
"""

GROUP_MEAN_HISTOGRAMS = f"""
WITH placed AS (
    SELECT factor, mean_rating AS x,
        (max(mean_rating) OVER same - min(mean_rating) OVER same) / 29 AS width,
        IF(width = 0, 0, ceil(x / width - 0.5 - 1e-8))::BIGINT AS slot
    FROM ({FACTOR_GROUP_MEANS}) WHERE factor IN ('item_id', 'user_id', 'genres')
    WINDOW same AS (PARTITION BY factor)
), bins AS (
    SELECT factor, width, avg(x) AS marker, min(slot) AS lowest,
        unnest(generate_series(min(slot), max(slot))) AS slot
    FROM placed GROUP BY factor, width
)
SELECT factor, (slot - lowest + 1)::INT AS bin, IF(width = 0, marker, slot * width) AS centre,
    (SELECT count(*) FROM placed p WHERE p.factor = b.factor AND p.slot = b.slot) AS n, marker
FROM bins b
"""

MEAN_SERIES = f"""
WITH facts AS ({fact_table_sql(VALID_RATINGS)}), dated AS (
    SELECT 'week' AS factor, week AS period, rating FROM facts
    UNION ALL
    SELECT 'year', make_date(year, 1, 1), rating FROM facts
)
SELECT factor, period, count(*) AS n, avg(rating) AS mean_rating,
    avg(avg(rating)) OVER (PARTITION BY factor) AS baseline
FROM dated GROUP BY factor, period
"""

_UNREGULARIZED_MODEL_CTES = (
    f"{_STORED_FACTS_CTES}, {_fit_ctes('model', 'facts', _at('0'))}"
)

ITEM_EFFECTS = f"""
WITH {_UNREGULARIZED_MODEL_CTES} SELECT level AS item_id, n, effect, mu FROM model_item_id, mean
"""

USER_EFFECTS = f"WITH {_UNREGULARIZED_MODEL_CTES} SELECT level AS user_id, n, effect FROM model_user_id"

CONTEXT_EFFECTS = f"WITH {_UNREGULARIZED_MODEL_CTES} {_levels('model', _FACTORS[2:])}"

REGULARIZED_EFFECTS = f"""
WITH {_STORED_MODEL_CTES} {_levels("model")}
UNION ALL SELECT 'mu', NULL, count(*), avg(rating) FROM facts
"""

EFFECT_LADDER_RMSE = f"""
WITH {_STORED_SPLIT_CTES}, {_fit_ctes("model", "train", _at("0"))},
scored AS ({_score("model", "test", _at("0"))})
{_stepwise_rmse_sql("scored")}
"""

LAMBDA_SWEEP = f"""
WITH {_model_selection_ctes(fact_table_sql(VALID_RATINGS))}
SELECT (lam * 4)::INT AS step, lam, rmse,
    rmse IS NOT NULL AND lam = (SELECT lam FROM chosen) AS best
FROM curve
"""

REFIT_AND_VALIDATE = f"""
WITH {_model_selection_ctes(fact_table_sql(VALID_RATINGS))}
SELECT row_key, rating, prediction_filled AS prediction, lam,
    (SELECT {_rmse_sql()} FROM validation) AS rmse
FROM validation
"""

PREDICT_RATINGS = f"""
SELECT event_id, b_item_id AS b_item, b_user_id AS b_user, b_week, b_genres, b_year,
    prediction, prediction_filled
FROM ({SCORED_EVENTS})
"""

FEED_RMSE = f"""
SELECT b_item_id IS NOT NULL AS item_known, b_user_id IS NOT NULL AS user_known,
    b_week IS NOT NULL AS week_known, count(*) AS n, count(*) - count(prediction) AS n_missing,
    IF(count(*) = count(prediction), {_rmse_sql("prediction")}, NULL) AS rmse,
    {_rmse_sql()} AS rmse_filled, {_rmse_sql("mu")} AS rmse_baseline
FROM ({SCORED_EVENTS}) WHERE isfinite(rating) GROUP BY 1, 2, 3
"""

_SHRINKAGE_SETTINGS = f"{_at('0')} UNION ALL {_at('5')}"

RMSE_BY_SUPPORT = f"""
WITH {_STORED_SPLIT_CTES}, {_fit_ctes("model", "train", _SHRINKAGE_SETTINGS)},
errors AS (
    SELECT lam, (rating - prediction_filled) ** 2 AS square,
        unnest(['item_id', 'user_id']) AS factor, unnest([n_item_id, n_user_id]) AS support
    FROM ({_score("model", "test", _SHRINKAGE_SETTINGS)})
)
SELECT factor, (10 ** floor(log10(support + 0.5)))::BIGINT AS min_support,
    count(*) FILTER (lam = 0) AS n, sqrt(avg(square) FILTER (lam = 0)) AS rmse_plain,
    sqrt(avg(square) FILTER (lam = 5)) AS rmse_shrunk
FROM errors GROUP BY 1, 2
"""

_ABLATION_SETTINGS = (
    f"SELECT 5::DOUBLE AS lam, unnest({['none', *_FACTORS]}) AS omitted"
)

FACTOR_ABLATION = f"""
WITH {_STORED_SPLIT_CTES}, {_fit_ctes("model", "train", _ABLATION_SETTINGS)}
SELECT omitted, count(row_key) AS n, {_rmse_sql()} AS rmse
FROM ({_ABLATION_SETTINGS}) LEFT JOIN ({_score("model", "test", _ABLATION_SETTINGS)}) USING (omitted)
GROUP BY omitted
"""

TOP_MOVIES = f"""
WITH {_STORED_FACTS_CTES}, {_fit_ctes("model", "facts", _SHRINKAGE_SETTINGS)}
SELECT lam > 0 AS shrunk, side,
    row_number() OVER (PARTITION BY lam, side ORDER BY sign * round(effect, 9), level)::INT
        AS position,
    level AS item_id, title, n, effect
FROM model_item_id CROSS JOIN (VALUES ('best', -1), ('worst', 1)) sides(side, sign)
LEFT JOIN movies ON level = movies.item_id
WHERE level IS NOT NULL
QUALIFY position <= 10
"""

RECOMMEND_MOVIES = f"""
WITH {_STORED_MODEL_CTES}, candidates AS (
    SELECT item_id, i.effect + g.effect + y.effect AS score
    FROM movies
    JOIN model_item_id i ON i.level = item_id
    JOIN model_genres g ON g.level IS NOT DISTINCT FROM genres
    JOIN model_year y ON y.level IS NOT DISTINCT FROM {_YEAR_EXPR}
), pairs AS (
    SELECT level AS user_id, item_id, score, mu + effect + score AS prediction
    FROM model_user_id, candidates, mean WHERE level IS NOT NULL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT
        AS position,
    item_id, prediction
FROM pairs ANTI JOIN ratings USING (user_id, item_id)
QUALIFY position <= 10
"""

_STORED_ROWS = f"""
SELECT 'stored' AS source, row_key AS source_key, user_id, item_id, rating, ts FROM ({VALID_RATINGS})
"""
_FEED_ROWS = f"""
SELECT 'feed' AS source, event_id AS source_key, user_id, item_id, rating, ts FROM ({VALID_EVENTS})
"""

APPEND_NEW_RATINGS = f"""
{_STORED_ROWS}
UNION ALL
SELECT * FROM ({_FEED_ROWS}) e
WHERE NOT EXISTS (
    FROM ({VALID_RATINGS}) r
    WHERE r.user_id IS NOT DISTINCT FROM e.user_id AND r.item_id IS NOT DISTINCT FROM e.item_id
        AND r.rating = e.rating AND r.ts IS NOT DISTINCT FROM e.ts
)
"""

UPSERT_LATEST_RATINGS = f"""
SELECT user_id, item_id, rating, ts, source, source_key FROM ({_STORED_ROWS} UNION ALL {_FEED_ROWS})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, source_key DESC
) = 1
"""

UPSERT_MOVIE_CATALOG = f"""
SELECT item_id, title, {_YEAR_EXPR} AS year, genres, update_id
FROM (SELECT * FROM movies UNION ALL BY NAME SELECT * FROM movie_updates)
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
"""

REFRESH_EFFECTS = f"""
WITH {_STORED_MODEL_CTES},
merged AS ({fact_table_sql(APPEND_NEW_RATINGS, UPSERT_MOVIE_CATALOG)}), {_fit_ctes("fresh", "merged", _at("5"))}
SELECT coalesce(a.factor, b.factor) AS factor, coalesce(a.level, b.level) AS level,
    coalesce(a.n, 0) AS old_n, a.effect AS old_effect,
    coalesce(b.n, 0) AS new_n, b.effect AS new_effect
FROM ({_levels("model")}) a
FULL JOIN ({_levels("fresh")}) b ON a.factor = b.factor AND a.level IS NOT DISTINCT FROM b.level
"""

RATING_PIPELINE_JOB = f"""
SELECT event_id, week, genres, year, prediction, prediction_filled FROM ({SCORED_EVENTS})
"""

RATING_ROLLUP = f"""
WITH facts AS ({fact_table_sql(VALID_RATINGS)})
SELECT 3 AS depth, genres, year, week, count(*) AS n, avg(rating) AS mean_rating
FROM facts GROUP BY genres, year, week
UNION ALL SELECT 2, genres, year, NULL, count(*), avg(rating) FROM facts GROUP BY genres, year
UNION ALL SELECT 1, genres, NULL, NULL, count(*), avg(rating) FROM facts GROUP BY genres
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), avg(rating) FROM facts
"""

# By how many microseconds a rating comes after an edit.
_MICROS_SINCE_EDIT = "ts::HUGEINT * 1000000 - epoch_us(changed_at)"

FEED_CATALOG_AS_OF = f"""
WITH latest AS (
    SELECT e.*, update_id, title, genres
    FROM ({VALID_EVENTS}) e
    LEFT JOIN movie_updates u ON u.item_id = e.item_id AND {_MICROS_SINCE_EDIT} >= 0
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, update_id DESC) = 1
), entries AS (
    SELECT e.* EXCLUDE (title, genres),
        IF(update_id IS NOT NULL, 'update', IF(m.item_id IS NULL, 'unknown', 'catalog')) AS source,
        IF(update_id IS NULL, m.title, e.title) AS title,
        IF(update_id IS NULL, m.genres, e.genres) AS genres
    FROM latest e LEFT JOIN movies m ON m.item_id = e.item_id
)
SELECT event_id, user_id, item_id, rating, ts, source, update_id, title, {_YEAR_EXPR} AS year, genres
FROM entries
"""

CATALOG_EDIT_IMPACT = f"""
WITH pairs AS (
    SELECT update_id, item_id, {_MICROS_SINCE_EDIT} AS since,
        IF(since >= -604800000000 AND since < 0, rating, NULL) AS earlier,
        IF(since >= 0 AND since < 604800000000, rating, NULL) AS later
    FROM movie_updates LEFT JOIN ({APPEND_NEW_RATINGS}) USING (item_id)
)
SELECT update_id, item_id, count(earlier) AS n_before, avg(earlier) AS mean_before,
    count(later) AS n_after, avg(later) AS mean_after
FROM pairs GROUP BY ALL
"""

USER_RATING_HISTORY = f"""
SELECT row_key, user_id, ts, rating, row_number() OVER history AS position,
    try_cast(ts::HUGEINT - lag(ts) OVER history AS BIGINT) AS gap_before,
    try_cast(lead(ts) OVER history - ts::HUGEINT AS BIGINT) AS gap_after,
    avg(rating) OVER (history ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS moving_mean,
    avg(rating) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean
FROM ({VALID_RATINGS}) WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY ts, row_key)
"""


def sessionize_sql(rows: str, time: str = "ts", gap: int = 1800) -> str:
    """The rows that have a user and a time, with the number of their user's ``sitting``."""
    return f"""
    SELECT *, count(*) FILTER (pause > {gap}) OVER (PARTITION BY user_id ORDER BY {time}) AS sitting
    FROM (
        SELECT *, {time}::HUGEINT - lag({time}) OVER (PARTITION BY user_id ORDER BY {time}) AS pause
        FROM ({rows}) WHERE user_id IS NOT NULL AND {time} IS NOT NULL
    )"""


RATING_SITTINGS = f"""
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, avg(rating) AS mean_rating
FROM ({sessionize_sql(VALID_RATINGS)}) GROUP BY user_id, sitting
"""

_FOLD_EFFECTS = "".join(f""", residuals_{position + 1} AS (
        SELECT * REPLACE (
            error - coalesce(sum(error) FILTER (past) OVER same, 0)
                / (count(*) FILTER (past) OVER same + 5) AS error
        ), NOT bool_or(past) OVER same AS new_{factor}
        FROM residuals_{position} WINDOW same AS (PARTITION BY fold, {factor})
    )""" for position, factor in enumerate(_FACTORS))

RATING_BACKTEST_JOB = f"""
WITH facts AS (
    SELECT *, year(week)::INT AS period
    FROM ({fact_table_sql("FROM rating_archive WHERE isfinite(rating)")}) WHERE week IS NOT NULL
), residuals_0 AS (
    SELECT *, period < fold AS past,
        avg(rating) FILTER (period < fold) OVER (PARTITION BY fold) AS mu, rating - mu AS error
    FROM facts JOIN (SELECT DISTINCT period AS fold FROM facts) ON period <= fold
){_FOLD_EFFECTS}
SELECT fold AS period, count(*) FILTER (past) AS n_train, any_value(mu) AS mu,
    count(*) FILTER (NOT past) AS n, count(*) FILTER (new_user_id) AS n_new_user,
    count(*) FILTER (new_item_id) AS n_new_item, sqrt(avg(error ** 2) FILTER (NOT past)) AS rmse,
    avg(error) FILTER (NOT past) AS bias,
    sqrt(avg((rating - mu) ** 2) FILTER (NOT past)) AS rmse_baseline
FROM residuals_{len(_FACTORS)} GROUP BY fold HAVING n_train > 0
"""
