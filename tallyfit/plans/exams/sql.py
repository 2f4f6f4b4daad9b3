"""The exam queries restated in plain DuckDB SQL, with no thought of scale.

Each public constant is named after the query whose result it states, and expects the input tables
as views under their names. The tests compare the two.
"""

from tallyfit.plans.exams.explore import LEVEL_NAMES
from tallyfit.plans.exams.prepare import (
    CATEGORICAL_PREDICTORS,
    SELECTED_PREDICTORS,
    NUMERIC_PREDICTORS,
)
from tallyfit.plans.ratings.sql import DECIMAL_PATTERN, trimmed_fields_sql
from tallyfit.sources.tables import MEASUREMENTS, PREDICTORS

_COMPLETE_CASE_FILTER = " AND ".join(f"isfinite({name})" for name in MEASUREMENTS)


def _cases_sql(exams: str) -> str:
    return f"""
    SELECT row_key, {", ".join(PREDICTORS)}, (disease > 0)::INT AS label
    FROM {exams} WHERE {_COMPLETE_CASE_FILTER}"""


_CASES = _cases_sql("patients")


def _unpivot_features_sql(features: tuple[str, ...]) -> str:
    """One row of ``label``, ``feature`` and ``value`` per case and feature."""
    return f"""
    SELECT label, feature, value FROM (
        UNPIVOT (SELECT *, label::DOUBLE AS disease FROM ({_CASES}))
        ON {", ".join(features)} INTO NAME feature VALUE value
    )"""


def _inputs(name: str) -> str:
    if name in NUMERIC_PREDICTORS:
        return f"[{name}]"
    return f"[({name} = code)::DOUBLE FOR code IN {name}_codes[2:]]"


_MEASUREMENT_CASTS = ", ".join(
    f"IF(ok, try_cast(f[{position}] AS DOUBLE), NULL) AS {name}"
    for position, name in enumerate(MEASUREMENTS, start=1)
)

PARSE_PATIENT_LINES = f"""
WITH fields AS (SELECT line_no, {trimmed_fields_sql(",")} AS f FROM patient_lines)
SELECT line_no,
    list_bool_and([x IN ('?', '') OR regexp_full_match(x, {DECIMAL_PATTERN}) FOR x IN f])
        AND len(f) = 14 AS ok,
    {_MEASUREMENT_CASTS}
FROM fields
"""

PATIENT_INGEST_JOB = _cases_sql(
    f"(SELECT line_no AS row_key, * FROM ({PARSE_PATIENT_LINES}))"
)

CLEAN_PATIENTS = (
    f"SELECT row_key, {', '.join(SELECTED_PREDICTORS)}, label FROM ({_CASES})"
)

PATIENT_PREVIEW = f"""
SELECT * FROM ({_CASES})
    short(row_key, age, sex, cp, bp, chol, bs, electro, max_hr, ang, std, sp, ves, def, dis)
ORDER BY row_key LIMIT 6
"""

MISSING_CELLS = f"""
WITH cells AS (
    SELECT row_key, unnest({list(MEASUREMENTS)}) AS feature,
        isfinite(unnest([{", ".join(MEASUREMENTS)}])) IS NOT TRUE AS missing
    FROM patients
)
SELECT name AS feature, count(*) FILTER (missing) AS missing_cells,
    count(DISTINCT row_key) FILTER (missing) AS incomplete_rows, count(DISTINCT row_key) AS n_rows
FROM unnest({[*MEASUREMENTS, "all"]}) names(name) LEFT JOIN cells ON name IN (feature, 'all')
GROUP BY name
"""

_LEVEL_NAMES = ", ".join(
    f"('{feature}', {list(names)})" for feature, names in LEVEL_NAMES.items()
)

CATEGORICAL_LEVELS = f"""
WITH levels AS (
    SELECT feature, rank() OVER (PARTITION BY feature ORDER BY value)::INT AS level_no,
        value AS code, count(*) AS n
    FROM ({_unpivot_features_sql(tuple(LEVEL_NAMES))}) GROUP BY feature, value
)
SELECT feature, level_no, code, names[level_no] AS level_name, n
FROM levels JOIN (VALUES {_LEVEL_NAMES}) known(feature, names) USING (feature)
"""

CLASS_SHARES = f"""
SELECT feature, dense_rank() OVER (PARTITION BY feature ORDER BY value)::INT AS level_no, label,
    value AS code, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY feature, value) AS share
FROM ({_unpivot_features_sql(CATEGORICAL_PREDICTORS)}) GROUP BY feature, value, label
"""

CLASS_DENSITY = f"""
WITH observed AS ({_unpivot_features_sql(NUMERIC_PREDICTORS)}), groups AS (
    SELECT feature, label, count(*) AS n, stddev_samp(value) AS sd,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        0.9 * IF(iqr = 0, sd, least(sd, iqr / 1.34)) * n ** -0.2 AS bandwidth
    FROM observed GROUP BY feature, label HAVING min(value) < max(value)
), grid AS (
    SELECT feature, (step + 1)::INT AS point, low + (high - low) * step / 511 AS x
    FROM (SELECT feature, min(value) AS low, max(value) AS high FROM observed GROUP BY feature),
        range(512) steps(step)
)
SELECT feature, label, point, x, bandwidth,
    avg(exp(-0.5 * ((x - value) / bandwidth) ** 2)) / bandwidth / sqrt(2 * pi()) AS density
FROM observed JOIN groups USING (feature, label) JOIN grid USING (feature)
GROUP BY feature, label, point, x, bandwidth
"""

PREDICTOR_SCREENING = f"""
WITH shares AS (
    SELECT feature, value,
        sum(1 - label) / nullif(sum(sum(1 - label)) OVER same, 0)
            - sum(label) / nullif(sum(sum(label)) OVER same, 0) AS difference
    FROM ({_unpivot_features_sql(PREDICTORS)}) GROUP BY feature, value WINDOW same AS (PARTITION BY feature)
), running AS (
    SELECT *, sum(difference) OVER (PARTITION BY feature ORDER BY value) AS so_far FROM shares
), gaps AS (
    SELECT feature, IF(feature IN {NUMERIC_PREDICTORS}, 'numeric', 'categorical') AS kind,
        IF(feature IN {NUMERIC_PREDICTORS}, max(abs(so_far)), sum(abs(difference)) / 2) AS gap
    FROM unnest({list(PREDICTORS)}) names(feature) LEFT JOIN running USING (feature)
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(gap, 9) DESC, feature)::INT AS position FROM gaps
"""

_SPLIT_CASES = f"""
SELECT *, IF(
    row_number() OVER (PARTITION BY label ORDER BY md5('20:' || row_key), row_key)
        <= (count(*) OVER (PARTITION BY label) + 4) // 5, 'test', 'train') AS split
FROM ({_CASES})
"""

SPLIT_BY_CLASS = f"SELECT row_key, label, split FROM ({_SPLIT_CASES})"

_CATEGORY_CODES = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}_codes"
    for name in CATEGORICAL_PREDICTORS
)

DESIGN_MATRIX = f"""
SELECT row_key, split, label, flatten([{", ".join(map(_inputs, SELECTED_PREDICTORS))}]) AS features
FROM ({_SPLIT_CASES}), (SELECT {_CATEGORY_CODES} FROM ({_CASES}))
"""

BOOTSTRAP_RESAMPLES = f"""
WITH draws AS (
    SELECT resample::INT AS resample, row_key,
        ('0x' || md5('20:' || resample || ':' || row_key)[:8])::BIGINT / 2 ** 32 AS u
    FROM ({_SPLIT_CASES}), range(1, 26) resamples(resample) WHERE split = 'train'
), poisson AS (
    SELECT w, sum(exp(-1) / factorial(w::INT)) OVER (ORDER BY w) AS cumulative FROM range(20) ws(w)
)
SELECT resample, row_key, min(w)::INT AS weight, min(w) = 0 AS out_of_bag
FROM draws JOIN poisson ON cumulative > u GROUP BY resample, row_key
"""

KNN_CLASSIFY = f"""
WITH design AS ({DESIGN_MATRIX}), neighbours AS (
    SELECT a.row_key, a.label, b.label AS vote, list_distance(a.features, b.features) AS distance
    FROM design a LEFT JOIN design b ON b.split = 'train' WHERE a.split = 'test'
    QUALIFY rank() OVER (PARTITION BY a.row_key ORDER BY distance) <= 15
)
SELECT row_key, label, count(vote) AS n_neighbours, count(*) FILTER (vote = 1) AS n_positive,
    (2 * n_positive > n_neighbours)::INT AS prediction
FROM neighbours GROUP BY row_key, label
"""

DIAGNOSIS_CUBE = f"""
SELECT grouping_id(sex, chest_pain, exercise_angina) AS grouping_id, sex, chest_pain,
    exercise_angina, count(*) AS n, avg(label) AS disease_share, avg(age) AS mean_age
FROM ({_CASES}) GROUP BY CUBE (sex, chest_pain, exercise_angina)
"""
