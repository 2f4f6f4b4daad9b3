"""Small input tables with nulls, duplicates, hot keys and boundary values.

All ratings, titles and exams here are synthetic, and the malformed lines are deliberate.
"""

import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_WEDNESDAY_NOON = 1_704_888_000
_MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

_TITLES = [
    None,
    "",
    "Night 9 (1911) (1961)",
    "Night(1961)",
    "Night (1961-1964)",
    "Night (1961) recut",
    "Night (1961)  ",
    "Night (1961)\n",
    "Two\nlines (1975)",
    " (1980)",
    "Zero (0000)",
    "Wide (１９９９)",
    'Éluné\'s "Ledger"  (2003)',
]
_GENRES = [
    None,
    "",
    "Drama",
    "drama ",
    "Drama|Road",
    "Road|Drama",
    "Road|Road||Heist",
    "(unlisted)",
]
_EDGE_CASE_RATING_LINES = [
    "",
    "user::movie::rating::time",
    " 1 ::\t2\x0b:: .5 ::\x0c-43201\r",
    "001::02::4.::0\n",
    "1::2::-1.5::9999999999",
    "1::2::NA::5",
    "1::2::3,5::5",
    "1::2::1e1::5",
    "1::2::.::5",
    "1::2::+3::5",
    "1::2::4d::5",
    "1::2::４::5",
    "-1::2::3::5",
    "1:::2::3::5",
    "1::2::3::5::",
    "1::2::3::1704888000000",
    "1::2::3:: 5",
    f"{'9' * 18}::2::3::5",
    f"{'9' * 19}::2::3::5",
]
_EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    " 002 ::First (1950)::Drama",
    "3::A::B (2001)::Comedy",
    "4::Short",
    "5:::Colon (1960):::",
    "6.0::Decimal (1970)::Road",
]
_EXAM_TAIL = "1,4,130,240,0,0,150,0,.7,2,0,3"
_EDGE_CASE_EXAM_LINES = [
    "",
    "," * 13,
    f" 61 ,{_EXAM_TAIL},2\r",
    f"61.,{_EXAM_TAIL},-1",
    f" ? ,{_EXAM_TAIL},0",
    f"61,{_EXAM_TAIL},",
    f"61,{_EXAM_TAIL}",
    f"61,{_EXAM_TAIL},1,note",
    f"NaN,{_EXAM_TAIL},1",
    f"??,{_EXAM_TAIL},1",
    f'"61",{_EXAM_TAIL},1',
]


def write_table(path, name, rows):
    """Write tuples as a Parquet file with the schema of the input table ``name``."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def tables():
    """Generate deterministic rows for all ten input tables."""
    rng = random.Random(7)
    ratings = [_generate_rating(rng) for _ in range(600)] + [
        (3, 1, 4.0, _WEDNESDAY_NOON)
    ] * 300
    events = (
        [_generate_rating(rng) for _ in range(150)]
        + ratings[:20]
        + [(99, 1, 2.0, None)] * 2
    )
    feed = [
        (*event, _MIDNIGHT + timedelta(hours=rng.randint(-30, 30)))
        for event in _add_row_keys(events)
    ]
    titles = _TITLES + [f"Film {n} ({1940 + 3 * n})" for n in range(17)]
    movies = [(i + 1, title, rng.choice(_GENRES)) for i, title in enumerate(titles)]
    updates = [
        (
            rng.randint(25, 36),
            rng.choice(titles),
            rng.choice(_GENRES),
            _MIDNIGHT + timedelta(n % 3),
        )
        for n in range(40)
    ]
    exams = [_generate_exam(rng) for _ in range(260)]
    exams += [(*exams[1][:13], float(n % 4 == 0)) for n in range(130)]
    visits = [_generate_exam(rng)[:13] for _ in range(80)] + [
        [value] * 13 for value in (9.0, *_NON_FINITE_VALUES)
    ]
    visits = _add_row_keys(
        [(*visit, _MIDNIGHT) for visit in visits + [(None, *visits[0][1:])]]
    )
    return {
        "ratings": _add_row_keys(ratings),
        "rating_archive": _add_row_keys(ratings[::2]),
        "rating_feed": feed + feed[::7],
        "rating_lines": _lines(_EDGE_CASE_RATING_LINES, ratings, "::"),
        "movies": movies,
        "movie_updates": _add_row_keys(updates),
        "movie_lines": _lines(_EDGE_CASE_MOVIE_LINES, movies, "::"),
        "patients": _add_row_keys(exams),
        "patient_intake": visits + visits[::5],
        "patient_lines": _lines(_EDGE_CASE_EXAM_LINES, exams, ","),
    }


def make_extreme_timestamp_tables():
    """Generate rating tables with timestamps at the 64-bit limits and every window boundary."""
    rng = random.Random(8)
    week_seconds = 604_800
    midnight = int(_MIDNIGHT.timestamp())
    boundaries = (-week_seconds, -1800, 0, 1800, 3601, week_seconds)
    boundary_times = [
        midnight + boundary + offset for boundary in boundaries for offset in (-1, 0, 1)
    ]
    extreme_times = [
        None,
        0,
        -(2**63),
        1800 - 2**63,
        2**63 - 1,
        2**63 - 1802,
        -(10**11),
        10**12,
        10**15,
    ]
    ratings = [
        (rng.randint(1, 12), rng.choice([1, 2, 99, None]), rng.randint(1, 10) / 2, ts)
        for ts in (boundary_times + extreme_times) * 8
    ]
    ratings += [(50, 1, 3.0, -(2**63)), (50, 1, 4.0, 2**63 - 1)]
    timestamps = [
        _MIDNIGHT + timedelta(microseconds=n) for n in (-1, 0, 0, 1, 500_000, 10**6)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc))
    updates = [
        (item_id, rng.choice(_TITLES), rng.choice(_GENRES), updated_at)
        for item_id in (1, 2, 99)
        for updated_at in rng.sample(timestamps, 6)
    ]
    feed = _add_row_keys(
        [(*rating, rng.choice(timestamps)) for rating in ratings[:130]]
    )
    return {
        "ratings": _add_row_keys(ratings[100:]),
        "rating_archive": _add_row_keys(ratings),
        "rating_feed": feed + feed[::5],
        "movies": tables()["movies"],
        "movie_updates": _add_row_keys(updates),
    }


def _add_row_keys(rows):
    return [(3 * index - 10, *row) for index, row in enumerate(rows)]


def _lines(edge_case_lines, rows, separator):
    formatted_lines = [
        separator.join("?" if v is None else str(v) for v in row) for row in rows
    ]
    return _add_row_keys([(line,) for line in edge_case_lines + formatted_lines])


def _generate_rating(rng):
    user_id = rng.choice(
        [3, 3, None, 2**62, rng.randint(100, 900), *rng.choices(range(40), k=4)]
    )
    item_id = rng.choice([1, 1, None, *rng.choices(range(1, 36), k=5)])
    rating = min(5.0, ((item_id or 0) % 4 + (user_id or 0) % 3 + rng.randint(1, 6)) / 2)
    week_offset = 604_800 * rng.randint(-8, 8)
    ts = rng.choice(
        [
            None,
            -43_201,
            *[_WEDNESDAY_NOON + week_offset + offset for offset in (-1, 0, 9999)],
        ]
    )
    if rng.random() < 0.05:
        item_id = rng.randint(100, 900)
        ts = _WEDNESDAY_NOON - 604_800 * rng.randint(20, 900)
    return (
        user_id,
        item_id,
        rng.choice(_NON_FINITE_VALUES) if rng.random() < 0.04 else rating,
        ts,
    )


def _generate_exam(rng):
    sex = rng.randint(0, 1)
    chest_pain = rng.randint(1, 4)
    angina = rng.randint(0, 1)
    heart_rate = rng.randint(100, 190)
    vessels = rng.randint(0, 3)
    defect = rng.choice([3, 6, 10])
    risk = (
        sex
        + (chest_pain in (1, 4))
        + angina
        + vessels / 2
        - (heart_rate - 70) / 35
        + rng.gauss(0, 1.5)
    )
    values = [
        rng.randint(30, 80),
        sex,
        chest_pain,
        10 * rng.randint(10, 18),
        rng.choice([0, 999_999_999, *[rng.randint(150, 350)] * 10]),
        rng.randint(0, 1),
        rng.randint(0, 2),
        heart_rate,
        angina,
        0 if rng.random() < 0.8 else rng.randint(1, 40) / 10,
        rng.randint(1, 3),
        vessels,
        defect,
        rng.randint(1, 4) if risk > 0 else 0,
    ]
    return tuple(
        rng.choice(_NON_FINITE_VALUES) if rng.random() < 0.005 else float(v)
        for v in values
    )
