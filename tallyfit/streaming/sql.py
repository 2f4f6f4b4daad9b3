"""Reference DuckDB queries for each stream's output after it has processed all input."""

from tallyfit.plans.ratings.sql import (
    PARSE_RATING_LINES,
    VALID_RATINGS,
    VALID_EVENTS,
    SCORED_EVENTS,
    WEEK_EXPR,
    sessionize_sql,
    fact_table_sql,
)

STREAM_RATING_LINES = (
    f"SELECT * EXCLUDE (ok), {WEEK_EXPR} AS week FROM ({PARSE_RATING_LINES}) WHERE ok"
)

STREAM_TIDY_RATINGS = (
    f"SELECT * EXCLUDE (ts, received_at) FROM ({fact_table_sql(VALID_EVENTS)})"
)

STREAM_WEEKLY_MEANS = f"""
SELECT {WEEK_EXPR} AS week, count(*) AS n, avg(rating) AS mean_rating FROM ({VALID_EVENTS}) GROUP BY 1
"""

STREAM_ITEM_EFFECTS = f"""
SELECT item_id, count(*) AS n, count(event_id) AS n_new,
    sum(rating - (SELECT avg(rating) FROM ({VALID_RATINGS}))) / (count(*) + 5) AS effect
FROM ({VALID_RATINGS} UNION ALL BY NAME {VALID_EVENTS}) GROUP BY item_id
"""

STREAM_RMSE_MONITOR = f"""
SELECT DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS day, count(*) AS n,
    count(*) - count(prediction) AS n_missing,
    sqrt(avg((rating - prediction_filled) ** 2)) AS rmse, avg(rating - prediction_filled) AS bias
FROM ({SCORED_EVENTS}) WHERE isfinite(rating) GROUP BY 1
"""

STREAM_RATING_SESSIONS = f"""
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
    count(*) FILTER (epoch_us(received_at) > (ts::HUGEINT + 1800) * 1000000) AS n_late,
    avg(rating) AS mean_rating
FROM ({sessionize_sql(f"{VALID_RATINGS} UNION ALL BY NAME {VALID_EVENTS}")}) GROUP BY user_id, sitting
"""

_ARRIVALS = f"SELECT *, epoch_us(received_at) AS micros FROM ({VALID_EVENTS})"

# The watermark has millisecond precision and trails the latest arrival by one day.
STREAM_CLOSED_SITTINGS = f"""
SELECT user_id, min(micros) AS first_micros, max(micros) AS last_micros, count(*) AS n,
    avg(rating) AS mean_rating
FROM ({sessionize_sql(_ARRIVALS, "micros", 1_800_000_000)}) GROUP BY user_id, sitting
QUALIFY last_micros + 1800000000 <= max(last_micros) OVER () // 1000 * 1000 - 86400000000
"""
