"""Verify that each query with a SQL equivalent matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfit.cli import find_queries
from tallyfit.plans.exams import sql as exam_sql
from tallyfit.plans.ratings import sql as rating_sql
from tallyfit.streaming import sql as stream_sql
from tests.compare import assert_matches_sql

STATEMENTS = vars(exam_sql) | vars(rating_sql) | vars(stream_sql)
QUERIES = {
    name: query for name, query in find_queries().items() if name.upper() in STATEMENTS
}

SAMPLE_TABLE_QUERIES = [
    "rating_model_job",
    "recommend_movies",
    "feed_catalog_as_of",
    "catalog_edit_impact",
]
EMPTY_TABLE_QUERIES = [
    "rating_report_job",
    "rating_audit",
    "rating_overview",
    "stream_weekly_means",
    "rating_rollup",
    "rating_backtest_job",
    "catalog_edit_impact",
    "stream_rating_sessions",
]
EXTREME_TIMESTAMP_QUERIES = [
    "tidy_ratings",
    "rating_rollup",
    "rating_backtest_job",
    "feed_catalog_as_of",
    "catalog_edit_impact",
    "user_rating_history",
    "stream_rating_sessions",
]
NO_BROADCAST_QUERIES = [
    "lambda_sweep",
    "append_new_ratings",
    "upsert_latest_ratings",
    "stream_tidy_ratings",
    "stream_rmse_monitor",
    "rating_backtest_job",
    "user_rating_history",
]
CASES = [
    *((name, "awkward_dir") for name in QUERIES),
    *((name, "small_dir") for name in SAMPLE_TABLE_QUERIES),
    *((name, "empty_dir") for name in EMPTY_TABLE_QUERIES),
    *((name, "extreme_times_dir") for name in EXTREME_TIMESTAMP_QUERIES),
]


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), STATEMENTS[name.upper()], data_dir
    )


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"]) for item in items
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, folder): pool.submit(
                check, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_sql(outcomes, name, folder):
    outcomes[name, folder].result()


@pytest.mark.parametrize("name", NO_BROADCAST_QUERIES)
def test_query_matches_sql_without_broadcast(spark, awkward_dir, set_limits, name):
    set_limits(broadcast_bytes=0, task_rows=2000)
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["feed_catalog_as_of", "catalog_edit_impact", "rating_sittings"]
)
def test_query_matches_sql_when_skewed_keys_are_split(
    spark, medium_dir, set_limits, name
):
    set_limits(broadcast_bytes=0, task_rows=2000)
    check(spark, name, medium_dir)
