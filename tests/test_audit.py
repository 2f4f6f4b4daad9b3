"""Tests for the rating audit on input that exceeds the per-task row limit."""

from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.prepare import rating_audit
from tests import awkward
from tests.compare import assert_matches_sql
from tests.costs import cost_of


def test_audit_scales_task_count_and_handles_skewed_keys(spark, set_limits, tmp_path):
    # Synthetic ratings: regular rows, many duplicates of one row, and many rows with null IDs.
    records = [(n % 700, n % 9, 3.0, n % 5) for n in range(3400)]
    records += [(1, 1, 4.0, 7)] * 300 + [
        (None, None, None, n % 40 or None) for n in range(300)
    ]
    ratings = [(key, *record) for key, record in enumerate(records)]
    awkward.write_table(tmp_path / "ratings.parquet", "ratings", ratings)
    awkward.write_table(
        tmp_path / "movies.parquet", "movies", [(1, "A (1999)", "x"), (2, "B", "")]
    )
    set_limits(task_rows=100)
    with cost_of(spark) as cost:
        assert_matches_sql(
            rating_audit(spark, str(tmp_path)), sql.RATING_AUDIT, tmp_path
        )
    assert cost.tasks >= 40
