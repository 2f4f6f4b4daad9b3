"""Tests that merges are idempotent and independent of batch boundaries and order."""

import random

import pytest

from tallyfit.models.effects import EffectsModel
from tallyfit.operators.merges import AppendTarget, UpsertTarget
from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.maintain import append_new_ratings, refresh_effects
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.tables import literal_table
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("max_pending", "broadcast_bytes"), [(0, None), (2, None), (9, 0)]
)
def test_upsert_keeps_latest_version_regardless_of_order(
    spark, tmp_path, set_limits, max_pending, broadcast_bytes
):
    set_limits(broadcast_bytes)
    rng = random.Random(max_pending)
    rows = [
        (rng.choice([None, *range(20)]), version, f"v{version}")
        for version in range(60)
    ]
    expected = {
        row[0]: row for row in [(99, None, "only"), (rows[0][0], None, "oldest"), *rows]
    }
    rows += [(99, None, "only"), (rows[0][0], None, "oldest")]
    rng.shuffle(rows)
    target = UpsertTarget(
        CommitFolder(spark, str(tmp_path)), ["key"], ["version"], max_pending
    )
    for batch in (rows[:20], rows[20:30], [], rows[30:], rows[10:25]):
        target.merge(literal_table(spark, batch, "key int, version int, value string"))
    assert_same_rows(target.read(), expected.values())


def test_merges_write_only_new_or_updated_rows(spark, tmp_path):
    base_df = spark.range(1000)
    batch_df = spark.range(995, 1002)
    append_target = AppendTarget(CommitFolder(spark, str(tmp_path / "a")), ["id"])
    append_target.start_from(base_df)
    append_target.merge(batch_df)
    assert append_target.folder.read("rows").count() == 2

    upsert_target = UpsertTarget(
        CommitFolder(spark, str(tmp_path / "u")), ["id"], ["version"]
    )
    upsert_target.start_from(base_df.selectExpr("id", "1 AS version"))
    upsert_target.merge(batch_df.selectExpr("id", "2 AS version"))
    assert upsert_target.folder.read("changes").count() == 7
    assert upsert_target.read().count() == append_target.read().count() == 1002


def test_target_expires_only_its_own_superseded_snapshots(spark, tmp_path):
    def make_target():
        return UpsertTarget(
            CommitFolder(spark, str(tmp_path)), ["id"], ["version"], max_pending=0
        )

    make_target().merge(spark.range(3).selectExpr("id", "0 AS version"))
    target = make_target()
    for version in range(1, 5):
        target.merge(spark.range(1).selectExpr("id", f"{version} AS version"))
        target.expire()
    assert list(target.folder.history()) == [f"commit-0000000{n}" for n in (5, 4, 1)]
    assert_same_rows(target.read(), [(0, 4), (1, 0), (2, 0)])


def test_append_is_idempotent_after_interrupted_commit(spark, awkward_dir, tmp_path):
    append_new_ratings(spark, awkward_dir, str(tmp_path))
    # Delete the commit marker to simulate a merge that failed just before committing.
    (tmp_path / "commit-00000002" / "_COMMITTED").unlink()
    for _ in range(2):
        merged_df = append_new_ratings(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(merged_df, sql.APPEND_NEW_RATINGS, awkward_dir)


def test_refresh_effects_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = refresh_effects(spark, awkward_dir, str(tmp_path))
    model = EffectsModel.published(spark, str(tmp_path / "model"))
    assert_same_rows(
        model.levels(), first_df.filter("new_n > 0").drop("old_n", "old_effect")
    )

    second_df = refresh_effects(spark, awkward_dir, str(tmp_path))
    assert_same_rows(second_df, first_df)
    assert len(list(CommitFolder(spark, str(tmp_path / "model")).history())) == 3
