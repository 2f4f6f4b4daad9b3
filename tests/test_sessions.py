"""Tests for sessionization and the session table against a sequential per-key reference."""

import random

import pytest

from tallyfit.operators.sessions import Sessionizer, SessionTable
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import live_tables
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.costs import cost_of

SESSIONS = Sessionizer(["key"], "at", 10, ["n"])


def brute_force_sessions(spans):
    sessions = []
    for key, start, end, n in sorted(span for span in spans if None not in span):
        if (
            sessions
            and sessions[-1][0] == key
            and start - sessions[-1][2] <= SESSIONS.gap
        ):
            _, start, prev_end, prev_n = sessions.pop()
            end, n = max(end, prev_end), n + prev_n
        sessions.append((key, start, end, n))
    return sessions


def make_events_df(spark, events):
    return literal_table(spark, events, "key int, at bigint").selectExpr("*", "1 AS n")


@pytest.mark.parametrize(
    "task_rows", [None, 100], ids=["whole keys", "hot keys in ranges"]
)
def test_sessionization_matches_brute_force(spark, set_limits, task_rows):
    set_limits(task_rows=task_rows)
    rng = random.Random(0)
    events = [
        (rng.choice([1, 1, 1, 2, None]), rng.randint(-2000, 2000)) for _ in range(700)
    ]
    events += [(3, 10 * step) for step in range(300)] + [(4, 7)] * 200
    events += [
        (1, ts) for ts in (None, -(2**63), 10 - 2**63, 2**63 - 12, 2**63 - 1, 2**63 - 1)
    ]
    expected = brute_force_sessions([(key, ts, ts, 1) for key, ts in events])
    assert_same_rows(SESSIONS.of(make_events_df(spark, events)), expected)


def test_long_span_merges_across_range_partitions(spark, set_limits):
    set_limits(task_rows=100)
    spans = [(1, 30 * step, 30 * step + 5, 1) for step in range(400)] + [
        (1, 1000, 9000, 1)
    ]
    spans_df = literal_table(
        spark, spans, "key int, first_ts bigint, last_ts bigint, n bigint"
    )
    assert_same_rows(SESSIONS.merged(spans_df), brute_force_sessions(spans))


def test_late_events_extend_and_merge_stored_sessions(spark, tmp_path):
    initial_events = [(1, 0), (1, 20), (1, 100), (1, 200), (2, 5), (3, 2**63 - 1)]
    batches = [
        [(1, 10), (1, 90), (1, 211), (3, 2**63 - 3)],
        [],
        [(1, 80), (4, 1), (1, 20)],
    ]
    folder = CommitFolder(spark, str(tmp_path))
    tables_before = live_tables()
    table = SessionTable(folder, SESSIONS, max_pending=1)
    table.start_from(make_events_df(spark, initial_events))
    table.merge(make_events_df(spark, batches[0]), 0)
    expected_changes = [
        (1, 0, False),
        (1, 20, True),
        (1, 90, False),
        (1, 100, True),
        (1, 211, False),
    ]
    changes_df = (
        folder.read("changes").filter("key < 3").select("key", "first_ts", "absorbed")
    )
    assert_same_rows(changes_df, expected_changes)
    for batch_id, batch in [*enumerate(batches), (2, batches[2])]:
        table.merge(make_events_df(spark, batch), batch_id)
    events = [event for batch in (initial_events, *batches) for event in batch]
    assert_same_rows(
        table.read(), brute_force_sessions([(key, ts, ts, 1) for key, ts in events])
    )
    assert live_tables() == tables_before


def test_task_count_scales_with_event_count(spark, set_limits):
    set_limits(task_rows=100)
    events_df = spark.range(4000).selectExpr("id % 1000 AS key", "id AS at", "1 AS n")
    with cost_of(spark) as cost:
        assert len(SESSIONS.of(events_df).collect()) == 4000
    assert cost.tasks >= 40


def test_large_batch_does_not_shuffle_sessions_outside_its_time_range(
    spark, set_limits, tmp_path
):
    set_limits(broadcast_bytes=8000)
    initial_events = [(i % 200, i) for i in range(30_000)]
    batch = [(i % 200, 29_805 + i) for i in range(600)]
    table = SessionTable(CommitFolder(spark, str(tmp_path)), SESSIONS)
    table.start_from(make_events_df(spark, initial_events))
    with cost_of(spark) as cost:
        table.merge(make_events_df(spark, batch), 0)
    assert cost.rows < len(initial_events) / 2
    assert_same_rows(
        table.read(),
        brute_force_sessions([(key, ts, ts, 1) for key, ts in initial_events + batch]),
    )
