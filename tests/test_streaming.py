"""Verify streaming output is consistent across batches, late duplicates, restarts and replays."""

import random
from datetime import timedelta

import pytest

from tallyfit.plans.exams.logistic import score_new_patients
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.tables import stream_table
from tallyfit.streaming import ratings, sittings, sql
from tallyfit.streaming.exams import stream_score_patients
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

STREAMS = [
    (ratings.stream_rating_lines, "rating_lines", sql.STREAM_RATING_LINES),
    (ratings.stream_tidy_ratings, "rating_feed", sql.STREAM_TIDY_RATINGS),
    (ratings.stream_weekly_means, "rating_feed", sql.STREAM_WEEKLY_MEANS),
    (ratings.stream_item_effects, "rating_feed", sql.STREAM_ITEM_EFFECTS),
    (ratings.stream_rmse_monitor, "rating_feed", sql.STREAM_RMSE_MONITOR),
    (sittings.stream_rating_sessions, "rating_feed", sql.STREAM_RATING_SESSIONS),
]


def prepare_landing_dir(data_dir, source):
    """Write the static tables and return the source's empty landing directory and shuffled rows."""
    tables = awkward.tables()
    rows = tables.pop(source)
    random.Random(1).shuffle(rows)
    (data_dir / f"{source}.parquet").mkdir(parents=True)
    for name, static_rows in tables.items():
        awkward.write_table(data_dir / f"{name}.parquet", name, static_rows)
    return data_dir / f"{source}.parquet", rows


def run_with_crash_recovery(spark, base_dir, job, source):
    data_dir = base_dir / "data"
    output_dir = base_dir / "output"
    landing_dir, rows = prepare_landing_dir(data_dir, source)
    awkward.write_table(landing_dir / "first.parquet", source, rows[:90])
    job(spark, str(data_dir), str(output_dir))
    # Simulate a crash after the batch is written to the sink but before the checkpoint commit.
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    awkward.write_table(landing_dir / "second.parquet", source, rows[90:])
    return job(spark, str(data_dir), str(output_dir))


@pytest.mark.parametrize(
    ("job", "source", "statement"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_resumes_after_crash(
    spark, awkward_dir, tmp_path, job, source, statement
):
    assert_matches_sql(
        run_with_crash_recovery(spark, tmp_path, job, source), statement, awkward_dir
    )


def test_exam_scoring_resumes_after_crash(spark, awkward_dir, tmp_path):
    scored_df = run_with_crash_recovery(
        spark, tmp_path, stream_score_patients, "patient_intake"
    )
    batch_df = (
        score_new_patients(spark, awkward_dir)
        .filter("status = 'scored'")
        .drop("status")
    )
    assert_same_rows(scored_df, batch_df)


def test_running_stream_quarantines_invalid_lines(spark, awkward_dir, tmp_path):
    landing_dir, rows = prepare_landing_dir(tmp_path / "data", "rating_lines")
    lines_df = stream_table(
        spark, str(tmp_path / "data"), "rating_lines", files_per_batch=1
    )
    sink = ratings.ingest_rating_stream(lines_df, str(tmp_path / "output"))
    query = sink.start("100 milliseconds")
    try:
        for part in range(3):
            awkward.write_table(
                tmp_path / "next.parquet", "rating_lines", rows[part::3]
            )
            (tmp_path / "next.parquet").rename(landing_dir / f"{part}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    statement = (
        f"FROM rating_lines ANTI JOIN ({sql.STREAM_RATING_LINES}) USING (line_no)"
    )
    quarantined_df = (
        sink.read().filter("status = 'quarantined'").select("line_no", "line")
    )
    assert_same_rows(quarantined_df, run_sql(statement, awkward_dir))


def test_watermark_closes_sessions_evicts_state_and_counts_late_rows(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    landing_dir, rows = prepare_landing_dir(data_dir, "rating_feed")
    rows.sort(key=lambda row: row[-1])
    watermark_row = (10**6, 1, 1, 3.0, 0, rows[-1][-1] + timedelta(days=3))
    late_rows = [(10**6 + n, 2, 1, 3.0, 0, rows[0][-1]) for n in (1, 2)]

    def write_and_process(name, new_rows):
        awkward.write_table(landing_dir / f"{name}.parquet", "rating_feed", new_rows)
        closed_df = sittings.stream_closed_sittings(spark, str(data_dir), output_dir)
        progress_df = CommitFolder(spark, f"{output_dir}/progress").read("batches")
        return closed_df, sorted(progress_df.collect())

    _, before = write_and_process("first", rows[:100])
    awkward.write_table(landing_dir / "stragglers.parquet", "rating_feed", late_rows)
    closed_df, after = write_and_process("second", [*rows[90:], watermark_row])

    awkward.write_table(
        tmp_path / "rating_feed.parquet", "rating_feed", [*rows, watermark_row]
    )
    assert_matches_sql(closed_df, sql.STREAM_CLOSED_SITTINGS, tmp_path)
    assert [sum(batch.n_late for batch in run) for run in (before, after)] == [
        0,
        len(late_rows),
    ]
    assert before[-1].state_rows > 50
    assert after[-1].state_rows == 2


def test_stream_uses_rocksdb_state_store_and_preserves_spark_conf(
    spark, awkward_dir, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    ratings.stream_weekly_means(spark, awkward_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert dict(spark.conf.getAll) == original_conf
