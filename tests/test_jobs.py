"""End-to-end tests that run the jobs through the CLI on text files."""

import numpy as np
import pytest

from tallyfit.cli import main
from tallyfit.models.effects import EffectsModel
from tallyfit.plans.exams import sql as exam_sql
from tallyfit.plans.ratings import sql as rating_sql
from tallyfit.plans.ratings.prepare import FACTORS
from tallyfit.sources.commits import CommitFolder
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, collect_tuples


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    """Write text files, matching Parquet tables and a ``patients`` table of accepted exam lines."""
    data_dir = tmp_path_factory.mktemp("raw")
    for name, rows in awkward.tables().items():
        if name.endswith("_lines"):
            lines = [line for _, line in rows if "\n" not in line and "\r" not in line]
            (data_dir / f"{name}.txt").write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )
            rows = list(enumerate(lines, start=1))
        awkward.write_table(data_dir / f"{name}.parquet", name, rows)
    accepted_sql = (
        f"SELECT * EXCLUDE (ok) FROM ({exam_sql.PARSE_PATIENT_LINES}) WHERE ok"
    )
    awkward.write_table(
        data_dir / "patients.parquet",
        "patients",
        collect_tuples(run_sql(accepted_sql, data_dir)),
    )
    return str(data_dir)


@pytest.fixture
def run(spark, raw_dir, tmp_path):
    def run_job(job):
        inputs = [
            f"--ratings={raw_dir}/rating_lines.txt",
            f"--movies={raw_dir}/movie_lines.txt",
        ]
        if "rating" not in job:
            inputs = [f"--exams={raw_dir}/patient_lines.txt"]
        main([job, *inputs, f"--output={tmp_path}"])
        return CommitFolder(spark, str(tmp_path))

    return run_job


def test_rating_ingest_is_idempotent(run, raw_dir):
    run("ingest-ratings")
    output = run("ingest-ratings")
    accepted_df = output.read("ratings/status=accepted").drop("line")
    assert_matches_sql(accepted_df, rating_sql.RATING_INGEST_JOB, raw_dir)
    malformed_sql = f"FROM rating_lines ANTI JOIN ({rating_sql.RATING_INGEST_JOB}) ON line_no = row_key"
    malformed_df = output.read("ratings/status=malformed").selectExpr(
        "row_key AS line_no", "line"
    )
    assert_matches_sql(malformed_df, malformed_sql, raw_dir)


def test_rejected_exam_lines_have_a_reason(run, raw_dir):
    rejected_sql = f"""
    SELECT line_no, line, IF(ok, 'incomplete', 'malformed') AS reason
    FROM patient_lines JOIN ({exam_sql.PARSE_PATIENT_LINES}) USING (line_no)
    ANTI JOIN ({exam_sql.PATIENT_INGEST_JOB}) ON line_no = row_key"""
    rejected_df = run("ingest-exams").read("exams").filter("status != 'complete'")
    reasons_df = rejected_df.selectExpr(
        "row_key AS line_no", "line", "status AS reason"
    )
    assert_matches_sql(reasons_df, rejected_sql, raw_dir)


def test_rating_job_publishes_loadable_model(spark, run, raw_dir, capsys):
    output = run("rating-model")
    assert "Final RMSE on Validation Set" in capsys.readouterr().out
    assert_matches_sql(output.read("results"), rating_sql.RATING_MODEL_JOB, raw_dir)
    [best] = output.read("lambda_curve").filter("best").collect()
    model = EffectsModel.published(spark, output.path)
    assert model.penalties == dict.fromkeys(FACTORS, best.lam)
    counts = dict(output.read("line_counts").collect())
    assert (
        model.n + output.read("results").filter("step = 8").first().n
        == counts["ratings"]
    )
    [(line_count,)] = collect_tuples(
        run_sql("SELECT count(*) FROM rating_lines", raw_dir)
    )
    assert counts["ratings"] + counts["malformed_rating_lines"] == line_count


def test_rating_report_writes_all_tables(run, raw_dir):
    output = run("rating-report")
    assert_matches_sql(output.read("headline"), rating_sql.RATING_REPORT_JOB, raw_dir)
    preview_sql = f"{rating_sql.RATING_INGEST_JOB} ORDER BY row_key LIMIT 6"
    assert_matches_sql(output.read("tidy_preview"), preview_sql, raw_dir)
    expected_counts = {
        "movies_preview": 6,
        "joined_preview": 6,
        "histograms": 90,
        "trends": 160,
        "trend_bands": 160,
        "split_sizes": 4,
        "lambda_curve": 41,
        "results": 8,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts
    rating_count = output.read("headline").first().n_ratings
    totals_df = output.read("mean_series").groupBy("factor").sum("n")
    assert_same_rows(totals_df, [("week", rating_count), ("year", rating_count)])


def test_queries_are_listed_and_run_by_name(spark, raw_dir, tmp_path, capsys):
    main(["list"])
    assert "rating_audit" in capsys.readouterr().out
    main(["query", "rating_audit", f"--data={raw_dir}", f"--output={tmp_path}/audit"])
    audit_df = CommitFolder(spark, f"{tmp_path}/audit").read("rating_audit")
    assert_matches_sql(audit_df, rating_sql.RATING_AUDIT, raw_dir)

    main(
        [
            "query",
            "stream_weekly_means",
            f"--data={raw_dir}",
            f"--output={tmp_path}/weeks",
        ]
    )
    assert (tmp_path / "weeks" / "checkpoint").is_dir()
