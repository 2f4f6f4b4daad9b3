"""Tests for text file reading, scratch tables and output commits."""

import gzip

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_repeat, lit, raise_error, repeat

from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.folders import Folder
from tallyfit.sources.scratch import live_tables, measure, scratch_scope, materialize
from tallyfit.sources.text_files import read_lines
from tests.compare import assert_same_rows


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number} é" * (number % 4) for number in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:2500]) + "\n", encoding="utf-8")
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[2500:]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    assert_same_rows(
        read_lines(session, str(tmp_path)), list(enumerate(lines, start=1))
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    table = materialize(session.range(5))
    assert all(str(tmp_path) in path for path in table.frame.inputFiles())
    assert table.rows == table.frame.count() == 5


def test_scratch_scope_releases_only_its_own_unretained_tables(spark, tmp_path):
    existing_table = materialize(spark.range(1))
    tables_before = live_tables()
    with scratch_scope() as scope:
        [temp_table] = run_concurrently(spark, [lambda: materialize(spark.range(2))])
        retained_table = scope.keep(materialize(temp_table.frame))
    assert live_tables() == tables_before | {retained_table.path}
    assert Folder(spark, temp_table.path).names() == []
    assert (existing_table.frame.count(), retained_table.frame.count()) == (1, 2)
    replace(retained_table, path=str(tmp_path)).release()
    assert tmp_path.is_dir()


def test_variable_length_values_count_toward_broadcast_limit(spark, set_limits):
    set_limits(broadcast_bytes=5000)
    df = spark.range(10)
    assert measure(df).fits_broadcast
    assert not measure(df.select(repeat(lit("x"), 1000))).fits_broadcast
    assert not materialize(
        df.select(array_repeat("id", 100).alias("ids"))
    ).fits_broadcast


def test_failed_commit_preserves_previous_commit(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    assert folder.is_empty()
    folder.commit({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(PySparkException):
        folder.commit({"a": spark.range(2), "b": failing_df})
    assert folder.read("a").count() == 1

    folder.commit({"a": spark.range(3), "b": spark.range(3)})
    assert folder.read("a").count() == 3
    assert list(folder.history()) == ["commit-00000003", "commit-00000001"]


def test_commit_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "commit-notes.txt").write_text("mine")
    CommitFolder(spark, str(tmp_path)).commit({"a": spark.range(1)})
    assert (tmp_path / "commit-notes.txt").read_text() == "mine"
