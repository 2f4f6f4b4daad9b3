"""Tests for physical plan properties that query results alone cannot verify."""

import re

import pytest

from tallyfit.operators.intervals import Span, overlap_join
from tallyfit.operators.top import top_per_group
from tallyfit.plans.exams.design import design_matrix
from tallyfit.plans.exams.prepare import parse_patient_lines
from tallyfit.plans.ratings.explore import (
    factor_group_means,
    mean_series,
    rating_overview,
    rating_rollup,
)
from tallyfit.plans.ratings.history import user_rating_history
from tallyfit.plans.ratings.prepare import (
    parse_rating_lines,
    rating_audit,
    tidy_ratings,
)
from tallyfit.plans.ratings.splits import (
    approx_stratified_holdout,
    split_by_quantile,
    split_facts,
)
from tallyfit.sources.scratch import live_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        parse_rating_lines,
        parse_patient_lines,
        tidy_ratings,
        split_by_quantile,
        approx_stratified_holdout,
        design_matrix,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert ") Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [factor_group_means, rating_audit, rating_overview, rating_rollup]
)
def test_summaries_scan_ratings_once(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count("ratings.parquet") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(mean_series(spark, small_dir))
    assert "ReadSchema: struct<item_id:bigint,rating:double,ts:bigint>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_split_facts_are_materialized_once_and_partition_pruned(
    spark, small_dir, plan_of
):
    tables_before = live_tables()
    plan = plan_of(split_facts(spark, small_dir).filter("split = 'test'"))
    assert len(live_tables() - tables_before) == 1
    assert re.search(r"PartitionFilters: .* = test", plan)


def test_user_history_without_skew_shuffles_once(spark, small_dir, plan_of):
    assert plan_of(user_rating_history(spark, small_dir)).count(") Exchange") == 1


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_overlap_join_uses_equi_join(spark, plan_of, keys):
    def make_spans(col_name):
        return spark.range(50).selectExpr(
            *(f"id % 3 AS {key}" for key in keys), f"id AS {col_name}"
        )

    plan = plan_of(
        overlap_join(
            make_spans("a"), make_spans("b"), keys, Span("a", "a"), Span("b", "b")
        )
    )
    assert "HashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    assert "3, Partial" in plan_of(top_per_group(df, ["side"], ["id"], 3))
