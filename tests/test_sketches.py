"""Tests that approximate distinct counts and percentiles stay within their error bounds."""

import numpy as np
import pytest

from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.explore import (
    approx_distinct_counts,
    approx_group_mean_quantiles,
)
from tests.compare import run_sql, collect_tuples


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
    SELECT IF(grouping(week) = 1, 'all', 'week'), week, count(*),
        count(DISTINCT [user_id]), count(DISTINCT [item_id])
    FROM ({sql.TIDY_RATINGS}) GROUP BY ROLLUP (week)"""
    exact = {row[:2]: row[2:] for row in collect_tuples(run_sql(query, data_dir))}
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_distinct_counts(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (n, *counts) in exact.items():
        assert estimated[key][0] == n
        assert list(estimated[key][1:]) == pytest.approx(counts, rel=0.05, abs=2)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    levels_pdf = (
        run_sql(sql.FACTOR_GROUP_MEANS, data_dir)
        .to_pandas()
        .rename(columns={"n": "support"})
    )
    result = collect_tuples(approx_group_mean_quantiles(spark, data_dir))
    assert len({row[:3] for row in result}) == 28
    for factor, measure, percentile, n_levels, value in result:
        values = levels_pdf.loc[levels_pdf["factor"] == factor, measure].to_numpy()
        assert n_levels == len(values)
        assert value in values
        assert np.sum(values < value) <= (percentile / 100 + 0.001) * n_levels + 1
        assert np.sum(values <= value) >= (percentile / 100 - 0.001) * n_levels - 1
