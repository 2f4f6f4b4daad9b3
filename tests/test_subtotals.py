"""Compare subtotals merged from partial aggregates with a separate aggregation per grouping set."""

import pytest
from pyspark.sql.functions import count, expr

from tallyfit.operators.subtotals import Measure, cube, rollup, compute_subtotals
from tests.compare import assert_same_rows, collect_tuples

MEASURES = {
    name: Measure(name, "value") for name in ("count", "sum", "min", "max", "avg")
}


@pytest.mark.parametrize("size", [0, 300])
@pytest.mark.parametrize(
    "sets",
    [rollup("a", "b"), cube("a", "b"), [["a"], ["b"]]],
    ids=["rollup", "cube", "margins"],
)
def test_subtotals_equal_separate_aggregates(spark, sets, size):
    df = spark.range(size).selectExpr(
        "nullif(id % 3, 0) AS a",
        "nullif(id % 4, 0) AS b",
        "IF(id % 6 = 0, NULL, id / 8) AS value",
    )
    aggregates = [count("*"), *(expr(f"{name}(value)") for name in MEASURES)]
    expected = []
    for group_cols in sets:
        grouping_id = 2 * ("a" not in group_cols) + ("b" not in group_cols)
        for row in collect_tuples(df.groupBy(*group_cols).agg(*aggregates)):
            keys = dict(zip(group_cols, row, strict=False))
            metrics = row[len(group_cols) :]
            expected.append(
                (keys.get("a"), keys.get("b"), grouping_id, *metrics, len(group_cols))
            )
    assert_same_rows(compute_subtotals(df, sets, **MEASURES), expected)


def test_rejects_non_mergeable_measure(spark):
    with pytest.raises(ValueError, match="median"):
        compute_subtotals(spark.range(1), rollup("id"), middle=Measure("median", "id"))
