"""Tests for window frames over keys split into blocks, against a native Spark window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lag, lead, row_number

from tallyfit.operators import frames
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1500).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 100 END AS key",
        "nullif(pmod(hash(id), 40), 0) AS at",
        "IF(id % 7 = 0, NULL, pmod(hash(id, 1), 1000) / 7) AS value",
    )


@pytest.mark.parametrize(
    "task_rows", [None, 50, 4000], ids=["plain", "tiny blocks", "blocks"]
)
def test_frames_match_native_window(rows, set_limits, task_rows):
    set_limits(task_rows=task_rows)
    order_by = [desc("at"), "id"]
    result = frames.with_window_frames(
        rows,
        ["key"],
        order_by,
        position=frames.position(),
        far_back=frames.lag("value", 25),
        following=frames.lead("id"),
        highest=frames.sliding(F.max("value"), before=3, after=12),
        mean=frames.running_mean("value"),
        prior=frames.running_mean("value", skip=1),
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    expected = rows.select(
        "*",
        row_number().over(window).alias("position"),
        lag("value", 25).over(window).alias("far_back"),
        lead("id").over(window).alias("following"),
        F.max("value").over(window.rowsBetween(-3, 12)).alias("highest"),
        avg("value")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("mean"),
        avg("value")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior"),
    )
    assert_same_rows(result, expected)


def test_hot_keys_are_split_across_window_partitions(rows, set_limits):
    set_limits(task_rows=2000)
    unbounded = Window.unboundedPreceding, Window.unboundedFollowing
    count_frame = frames.WindowFrame(
        lambda window: count("*").over(window.rowsBetween(*unbounded)), 9, 1
    )
    result = frames.with_window_frames(rows, ["key"], ["id"], seen=count_frame)
    assert result.agg(count("*"), F.max("seen")).first() == (1500, 40 + 9 + 1)
