"""Test row numbering and deduplication for repeated IDs against a sequential reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyfit.llm.namesakes import distinct_rows, with_row_number_per_id
from tallyfit.sources.scratch import live_tables
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows

SCHEMA = "doc_id bigint, text string"
ROWS = [(None, str(n % 50)) for n in range(200)] + [(7, "same")] * 200
ROWS += [(8, "b"), (8, "a"), *((n, "same") for n in range(100, 300))]


@pytest.mark.parametrize("broadcast", [None, 0])
def test_assigns_ordered_row_numbers_per_id(spark, set_limits, broadcast):
    set_limits(broadcast_bytes=broadcast, task_rows=1000)
    counts_by_id, expected = Counter(), []
    for doc_id, text in sorted(ROWS, key=lambda row: row[1]):
        expected.append((doc_id, text, None, counts_by_id[doc_id]))
        counts_by_id[doc_id] += 1
    docs_df = (
        literal_table(spark, ROWS, SCHEMA).withColumn("void", lit(None)).repartition(5)
    )
    assert_same_rows(with_row_number_per_id(docs_df, "text"), expected)


def test_removes_duplicate_rows(spark):
    assert_same_rows(distinct_rows(literal_table(spark, ROWS, SCHEMA)), set(ROWS))


@pytest.mark.parametrize("count", [0, 20])
def test_unique_ids_skip_shuffle_and_materialization(spark, capsys, count):
    tables_before = live_tables()
    docs_df = spark.range(count).toDF("doc_id")
    numbered_df = with_row_number_per_id(distinct_rows(docs_df))
    assert_same_rows(numbered_df, [(n, 0) for n in range(count)])
    numbered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert live_tables() == tables_before
