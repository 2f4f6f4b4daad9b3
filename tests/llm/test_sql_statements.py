"""Test queries that have a SQL equivalent against that statement's results in DuckDB."""

import duckdb
import pytest

from tallyfit.llm import queries, sql
from tallyfit.llm.corpus import SCHEMAS
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.substring_dedup, sql.SUBSTRING_DEDUP, id="substring_dedup"
        ),
        pytest.param(queries.near_dedup, sql.NEAR_DEDUP, id="near_dedup"),
        pytest.param(queries.exact_dedup, sql.EXACT_DEDUP, id="exact_dedup"),
        pytest.param(queries.url_filter, sql.URL_FILTER, id="url_filter"),
        pytest.param(
            queries.decontamination, sql.DECONTAMINATION, id="decontamination"
        ),
        pytest.param(queries.fill_in_middle, sql.FILL_IN_MIDDLE, id="fill_in_middle"),
        pytest.param(
            queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS, id="nearest_embeddings"
        ),
        pytest.param(
            queries.phrase_collocations, sql.PHRASE_COLLOCATIONS, id="collocations"
        ),
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, small_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
