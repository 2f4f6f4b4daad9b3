"""Test the pipeline end to end on a dataset with rows for each filter stage to drop."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyfit.llm.__main__ import main
from tallyfit.llm.corpus import read_corpus
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import live_tables, materialize
from tests.llm.samples import (
    apply_random_edits,
    generate_words,
    add_conflicting_columns,
)

ORIGINAL = generate_words("original", 300)
ITEM = generate_words("item", 20)
CLEAN_ROWS = [(10 + n, " ".join(generate_words(n, 50))) for n in range(5)] + [
    (None, " ".join(generate_words(9, 9000)))
]
# Rows each stage is expected to drop, in stage order.
DROPPED_ROWS_BY_STAGE = [
    [(1, None), (2, ""), (3, "12 34 !!"), (None, "x" * 70_000)],
    [(4, " ".join(ORIGINAL)), CLEAN_ROWS[0]],
    [(6, " ".join(apply_random_edits(ORIGINAL, 1, 1)))],
    [(7, " ".join(generate_words("host", 400) + ITEM))],
]
RETAINED_ROWS = [*CLEAN_ROWS, (5, " ".join(ORIGINAL))]


def write_data_dir(data_dir, rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    records = [
        {"doc_id": i, "text": text, "lang": "aa" if i else None} for i, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "documents.parquet"
    )
    benchmark = pa.table({"item_id": [1], "text": [" ".join(ITEM)]})
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, sum(DROPPED_ROWS_BY_STAGE, RETAINED_ROWS))
    docs_df = add_conflicting_columns(read_corpus(spark, data_dir))
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        filtered_df = materialize(stage(spark, docs_df, data_dir)).frame
        assert filtered_df.dtypes == docs_df.dtypes
        remaining_rows = [
            tuple(row) for row in filtered_df.select("doc_id", "text").collect()
        ]
        assert sorted(remaining_rows, key=repr) == sorted(
            sum(DROPPED_ROWS_BY_STAGE[stage_number:], RETAINED_ROWS), key=repr
        )
        docs_df = filtered_df
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert {row.doc_id for row in pieces_df.select("doc_id").collect()} == {
        i for i, _ in RETAINED_ROWS
    }


def test_run_packs_retained_rows_and_releases_intermediate_tables(spark, tmp_path):
    tables_before = live_tables()
    pieces_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, sum(DROPPED_ROWS_BY_STAGE, RETAINED_ROWS))
    )
    assert len(live_tables() - tables_before) == 1
    assert {row.doc_id for row in pieces_df.collect()} == {
        doc_id for doc_id, _ in RETAINED_ROWS
    }


def test_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [f"--data={write_data_dir(tmp_path, [])}", f"--output={tmp_path}/out"]
    )
    assert CommitFolder(spark, f"{tmp_path}/out").read("sequences").collect() == []


def test_cli_runs_single_query_by_name(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [(1, "a"), (2, "a")])
    main(["exact_dedup", f"--data={data_dir}", f"--output={tmp_path}/out"])
    output_df = CommitFolder(spark, f"{tmp_path}/out").read("exact_dedup")
    assert [row.keep_id for row in output_df.collect()] == [2, 2]
