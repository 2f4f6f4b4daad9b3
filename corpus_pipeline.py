"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last filter rows and leave the columns unchanged. The first stage drops null and blank
texts, the second deduplicates repeated rows, and empty input produces empty output. Every stage
processes texts in full, without truncation, and accepts extra columns of any name. See the
operator docstrings for other edge cases.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.llm.contamination import ContainmentSearch
from tallyfit.llm.corpus import (
    limit_arrow_batch_size,
    read_corpus,
    resolve_tokenizer_path,
)
from tallyfit.llm.exact_duplicates import drop_exact_duplicates
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.lattice import Vocabulary
from tallyfit.llm.near_duplicates import drop_near_duplicates
from tallyfit.llm.packing import assemble_sequences, pack_documents
from tallyfit.llm.queries import (
    END_OF_DOCUMENT_ID,
    LANGUAGE_VOCABULARY,
    PACKING_TOKENIZER,
)
from tallyfit.llm.tokens import TextEncoder
from tallyfit.session import session_builder
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import materialize_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled rows and drop blank, gibberish or ambiguous texts."""
    limit_arrow_batch_size(spark)
    vocabulary = Vocabulary.load(resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    return LanguageModel.fit(docs, vocabulary).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ID. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each cluster.

    Texts are linked at 80% similarity of their 5-word shingles. Rows with null IDs are all kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing 80% of a benchmark item's 5-word shingles, or all of a shorter item."""
    return ContainmentSearch().keep_clean(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with their token IDs."""
    limit_arrow_batch_size(spark)
    encoder = TextEncoder.load(resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_documents(docs, encoder, END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is materialized in the shared scratch directory for the next stage to read.
    A stage's input and intermediate tables are deleted as soon as its output is written.
    """
    docs, previous = read_corpus(spark, sf_dir), None
    for _, stage in STAGES:
        materialized = materialize_result(stage, spark, docs, sf_dir)
        if previous:
            previous.release()
        docs, previous = materialized.frame, materialized
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded ``sequences`` and their lineage table, ``pieces``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for the packed tables")
    arguments = parser.parse_args(argv)
    spark = session_builder("corpus pipeline").getOrCreate()
    pieces = run(spark, arguments.data)
    sequences = assemble_sequences(pieces, pad_id=END_OF_DOCUMENT_ID)
    tables = {"sequences": sequences, "pieces": pieces.drop("ids")}
    CommitFolder(spark, arguments.output).commit(tables)


if __name__ == "__main__":
    main()
