"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from tallyfit.llm.collocations import mine_collocations
from tallyfit.llm.contamination import ContainmentSearch
from tallyfit.llm.corpus import in_fold, read_corpus, resolve_tokenizer_path
from tallyfit.llm.credentials import (
    SECRET_KINDS,
    LEARNED_KIND,
    SECRET_PATTERNS,
    SecretScanner,
    label_tokens,
)
from tallyfit.llm.exact_duplicates import mark_exact_duplicates
from tallyfit.llm.infill import FillInMiddle
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.lattice import Vocabulary
from tallyfit.llm.minmax import MinMaxHasher
from tallyfit.llm.near_duplicates import near_duplicate_groups
from tallyfit.llm.packing import pack_documents
from tallyfit.llm.ppm import PpmModel
from tallyfit.llm.scoring import score_documents
from tallyfit.llm.substrings import remove_duplicate_substrings
from tallyfit.llm.tokens import TextEncoder
from tallyfit.llm.unigram import UnigramModel
from tallyfit.llm.urls import apply_url_rules
from tallyfit.llm.vector_search import nearest_vectors
from tallyfit.sources.tables import literal_table

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that occurred earlier, and hash each document's remaining text."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document, training on three quarters of them."""
    documents = read_corpus(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"), vocabulary)
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on six sevenths of the corpus."""
    documents = read_corpus(spark, data_dir)
    is_held_out = in_fold(2, 7)
    train_df = documents.filter(~is_held_out)
    unigram_model = UnigramModel.fit(train_df)
    return score_documents(documents, [unigram_model, PpmModel.fit(train_df)]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.scorer.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), MinMaxHasher(shingle_words=4)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the one with the largest id."""
    digest = sha2(coalesce("text", lit("")), 256)
    documents = read_corpus(spark, data_dir).withColumn("text_sha256", digest)
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_filter(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Allow or block every page based on the longest rule that matches its URL.

    A page with no matching rule is blocked if, after normalization, its URL appears in the text
    files at ``blocklist``, which contain one URL per line.
    """
    rules = literal_table(spark, URL_RULES, "rule string, verdict string")
    blocked_urls = (
        spark.read.text(blocklist)
        if blocklist
        else literal_table(spark, [], "url string")
    )
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"), rules, blocked_urls.toDF("url")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the position of each piece."""
    encoder = TextEncoder.load(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(
        read_corpus(spark, data_dir), encoder, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document that contains most of a benchmark item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    flagged_df = ContainmentSearch().mark(read_corpus(spark, data_dir), benchmark)
    return flagged_df.select("doc_id", "contaminated", "n_items", "containment")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets by pattern, learn their formats from the matches, and detect more by format.

    A reported span covers the full pattern match, so an assignment's span starts at its keyword.
    """
    documents = read_corpus(spark, data_dir)
    scanned_df = SecretScanner.fit(label_tokens(documents)).scan(documents)

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return array_size(spans).cast("bigint").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != LEARNED_KIND)
    return scanned_df.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        count_secrets(LEARNED_KIND),
        array_max("secrets.score").alias("top_score"),
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents; hash the output and restored texts."""
    infill = FillInMiddle()
    transformed_df = infill.transform(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return infill.restore(
        transformed_df.withColumn("output_sha256", sha2("text", 256))
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        sha2("text", 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by cosine similarity for every 50th id, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 highest-scoring collocations of two or three words."""
    return mine_collocations(read_corpus(spark, data_dir)).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "uses AS a",
        "left_uses AS l",
        "right_uses AS r",
        "lang_words AS n",
        "score",
    )


def _format_spans(spans: Column) -> Column:
    def to_sortable_entry(span: Column) -> Column:
        kind_order = array_position(lit(list(SECRET_KINDS)), span.kind)
        formatted = concat_ws(":", span.kind, span.match_start, span.end)
        return struct(span.match_start, kind_order, formatted.alias("listed"))

    return array_join(sort_array(transform(spans, to_sortable_entry))["listed"], ",")
