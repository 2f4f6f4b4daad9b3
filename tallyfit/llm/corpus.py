"""Read the corpus tables and join per-document results back to their rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, struct, xxhash64

from tallyfit.sources.scratch import Measured
from tallyfit.sources.tables import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Join key for per-document results. The tag only disambiguates rows with a null or duplicate id.
ROW_KEY = ("doc_id", "tag")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's default of 64 MB can cost an
    executor about 200 MB of extra memory per core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema and apply :func:`limit_arrow_batch_size`."""
    limit_arrow_batch_size(spark)
    return spread(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def estimate_text_bytes(df: DataFrame) -> int:
    """Return the total text size in bytes, plus 16 bytes of overhead per row."""
    return df.agg(
        expr("coalesce(sum(16L + coalesce(octet_length(text), 0)), 0)")
    ).first()[0]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the :data:`ROW_KEY` columns, ``text``, and the input row as the struct ``row``."""
    return documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("tag"),
        "text",
        struct("*").alias("row"),
    )


def join_on_row_key(
    keyed_df: DataFrame, results: Measured, how: str = "left"
) -> DataFrame:
    """Join :func:`to_keyed_rows` output to a table with at most one row per :data:`ROW_KEY`."""
    results_df = broadcast_if_small(results).withColumnsRenamed(
        {"doc_id": "filed_id", "tag": "filed_tag"}
    )
    joined_df = keyed_df.join(
        results_df, expr("doc_id <=> filed_id AND tag = filed_tag"), how
    )
    return joined_df.drop("filed_id", "filed_tag")


def broadcast_if_small(table: Measured) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if its measured size is small enough."""
    return broadcast(table.frame) if table.fits_broadcast else table.frame


def expand_row_columns(documents: DataFrame, **new_columns: Column) -> list[Column]:
    """Return the ``row`` struct's fields plus ``new_columns``, replacing any of the same name."""
    passthrough_names = [
        name for name in documents.columns if name.lower() not in new_columns
    ]
    return [
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in new_columns.items()),
    ]
