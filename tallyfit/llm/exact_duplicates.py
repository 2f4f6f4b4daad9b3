"""Find exact duplicates with composable polynomial fingerprints and verify them chunk by chunk.

The fingerprint of the bytes ``b`` is ``sum(b[i] * x**i) mod p``. For a concatenation it is
``f(left) + x**len(left) * f(right)``, so the chunks of a large document can be hashed by different
tasks and then summed. Matching fingerprints only identify candidates: each candidate's chunks are
compared with those of the canonical document (``keeper``) that would replace it.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nth_value,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyfit.llm.corpus import (
    ROW_KEY,
    to_keyed_rows,
    expand_row_columns,
    join_on_row_key,
)
from tallyfit.llm.namesakes import distinct_rows
from tallyfit.llm.texts import to_utf8_buffer
from tallyfit.operators.joins import lookup
from tallyfit.session import shuffle_partitions
from tallyfit.sources.scratch import materialize, materialize_result

CHUNK_BYTES = 2**16
MODULUS = 2**61 - 1
BASE = 0x0B5AD4ECEDA1CE2B

_LIMB_BITS = 31
_MAX_CHUNK_BYTES = 2**24
# Candidates per salt bucket (lane). Canonical chunks are replicated per bucket to reduce skew.
_LANE_DOCUMENTS = 64
# More salt buckets than this add no parallelism, and a single task has to write all the replicas.
_LANES_PER_PARTITION = 4
_FINGERPRINT_KEY = ("length", "fingerprint")


def mark_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    largest id, and null ids sort lowest. ``group_size`` counts rows. Repeated input rows are all
    returned, with the same result. Texts of any length are compared in full, and empty input gives
    an empty result. Neither ``chunk_bytes`` nor ``modulus`` affects the result.
    """
    keep_id = when(col("keeper").isNull(), col("doc_id")).otherwise(
        col("keeper.doc_id")
    )
    output_columns = expand_row_columns(
        documents,
        keep_id=keep_id,
        group_size=coalesce("group_size", lit(1)),
        kept=keep_id.eqNullSafe(col("doc_id")),
    )
    duplicates = materialize_result(_copies, documents, chunk_bytes, modulus)
    return join_on_row_key(to_keyed_rows(documents), duplicates).select(*output_columns)


def drop_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return one unchanged row per distinct text, as chosen by :func:`mark_exact_duplicates`."""
    duplicates = materialize_result(_copies, documents, chunk_bytes, modulus)
    is_canonical = struct(*ROW_KEY) == col("keeper")
    has_unique_key = col("n_rows") == 1
    excluded_keys = duplicates.narrowed_to(
        duplicates.frame.filter(~(is_canonical & has_unique_key)).select(*ROW_KEY)
    )
    unique_df = join_on_row_key(to_keyed_rows(documents), excluded_keys, "anti").select(
        "row.*"
    )
    repeated_keys = duplicates.narrowed_to(
        duplicates.frame.filter(is_canonical & ~has_unique_key).select(*ROW_KEY)
    )
    if repeated_keys.frame.isEmpty():
        return unique_df
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(xxhash64(to_json("row")))
    )
    ranked_df = join_on_row_key(
        to_keyed_rows(documents), repeated_keys, "semi"
    ).withColumn("turn", row_number)
    return unique_df.union(ranked_df.filter("turn = 1").select("row.*"))


def compute_fingerprints(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Compute ``length``, ``fingerprint`` and ``n_rows`` for each distinct (id, text) pair."""
    if not (
        1 <= chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus < 2 ** (2 * _LIMB_BITS)
    ):
        raise ValueError("Expected 1 <= chunk_bytes <= 2**24 and 1 < modulus < 2**62")
    texts = to_keyed_rows(documents).drop("row")
    is_multi_chunk = coalesce(octet_length("text"), lit(0)) > chunk_bytes
    # Salt with the input partition id so that a heavily duplicated row does not cause skew.
    salted_chunks_df = _explode_chunks(
        texts.filter(is_multi_chunk), chunk_bytes
    ).withColumn("origin", spark_partition_id())
    chunks = _explode_chunks(texts.filter(~is_multi_chunk), chunk_bytes).union(
        salted_chunks_df.repartition(*ROW_KEY, "offset", "origin").drop("origin")
    )
    terms = chunks.select(
        *ROW_KEY,
        (col("offset") + octet_length("chunk")).alias("end"),
        _shifted_hash(chunk_bytes, modulus).alias("term"),
    )
    return (
        terms.groupBy(*terms.columns)
        .count()
        .groupBy(*ROW_KEY)
        .agg(
            F.max("end").alias("length"),
            expr(f"bigint(sum(CAST(term AS decimal(19))) % {modulus}) AS fingerprint"),
            F.max("count").alias("n_rows"),
        )
    )


def _explode_chunks(texts: DataFrame, size: int) -> DataFrame:
    """Explode ``text`` into ``chunk`` and ``offset`` rows, emitting at least one per input row."""
    offsets = expr(f"sequence(0, greatest(length(text) - 1, 0), {size})")
    return (
        texts.withColumn("text", expr("binary(coalesce(text, ''))"))
        .withColumn("offset", explode(offsets))
        .withColumn("chunk", expr(f"substring(text, offset + 1, {size})"))
        .drop("text")
    )


def _shifted_hash(size: int, modulus: int) -> Column:
    """Return each chunk's fingerprint multiplied by ``BASE**offset``, modulo ``modulus``."""
    powers = [1]
    while len(powers) < size:
        powers.append(powers[-1] * BASE % modulus)
    # Split the powers into two limbs so that their dot product with a chunk fits in 64 bits.
    limbs = np.array(np.divmod(powers, 2**_LIMB_BITS))

    @arrow_udf("bigint")
    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        data, bounds = to_utf8_buffer(chunks)
        terms = []
        for start, end, offset in zip(
            bounds[:-1], bounds[1:], offsets.tolist(), strict=True
        ):
            high, low = np.dot(limbs[:, : end - start], data[start:end]).tolist()
            terms.append(
                ((high << _LIMB_BITS) + low) * pow(BASE, offset, modulus) % modulus
            )
        return pa.array(terms, pa.int64())

    return hash_chunks("chunk", "offset")


def _copies(documents: DataFrame, chunk_bytes: int, modulus: int) -> DataFrame:
    """Return ``keeper``, ``n_rows`` and ``group_size`` for rows with duplicate text.

    Candidates that differ from their canonical document are fingerprint collisions. They are
    regrouped and verified again until none remain.
    """
    texts = distinct_rows(to_keyed_rows(documents).drop("row"))
    pending = materialize(compute_fingerprints(documents, chunk_bytes, modulus)).frame
    verified = []
    max_salt_buckets = _LANES_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    while not verified or not pending.isEmpty():
        fingerprint_groups = materialize(
            pending.groupBy(*_FINGERPRINT_KEY)
            .agg(
                F.max(struct(*ROW_KEY)).alias("keeper"),
                expr(
                    f"least(ceil(count(*) / {_LANE_DOCUMENTS}), {max_salt_buckets}) AS lanes"
                ),
                F.sum("n_rows").alias("total"),
            )
            .filter("total > 1")
        )
        candidates = materialize(
            lookup(pending, fingerprint_groups, _FINGERPRINT_KEY).filter(
                "keeper IS NOT NULL"
            )
        )
        collisions = materialize(
            _unequal(join_on_row_key(texts, candidates, "inner"), chunk_bytes)
        )
        verified.append(join_on_row_key(candidates.frame, collisions, "anti"))
        pending = join_on_row_key(candidates.frame, collisions, "semi").select(
            *pending.columns
        )
    duplicates_df = reduce(DataFrame.union, verified).select(
        *ROW_KEY, "n_rows", "keeper"
    )
    group_sizes = materialize(
        duplicates_df.groupBy("keeper").agg(F.sum("n_rows").alias("group_size"))
    )
    return lookup(duplicates_df, group_sizes, ["keeper"])


def _unequal(suspects: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the keys of candidates with a chunk that differs from the canonical document's.

    In each salt bucket the canonical chunk sorts first, so the rest are compared in a single pass.
    """
    is_canonical = struct(*ROW_KEY) == col("keeper")
    salt_buckets = when(is_canonical, expr("sequence(0, lanes - 1)")).otherwise(
        array(pmod(xxhash64(*ROW_KEY), col("lanes")))
    )
    chunks = _explode_chunks(
        suspects.select(*ROW_KEY, "keeper", "lanes", "text"), chunk_bytes
    )
    canonical_first_window = (
        Window.partitionBy("keeper", "offset", "lane")
        .orderBy(~is_canonical)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunks.withColumn("lane", explode(salt_buckets))
        .withColumn("expected", nth_value("chunk", 1).over(canonical_first_window))
        .filter("chunk <> expected")
        .select(*ROW_KEY)
        .distinct()
    )
