"""Find groups of near-duplicate documents by LSH banding of min-max hash signatures.

1. Documents with the same shingle set digest are collapsed, after verifying the sets are equal.
2. Documents that share a band and have similar enough signatures form candidate clusters.
3. Within each cluster, links are verified on the full sets. Only verified links form components.

Only candidate texts are shuffled, once each unless their cluster is very large. A bucket or
cluster with many unlinked documents, for example due to a shared template, is subdivided by their
rarest shingles, or combinations of them.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyfit.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    to_keyed_rows,
    join_on_row_key,
)
from tallyfit.llm.linking import link_groups
from tallyfit.llm.minmax import SIGNATURE_SCHEMA, MinMaxHasher
from tallyfit.llm.namesakes import distinct_rows
from tallyfit.llm.rare_shingles import by_rare_shingles
from tallyfit.llm.texts import slice_batches
from tallyfit.operators.joins import lookup
from tallyfit.sources.scratch import (
    Measured,
    scratch_scope,
    materialize,
    materialize_result,
)

CHUNK_ROWS = 256
_CHUNK_BYTES = 2**21


def near_duplicate_groups(
    documents: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Two documents are linked if the Jaccard similarity of their sets reaches the
    threshold; ``component_id`` is the smallest id in the connected component, and that document is
    kept. Groups are searched in chunks of ``chunk_rows`` documents, which does not affect results.

    A null or blank text has no shingles and no links. A row with a null id has no links either;
    it is kept, with a null component. Duplicate rows get the same result, and different texts with
    the same id share their links, unless a smaller id has an identical shingle set. Texts are
    never truncated, and an empty table returns an empty result.
    """
    return _build_duplicate_groups(documents, hasher, chunk_rows).drop("tag")


def drop_near_duplicates(
    documents: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the input rows that :func:`near_duplicate_groups` marks as kept, unchanged."""
    duplicate_keys = materialize(
        _build_duplicate_groups(documents, hasher, chunk_rows)
        .filter("NOT kept")
        .select(*ROW_KEY)
    )
    return join_on_row_key(to_keyed_rows(documents), duplicate_keys, "anti").select(
        "row.*"
    )


def _build_duplicate_groups(
    documents: DataFrame, hasher: MinMaxHasher, chunk_rows: int
) -> DataFrame:
    texts = to_keyed_rows(documents).drop("row")
    signatures = materialize(texts.mapInArrow(hasher.sign, SIGNATURE_SCHEMA)).frame
    is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    texts = distinct_rows(texts)
    identical_sets = materialize_result(
        _find_identical_shingle_sets, signatures.filter(is_linkable), texts, hasher
    )
    with_first_id = lookup(signatures, identical_sets, ROW_KEY).withColumn(
        "first_id", coalesce("first_id", "doc_id")
    )
    with scratch_scope() as scope:
        distinct_signatures = distinct_rows(
            with_first_id.filter(is_linkable & expr("doc_id = first_id"))
        )
        components = scope.keep(
            _find_components(distinct_signatures, texts, hasher, chunk_rows)
        )
    component_lookup = components.narrowed_to(
        components.frame.withColumnRenamed("doc_id", "first_id")
    )
    component_id = coalesce("component_id", "first_id")
    return lookup(with_first_id, component_lookup, ["first_id"]).select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_identical_shingle_sets(
    signed: DataFrame, texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Return rows with the same shingle set as ``first_id``, the smallest id with their digest.

    A row that matches only by hash collision is excluded, so it goes through the normal search.
    """
    build_equality_check = replace(hasher, threshold=1).compare_texts

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            check_equal = build_equality_check(
                pa.concat_arrays([batch["text"], batch["first_text"]])
            )
            is_same_set = check_equal(*np.arange(2 * len(batch)).reshape(2, -1))
            yield batch.select([*ROW_KEY, "first_id"]).filter(
                is_same_set | np.array(batch["identical"])
            )

    first_keys = materialize(
        signed.groupBy("set_digest")
        .agg(F.min(struct(*ROW_KEY)).alias("first"), F.max("doc_id").alias("last_id"))
        .filter("first.doc_id < last_id")
        .select("set_digest", "first.*")
    )
    first_ids = first_keys.narrowed_to(
        first_keys.frame.selectExpr("set_digest", "doc_id AS first_id")
    )
    candidates = lookup(signed, first_ids, ["set_digest"]).filter("doc_id > first_id")
    candidates = materialize(candidates.select(*ROW_KEY, "set_digest").distinct())
    first_texts = texts.join(broadcast_if_small(first_keys), list(ROW_KEY))
    first_texts = materialize(
        first_texts.selectExpr("set_digest", "doc_id first_id", "text first_text")
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), list(ROW_KEY))
    # Identical texts have equal sets, so skip serializing them to the Python worker.
    is_same_text = expr("text = first_text")
    differing_text_cols = (
        when(~is_same_text, col(name)).alias(name) for name in ("text", "first_text")
    )
    pairs = lookup(
        candidate_texts, first_texts, ["set_digest"], like=candidates.frame
    ).select(
        *ROW_KEY, "first_id", is_same_text.alias("identical"), *differing_text_cols
    )
    return pairs.mapInArrow(verify_pairs, "doc_id bigint, tag bigint, first_id bigint")


def _find_components(
    signatures: DataFrame, texts: DataFrame, hasher: MinMaxHasher, chunk_rows: int
) -> Measured:
    """Cluster signatures by band, then compare each cluster's texts to find connected components."""
    row_load = lit(1 / chunk_rows)
    regroup = partial(by_rare_shingles, texts, hasher)
    singleton_cols = [expr("doc_id AS component_id"), expr("0D AS promise")]
    buckets = explode("buckets").alias("group")
    clusters = link_groups(
        signatures.select(buckets, *ROW_KEY, row_load.alias("load"), *singleton_cols),
        signatures.selectExpr(*ROW_KEY, "sketch AS payload"),
        hasher.compare_sketches,
        regroup,
    ).frame
    text_load = least(greatest(col("n_bytes") / _CHUNK_BYTES, row_load), lit(1))
    candidates = materialize(
        clusters.selectExpr(
            "component_id AS group", "explode(array(doc_id, component_id)) doc_id"
        )
        .distinct()
        .join(signatures, "doc_id")
        .select("group", *ROW_KEY, text_load.alias("load"))
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), list(ROW_KEY), "semi")
    payloads = materialize(candidate_texts.withColumnRenamed("text", "payload"))
    members = candidates.frame.select("*", *singleton_cols)
    return link_groups(members, payloads.frame, hasher.compare_texts, regroup)
