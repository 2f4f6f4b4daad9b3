"""Cosine nearest-neighbour search as a block matrix join of queries and candidates.

Each task holds one block of queries in memory and streams its partition of the candidates. It emits
at most ``k`` pairs per query, even when candidates tie. Queries small enough to form one block are
broadcast, which avoids shuffling the candidates. Otherwise the candidates are hash-partitioned
into lanes, and each (block, lane) pair is searched independently.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tallyfit.llm.arrays import runs
from tallyfit.llm.quantised import TopKNeighbors, Vectors
from tallyfit.operators.top import top_per_group
from tallyfit.sources.scratch import Measured, measure, materialize

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Lanes are streamed, so they can be this many times the block size. This limits query replication.
_BLOCKS_PER_LANE = 4


def nearest_vectors(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = 2**26
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    The score is the cosine similarity of the original vectors in double precision, and ties go to
    the smaller id. Quantisation only prunes pairs that provably miss the top ``k``, so results are
    exact. Candidates with the query's id are excluded. A task holds about ``block_bytes`` of
    queries.

    A row is ignored if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Vectors are compared only with vectors of the same dimension.
    Duplicate candidates can occupy several ranks. Queries are deduplicated, and different queries
    with the same id share one ranking. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("Expected k >= 1")
    valid_queries = materialize(_select_valid_vectors(queries).distinct())
    valid_candidates = _select_valid_vectors(candidates)
    if valid_queries.fits_broadcast and valid_queries.size <= block_bytes:
        broadcast_queries = candidates.sparkSession.sparkContext.broadcast(
            valid_queries.frame.toArrow()
        )
        valid_queries.release()
        pairs = valid_candidates.mapInArrow(
            lambda batches: _search(broadcast_queries.value, batches, k), _PAIR_SCHEMA
        )
    else:
        partitioned = _pair_blocks_with_lanes(
            valid_queries, measure(valid_candidates), block_bytes
        )
        pairs = partitioned.mapInArrow(partial(_search_cells, k), _PAIR_SCHEMA)
    nearest = top_per_group(pairs, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter("vec_id IS NOT NULL AND array_size(embedding) > 0")


def _pair_blocks_with_lanes(
    queries: Measured, candidates: Measured, block_bytes: int
) -> DataFrame:
    """Co-locate each (block, lane) pair, sorting queries (even ``turn``) before candidates (odd)."""
    parallelism = queries.frame.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(queries.size / block_bytes), 1)
    num_lanes = math.ceil(
        max(
            candidates.size / (_BLOCKS_PER_LANE * block_bytes), parallelism / num_blocks
        )
    )

    def hash_bucket_sql(num_buckets: int) -> str:
        return f"pmod(xxhash64(vec_id, embedding), {num_buckets})"

    def all_buckets_sql(num_buckets: int) -> str:
        return f"explode(sequence(0L, {num_buckets - 1}))"

    def assign_buckets(
        df: DataFrame, block_sql: str, lane_sql: str, side: int
    ) -> DataFrame:
        bucketed = df.selectExpr("*", f"{block_sql} AS block", f"{lane_sql} AS lane")
        return bucketed.selectExpr(
            *df.columns, f"2 * (block * {num_lanes} + lane) + {side} AS turn"
        )

    return (
        assign_buckets(
            queries.frame, hash_bucket_sql(num_blocks), all_buckets_sql(num_lanes), 0
        )
        .union(
            assign_buckets(
                candidates.frame,
                all_buckets_sql(num_blocks),
                hash_bucket_sql(num_lanes),
                1,
            )
        )
        .repartition(expr("turn div 2"))
        .sortWithinPartitions("turn")
    )


def _search_cells(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_queries = {}
    for turn, group in groupby(_split_batches_by_turn(batches), itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        if turn % 2 == 0:
            pending_queries = {turn + 1: pa.Table.from_batches(list(group_batches))}
        elif turn in pending_queries:
            yield from _search(pending_queries.pop(turn), group_batches, k)


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        turns = batch["turn"].to_numpy()
        for start, end in pairwise(runs(turns)):
            yield turns[start], batch.slice(start, end - start)


def _search(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    top_k_by_dim = {
        vectors.length: TopKNeighbors(vectors, k)
        for vectors in Vectors.by_length(queries)
    }
    for batch in batches:
        for vectors in Vectors.by_length(batch):
            if vectors.length in top_k_by_dim:
                top_k_by_dim[vectors.length].offer(vectors)
    for top_k in top_k_by_dim.values():
        yield top_k.pairs()
