"""Cluster similar members of arbitrarily large groups without materializing all pairs.

Within a task, a breadth-first search compares each member only with unvisited members and keeps
one edge per member. Groups too large for that are randomly split into chunks with two different
salts, which connects most of a large duplicate cluster at linear cost. Members left outside the
group's largest component (stragglers) are then compared with every chunk so that no link is
missed. If there are too many stragglers to keep the cost linear, the caller first supplies finer
groups.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import lengths_to_offsets, runs
from tallyfit.llm.components import EDGE_SCHEMA, connected_components
from tallyfit.llm.corpus import ROW_KEY
from tallyfit.operators.joins import lookup
from tallyfit.sources.scratch import Measured, materialize

# Returns whether each pair of row indices matches. Pairs with the same left index are contiguous.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MEMBER_COLUMNS = (*ROW_KEY, "component_id")
_SEARCH_BATCH_BYTES = 2**21
_STRAGGLER_CHUNKS = 4


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Callable[[pa.Array], PairPredicate],
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> Measured:
    """Compute the :func:`connected_components` of all matching pairs that share a group.

    ``members`` contains ``group``, the row key, the current ``component_id``, ``load`` (the
    fraction of a chunk the member occupies) and ``promise`` (a priority; each group's top member
    is replicated to every chunk). ``payloads`` has one ``payload`` per row key, from which
    ``comparer`` builds a pair predicate. ``regroup`` returns members in finer groups, and must
    ensure that matching members of different components still share a group.
    """

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        joined_df = tiles_df.join(payloads, list(ROW_KEY)).select(
            "tile", "component_id", "payload"
        )
        sorted_df = joined_df.repartition("tile").sortWithinPartitions(
            "tile", "component_id"
        )
        return sorted_df.mapInArrow(partial(_search_tiles, comparer), EDGE_SCHEMA)

    oversized_groups = materialize(
        members.groupBy("group")
        .agg(expr("ceil(sum(load)) AS chunks"))
        .filter("chunks > 1")
    )
    with_chunk_counts_df = lookup(members, oversized_groups, ["group"])
    small_groups_df = (
        with_chunk_counts_df.filter("chunks IS NULL")
        .withColumn("company", count("*").over(Window.partitionBy("group")))
        .filter("company > 1")
        .selectExpr("xxhash64(group) AS tile", *_MEMBER_COLUMNS)
    )
    if not oversized_groups.rows:
        return connected_components(find_edges(small_groups_df))

    large_groups_df = materialize(
        with_chunk_counts_df.filter("chunks IS NOT NULL")
    ).frame
    components = connected_components(
        find_edges(small_groups_df.union(_assign_chunks(large_groups_df)))
    )
    unresolved_df = _find_unresolved_members(large_groups_df, components)
    needs_regroup = col("minor") > _STRAGGLER_CHUNKS if regroup else lit(False)
    edges_df = find_edges(_straggler_tiles(unresolved_df.filter(~needs_regroup))).union(
        components.frame
    )
    if not unresolved_df.filter(needs_regroup).isEmpty():
        regrouped_df = regroup(unresolved_df.filter(needs_regroup))
        edges_df = edges_df.union(link_groups(regrouped_df, payloads, comparer).frame)
    return connected_components(edges_df)


def _salted_chunk_id(salt: Column, n_chunks: Column) -> Column:
    return pmod(xxhash64("group", *ROW_KEY, salt), n_chunks)


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Split each group into ``chunks`` chunks, once for each of two salts.

    The member with the highest ``promise`` (the hub) is replicated to every chunk of salt 0.
    """
    salt = col("deal")
    salted_df = members.withColumn("deal", expr("explode(array(0, 1))")).select(
        xxhash64("group", salt, _salted_chunk_id(salt, col("chunks"))), *_MEMBER_COLUMNS
    )
    hubs_df = (
        members.groupBy("group", "chunks")
        .agg(F.max(struct("promise", *_MEMBER_COLUMNS)).alias("hub"))
        .withColumn("chunk", expr("explode(sequence(0, chunks - 1))"))
        .selectExpr(
            "xxhash64(group, 0, chunk)", "hub.doc_id", "hub.tag", "hub.component_id"
        )
    )
    return salted_df.union(hubs_df)


def _find_unresolved_members(members: DataFrame, components: Measured) -> DataFrame:
    """Return the members of groups that still span multiple components.

    Adds the largest component's id as ``main``, its chunk count as ``major``, and the stragglers'
    chunk count as ``minor``.
    """
    roots = components.narrowed_to(components.frame.toDF("component_id", "root"))
    labelled_df = lookup(members, roots, ["component_id"]).selectExpr(
        "group", *ROW_KEY, "load", "coalesce(root, component_id) AS component_id"
    )
    group_stats = materialize(
        labelled_df.groupBy("group", "component_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            count("*").alias("components"),
            max_by("component_id", "load").alias("main"),
            expr("greatest(ceil(sum(load) - max(load)), 1) AS minor"),
            expr("ceil(max(load)) AS major"),
        )
        .filter("components > 1")
    )
    return lookup(labelled_df, group_stats, ["group"]).filter("main IS NOT NULL")


def _straggler_tiles(members: DataFrame) -> DataFrame:
    """Build tiles from chunk pairs so each straggler is compared with the rest of its group."""
    n_minor = col("minor")
    n_major = col("major")
    in_main = expr("component_id = main")
    chunk_id = when(in_main, n_minor + _salted_chunk_id(lit(0), n_major)).otherwise(
        _salted_chunk_id(lit(0), n_minor)
    )
    paired_chunk_ids = sequence(
        lit(0), when(in_main, n_minor).otherwise(n_minor + n_major) - 1
    )
    return members.select(
        "*", chunk_id.alias("own"), explode(paired_chunk_ids).alias("other")
    ).selectExpr(
        "xxhash64(group, least(own, other), greatest(own, other)) AS tile",
        *_MEMBER_COLUMNS
    )


def _search_tiles(
    comparer: Callable[[pa.Array], PairPredicate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        component_ids = table["component_id"].to_numpy()
        is_match = comparer(table["payload"].combine_chunks())
        left, right = _find_spanning_edges(
            table["tile"].to_numpy(), component_ids, is_match
        )
        yield pa.record_batch(
            {"doc_id": component_ids[right], "component_id": component_ids[left]}
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables of a few megabytes without splitting any tile."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tile_starts = runs(table["tile"].to_numpy())[:-1]
        byte_offsets = lengths_to_offsets(
            pc.binary_length(table["payload"]).fill_null(0).to_numpy()
        )
        split_points = tile_starts[
            runs(byte_offsets[tile_starts] // _SEARCH_BATCH_BYTES)[:-1]
        ]
        for start, end in zip(split_points[:-1], split_points[1:], strict=True):
            yield table.slice(start, end - start)
        pending = table.slice(split_points[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_spanning_edges(
    tiles: np.ndarray, component_ids: np.ndarray, is_match: PairPredicate
) -> np.ndarray:
    """Return row index pairs that span each connected component, searching all tiles at once.

    Rows with the same tile and component id are already connected and are never compared.
    """
    n_rows = len(tiles)
    run_lengths = np.diff(runs(tiles, component_ids))
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    visited = np.zeros(len(run_lengths), bool)
    pending, edges = np.arange(n_rows), []
    while len(pending):
        offsets = runs(tiles[pending])
        tile_starts = offsets[:-1]
        counts = np.diff(offsets)
        # Expand a visited row in each tile, or start a new search from its first pending row.
        priorities = pending + n_rows * ~visited[run_ids[pending]]
        sources = np.repeat(
            np.minimum.reduceat(priorities, tile_starts) % n_rows, counts
        )
        visited[run_ids[sources]] = True
        pairs = np.stack([sources, pending])[:, ~visited[run_ids[pending]]]
        edges.append(pairs[:, is_match(*pairs)])
        visited[run_ids[edges[-1][1]]] = True
        has_unvisited = np.logical_or.reduceat(~visited[run_ids[pending]], tile_starts)
        pending = pending[np.repeat(has_unvisited, counts) & (pending != sources)]
    return np.concatenate(edges, axis=1)
