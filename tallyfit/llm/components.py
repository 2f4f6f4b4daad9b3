"""Distributed connected components for graphs that may not fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyfit.operators.joins import lookup
from tallyfit.session import task_rows
from tallyfit.sources.scratch import Measured, materialize

EDGE_SCHEMA = "doc_id bigint, component_id bigint"


def connected_components(links: DataFrame) -> Measured:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``links`` holds undirected edges in the same two columns. Each iteration partitions the edges by
    their larger endpoint, contracts each partition into star graphs, and applies pointer jumping.
    This at least halves every path, until only stars remain. A star's centre is the smaller
    endpoint of its edges, so a very large component does not cause partition skew.
    """
    edges = materialize(
        links.filter("doc_id <> component_id")
        .selectExpr(
            "greatest(doc_id, component_id) AS doc_id",
            "least(doc_id, component_id) AS component_id",
        )
        .distinct()
    )
    while edges.rows:
        num_partitions = math.ceil(edges.rows / task_rows(links.sparkSession))
        partition_id = pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
        partitioned_df = edges.frame.withColumn("part", partition_id).repartitionById(
            num_partitions, "part"
        )
        stars = materialize(
            partitioned_df.groupBy("part").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        edges.release()
        if num_partitions == 1:
            return stars
        parents = materialize(
            stars.frame.groupBy("doc_id")
            .agg(F.min("component_id").alias("parent"))
            .withColumnRenamed("doc_id", "component_id")
        )
        grandparents_df = lookup(stars.frame, parents, ["component_id"])
        if (
            parents.rows == stars.rows
            and grandparents_df.filter("parent IS NOT NULL").isEmpty()
        ):
            parents.release()
            return stars
        edges = materialize(
            grandparents_df.selectExpr(
                "doc_id", "coalesce(parent, component_id) AS component_id"
            ).distinct()
        )
        stars.release()
        parents.release()
    return edges


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each non-root id to the smallest id reachable through the given edges."""
    endpoints = np.stack([links["doc_id"].to_numpy(), links["component_id"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(ids))
    return pa.table(
        {"doc_id": ids[is_non_root], "component_id": ids[roots[is_non_root]]}
    )
