"""Split a large group of similar documents by their rarest shared shingles without losing matches.

Shingles that occur in exactly the same documents form a bundle, and bundles are sorted by ascending
document frequency. A path is a sequence of bundles. If the first bundles two documents share form a
given path, their overlap is bounded by that path plus the bundles after it. A document is therefore
added to a path's group only if this bound could meet the similarity threshold against the group's
smallest member (prefix filtering; Xiao et al., 2008; Wang et al., 2012).

Single-bundle paths separate pages that add unique text to a template. Forms have no rare text, only
rare combinations of values, so paths in oversized groups are extended while that reduces the cost.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, xxhash64

from tallyfit.llm.corpus import ROW_KEY, broadcast_if_small
from tallyfit.llm.minmax import MinMaxHasher
from tallyfit.operators.joins import lookup
from tallyfit.sources.scratch import Measured, materialize, materialize_result

_DOCUMENT_COLUMNS = (*ROW_KEY, "component_id", "load", "n_shingles")
# A group is oversized if the members outside its largest component fill more chunks than this.
_OVERSIZED_GROUP_CHUNKS = 2
# Each extension must shrink a group to at most this fraction, which keeps path length logarithmic.
_SHRINK_RATIO_THRESHOLD = 0.75


def by_rare_shingles(
    texts: DataFrame, hasher: MinMaxHasher, members: DataFrame
) -> DataFrame:
    """Split members into subgroups so that every cross-component match still shares a group."""
    threshold = hasher.threshold - 1e-6
    bundles = materialize_result(
        _build_shingle_bundles, texts, hasher, members, threshold
    ).frame
    extensions = bundles.selectExpr("*", "0L AS parent", "0L AS matched")
    final_paths = []
    paths, groups = _extend_and_group_paths(extensions, threshold)
    is_oversized = expr(f"chunks > {_OVERSIZED_GROUP_CHUNKS} AND NOT ended")
    while not groups.frame.filter(is_oversized).isEmpty():
        prefixes = paths.filter(is_oversized).selectExpr(
            *ROW_KEY, "group AS parent", "matched", "following"
        )
        extensions = prefixes.join(bundles, list(ROW_KEY)).filter(
            "remaining <= following"
        )
        extended_paths, subgroups = _extend_and_group_paths(extensions, threshold)
        to_split = materialize(
            _select_groups_to_split(groups.frame.filter(is_oversized), subgroups.frame)
        )
        if not to_split.rows:
            break
        final_paths.append(lookup(paths, to_split, ["group"]).filter("divided IS NULL"))
        parents = to_split.narrowed_to(
            to_split.frame.withColumnRenamed("group", "parent")
        )
        paths, selected_subgroups = (
            lookup(df, parents, ["parent"]).filter("divided").drop("divided")
            for df in (extended_paths, subgroups.frame)
        )
        groups = subgroups.narrowed_to(selected_subgroups)
    columns = ("group", *ROW_KEY, "component_id", "load", "promise")
    return reduce(
        DataFrame.union, (df.select(*columns) for df in (*final_paths, paths))
    )


def _build_shingle_bundles(
    texts: DataFrame, hasher: MinMaxHasher, members: DataFrame, threshold: float
) -> DataFrame:
    """Return each document's shingle bundles.

    ``weight`` is the bundle's shingle count, and ``remaining`` counts the shingles in this and all
    later bundles. Shingles that occur in only one component are ignored. Every document ends with
    the same empty sentinel bundle, which groups documents that share a path and nothing else.
    """
    distinct_members = materialize(
        members.select(*ROW_KEY, "component_id", "load").distinct()
    )
    schema = "doc_id bigint, tag bigint, component_id bigint, load double"
    shingles = texts.join(
        broadcast_if_small(distinct_members), list(ROW_KEY)
    ).mapInArrow(hasher.list_shingles, f"{schema}, n_shingles bigint, shingle bigint")
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            expr(
                "IF(min(component_id) < max(component_id), count(*), NULL) AS holders"
            ),
            bit_xor(xxhash64(*ROW_KEY)).alias("bundle"),
        )
        .dropna()
    )
    document_window = Window.partitionBy(*ROW_KEY)
    frequency_window = document_window.orderBy(desc("holders"), "bundle")
    bundle = "struct(bundle, weight, remaining)"
    sentinel = "struct(0L bundle, 0L weight, 0L remaining)"
    with_sentinel = (
        f"inline(IF(remaining > weight, array({bundle}), array({bundle}, {sentinel})))"
    )
    return (
        lookup(shingles, shared_shingles, ["shingle"])
        .filter("holders IS NOT NULL")
        .groupBy(*_DOCUMENT_COLUMNS, "holders", "bundle")
        .agg(count("*").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(frequency_window))
        .withColumn("shared", F.sum("weight").over(document_window))
        .filter(col("shared") >= threshold * col("n_shingles"))
        .selectExpr(*_DOCUMENT_COLUMNS, with_sentinel)
    )


def _extend_and_group_paths(
    extensions: DataFrame, threshold: float
) -> tuple[DataFrame, Measured]:
    """Extend each ``parent`` path by one bundle and return candidate paths and per-group stats.

    ``chunks`` is a group's load outside its largest component. Single-component groups need no
    further comparison and are dropped.
    """
    max_overlap = expr("matched + remaining")
    size = col("n_shingles")
    paths = materialize(
        extensions.filter(max_overlap >= threshold * size).select(
            *_DOCUMENT_COLUMNS,
            "parent",
            xxhash64("parent", "bundle").alias("group"),
            expr("weight = 0 AS ended"),
            expr("matched + weight AS matched"),
            expr("remaining - weight AS following"),
            # Upper bound on the size of any shingle set that the document could still match.
            (max_overlap * (1 + 1 / threshold) - size).alias("promise"),
        )
    ).frame
    min_sizes = materialize(paths.groupBy("group").agg(F.min(size).alias("smallest")))
    candidates = lookup(paths, min_sizes, ["group"]).filter("promise >= smallest")
    groups = materialize(
        candidates.groupBy("group", "parent", "ended", "component_id")
        .agg(count("*").alias("members"), F.sum("load").alias("load"))
        .groupBy("group", "parent", "ended")
        .agg(
            F.sum("members").alias("members"),
            expr("IF(count(*) > 1, sum(load) - max(load), NULL) AS chunks"),
        )
        .dropna()
    )
    loads = groups.narrowed_to(groups.frame.select("group", "chunks"))
    return (
        lookup(candidates, loads, ["group"], like=paths).filter("chunks IS NOT NULL"),
        groups,
    )


def _select_groups_to_split(
    oversized_groups: DataFrame, subgroups: DataFrame
) -> DataFrame:
    """Return the groups where extending paths is expected to replicate fewer rows than chunking.

    A member with ``b`` one-step extensions has about ``C(b + k - 1, k)`` paths after ``k`` steps.
    """
    subgroup_stats = subgroups.groupBy(col("parent").alias("group")).agg(
        F.sum("members").alias("paths"),
        expr("sum(members * chunks) / sum(members) AS typical"),
    )
    n_steps = f"int(ceil(log(chunks) / -log(least(typical / chunks, {_SHRINK_RATIO_THRESHOLD}))))"
    n_copies = f"aggregate(sequence(1, {n_steps}), 1D, (n, k) -> n * (paths / members + k - 1) / k)"
    return (
        oversized_groups.join(subgroup_stats, "group", "left")
        .filter(
            f"paths IS NULL OR typical <= {_SHRINK_RATIO_THRESHOLD} * chunks AND {n_copies} < chunks + 2"
        )
        .selectExpr("group", "true AS divided")
    )
