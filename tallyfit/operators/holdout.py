"""Seeded, stratified holdouts of exact size.

Ranking within each stratum would limit parallelism to one task per stratum. Instead, the digest of
the last row in each stratum's quota is found by counting. Rows are then assigned to the holdout by
comparing their digest with that cutoff, which needs no shuffle.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit, when

from tallyfit.functions.draws import seeded_md5
from tallyfit.functions.literals import double, quoted
from tallyfit.operators.joins import join_lookup_tables
from tallyfit.operators.levels import select_factor_levels, stack_factors
from tallyfit.operators.quantiles import order_statistics, compute_quantiles
from tallyfit.sources.scratch import Measured, materialize
from tallyfit.sources.tables import spread

_QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# The number of hexadecimal digits that a double can represent exactly.
_PREFIX_DIGITS = 13
# Likely deviation of a cutoff from its expected value, as a fraction of the digest range.
_CUTOFF_MARGIN = 0.05


def with_quartile_strata(rows: DataFrame, outcome: str) -> DataFrame:
    """Add ``stratum``: the 1-based index of the right-closed bin between distinct quartiles."""
    return rows.withColumn("stratum", _stratum(rows, outcome))


def with_holdout(
    rows: DataFrame, stratum: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """Add ``holdout``: true for the ``ceil(fraction * m)`` lowest digests in a stratum of m rows.

    ``key`` must be unique and ``stratum`` must have low cardinality, such as classes or quartiles.
    """
    return rows.withColumn("holdout", _is_held_out(rows, stratum, key, fraction, seed))


def with_unseen(rows: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add ``unseen``: true for rows with a factor level that occurs only in the holdout."""
    return _flag_unseen_rows(rows, _find_unseen_levels(rows, factors), factors)


def with_three_way_split(
    rows: DataFrame,
    outcome: str,
    key: str,
    factors: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Add ``split``, such that validation and test rows have no unseen levels of ``factors``.

    The first sample is "validation"; its rows with unseen levels are returned to the pool. A second
    sample from the pool, using the next seed, is "test"; its rows with unseen levels are "dropped".
    The rest is "train". The rows are materialized once with their digest offsets for both samples,
    to avoid rehashing on every pass.
    """
    hashed = spread(rows)
    for offset_column, sample_seed in (("_first", seed), ("_second", seed + 1)):
        hashed = hashed.withColumn("_digest", seeded_md5(sample_seed, key)).withColumn(
            offset_column, _digest_offset(fraction)
        )
    hashed = materialize(hashed.drop("_digest"))
    first_split_df = hashed.frame.withColumn(
        "_stratum", _stratum(hashed.frame, outcome)
    )
    is_holdout = _is_held_out(first_split_df, "_stratum", key, fraction, seed, "_first")
    first_split_df = first_split_df.select(
        *rows.columns, "_second", is_holdout.alias("holdout")
    )
    unseen_levels = _find_unseen_levels(first_split_df, factors)
    in_pool = expr("unseen OR NOT holdout AS _pool")
    first_split_df = _flag_unseen_rows(first_split_df, unseen_levels, factors).select(
        *rows.columns, "_second", in_pool
    )
    if not unseen_levels.fits_broadcast:
        first_split_df = materialize(first_split_df).frame
        hashed.release()
    second_split_df = first_split_df.withColumn(
        "stratum", _stratum(first_split_df.filter("_pool"), outcome)
    )
    is_holdout = _is_held_out(
        second_split_df.filter("_pool"), "stratum", key, fraction, seed + 1, "_second"
    )
    second_split_df = second_split_df.withColumn("holdout", col("_pool") & is_holdout)
    split = expr(
        "CASE WHEN NOT _pool THEN 'validation' WHEN NOT holdout THEN 'train'"
        " WHEN unseen THEN 'dropped' ELSE 'test' END AS split"
    )
    unseen_levels = _find_unseen_levels(second_split_df.filter("_pool"), factors)
    return _flag_unseen_rows(second_split_df, unseen_levels, factors).select(
        *rows.columns, split
    )


def _stratum(rows: DataFrame, outcome: str) -> Column:
    boundaries = sorted(
        set(compute_quantiles(rows, outcome, [], _QUARTILES).get((), []))
    )
    indicators = [
        f"int({quoted(outcome)} > {double(boundary)})" for boundary in boundaries[1:-1]
    ]
    return expr(" + ".join(["1", *indicators]))


def _is_held_out(
    rows: DataFrame,
    stratum: str,
    key: str,
    fraction: float,
    seed: int,
    offset_column: str | None = None,
) -> Column:
    """Return a boolean column that is true for holdout rows.

    If ``offset_column`` holds a precomputed :func:`_digest_offset`, only rows at a cutoff are
    rehashed.
    """
    hashed_df = rows.withColumn("_digest", seeded_md5(seed, key))
    offset = col(offset_column) if offset_column else _digest_offset(fraction)
    offsets_df = hashed_df.select(
        col(stratum).alias("stratum"), "_digest", offset.alias("offset")
    )
    cutoff_offsets, cutoff_digests = [], []
    for level, (cutoff_offset, cutoff_digest) in _compute_cutoffs(
        offsets_df, Fraction(str(fraction))
    ).items():
        cutoff_offsets.append(when(equal_null(stratum, lit(level)), cutoff_offset))
        cutoff_digests.append(when(equal_null(stratum, lit(level)), cutoff_digest))
    within_cutoff = seeded_md5(seed, key) <= coalesce(*cutoff_digests, lit(""))
    if not offset_column:
        return within_cutoff
    cutoff_offset = coalesce(*cutoff_offsets, lit(-(16**_PREFIX_DIGITS) - 1))
    return when(offset == cutoff_offset, within_cutoff).otherwise(
        offset < cutoff_offset
    )


def _find_unseen_levels(rows: DataFrame, factors: Sequence[str]) -> Measured:
    by_level = stack_factors(rows, factors, ["holdout"]).groupBy("factor", *factors)
    return materialize(by_level.agg(expr("bool_and(holdout) AS lost")).filter("lost"))


def _flag_unseen_rows(
    rows: DataFrame, unseen_levels: Measured, factors: Sequence[str]
) -> DataFrame:
    flag_columns = {factor: f"_lost_{i}" for i, factor in enumerate(factors)}
    lookup_tables = {
        factor: unseen_levels.narrowed_to(
            select_factor_levels(
                unseen_levels.frame, factor, [f"lost AS {flag_column}"]
            )
        )
        for factor, flag_column in flag_columns.items()
    }

    def with_unseen_flag(df: DataFrame) -> DataFrame:
        is_unseen = coalesce(*flag_columns.values(), lit(False))
        return (
            join_lookup_tables(df, lookup_tables)
            .withColumn("unseen", is_unseen)
            .drop(*flag_columns.values())
        )

    if unseen_levels.fits_broadcast:
        return with_unseen_flag(rows)
    # Only holdout rows can have an unseen level, so the other rows skip the shuffle joins.
    non_holdout_df = rows.filter("NOT holdout").withColumns(
        {"holdout": lit(False), "unseen": lit(False)}
    )
    return non_holdout_df.unionByName(with_unseen_flag(rows.filter("holdout")))


def _compute_cutoffs(
    offsets_df: DataFrame, fraction: Fraction
) -> dict[object, tuple[int, str]]:
    """Return each stratum's highest holdout offset and its inclusive digest cutoff."""
    expected_prefix = int(fraction * 16**_PREFIX_DIGITS)

    def get_boundary_ranks(count: int) -> tuple[int, int]:
        quota = math.ceil(fraction * count)
        return quota, quota + 1

    cutoffs = {}
    stats_by_stratum = order_statistics(
        offsets_df, "offset", ["stratum"], get_boundary_ranks
    )
    for (level,), stats in stats_by_stratum.items():
        quota, next_rank = get_boundary_ranks(stats.count)
        cutoff_offset = int(stats.values[quota])
        if quota == stats.count:
            cutoffs[level] = cutoff_offset, _max_digest_with_prefix(
                16**_PREFIX_DIGITS - 1
            )
        elif stats.values[next_rank] > cutoff_offset:
            cutoffs[level] = cutoff_offset, _max_digest_with_prefix(
                expected_prefix + cutoff_offset
            )
        else:
            stratum_df = offsets_df.filter(equal_null("stratum", lit(level)))
            remaining_quota = (
                quota - stratum_df.filter(f"offset < {cutoff_offset}").count()
            )
            tied_rows = (
                stratum_df.filter(f"offset = {cutoff_offset}")
                .orderBy("_digest")
                .take(remaining_quota)
            )
            cutoffs[level] = cutoff_offset, tied_rows[-1]["_digest"]
    return cutoffs


def _digest_offset(fraction: float) -> Column:
    """Map ``_digest`` to a non-decreasing integer that is 0 at ``fraction`` of the digest range.

    Digests are uniformly distributed, so the cutoff lies near 0, where order statistics use their
    finest buckets. Distant digests are clamped to skip the conversion. The resulting ties only
    affect the cutoff of a very small stratum.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {fraction}")
    num_prefixes = 16**_PREFIX_DIGITS
    expected_prefix = int(Fraction(str(fraction)) * num_prefixes)
    margin = int(_CUTOFF_MARGIN * num_prefixes)
    low = max(expected_prefix - margin, 0)
    high = min(expected_prefix + margin, num_prefixes - 1)
    return expr(
        f"CASE WHEN _digest > '{_max_digest_with_prefix(high)}' THEN {high + 1}L"
        f" WHEN _digest <= '{_max_digest_with_prefix(low)}' THEN {low}L"
        f" ELSE bigint(conv(left(_digest, {_PREFIX_DIGITS}), 16, 10)) END - {expected_prefix}"
    )


def _max_digest_with_prefix(prefix: int) -> str:
    return f"{prefix:0{_PREFIX_DIGITS}x}".ljust(32, "f")
