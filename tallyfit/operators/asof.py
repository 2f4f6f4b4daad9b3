"""As-of (point-in-time) join: match each event to the version of its key in effect at event time.

Events and versions are unioned and sorted per key, and versions are forward-filled onto events, so
each event matches at most one version. Hot keys are range-partitioned to handle skew. Only one row
is carried forward from a range to later ranges: the version in effect at its end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    isnull,
    last,
    lit,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyfit.functions.literals import quoted
from tallyfit.operators.joins import split_by_hot_keys
from tallyfit.operators.ranges import (
    RANGE_COLUMN,
    preceding_ranges_window,
    with_range_partitions,
)
from tallyfit.operators.top import top_per_group

DIRECTIONS = ("backward", "forward")

# Sort priority of rows with the same key and time.
_CARRIED, _VERSION_THAT_COUNTS, _EVENT, _VERSION_TOO_LATE = range(4)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    ties: Sequence[str] = (),
    direction: str = "backward",
    inclusive: bool = True,
    tolerance: Column | float | None = None,
) -> DataFrame:
    """Add the matching version's non-key columns to each event, or nulls if none matches.

    "backward" matches the key's latest version at or before the event time, and "forward" its
    earliest at or after it. Ties on time go to the version with the highest ``ties`` columns. Exact
    time matches are allowed only if ``inclusive``, and versions more than ``tolerance`` away never
    match. Null keys and times match nothing. Both inputs are scanned more than once, so they should
    be cheap to recompute.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"Expected one of the directions {DIRECTIONS}")
    value_cols = [name for name in versions.columns if name not in keys]
    if conflicting_cols := set(value_cols) & set(events.columns):
        raise ValueError(f"Both tables have the columns {sorted(conflicting_cols)}")

    event_rows = events.select(
        *keys,
        col(event_time).alias("_time"),
        lit(_EVENT).alias("_turn"),
        struct("*").alias("_event"),
    )
    version_rows = versions.filter(_all_not_null_sql(*keys, version_time)).select(
        *keys,
        col(version_time).alias("_time"),
        lit(_VERSION_THAT_COUNTS if inclusive else _VERSION_TOO_LATE).alias("_turn"),
        struct(version_time, *ties).alias("_tie"),
        struct(*map(quoted, value_cols)).alias("_version"),
    )
    non_hot_rows, hot_rows = split_by_hot_keys(
        event_rows.unionByName(version_rows, allowMissingColumns=True), keys
    )
    ascending = direction == "backward"
    merged = non_hot_rows.withColumn(RANGE_COLUMN, lit(0))
    if hot_rows is not None:
        # Events with the same key and time can be in any order, so salt them to span ranges.
        atomic_cols = [
            f.name for f in events.schema.fields if isinstance(f.dataType, AtomicType)
        ]
        salt = xxhash64(*(col("_event")[name] for name in atomic_cols))
        partitioned = with_range_partitions(
            hot_rows, keys, [*_merge_order(ascending), salt]
        )
        carried = _carry_forward_versions(partitioned, keys, ascending)
        merged = merged.unionByName(partitioned).unionByName(
            carried, allowMissingColumns=True
        )

    fill_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(
        *_merge_order(ascending)
    )
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = merged.withColumn(
        "_version", last("_version", ignorenulls=True).over(fill_window)
    )
    if tolerance is not None:
        times = [col("_time"), col("_version")[version_time]]
        time_diff = try_subtract(*(times if ascending else reversed(times)))
        matched = matched.withColumn(
            "_version", when(time_diff <= tolerance, col("_version"))
        )
    return matched.filter(col("_turn") == _EVENT).select("_event.*", "_version.*")


def _all_not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def _merge_order(ascending: bool) -> list[Column]:
    """Return the sort order. Events with a null time sort before all versions, so match none."""
    time_order = asc_nulls_first("_time") if ascending else desc_nulls_first("_time")
    return [time_order, asc("_turn"), asc("_tie")]


def _carry_forward_versions(
    partitioned: DataFrame, keys: Sequence[str], ascending: bool
) -> DataFrame:
    """Return one seed row per key and range, holding the last version from the preceding ranges."""
    time_order = desc("_time") if ascending else asc("_time")
    last_version_first = [isnull("_version"), time_order, desc("_tie")]
    last_per_range = top_per_group(
        partitioned.drop("_event"), [*keys, RANGE_COLUMN], last_version_first, 1
    )
    prior_version = last("_version", ignorenulls=True).over(
        preceding_ranges_window(keys)
    )
    return last_per_range.select(
        *keys,
        RANGE_COLUMN,
        lit(_CARRIED).alias("_turn"),
        prior_version.alias("_version"),
    )
