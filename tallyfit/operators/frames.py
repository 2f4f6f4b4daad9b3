"""Lag, lead, sliding and running window functions over groups that may be too large for one task.

Non-hot keys use a regular window. The rows of a hot key are numbered and then split into blocks by
row number. Each block is padded with overlap rows (``_halo``): copies of as many preceding and
following rows as the widest frame needs. Results therefore match those of a single window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from tallyfit.functions.literals import quoted
from tallyfit.operators.joins import split_by_hot_keys
from tallyfit.operators.running import with_running_totals
from tallyfit.session import task_rows

# Blocks are much smaller than a task, so that hash partitioning balances the tasks evenly.
_BLOCKS_PER_TASK = 50


@dataclass(frozen=True)
class WindowFrame:
    """A window expression that reads ``before`` preceding rows and ``after`` following rows.

    ``value`` is called with the ordered window, followed by the running sum of each of ``amounts``.
    """

    value: Callable[..., Column]
    before: int = 0
    after: int = 0
    amounts: Sequence[Column] = ()

    def __post_init__(self):
        if min(self.before, self.after) < 0:
            raise ValueError("A frame cannot reach over a negative number of rows")


def position() -> WindowFrame:
    """Return a frame for the 1-based row number within each key, as a bigint."""
    return WindowFrame(lambda _, row_number: row_number, amounts=[lit(1)])


def lag(column: str, offset: int = 1) -> WindowFrame:
    """Return a frame for the value ``offset`` rows earlier, or null if there is no such row."""
    return WindowFrame(F.lag(column, offset).over, before=offset)


def lead(column: str, offset: int = 1) -> WindowFrame:
    """Return a frame for the value ``offset`` rows later, or null if there is no such row."""
    return WindowFrame(F.lead(column, offset).over, after=offset)


def sliding(aggregate: Column, before: int, after: int = 0) -> WindowFrame:
    """Return a frame for an aggregate over a sliding row window, truncated at group boundaries."""
    return WindowFrame(
        lambda window: aggregate.over(window.rowsBetween(-before, after)), before, after
    )


def running_mean(column: str, skip: int = 0) -> WindowFrame:
    """Return a frame for the running mean of non-null values, excluding the last ``skip`` rows.

    The mean is null if there are no such values.
    """

    def mean(window: WindowSpec, total: Column, count: Column) -> Column:
        return F.lag(try_divide(total, count), skip).over(window)

    amounts = [coalesce(column, lit(0)).cast("double"), isnotnull(column).cast("int")]
    return WindowFrame(mean, before=skip, amounts=amounts)


def with_window_frames(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **frames: WindowFrame,
) -> DataFrame:
    """Add one column per frame, partitioned by ``keys`` and ordered by ``order_by``.

    Null is treated as a regular key. Ties are ordered nondeterministically, so ``order_by`` should
    end with a unique column. The input is scanned more than once and should be cheap to recompute.
    """
    amount_names = {
        name: [f"_amount_{frame_index}_{i}" for i in range(len(frame.amounts))]
        for frame_index, (name, frame) in enumerate(frames.items())
    }
    amounts = {
        column: amount
        for name, frame in frames.items()
        for column, amount in zip(amount_names[name], frame.amounts, strict=True)
    }

    def build_frame_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: frame.value(
                window, *(col(f"running_{column}") for column in amount_names[name])
            )
            for name, frame in frames.items()
        }

    non_hot_df, hot_df = split_by_hot_keys(df.withColumns(amounts), keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = {
        f"running_{column}": F.sum(column).over(running_window) for column in amounts
    }
    output_columns = [quoted(name) for name in dict.fromkeys([*df.columns, *frames])]
    result_df = (
        non_hot_df.withColumns(running_sums)
        .withColumns(build_frame_columns(window))
        .select(*output_columns)
    )
    if hot_df is None:
        return result_df
    blocks_df = _assign_overlapping_blocks(
        _with_row_numbers_and_sums(hot_df, keys, order_by, list(amounts)), frames
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_number")
    return result_df.union(
        blocks_df.withColumns(build_frame_columns(window))
        .filter("NOT _halo")
        .select(*output_columns)
    )


def _with_row_numbers_and_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Add the running sums and ``_number``, the 0-based row number within each key."""
    keyed_df = df.withColumns({"_key": struct(*keys), "_one": lit(1)})
    totals_df = with_running_totals(keyed_df, ["_key"], order_by, [*amounts, "_one"])
    return totals_df.withColumn("_number", col("running__one") - 1)


def _assign_overlapping_blocks(
    numbered_df: DataFrame, frames: Mapping[str, WindowFrame]
) -> DataFrame:
    """Assign each row a ``_block`` and replicate it as ``_halo`` to other blocks that need it."""
    before = max((frame.before for frame in frames.values()), default=0)
    after = max((frame.after for frame in frames.values()), default=0)
    block_size = max(
        task_rows(numbered_df.sparkSession) // _BLOCKS_PER_TASK, before + after, 1
    )
    first_block = f"greatest(_number - {after}, 0) div {block_size}"
    last_block = f"(_number + {before}) div {block_size}"
    replicated_df = numbered_df.withColumn(
        "_block", expr(f"explode(sequence({first_block}, {last_block}))")
    )
    return replicated_df.withColumn(
        "_halo", expr(f"_block != _number div {block_size}")
    )
