"""Rows partitioned into blocks by one factor, so that all rows of a level are co-located.

A high-cardinality factor, such as user, is expensive to join, and a fit with many penalties or
passes would repeat that join. Partitioning by the factor lets its effects be computed locally
within each block, so the rows are shuffled once and the effects are never shuffled.

To avoid skew, the rows of hot levels are spread across all blocks and Spark merges their sums.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallyfit.functions.literals import quoted
from tallyfit.functions.packed import packed, unpacked
from tallyfit.models.points import to_matrix
from tallyfit.operators.joins import lookup
from tallyfit.session import task_count
from tallyfit.sources.scratch import Measured, materialize

# Types with the same equality semantics in Arrow and Spark.
_ENCODABLE_TYPES = {"boolean", "tinyint", "smallint", "int", "bigint", "string", "date"}
# Long vectors are summed in chunks of this many elements.
_CHUNK_SIZE = 2**16


def has_encodable_types(df: DataFrame, factors: Sequence[str]) -> bool:
    """Return whether all factor columns can be dictionary-encoded within a block."""
    return {
        dtype for _, dtype in df.selectExpr(*map(quoted, factors)).dtypes
    } <= _ENCODABLE_TYPES


class Block(NamedTuple):
    """One partition's ``levels``, their ``hot`` level indices (-1 if not hot), and their rows.

    In both tables, ``_level`` is an index into ``levels``.
    """

    levels: pa.Array
    hot: np.ndarray
    rows: pa.Table
    extra: pa.Table


@dataclass(frozen=True)
class Blocks:
    """A materialized table with one :class:`Block` per row, each sized for about one task."""

    table: Measured

    @classmethod
    def of(
        cls,
        df: DataFrame,
        extra_df: DataFrame,
        factor: str,
        total_rows: int,
        hot_levels: Measured | None,
        dictionary_cols: Sequence[str] = (),
    ) -> "Blocks":
        """Co-partition two DataFrames, with ``total_rows`` rows combined, by a shared factor.

        ``hot_levels`` lists the hot levels and their index ``_number``. The columns of ``df``
        named in ``dictionary_cols`` are dictionary-encoded.
        """
        combined = df.withColumn("_extra", lit(False)).unionByName(
            extra_df.withColumn("_extra", lit(True)), allowMissingColumns=True
        )
        partition_hash = f"xxhash64({quoted(factor)})"
        if hot_levels and hot_levels.rows:
            salted_hash = f"xxhash64(spark_partition_id(), {', '.join(map(quoted, combined.columns))})"
            partition_hash = f"IF(_hot_number < 0, {partition_hash}, {salted_hash})"
            hot_indices = hot_levels.frame.selectExpr(
                quoted(factor), "int(_number) AS _hot_number"
            )
            hot_keys = hot_indices.drop("_hot_number")
            combined = lookup(
                combined, hot_levels.narrowed_to(hot_indices), [factor], hot=hot_keys
            )
            combined = combined.fillna(-1, ["_hot_number"])
        else:
            combined = combined.withColumn("_hot_number", lit(-1))
        value_cols = [
            [name for name in side.columns if name != factor] for side in (df, extra_df)
        ]

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                tables = _build_block_tables(
                    pa.Table.from_batches(batches), factor, value_cols, dictionary_cols
                )
                yield pa.record_batch(
                    {name: [packed(table)] for name, table in tables.items()}
                )

        num_blocks = task_count(df.sparkSession, total_rows)
        partitioned = combined.withColumn(
            "_block", expr(f"int(pmod({partition_hash}, {num_blocks}))")
        )
        partitioned = partitioned.repartitionById(num_blocks, "_block").drop("_block")
        return cls(
            materialize(
                partitioned.mapInArrow(
                    pack_partition, "levels binary, rows binary, extra binary"
                )
            )
        )

    def map(
        self,
        func: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block and return the output as a DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                yield from func(block)

        return self.table.frame.mapInArrow(map_partition, schema)

    def total(
        self, accumulate: Callable[[Block, np.ndarray], None], size: int
    ) -> np.ndarray:
        """Aggregate all blocks into ``size`` sums, which ``accumulate`` updates in place."""
        if not size:
            return np.zeros(0)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for block in _blocks(batches):
                accumulate(block, sums)
            for start in range(0, size, _CHUNK_SIZE):
                yield pa.record_batch(
                    {"start": [start], "sums": [sums[start : start + _CHUNK_SIZE]]}
                )

        def merge_sums(partial_sums: pa.Table) -> pa.Table:
            sums = to_matrix(partial_sums["sums"]).sum(axis=0)
            return pa.table({"start": partial_sums["start"][:1], "sums": [sums]})

        df = self.table.frame
        schema = "start bigint, sums array<double>"
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partial_sums = df.coalesce(parallelism).mapInArrow(sum_partition, schema)
        totals = (
            partial_sums.groupBy("start")
            .applyInArrow(merge_sums, schema)
            .toArrow()
            .sort_by("start")
        )
        return pc.list_flatten(totals["sums"]).to_numpy()


def _build_block_tables(
    combined: pa.Table,
    factor: str,
    value_cols: Sequence[Sequence[str]],
    dictionary_cols: Sequence[str],
) -> dict[str, pa.Table]:
    levels = _dictionary_encode(combined[factor])
    hot_indices = np.empty(len(levels.dictionary), np.int32)
    hot_indices[levels.indices.to_numpy()] = combined["_hot_number"].to_numpy()
    combined = combined.append_column("_level", levels.indices)
    rows, extra = (
        combined.select([*names, "_level"]).filter(mask).combine_chunks()
        for names, mask in zip(
            value_cols, (pc.invert(combined["_extra"]), combined["_extra"]), strict=True
        )
    )
    for name in dictionary_cols:
        rows = rows.set_column(
            rows.column_names.index(name), name, _dictionary_encode(rows[name])
        )
    level_table = pa.table({"level": levels.dictionary, "hot": hot_indices})
    return {"levels": level_table, "rows": rows, "extra": extra}


def _dictionary_encode(column: pa.ChunkedArray) -> pa.DictionaryArray:
    return column.combine_chunks().dictionary_encode(null_encoding="encode")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for packed_tables in zip(*batch.columns, strict=True):
            level_table, rows, extra = map(unpacked, packed_tables)
            yield Block(
                level_table["level"].combine_chunks(),
                level_table["hot"].to_numpy(),
                rows,
                extra,
            )
