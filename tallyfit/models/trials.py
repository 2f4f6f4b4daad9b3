"""Evaluation of many additive-effects penalties on the same train/test split.

The second factor needs one residual sum per level and first-factor penalty. For a high-cardinality
factor such as the user, that table is larger than the input, so it is never materialized or
shuffled. The rows are partitioned by that factor once, and each block computes its sums on demand.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.literals import double, quoted
from tallyfit.models.blocks import Block, Blocks, has_encodable_types
from tallyfit.models.effects import (
    EffectsGrid,
    Penalties,
    distinct_penalty_prefixes,
    fit_grid,
    fit_remaining,
)
from tallyfit.operators.joins import find_hot_keys, lookup, sample_hot_keys
from tallyfit.operators.levels import materialize_with_index
from tallyfit.sources.scratch import Measured

# Upper bound in bytes for a lazily computed table whose size was never measured.
_UNKNOWN_SIZE = 2**62
# Output batch size for rows that hold one sum per penalty.
_BATCH_ROWS = 10_000
_TOTALS_SCHEMA = "n bigint, sums array<double>"


@dataclass(frozen=True)
class Trials:
    """Training and test rows, joined to the first factor's totals and partitioned by the second."""

    train: DataFrame
    factors: Sequence[str]
    first: EffectsGrid
    blocks: Blocks
    n_hot: int

    @classmethod
    def of(
        cls, train: DataFrame, test: DataFrame, outcome: str, factors: Sequence[str]
    ) -> "Trials | None":
        """Materialize the training and test rows as blocks.

        Return None if ``train`` is empty, there are fewer than three factors, or the factor types
        are not encodable or differ between ``train`` and ``test``.
        """
        factor_cols = list(map(quoted, factors))
        dtypes_match = (
            train.selectExpr(*factor_cols).dtypes
            == test.selectExpr(*factor_cols).dtypes
        )
        if (
            len(factors) < 3
            or not dtypes_match
            or not has_encodable_types(train, factors)
        ):
            return None
        first_grid = fit_grid(train, outcome, factors[:1], [(0.0,)])
        if not first_grid.n:
            return None
        table = first_grid.tables[factors[0]]
        first_hot_keys = find_hot_keys(table.frame, factors[:1], first_grid.n)
        totals = table.narrowed_to(
            table.frame.selectExpr(factor_cols[0], "n AS _n", "sums[0] AS _sum")
        )
        columns = [*factor_cols, f"double({quoted(outcome)}) AS _outcome"]
        splits = [df.selectExpr(*columns) for df in (train, test)]
        joined = [
            lookup(df, totals, factors[:1], hot=first_hot_keys).drop(factors[0])
            for df in splits
        ]
        hot_keys = sample_hot_keys(splits[0].union(splits[1]), factors[1:2])
        hot_keys = hot_keys and materialize_with_index(hot_keys)
        blocks = Blocks.of(
            *joined, factors[1], first_grid.n + test.count(), hot_keys, factors[2:]
        )
        return cls(
            train.selectExpr(*factor_cols),
            factors,
            first_grid,
            blocks,
            hot_keys.rows if hot_keys else 0,
        )

    def run(
        self, candidates: Sequence[Penalties]
    ) -> tuple[EffectsGrid, dict[Penalties, float | None]]:
        """Fit all candidates and return the model grid and each candidate's test RMSE."""
        (first, second, *remaining_factors), outcome = self.factors, self.first.outcome
        key_schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.train.dtypes[2:]
        )
        sums = self._sums(
            [penalty for (penalty,) in distinct_penalty_prefixes(candidates, 1)]
        )
        residual_sums = partial(
            sums.left_over, remaining_factors, distinct_penalty_prefixes(candidates, 2)
        )
        residual_sums = self.blocks.map(
            residual_sums, f"factor string, {key_schema}, {_TOTALS_SCHEMA}"
        )
        tables = {
            first: self.first.tables[first],
            second: Measured(self._table(sums), self.first.n, _UNKNOWN_SIZE),
            **fit_remaining(
                self.train, self.factors, candidates, 2, residual_sums, self._pairs
            ),
        }
        grid = EffectsGrid(outcome, candidates, self.first.mu, self.first.n, tables)
        test = self.blocks.map(
            partial(sums.of_test_rows, remaining_factors),
            f"{key_schema}, _outcome double, _n bigint, _sum double, _count bigint, _sums array<double>",
        ).selectExpr(
            *map(quoted, remaining_factors),
            f"_outcome AS {quoted(outcome)}",
            f"_n AS {quoted(f'n_{first}')}",
            "array(_sum) AS _sums_0",
            f"nullif(_count, 0) AS {quoted(f'n_{second}')}",
            "_sums AS _sums_1",
        )
        return grid, grid.rmse(test, matched=2)

    def effects(self, candidate: Penalties) -> DataFrame:
        """Return the second factor's ``n`` and ``effect``, computing only this candidate's sums."""
        effect_sql = f"sums[0] / (n + {double(candidate[1])}) AS effect"
        table = self._table(self._sums(candidate[:1]))
        return table.selectExpr(quoted(self.factors[1]), "n", effect_sql)

    def _pairs(self, factors: Sequence[str]) -> DataFrame:
        dtypes = dict(
            zip(self.factors, (dtype for _, dtype in self.train.dtypes), strict=True)
        )
        key_schema = ", ".join(f"{quoted(name)} {dtypes[name]}" for name in factors)
        schema = f"_settled string, factor string, {key_schema}, _copies bigint"
        return self.blocks.map(partial(_count_cooccurrences, factors), schema)

    def _sums(self, penalties: Sequence[float]) -> "_Sums":
        add_block_sums = partial(_add_hot_sums, self.first.mu, penalties)
        hot_totals = self.blocks.total(
            add_block_sums, (1 + len(penalties)) * self.n_hot
        )
        return _Sums(
            self.first.mu, penalties, hot_totals.reshape(1 + len(penalties), self.n_hot)
        )

    def _table(self, sums: "_Sums") -> DataFrame:
        factor, dtype = self.train.dtypes[1]
        block_totals = self.blocks.map(
            sums.of_levels, f"level {dtype}, {_TOTALS_SCHEMA}"
        )
        return (
            block_totals.groupBy("level")
            .agg(F.sum("n"), F.first("sums"))
            .toDF(factor, "n", "sums")
        )


@dataclass(frozen=True)
class _Sums:
    """The second factor's residual sums for each first-factor penalty, computed per block."""

    mu: float
    penalties: Sequence[float]
    hot: np.ndarray

    def left_over(
        self,
        remaining_factors: Sequence[str],
        penalty_pairs: Sequence[Penalties],
        block: Block,
    ) -> Iterator[pa.RecordBatch]:
        """Yield residual sums after the first two effects, by level of each remaining factor."""
        if not block.rows.num_rows:
            return
        n, *sums = self._totals(block)
        level_ids = _levels(block.rows)
        block_residuals = _BlockResiduals(self.mu, block)
        columns = [block.rows[name].chunk(0) for name in remaining_factors]
        codes = [column.indices.to_numpy().astype(np.intp) for column in columns]
        totals = [
            np.empty((len(column.dictionary), len(penalty_pairs))) for column in columns
        ]
        for i, (first_penalty, second_penalty) in enumerate(penalty_pairs):
            effects = sums[self.penalties.index(first_penalty)] / np.where(
                n > 0, n + second_penalty, 1
            )
            residuals = block_residuals.under(first_penalty)
            residuals -= effects.take(level_ids)
            for total, code in zip(totals, codes, strict=True):
                total[:, i] = np.bincount(code, residuals)
        for name, factor_col, code, total in zip(
            remaining_factors, columns, codes, totals, strict=True
        ):
            null_cols = (
                pa.nulls(len(total), column.dictionary.type) for column in columns
            )
            keys = dict(zip(remaining_factors, null_cols, strict=True)) | {
                name: factor_col.dictionary
            }
            aggregates = {"n": np.bincount(code), "sums": _to_list_array(total)}
            yield pa.record_batch(
                {"factor": pa.repeat(name, len(total)), **keys, **aggregates}
            )

    def of_levels(self, block: Block) -> Iterator[pa.RecordBatch]:
        """Yield each level's training row count in this block and its sums across all blocks."""
        sums = self._totals(block)[1:].T
        n = np.bincount(_levels(block.rows))
        observed_ids = np.flatnonzero(n)
        for start in range(0, len(observed_ids), _BATCH_ROWS):
            batch_ids = observed_ids[start : start + _BATCH_ROWS]
            columns = [
                block.levels.take(batch_ids),
                n[batch_ids],
                _to_list_array(sums[batch_ids]),
            ]
            yield pa.record_batch(columns, ["level", "n", "sums"])

    def of_test_rows(
        self, remaining_factors: Sequence[str], block: Block
    ) -> Iterator[pa.RecordBatch]:
        """Yield the test rows with the training count and sums of their second-factor level."""
        totals = self._totals(block).T.copy()
        for batch in block.extra.to_batches(_BATCH_ROWS):
            row_totals = totals.take(_levels(batch), axis=0)
            batch = batch.select([*remaining_factors, "_outcome", "_n", "_sum"])
            batch = batch.append_column(
                "_count", pa.array(row_totals[:, 0].astype(np.int64))
            )
            yield batch.append_column("_sums", _to_list_array(row_totals[:, 1:]))

    def _totals(self, block: Block) -> np.ndarray:
        totals = _compute_block_totals(self.mu, self.penalties, block)
        is_hot = block.hot >= 0
        totals[:, is_hot] = self.hot[:, block.hot[is_hot]]
        return totals


class _BlockResiduals:
    """A block's training residuals after subtracting the mean and the first factor's effect."""

    def __init__(self, mu: float, block: Block):
        self.centred = block.rows["_outcome"].to_numpy() - mu
        self.n, self.sum = (
            block.rows[name].to_numpy().astype(float) for name in ("_n", "_sum")
        )

    def under(self, penalty: float) -> np.ndarray:
        """Return the per-row residuals for the given first-factor penalty."""
        buffer = self.n + penalty
        return np.subtract(
            self.centred, np.divide(self.sum, buffer, out=buffer), out=buffer
        )


def _compute_block_totals(
    mu: float, penalties: Sequence[float], block: Block
) -> np.ndarray:
    """Return block-local totals by level: a row of counts, then a row of sums per penalty."""
    level_ids = _levels(block.rows)
    block_residuals = _BlockResiduals(mu, block)
    totals = np.empty((1 + len(penalties), len(block.levels)))
    totals[0] = np.bincount(level_ids, minlength=len(block.levels))
    for total, penalty in zip(totals[1:], penalties, strict=True):
        total[:] = np.bincount(level_ids, block_residuals.under(penalty), len(total))
    return totals


def _add_hot_sums(
    mu: float, penalties: Sequence[float], block: Block, sums: np.ndarray
) -> None:
    is_hot = block.hot >= 0
    block = block._replace(rows=block.rows.filter(is_hot[_levels(block.rows)]))
    totals = _compute_block_totals(mu, penalties, block)
    sums.reshape(len(totals), -1)[:, block.hot[is_hot]] += totals[:, is_hot]


def _count_cooccurrences(
    factors: Sequence[str], block: Block
) -> Iterator[pa.RecordBatch]:
    """Count the block's training rows by level pair, for every pair of factors."""
    if not block.rows.num_rows:
        return
    columns = {name: block.rows[name].chunk(0) for name in factors}
    for (factor_a, a), (factor_b, b) in combinations(columns.items(), 2):
        codes = a.indices.to_numpy().astype(np.int64) << 32 | b.indices.to_numpy()
        pairs, counts = np.unique(codes, return_counts=True)
        names = {
            "_settled": pa.repeat(factor_a, len(pairs)),
            "factor": pa.repeat(factor_b, len(pairs)),
        }
        keys = {
            name: pa.nulls(len(pairs), column.dictionary.type)
            for name, column in columns.items()
        }
        keys |= {
            factor_a: a.dictionary.take(pairs >> 32),
            factor_b: b.dictionary.take(pairs % 2**32),
        }
        yield pa.record_batch({**names, **keys, "_copies": counts})


def _levels(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["_level"].to_numpy().astype(np.intp)


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
