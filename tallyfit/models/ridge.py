"""Joint ridge regression over all additive effects.

The single pass in :mod:`tallyfit.models.effects` never updates a fitted effect, so it only
approximates the minimum of ``sum(residual^2) + sum(penalty * effect^2)``. Backfitting converges to
it by refitting each factor with the others held fixed, which never increases the objective.

This takes many passes, so the rows are materialized once in blocks, partitioned by the
highest-cardinality factor, whose effects stay local to their block. The other effects are broadcast
as vectors of eight bytes per level. If those are too large to broadcast, every pass joins the
effects to the rows instead.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfit.functions.literals import double, quoted, text
from tallyfit.models.blocks import Block, Blocks, has_encodable_types
from tallyfit.models.effects import EffectsModel
from tallyfit.operators.joins import find_hot_keys, join_lookup_tables
from tallyfit.operators.levels import materialize_with_index, stack_factors
from tallyfit.session import broadcast_limit
from tallyfit.sources.scratch import scratch_scope, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RidgeFit:
    """The result of a joint fit. ``gap`` is the largest remaining update to any single effect."""

    model: EffectsModel
    converged: bool
    iterations: int
    gap: float


def fit_joint_ridge(
    rows: DataFrame,
    outcome: str,
    start: EffectsModel,
    attributes: Mapping[str, Sequence[str]],
    tolerance: float = 0.01,
    max_iterations: int = 50,
) -> RidgeFit:
    """Refine ``start`` by backfitting, keeping its global mean fixed.

    ``start`` must have been fitted on the same rows with positive penalties.

    ``attributes`` maps a factor to those functionally dependent on it, such as a movie to its year.
    They are solved together with that factor, from its aggregates, because updating them separately
    would take hundreds of iterations to converge.
    """
    derived = {name for names in attributes.values() for name in names}
    update_groups = {
        factor: attributes.get(factor, ())
        for factor in start.tables
        if factor not in derived
    }
    gap, iterations = float("inf"), 0
    with scratch_scope() as scope:
        if grouping_factor := _choose_grouping_factor(rows, start, update_groups):
            backfitter = _BlockBackfitter(
                rows, outcome, start, update_groups, grouping_factor
            )
        else:
            backfitter = _JoinBackfitter(rows, outcome, start, update_groups)
        while gap > tolerance and iterations < max_iterations:
            gap, iterations = backfitter.iterate(), iterations + 1
        model = backfitter.finish()
        for table in model.tables.values():
            scope.keep(table)
    converged = gap <= tolerance
    logger.log(
        logging.INFO if converged else logging.WARNING,
        "Joint ridge fit %s after %d iterations; no effect would move by more than %.2g.",
        "converged" if converged else "did not converge",
        iterations,
        gap,
    )
    return RidgeFit(model, converged, iterations, gap)


def _choose_grouping_factor(
    rows: DataFrame, start: EffectsModel, update_groups: Mapping[str, Sequence[str]]
) -> str | None:
    """Return the highest-cardinality encodable factor that has no attributes.

    Return None if there is no such factor, no rows, or the other effects are too large to broadcast.
    """
    cardinalities = {factor: table.rows for factor, table in start.tables.items()}
    eligible = [
        f
        for f, attributes in update_groups.items()
        if not attributes and has_encodable_types(rows, [f])
    ]
    if not eligible or not start.n:
        return None
    largest = max(eligible, key=cardinalities.get)
    n_other_levels = sum(cardinalities.values()) - cardinalities[largest]
    return largest if 8 * n_other_levels <= broadcast_limit(rows.sparkSession) else None


@dataclass(frozen=True)
class _Effects:
    """Effect ``vectors`` by level index. For the ``grouped`` factor, only hot levels are indexed.

    That factor's other effects are derived from ``basis``, a snapshot of the vectors at its last
    update. Before its first update, the initial effects stored with the block are used.
    """

    grouped: str
    penalty: float
    vectors: Mapping[str, np.ndarray]
    basis: Mapping[str, np.ndarray] | None = None

    def within(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's per-row residuals and its per-level row counts and effects."""
        level_ids = block.rows["_level"].to_numpy()
        is_hot = block.hot >= 0
        n = np.bincount(level_ids, minlength=len(is_hot))
        effects = np.zeros(len(is_hot))
        if self.basis is None:
            effects[block.extra["_level"].to_numpy()] = block.extra["_start"].to_numpy()
        else:
            effects = np.bincount(level_ids, self._left(block, self.basis), len(n)) / (
                n + self.penalty
            )
        effects[is_hot] = self.vectors[self.grouped][block.hot[is_hot]]
        return self._left(block, self.vectors) - effects.take(level_ids), n, effects

    def add_residuals(self, block: Block, sums: Mapping[str, np.ndarray]) -> None:
        """Accumulate a block's residuals into ``sums`` in place, by factor and level index."""
        residuals, _, _ = self.within(block)
        for factor, total in sums.items():
            if factor == self.grouped:
                hot_ids = block.hot.take(block.rows["_level"].to_numpy())
                np.add.at(total, hot_ids[hot_ids >= 0], residuals[hot_ids >= 0])
            else:
                np.add.at(total, block.rows[factor].to_numpy(), residuals)

    def largest_move(self, block: Block) -> Iterator[pa.RecordBatch]:
        """Yield the largest remaining update to any block-local (non-hot) effect."""
        residuals, n, effects = self.within(block)
        sums = np.bincount(block.rows["_level"].to_numpy(), residuals, len(n))
        deltas = np.abs(sums - self.penalty * effects) / (n + self.penalty)
        yield pa.record_batch({"move": [deltas[block.hot < 0].max(initial=0.0)]})

    def table(self, block: Block) -> Iterator[pa.RecordBatch]:
        """Yield the row count and effect of each block-local (non-hot) level."""
        _, n, effects = self.within(block)
        columns = {self.grouped: block.levels, "n": n, "effect": effects}
        yield pa.record_batch(columns).filter(block.hot < 0)

    def _left(self, block: Block, vectors: Mapping[str, np.ndarray]) -> np.ndarray:
        partial_residuals = block.rows["_centred"].to_numpy()
        for factor, vector in vectors.items():
            if factor != self.grouped:
                partial_residuals = partial_residuals - vector.take(
                    block.rows[factor].to_numpy()
                )
        return partial_residuals


class _BlockBackfitter:
    """Block-based backfitting that shuffles the rows once, regardless of the iteration count."""

    def __init__(
        self,
        rows: DataFrame,
        outcome: str,
        start: EffectsModel,
        update_groups: Mapping[str, Sequence[str]],
        grouping_factor: str,
    ):
        self._start = start
        self._turns = update_groups
        self._spark = rows.sparkSession
        frames = {factor: table.frame for factor, table in start.tables.items()}
        initial_effects = frames[grouping_factor].selectExpr(
            quoted(grouping_factor), "effect AS _start"
        )
        frames[grouping_factor] = find_hot_keys(
            frames[grouping_factor], [grouping_factor, "n", "effect"], start.n
        )
        self._levels = {
            factor: materialize_with_index(frame) for factor, frame in frames.items()
        }
        self._n = {}
        vectors = {}
        index_tables = {}
        hot_keys = {}
        columns = [quoted(grouping_factor)]
        for i, (factor, levels) in enumerate(self._levels.items()):
            level_stats = (
                levels.frame.select("_number", "n", "effect")
                .toArrow()
                .sort_by("_number")
            )
            self._n[factor], vectors[factor] = (
                level_stats["n"].to_numpy(),
                level_stats["effect"].to_numpy(),
            )
            if factor != grouping_factor:
                index_df = levels.frame.selectExpr(
                    quoted(factor), f"int(_number) AS _number_{i}"
                )
                index_tables[factor] = levels.narrowed_to(index_df)
                hot_keys[factor] = find_hot_keys(levels.frame, [factor], start.n)
                columns.append(f"_number_{i} AS {quoted(factor)}")
        centred_sql = f"{quoted(outcome)} - {double(start.mu)} AS _centred"
        encoded = join_lookup_tables(rows, index_tables, hot_keys).selectExpr(
            *columns, centred_sql
        )
        n_rows = start.n + start.tables[grouping_factor].rows
        self._blocks = Blocks.of(
            encoded,
            initial_effects,
            grouping_factor,
            n_rows,
            self._levels[grouping_factor],
        )
        self._effects = _Effects(
            grouping_factor, start.penalties[grouping_factor], vectors
        )
        self._sums = {}
        self._attribute = {
            a: self._follower(f, a) for f, names in update_groups.items() for a in names
        }

    def iterate(self) -> float:
        """Update every factor once and return the convergence gap."""
        for factor, attributes in self._turns.items():
            sums = self._sums or self._residual_sums([factor])
            vectors = self._refitted(factor, attributes, sums[factor])
            basis = vectors if factor == self._effects.grouped else self._effects.basis
            self._effects, self._sums = (
                replace(self._effects, vectors=vectors, basis=basis),
                {},
            )
        self._sums = self._residual_sums(list(self._levels))
        with self._shared(self._effects) as effects_bc:
            deltas = self._blocks.map(
                lambda block: effects_bc.value.largest_move(block), "move double"
            )
            (gap,) = deltas.agg(F.max("move")).first()
        for factor, sums in self._sums.items():
            penalty = self._start.penalties[factor]
            deltas = (sums - penalty * self._effects.vectors[factor]) / (
                self._n[factor] + penalty
            )
            gap = np.abs(deltas).max(initial=gap)
        return float(gap)

    def finish(self) -> EffectsModel:
        """Return the current model, with its effects materialized as per-level tables."""
        model = self._start
        with self._shared(self._effects) as effects_bc:
            for factor in self._levels:
                model = model.with_effects(factor, self._table(factor, effects_bc))
        return model

    def _table(self, factor: str, effects_bc: Broadcast) -> DataFrame:
        def append_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                effects = effects_bc.value.vectors[factor].take(
                    batch["_number"].to_numpy()
                )
                yield batch.select([factor, "n"]).append_column(
                    "effect", pa.array(effects)
                )

        levels = self._levels[factor].frame
        schema = levels.selectExpr(quoted(factor), "n", "effect").schema
        table = levels.drop("effect").mapInArrow(append_effects, schema)
        if factor != self._effects.grouped:
            return table
        return table.union(
            self._blocks.map(lambda block: effects_bc.value.table(block), schema)
        )

    def _refitted(
        self, factor: str, attributes: Sequence[str], sums: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the vectors after a :func:`_refit_factor` step computed from residual sums."""
        vectors = dict(self._effects.vectors)
        n = self._n[factor]
        penalties = self._start.penalties
        partial_residuals = sums / n + vectors[factor]
        weight = n * penalties[factor] / (n + penalties[factor])
        for name in attributes:
            level_ids = self._attribute[name]
            n_levels = len(vectors[name])
            partial_residuals += vectors[name].take(level_ids)
            denominator = np.bincount(level_ids, weight, n_levels) + penalties[name]
            vectors[name] = (
                np.bincount(level_ids, weight * partial_residuals, n_levels)
                / denominator
            )
            partial_residuals -= vectors[name].take(level_ids)
        return vectors | {factor: n * partial_residuals / (n + penalties[factor])}

    def _residual_sums(self, factors: Sequence[str]) -> dict[str, np.ndarray]:
        *offsets, size = accumulate(len(self._n[factor]) for factor in factors)

        def split_by_factor(sums: np.ndarray) -> dict[str, np.ndarray]:
            return dict(zip(factors, np.split(sums, offsets), strict=True))

        with self._shared(self._effects) as effects_bc:

            def add_block_residuals(block: Block, sums: np.ndarray) -> None:
                effects_bc.value.add_residuals(block, split_by_factor(sums))

            return split_by_factor(self._blocks.total(add_block_residuals, size))

    def _follower(self, factor: str, attribute: str) -> np.ndarray:
        """Return each level's attribute index, computed as a mean since all its rows share it."""

        def add_attribute_ids(block: Block, sums: np.ndarray) -> None:
            attribute_ids = block.rows[attribute].to_numpy().astype(float)
            np.add.at(sums, block.rows[factor].to_numpy(), attribute_ids)

        n = self._n[factor]
        return np.rint(self._blocks.total(add_attribute_ids, len(n)) / n).astype(
            np.int32
        )

    @contextmanager
    def _shared(self, effects: _Effects) -> Iterator[Broadcast]:
        effects_bc = self._spark.sparkContext.broadcast(effects)
        try:
            yield effects_bc
        finally:
            effects_bc.destroy()


class _JoinBackfitter:
    """Join-based backfitting that keeps all effects in tables, so it supports any cardinality."""

    def __init__(
        self,
        rows: DataFrame,
        outcome: str,
        start: EffectsModel,
        update_groups: Mapping[str, Sequence[str]],
    ):
        self._rows = rows
        self._outcome = outcome
        self._turns = update_groups
        self._start = self._model = start

    def iterate(self) -> float:
        """Update every factor once and return the convergence gap."""
        stale_tables = [] if self._model is self._start else self._model.tables.values()
        with scratch_scope() as scope:
            for factor, attributes in self._turns.items():
                self._model = _refit_factor(
                    self._rows, self._outcome, self._model, factor, attributes
                )
            gap = _compute_convergence_gap(self._rows, self._outcome, self._model)
            for table in self._model.tables.values():
                scope.keep(table)
        for table in stale_tables:
            table.release()
        return gap

    def finish(self) -> EffectsModel:
        """Return the current model."""
        return self._model


def _refit_factor(
    rows: DataFrame,
    outcome: str,
    model: EffectsModel,
    factor: str,
    attributes: Sequence[str],
) -> EffectsModel:
    """Refit one factor and its attributes, holding the other effects fixed."""
    fixed_factors = [name for name in model.tables if name not in (factor, *attributes)]
    level_stats = (
        model.restricted_to(fixed_factors)
        .transform(rows)
        .groupBy(factor, *attributes)
        .agg(
            expr("count(*) AS n"),
            expr(f"avg({quoted(outcome)} - prediction) AS excess"),
        )
    )
    if attributes:
        level_stats = materialize(level_stats).frame
    penalty_sql = double(model.penalties[factor])
    residual_sql = f"(excess + {double(model.mu)} - prediction)"
    # A level's own effect absorbs part of its residual, so it is down-weighted in the attribute fit.
    weight_sql = f"n * {penalty_sql} / (n + {penalty_sql})"
    for attribute in attributes:
        submodel = model.restricted_to(
            [name for name in attributes if name != attribute]
        )
        denominator_sql = f"sum({weight_sql}) + {double(model.penalties[attribute])}"
        effect = expr(
            f"sum({weight_sql} * {residual_sql}) / ({denominator_sql}) AS effect"
        )
        table = (
            submodel.transform(level_stats)
            .groupBy(attribute)
            .agg(expr("sum(n) AS n"), effect)
        )
        model = model.with_effects(attribute, table)
    table = (
        model.restricted_to(attributes)
        .transform(level_stats)
        .selectExpr(
            quoted(factor), "n", f"n * {residual_sql} / (n + {penalty_sql}) AS effect"
        )
    )
    return model.with_effects(factor, table)


def _compute_convergence_gap(
    rows: DataFrame, outcome: str, model: EffectsModel
) -> float:
    """Return the largest distance of any effect from its optimum with all others held fixed."""

    def build_case_sql(values: Mapping[str, str]) -> str:
        return f"CASE factor {' '.join(f'WHEN {text(f)} THEN {v}' for f, v in values.items())} END"

    factors = list(model.tables)
    effect_sql = build_case_sql({factor: quoted(f"b_{factor}") for factor in factors})
    penalty_sql = build_case_sql(
        {factor: double(value) for factor, value in model.penalties.items()}
    )
    values = [f"{quoted(outcome)} - prediction AS residual", f"{effect_sql} AS effect"]
    delta_sql = (
        f"(sum(residual) - {penalty_sql} * max(effect)) / (count(*) + {penalty_sql})"
    )
    by_level = stack_factors(model.transform(rows), factors, values).groupBy(
        "factor", *factors
    )
    return (
        by_level.agg(expr(f"{delta_sql} AS move"))
        .selectExpr("max(abs(move))")
        .first()[0]
        or 0.0
    )
