"""Penalty tuning for the additive-effects model, based on held-out error."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyfit.models.effects import EffectsGrid, EffectsModel, Penalties, fit_grid
from tallyfit.models.trials import Trials
from tallyfit.sources.scratch import scratch_scope

# The candidate penalties 0, 0.25, ..., 10.
LAMBDAS = tuple(step / 4 for step in range(41))


@dataclass(frozen=True)
class PenaltySweep:
    """The models and test errors from a grid search over one penalty shared by all factors."""

    grid: EffectsGrid
    errors: Mapping[float, float | None]
    trials: Trials | None = None

    @property
    def best(self) -> float:
        """The penalty with the lowest error, preferring the smallest on ties or an empty test set."""
        return min(
            self.errors,
            key=lambda penalty: (_error_or_inf(self.errors[penalty]), penalty),
        )

    def model(self, penalty: float) -> EffectsModel:
        """Return the model fitted with one of the candidate penalties."""
        candidate = (penalty,) * len(self.grid.tables)
        model = self.grid.model(candidate)
        if self.trials is None:
            return model
        # Materialize these effects: the grid recomputes them on each read, and a model reads often.
        return model.with_effects(
            self.trials.factors[1], self.trials.effects(candidate)
        )


def sweep_penalty(
    train: DataFrame,
    test: DataFrame,
    outcome: str,
    factors: Sequence[str],
    values: Sequence[float] = LAMBDAS,
) -> PenaltySweep:
    """Fit and score all penalty values together, in the same number of scans as a single fit."""
    trials = Trials.of(train, test, outcome, factors)
    candidates = [(value,) * len(factors) for value in values]
    grid, errors = _fit_and_score_grid(
        train, test, outcome, factors, candidates, trials
    )
    return PenaltySweep(
        grid, {candidate[0]: error for candidate, error in errors.items()}, trials
    )


def refine_penalties(
    train: DataFrame, test: DataFrame, sweep: PenaltySweep, tolerance: float = 1e-4
) -> tuple[Penalties, float | None]:
    """Tune per-factor penalties over the sweep's values; return them and their test error.

    The local search starts from the best shared penalty and stops when no single-factor change
    lowers the error by more than ``tolerance``. Each step fits all single-factor changes together,
    then tries every factor's best change at once, falling back to the best single change if that
    does not improve the error.
    """
    outcome = sweep.grid.outcome
    factors = list(sweep.grid.tables)
    values = list(sweep.errors)
    current = (sweep.best,) * len(factors)
    errors = {current: sweep.errors[sweep.best]}
    if errors[current] is None:
        return current, None
    visited = []
    while True:
        visited.append(current)
        neighbours = (
            c for i in range(len(factors)) for c in _vary_penalty_at(current, i, values)
        )
        if unscored := [
            candidate
            for candidate in dict.fromkeys(neighbours)
            if candidate not in errors
        ]:
            with scratch_scope():
                errors.update(
                    _fit_and_score_grid(
                        train, test, outcome, factors, unscored, sweep.trials
                    )[1]
                )
        best = min(visited, key=errors.get)
        updates = [
            min(_vary_penalty_at(best, i, values), key=errors.get)
            for i in range(len(factors))
        ]
        best_update = min(updates, key=errors.get)
        if errors[best] - errors[best_update] <= tolerance:
            return best, errors[best]
        combined_update = tuple(update[i] for i, update in enumerate(updates))
        current = best_update if combined_update in visited else combined_update


def _fit_and_score_grid(
    train: DataFrame,
    test: DataFrame,
    outcome: str,
    factors: Sequence[str],
    candidates: Sequence[Penalties],
    trials: Trials | None,
) -> tuple[EffectsGrid, dict[Penalties, float | None]]:
    if trials:
        return trials.run(candidates)
    grid = fit_grid(train, outcome, factors, candidates)
    return grid, grid.rmse(test)


def _vary_penalty_at(
    penalties: Penalties, index: int, values: Sequence[float]
) -> list[Penalties]:
    return [(*penalties[:index], value, *penalties[index + 1 :]) for value in values]


def _error_or_inf(error: float | None) -> float:
    return math.inf if error is None else error
