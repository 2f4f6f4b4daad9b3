"""Additive-effects model: a global mean plus one regularized effect per factor.

Factors are fitted once each, in order. A level's effect is the sum of its residuals after the mean
and the earlier effects, divided by its row count plus the factor's penalty.

Residual sums are linear in the earlier effects, so per-row residuals are never stored. One table
tracks the sum for every level still to be fitted; once a factor is fitted, one scan looks up its
effects and subtracts them from those sums. Each effect table is thus joined to the rows once, and
any number of penalty candidates can share the scans, each adding one sum to the same aggregation.
The tables also hold per-level row counts, which the joins use to detect hot keys.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, combinations, pairwise
from typing import NamedTuple

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasRegParam
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfit.functions.literals import array_sql, double, quoted, text
from tallyfit.models.stages import TableReader, SharedScanEstimator, TableModel
from tallyfit.operators.joins import find_hot_keys, lookup, join_lookup_tables
from tallyfit.operators.levels import select_factor_levels, stack_factors
from tallyfit.operators.metrics import rmse
from tallyfit.session import task_rows
from tallyfit.sources.scratch import Measured, row_bytes_sql, materialize
from tallyfit.sources.tables import literal_table

# One penalty per factor, in fitting order. An infinite penalty excludes the factor.
Penalties = tuple[float, ...]
# Maps factors to a stacked table of co-occurrence counts (``_copies``) between the levels of a
# ``_settled`` factor and those of a later ``factor``. The counts may be partially aggregated.
PairingFn = Callable[[Sequence[str]], DataFrame]

_SETTINGS_SCHEMA = (
    "position int, factor string, lam double, mu double, n bigint,"
    " max_levels bigint, max_bytes bigint"
)


@dataclass
class EffectsModel(TableModel, HasPredictionCol):
    """Fitted additive-effects model. Each table has the factor column, ``n`` and ``effect``."""

    mu: float | None
    n: int
    penalties: Mapping[str, float]
    tables: Mapping[str, Measured]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add each factor's effect as ``b_<factor>``, and two unclipped predictions.

        An unseen level has a null effect, which makes ``<predictionCol>`` null and counts as 0 in
        ``<predictionCol>_filled``. Streaming DataFrames are supported.
        """
        prediction_col = self.getPredictionCol()
        effect_cols = {factor: quoted(f"b_{factor}") for factor in self.tables}
        effects = {
            f: table.narrowed_to(
                table.frame.selectExpr(quoted(f), f"effect AS {effect_cols[f]}")
            )
            for f, table in self.tables.items()
        }
        mu = double(self.mu)
        filled = (f"coalesce({name}, 0)" for name in effect_cols.values())
        return join_lookup_tables(
            dataset, effects, _find_hot_levels(self.tables, self.n)
        ).selectExpr(
            "*",
            f"{' + '.join([mu, *effect_cols.values()])} AS {quoted(prediction_col)}",
            f"{' + '.join([mu, *filled])} AS {quoted(f'{prediction_col}_filled')}",
        )

    def restricted_to(self, factors: Sequence[str]) -> "EffectsModel":
        """Return a copy with only the mean and the given factors' effects, without refitting."""
        return self._with_tables({factor: self.tables[factor] for factor in factors})

    def with_effects(self, factor: str, effects_df: DataFrame) -> "EffectsModel":
        """Return a copy with one factor's effect table replaced."""
        return self._with_tables({**self.tables, factor: materialize(effects_df)})

    def levels(self) -> DataFrame:
        """Union all effect tables into ``factor``, ``level`` (string), ``n`` and ``effect``."""
        factor_dfs = (
            table.frame.selectExpr(
                f"{text(factor)} AS factor",
                f"string({quoted(factor)}) AS level",
                "n",
                "effect",
            )
            for factor, table in self.tables.items()
        )
        return reduce(DataFrame.unionByName, factor_dfs)

    def as_tables(self) -> dict[str, DataFrame]:
        """Serialize the model to one effect table per factor and a ``model`` settings table."""
        settings = [
            (
                position,
                factor,
                self.penalties[factor],
                self.mu,
                self.n,
                table.rows,
                table.size,
            )
            for position, (factor, table) in enumerate(self.tables.items(), start=1)
        ]
        effects = {
            f"effects_{factor}": table.frame for factor, table in self.tables.items()
        }
        spark = next(iter(effects.values())).sparkSession
        return {"model": literal_table(spark, settings, _SETTINGS_SCHEMA), **effects}

    @classmethod
    def from_tables(cls, read_table: TableReader) -> "EffectsModel":
        """Load the model from the tables produced by :meth:`as_tables`."""
        settings = sorted(read_table("model").collect(), key=lambda row: row.position)
        tables = {
            row.factor: Measured(
                read_table(f"effects_{row.factor}"), row.max_levels, row.max_bytes
            )
            for row in settings
        }
        return cls(
            settings[0].mu,
            settings[0].n,
            {row.factor: row.lam for row in settings},
            tables,
        )

    def _with_tables(self, tables: Mapping[str, Measured]) -> "EffectsModel":
        return self._copyValues(replace(self, tables=tables))


class AdditiveEffects(SharedScanEstimator, HasLabelCol, HasPredictionCol, HasRegParam):
    """Fits an :class:`EffectsModel` to rows with a finite label. Null is a valid factor level.

    ``regParam`` is the penalty shared by all factors. Estimators that differ only in penalties
    share the same scans, so a ``CrossValidator`` needs only one fit per fold.
    """

    factorCols = Param(
        Params._dummy(),
        "factorCols",
        "the factors, in fitting order",
        TypeConverters.toListString,
    )
    factorPenalties = Param(
        Params._dummy(),
        "factorPenalties",
        "one penalty per factor, in place of regParam",
        TypeConverters.toListFloat,
    )
    mean = Param(
        Params._dummy(),
        "mean",
        "a fixed mean, in place of the label's",
        TypeConverters.toFloat,
    )
    stashed = Param(
        Params._dummy(),
        "stashed",
        "whether to write the rows once before scanning them, as they are costly to compute",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(regParam=0.0, factorPenalties=None, mean=None, stashed=False)

    def _scans(self) -> tuple[str, tuple[str, ...], float | None, bool]:
        factors, mean, materialize_input = map(
            self.getOrDefault, ("factorCols", "mean", "stashed")
        )
        return self.getLabelCol(), tuple(factors), mean, materialize_input

    @classmethod
    def _fit_together(
        cls, rows: DataFrame, estimators: Sequence["AdditiveEffects"]
    ) -> list[EffectsModel]:
        label_col, factors, mu, materialize_input = estimators[0]._scans()
        candidates = [estimator._penalties() for estimator in estimators]
        if materialize_input:
            rows = materialize(
                rows.selectExpr(*map(quoted, (*factors, label_col)))
            ).frame
        return list(
            map(fit_grid(rows, label_col, factors, candidates, mu).model, candidates)
        )

    def _penalties(self) -> Penalties:
        num_factors = len(self.getOrDefault("factorCols"))
        penalties = (
            self.getOrDefault("factorPenalties") or [self.getRegParam()] * num_factors
        )
        if not num_factors or len(penalties) != num_factors or min(penalties) < 0:
            raise ValueError(
                "Expected some factors, and a penalty of at least 0 for each"
            )
        return tuple(penalties)


@dataclass(frozen=True)
class EffectsGrid:
    """Models that differ only in their penalties, fitted together.

    Each table has the factor column, ``n`` and ``sums``, which holds the level's residual sum for
    each distinct combination of the earlier factors' penalties.
    """

    outcome: str
    candidates: Sequence[Penalties]
    mu: float | None
    n: int
    tables: Mapping[str, Measured]

    def model(self, candidate: Penalties) -> EffectsModel:
        """Return the fitted model for the given candidate."""
        tables = {}
        for position, (factor, table) in enumerate(self.tables.items()):
            prefixes = distinct_penalty_prefixes(self.candidates, position)
            prefix_index = prefixes.index(candidate[:position])
            effect_expr = (
                f"sums[{prefix_index}] / (n + {double(candidate[position])}) AS effect"
            )
            effects_df = table.frame.selectExpr(quoted(factor), "n", effect_expr)
            size_bytes = table.size - 8 * len(prefixes) * table.rows
            tables[factor] = replace(table, frame=effects_df, size=size_bytes)
        return EffectsModel(
            self.mu, self.n, dict(zip(tables, candidate, strict=True)), tables
        )

    def transform(self, rows: DataFrame, matched: int = 0) -> DataFrame:
        """Emit each row once per ``candidate`` (zero-based), with that model's ``prediction``.

        Unseen levels contribute 0. Each level's training row count is added as ``n_<factor>``.
        The first ``matched`` factors are not joined: ``rows`` must already have their counts, and
        their residual sums as ``_sums_<position>``.
        """
        tables, terms = {}, [double(self.mu)]
        for i, (factor, table) in enumerate(self.tables.items()):
            count_col = f"n_{factor}"
            if i >= matched:
                tables[factor] = table.narrowed_to(
                    table.frame.toDF(factor, count_col, f"_sums_{i}")
                )
            effect_expr = (
                f"_sums_{i}[_model.slot_{i}] / ({quoted(count_col)} + _model.lam_{i})"
            )
            terms.append(f"coalesce({effect_expr}, 0)")
        candidates_expr = (
            f"posexplode({array_sql(self._settings())}) AS (candidate, _model)"
        )
        return (
            join_lookup_tables(rows, tables, _find_hot_levels(self.tables, self.n))
            .selectExpr("*", candidates_expr)
            .selectExpr(
                *map(quoted, [*rows.columns, *(f"n_{factor}" for factor in tables)]),
                "candidate",
                f"{' + '.join(terms)} AS prediction",
            )
        )

    def rmse(self, rows: DataFrame, matched: int = 0) -> dict[Penalties, float | None]:
        """Compute every candidate's RMSE in a single scan; values are None for empty input."""
        by_candidate = self.transform(rows, matched).groupBy("candidate")
        errors = dict(
            by_candidate.agg(rmse(quoted(self.outcome), "prediction")).collect()
        )
        return {candidate: errors.get(i) for i, candidate in enumerate(self.candidates)}

    def _settings(self) -> Iterator[str]:
        """Yield one SQL struct per candidate with its ``sums`` index and penalty per factor."""
        prefixes = [
            distinct_penalty_prefixes(self.candidates, i)
            for i in range(len(self.tables))
        ]
        for candidate in self.candidates:
            fields = (
                f"{prefixes[i].index(candidate[:i])} AS slot_{i}, {double(penalty)} AS lam_{i}"
                for i, penalty in enumerate(candidate)
            )
            yield f"struct({', '.join(fields)})"


def fit_grid(
    rows: DataFrame,
    label_col: str,
    factors: Sequence[str],
    candidates: Sequence[Penalties],
    mu: float | None = None,
) -> EffectsGrid:
    """Fit all candidates in one scan per factor; ``rows`` should be cheap to rescan."""
    rows = rows.selectExpr(*map(quoted, factors), f"{quoted(label_col)} AS _outcome")
    residuals = _aggregate_residuals(
        stack_factors(rows, factors[:1], ["_outcome"]), factors[:1], "1", ["_outcome"]
    )
    n = residuals.n
    if mu is None and n:
        mu = residuals.total / n
    rows = rows.withColumn("_centred", F.expr(f"_outcome - {double(mu)}"))
    centred_df = residuals.first.frame.withColumn(
        "sums", F.expr(f"array(sums[0] - n * {double(mu)})")
    )
    residuals = residuals._replace(first=residuals.first.narrowed_to(centred_df))
    tables = _fit_factors_from(
        rows, factors, candidates, 0, residuals, partial(_stack_factor_pairs, rows)
    )
    return EffectsGrid(label_col, candidates, mu, n, tables)


def fit_remaining(
    rows: DataFrame,
    factors: Sequence[str],
    candidates: Sequence[Penalties],
    num_fitted: int,
    stacked_df: DataFrame,
    pairing_fn: PairingFn,
) -> dict[str, Measured]:
    """Fit the factors after the first ``num_fitted`` and return their :class:`EffectsGrid` tables.

    ``stacked_df`` holds the remaining factors' levels and may be partially aggregated. It has ``n``
    and ``sums``: one residual sum per :func:`distinct_penalty_prefixes` entry of the fitted factors.
    """
    residual_exprs = [
        f"sums[{i}]"
        for i in range(len(distinct_penalty_prefixes(candidates, num_fitted)))
    ]
    residuals = _aggregate_residuals(
        stacked_df, factors[num_fitted:], "n", residual_exprs
    )
    return _fit_factors_from(
        rows, factors, candidates, num_fitted, residuals, pairing_fn
    )


class _ResidualSums(NamedTuple):
    """Per-level residual sums, plus the first factor's table and its ``n`` and ``sums[0]`` totals."""

    levels: Measured
    first: Measured
    n: int
    total: float


def _fit_factors_from(
    rows: DataFrame,
    factors: Sequence[str],
    candidates: Sequence[Penalties],
    start: int,
    residuals: _ResidualSums,
    pairing_fn: PairingFn,
) -> dict[str, Measured]:
    """Fit the tables for ``factors[start:]``; ``residuals.first`` must be for ``factors[start]``."""
    n = residuals.n
    tables = {factors[start]: residuals.first}
    pairs_df = None
    for position, (fitted_factor, next_factor) in enumerate(
        pairwise(factors[start:]), start
    ):
        # Most level pairs never occur, and pre-aggregating them pays off sooner with more candidates.
        if (
            position
            and not pairs_df
            and residuals.levels.rows**2 <= min(len(candidates), 8) * n
        ):
            pairs_df = _count_level_pairs(pairing_fn, factors[position:])
        table = tables[fitted_factor]
        remaining = factors[position + 1 :]
        prefixes = distinct_penalty_prefixes(candidates, position + 1)
        hot_keys = find_hot_keys(table.frame, [fitted_factor], n)
        if position and not pairs_df and not table.fits_broadcast:
            if encoded := _encode_levels(residuals, factors[position:]):
                residuals = _subtract_effects_by_codes(
                    rows, table, hot_keys, factors[position:], prefixes, *encoded
                )
                tables[next_factor] = residuals.first
                continue
        source_df = (
            pairs_df.filter(f"_settled = {text(fitted_factor)}") if pairs_df else rows
        )
        matched = lookup(source_df, table, [fitted_factor], hot=hot_keys)
        if position == 0:
            residuals = _init_residual_sums(
                matched, remaining, prefixes, shuffled=not table.fits_broadcast
            )
        else:
            if not pairs_df:
                matched = stack_factors(
                    matched, remaining, ["n", "sums", "1L AS _copies"]
                )
            residuals = _subtract_effects(
                matched, factors[position:], prefixes, residuals.levels.frame
            )
        tables[next_factor] = residuals.first
    return tables


def _init_residual_sums(
    matched: DataFrame,
    factors: Sequence[str],
    prefixes: Sequence[Penalties],
    shuffled: bool,
) -> _ResidualSums:
    """Compute the factors' initial residual sums: centred labels minus the joined effects."""
    if shuffled and len(prefixes) > 2:
        # The join spread each level across partitions. Repartition while the rows are narrow, or
        # each would be shuffled unaggregated with a sum per candidate. Rebalancing splits hot keys.
        matched = matched.hint("rebalance", col(quoted(factors[0])))
    residual_exprs = [
        f"_centred - sums[0] / (n + {double(penalty)})" for (penalty,) in prefixes
    ]
    stacked_df = stack_factors(matched, factors, ["_centred", "n", "sums"])
    return _aggregate_residuals(
        stacked_df, factors, "1", residual_exprs, partition_by=["factor"]
    )


def _subtract_effects(
    stacked_df: DataFrame,
    factors: Sequence[str],
    prefixes: Sequence[Penalties],
    residuals_df: DataFrame,
) -> _ResidualSums:
    """Subtract the first factor's joined effects from the remaining factors' residual sums."""
    fitted_factor, *remaining = factors
    columns = ["factor", *map(quoted, remaining), "n", "sums"]
    effects_df = stacked_df.selectExpr(*columns, "_copies", "false AS carried")
    previous_df = residuals_df.filter(f"factor != {text(fitted_factor)}")
    previous_df = previous_df.selectExpr(*columns, "0L AS _copies", "true AS carried")
    prev_prefixes = distinct_penalty_prefixes(prefixes, len(prefixes[0]) - 1)
    residual_exprs = [
        f"sums[{prev_prefixes.index(prefix[:-1])}] * IF(carried, 1, -_copies / (n + {double(prefix[-1])}))"
        for prefix in prefixes
    ]
    return _aggregate_residuals(
        effects_df.unionByName(previous_df),
        remaining,
        "IF(carried, n, 0)",
        residual_exprs,
    )


def _encode_levels(
    residuals: _ResidualSums, factors: Sequence[str]
) -> tuple[Measured, list[int]] | None:
    """Assign integer codes to the levels of all factors but the first.

    Return the encoded residual sums and each factor's bitmask, or None if there are too many levels.
    A level's ``_code`` lies within its factor's mask, so a row's codes pack into a single bigint.
    """
    fitted_factor, *remaining = factors
    if residuals.levels.rows - residuals.first.rows > task_rows(
        residuals.levels.frame.sparkSession
    ):
        return None
    row_number = F.row_number().over(
        Window.partitionBy("factor").orderBy(*map(quoted, remaining))
    )
    levels = residuals.levels.frame.filter(f"factor != {text(fitted_factor)}")
    levels = materialize(levels.withColumn("_code", row_number.cast("bigint")))
    counts = dict(levels.frame.groupBy("factor").count().collect())
    shifts = list(
        accumulate((counts[factor].bit_length() for factor in remaining), initial=0)
    )
    if shifts[-1] > 63 or not levels.fits_broadcast:
        levels.release()
        return None
    cases = (
        f"WHEN {text(f)} THEN {shift}"
        for f, shift in zip(remaining, shifts[:-1], strict=True)
    )
    code = F.expr(f"shiftleft(_code, CASE factor {' '.join(cases)} END)")
    masks = [2**high - 2**low for low, high in pairwise(shifts)]
    return levels.narrowed_to(levels.frame.withColumn("_code", code)), masks


def _subtract_effects_by_codes(
    rows: DataFrame,
    table: Measured,
    hot_keys: DataFrame,
    factors: Sequence[str],
    prefixes: Sequence[Penalties],
    levels: Measured,
    masks: Sequence[int],
) -> _ResidualSums:
    """Like :func:`_subtract_effects`, but shuffle only each row's join key and bit-packed codes."""
    fitted_factor, *remaining = factors
    code_cols = {factor: f"_code_{i}" for i, factor in enumerate(remaining)}
    code_tables = {
        factor: levels.narrowed_to(
            select_factor_levels(levels.frame, factor, [f"_code AS {name}"])
        )
        for factor, name in code_cols.items()
    }
    pack_expr = f"{' | '.join(code_cols.values())} AS _codes"
    packed_df = join_lookup_tables(rows, code_tables).selectExpr(
        quoted(fitted_factor), pack_expr
    )
    unpack_expr = (
        f"explode({array_sql(f'_codes & {mask}L' for mask in masks)}) AS _code"
    )
    prev_prefixes = distinct_penalty_prefixes(prefixes, len(prefixes[0]) - 1)
    sum_exprs = [f"sums[{prev_prefixes.index(prefix[:-1])}]" for prefix in prefixes]
    effect_exprs = (
        f"sum({s} / (n + {double(p[-1])}))"
        for s, p in zip(sum_exprs, prefixes, strict=True)
    )
    matched = lookup(packed_df, table, [fitted_factor], hot=hot_keys).selectExpr(
        "n", "sums", unpack_expr
    )
    effect_sums_df = matched.groupBy("_code").agg(
        F.expr(f"{array_sql(effect_exprs)} AS _taken")
    )
    residual_exprs = [
        f"{sum_expr} - _taken[{i}]" for i, sum_expr in enumerate(sum_exprs)
    ]
    residuals = _aggregate_residuals(
        lookup(effect_sums_df, levels, ["_code"]), remaining, "n", residual_exprs
    )
    levels.release()
    return residuals


def _count_level_pairs(pairing_fn: PairingFn, factors: Sequence[str]) -> DataFrame:
    """Count level co-occurrences between each ``_settled`` factor and each later ``factor``.

    These counts are enough to subtract the remaining effects, so the rows are not scanned again.
    """
    by_pair = pairing_fn(factors).groupBy("_settled", "factor", *factors)
    counts_df = by_pair.agg(F.expr("sum(_copies) AS _copies"))
    return (
        materialize(counts_df, partition_by=["_settled"]).frame
        if len(factors) > 2
        else counts_df
    )


def _stack_factor_pairs(rows: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Explode each row into one row per pair of factors, in the :data:`PairingFn` format."""
    names = [text(factor) for factor in factors]
    pairs_expr = array_sql(
        f"struct({a} AS _settled, {b} AS factor)" for a, b in combinations(names, 2)
    )
    key_exprs = (
        f"IF({name} IN (_settled, factor), {column}, NULL) AS {column}"
        for name, column in zip(names, map(quoted, factors), strict=True)
    )
    stacked_df = rows.selectExpr("*", f"inline({pairs_expr})")
    return stacked_df.selectExpr("_settled", "factor", *key_exprs, "1L AS _copies")


def _aggregate_residuals(
    stacked_df: DataFrame,
    factors: Sequence[str],
    count_expr: str,
    residual_exprs: Sequence[str],
    partition_by: Sequence[str] = (),
) -> _ResidualSums:
    # Keep the arithmetic inside the aggregates: as a projection it would compile into one method
    # too large for the JVM to optimize, which is ten times slower.
    sums_expr = array_sql(f"sum({expr})" for expr in residual_exprs)
    levels_df = stacked_df.groupBy("factor", *factors).agg(
        F.expr(f"sum({count_expr}) AS n"), F.expr(f"{sums_expr} AS sums")
    )
    size_expr = row_bytes_sql(
        select_factor_levels(levels_df, factors[0], ["n", "sums"])
    )
    metric_exprs = (
        F.expr(
            f"coalesce(sum(IF(factor = {text(factors[0])}, {expr}, 0)), 0) AS {name}"
        )
        for name, expr in {
            "rows": "1",
            "size": size_expr,
            "n": "n",
            "total": "sums[0]",
        }.items()
    )
    observation = Observation()
    materialized = materialize(
        levels_df.observe(observation, *metric_exprs), partition_by
    )
    metrics = observation.get
    first_table = Measured(
        select_factor_levels(materialized.frame, factors[0], ["n", "sums"]),
        metrics["rows"],
        metrics["size"],
    )
    return _ResidualSums(materialized, first_table, metrics["n"], metrics["total"])


def _find_hot_levels(tables: Mapping[str, Measured], n: int) -> dict[str, DataFrame]:
    return {
        factor: find_hot_keys(table.frame, [factor], n)
        for factor, table in tables.items()
    }


def distinct_penalty_prefixes(
    candidates: Sequence[Penalties], length: int
) -> list[Penalties]:
    """Return the distinct prefixes of that length; candidates sharing one share those effects."""
    return list(dict.fromkeys(candidate[:length] for candidate in candidates))
