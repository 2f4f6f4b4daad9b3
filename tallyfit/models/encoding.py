"""Encode predictor columns as numeric model features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallyfit.functions.literals import array_sql, double, quoted
from tallyfit.functions.numbers import all_finite_sql
from tallyfit.models.stages import TableReader, TableModel
from tallyfit.sources.tables import literal_table


class Term(NamedTuple):
    """One model input: a numeric feature (level 0) or an indicator for a categorical level."""

    feature: str
    level_no: int
    code: float | None

    @property
    def name(self) -> str:
        """A readable name, such as "age" or "chest_pain[4]"."""
        return self.feature if self.code is None else f"{self.feature}[{self.code:g}]"

    @property
    def sql(self) -> str:
        """The SQL expression that computes this term."""
        column = quoted(self.feature)
        return (
            column if self.code is None else f"double({column} = {double(self.code)})"
        )


@dataclass
class Encoding(TableModel):
    """One-hot encodes categorical predictors, dropping the lowest level; others pass through."""

    predictors: Sequence[str]
    levels: Mapping[str, Sequence[float]]

    @property
    def terms(self) -> list[Term]:
        """The model terms in feature order."""
        return [term for term in self.terms_and_baselines if term.level_no != 1]

    @property
    def terms_and_baselines(self) -> list[Term]:
        """The terms in order, including the baseline (lowest) levels, which have no indicator."""
        terms = []
        for name in self.predictors:
            if name in self.levels:
                terms += [
                    Term(name, i, code)
                    for i, code in enumerate(self.levels[name], start=1)
                ]
            else:
                terms.append(Term(name, 0, None))
        return terms

    def features(self) -> Column:
        """Assemble the terms into the ``features`` array column."""
        features_expr = array_sql(term.sql for term in self.terms)
        return expr(f"CAST({features_expr} AS array<double>) AS features")

    def status(self) -> Column:
        """Return each row's scoring status: "scored", "incomplete" or "unseen_level"."""
        level_checks = (
            f"array_contains(CAST({array_sql(map(double, codes))} AS array<double>), {quoted(name)})"
            for name, codes in self.levels.items()
        )
        return expr(
            f"CASE WHEN NOT {all_finite_sql(*self.predictors)} THEN 'incomplete'"
            f" WHEN {' AND '.join(['true', *level_checks])} THEN 'scored' ELSE 'unseen_level' END"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``status`` and ``features``; the latter is null for rows that cannot be scored."""
        features = when(col("status") == "scored", self.features())
        return dataset.withColumn("status", self.status()).withColumn(
            "features", features
        )

    def as_tables(self) -> dict[str, DataFrame]:
        """Serialize the encoding to one row per predictor; ``codes`` is null for numeric ones."""
        rows = [
            (i, name, self.levels.get(name)) for i, name in enumerate(self.predictors)
        ]
        schema = "position int, feature string, codes array<double>"
        return {"levels": literal_table(SparkSession.active(), rows, schema)}

    @classmethod
    def from_tables(cls, read_table: TableReader) -> "Encoding":
        """Load the encoding from the tables produced by :meth:`as_tables`."""
        rows = sorted(read_table("levels").collect())
        levels = {row.feature: row.codes for row in rows if row.codes is not None}
        return cls([row.feature for row in rows], levels)


class IndicatorEncoder(
    Estimator, HasInputCols, DefaultParamsWritable, DefaultParamsReadable
):
    """Fits an :class:`Encoding` for numeric ``inputCols``, using only rows where all are finite."""

    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "the inputs that are codes",
        TypeConverters.toListString,
    )
    maxLevels = Param(
        Params._dummy(),
        "maxLevels",
        "more codes in all raise an error",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(categoricalCols=[], maxLevels=2000)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> Encoding:
        predictors = self.getInputCols()
        settings = map(self.getOrDefault, (self.categoricalCols, self.maxLevels))
        numeric_df = dataset.select(
            *(col(quoted(name)).cast("double") for name in predictors)
        )
        return learn_encoding(
            numeric_df.filter(all_finite_sql(*predictors)), predictors, *settings
        )


def learn_encoding(
    df: DataFrame,
    predictors: Sequence[str],
    categorical_cols: Sequence[str],
    max_levels: int = 2000,
) -> Encoding:
    """Build an encoding from each categorical predictor's distinct codes, in ascending order.

    Every level becomes a model input, so more than ``max_levels`` in total raises a ValueError.
    """
    columns = [name for name in predictors if name in categorical_cols]
    level_rows = []
    if columns:
        level_rows = (
            df.unpivot([], columns, "feature", "code").distinct().take(max_levels + 1)
        )
    if len(level_rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)} have more than {max_levels} levels between them"
        )
    levels = {
        name: sorted(row.code for row in level_rows if row.feature == name)
        for name in columns
    }
    return Encoding(predictors, levels)
