"""Base classes that expose the library's models as ``pyspark.ml`` stages.

The stages take Params, work in a ``Pipeline`` or ``CrossValidator``, and support standard ML
persistence. State is written as Parquet tables, so a large model is never collected to the driver.
"""

from abc import abstractmethod
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder

# Reads one of a saved model's tables by name.
TableReader = Callable[[str], DataFrame]


class TableModel(Model, MLWritable, MLReadable):
    """A fitted stage whose state is a set of tables. Subclasses are dataclasses.

    ``save`` and ``load`` include the Params and need a new path for every version. ``publish`` and
    ``published`` write and read only the tables, versioned as commits in a single folder.
    """

    def __post_init__(self):
        super().__init__()

    @abstractmethod
    def as_tables(self) -> dict[str, DataFrame]:
        """Return the tables that :meth:`from_tables` needs, keyed by name."""

    @classmethod
    @abstractmethod
    def from_tables(cls, read: TableReader) -> "TableModel":
        """Rebuild the model from its tables, with default Params."""

    def publish(self, path: str) -> None:
        """Write the model as a new commit, which supersedes earlier ones only once complete."""
        CommitFolder(SparkSession.active(), path).commit(self.as_tables())

    @classmethod
    def published(
        cls, spark: SparkSession, path: str, commit: str | None = None
    ) -> "TableModel":
        """Load the model at ``commit``, defaulting to the folder's latest complete commit."""
        folder = CommitFolder(spark, path)
        return cls.from_tables(
            partial(folder.read, commits=[commit or folder.latest()])
        )

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _TablesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _TablesReader(cls)


class SharedScanEstimator(Estimator, DefaultParamsWritable, DefaultParamsReadable):
    """An estimator that shares scans across param maps, which makes hyperparameter tuning cheap.

    Params are passed to the constructor as keyword arguments.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping[Param, object]]
    ) -> Iterator[tuple[int, Model]]:
        """Return ``(index, model)`` per param map, fitting maps with equal :meth:`_scans` together."""
        scan_groups, models = {}, []
        for index, estimator in enumerate(map(self.copy, paramMaps)):
            scan_groups.setdefault(estimator._scans(), {})[index] = estimator
        for group in scan_groups.values():
            fitted = self._fit_together(dataset, list(group.values()))
            for (index, estimator), model in zip(group.items(), fitted, strict=True):
                models.append((index, estimator._copyValues(model)))
        return iter(models)

    def _fit(self, dataset: DataFrame) -> Model:
        [(_, model)] = self.fitMultiple(dataset, [{}])
        return model

    @abstractmethod
    def _scans(self) -> Hashable:
        """Return the values of the Params that determine which data is scanned."""

    @classmethod
    @abstractmethod
    def _fit_together(
        cls, df: DataFrame, estimators: Sequence["Estimator"]
    ) -> Sequence[Model]:
        """Fit one model per estimator. All estimators have the same :meth:`_scans` value."""


def to_feature_array(df: DataFrame, column: str) -> Column:
    """Convert a column of ML vectors or numeric arrays to ``array<double>``."""
    if isinstance(df.schema[column].dataType, VectorUDT):
        return vector_to_array(col(column))
    return col(column).cast("array<double>")


class _TablesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        tables = self.instance.as_tables().items()
        writes = [
            partial(table.write.parquet, f"{path}/data/{name}")
            for name, table in tables
        ]
        run_concurrently(self.sparkSession, writes)
        # Write the metadata last so that an interrupted save cannot be loaded.
        super().saveImpl(path)


class _TablesReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        spark = self.sparkSession
        metadata = self.loadMetadata(
            path, spark, f"{self.cls.__module__}.{self.cls.__name__}"
        )
        model = self.cls.from_tables(
            lambda name: spark.read.parquet(f"{path}/data/{name}")
        )
        model._resetUid(metadata["uid"])
        self.getAndSetParams(model, metadata)
        return model
