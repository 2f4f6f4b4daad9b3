"""Pipeline stages that derive a model's factors, so that a saved pipeline can accept raw rows."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tallyfit.functions.dates import nearest_week
from tallyfit.models.stages import TableReader, TableModel
from tallyfit.operators.joins import lookup
from tallyfit.sources.scratch import Measured
from tallyfit.sources.tables import literal_table


class NearestWeek(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsWritable, DefaultParamsReadable
):
    """Rounds epoch seconds to the date of the nearest Sunday 00:00 UTC."""

    def __init__(self, *, inputCol: str = "ts", outputCol: str = "week"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), nearest_week(self.getInputCol()))


@dataclass
class TableLookup(TableModel):
    """Left-joins a lookup table with unique keys; unmatched rows get nulls in the added columns.

    The table is saved with the pipeline, so later edits to its source do not change the model.
    """

    table: Measured
    keys: list[str]

    def as_tables(self) -> dict[str, DataFrame]:
        """Serialize the lookup table and its metadata: join keys, row count and size."""
        table = self.table
        schema = "keys array<string>, max_rows bigint, max_bytes bigint"
        metadata = [(self.keys, table.rows, table.size)]
        spark = table.frame.sparkSession
        return {"rows": table.frame, "about": literal_table(spark, metadata, schema)}

    @classmethod
    def from_tables(cls, read_table: TableReader) -> "TableLookup":
        """Load the stage from the tables produced by :meth:`as_tables`."""
        join_keys, max_rows, max_bytes = read_table("about").first()
        return cls(Measured(read_table("rows"), max_rows, max_bytes), join_keys)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lookup(dataset, self.table, self.keys)
