"""Input table schemas and readers.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Exam measurements in raw file column order; the last one is the diagnosis.
MEASUREMENTS = (
    "age",
    "sex",
    "chest_pain",
    "blood_pressure",
    "cholesterol",
    "blood_sugar",
    "electrocardiography",
    "max_heart_rate",
    "exercise_angina",
    "st_depression",
    "slope_peak",
    "major_vessels",
    "defect",
    "disease",
)
PREDICTORS = MEASUREMENTS[:-1]

_RATING_FIELDS = "user_id bigint, item_id bigint, rating double, ts bigint"
_MOVIE_FIELDS = "item_id bigint, title string, genres string"
_EXAM_FIELDS = ", ".join(f"{name} double" for name in PREDICTORS)
_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": f"row_key bigint, {_RATING_FIELDS}",
    "rating_archive": f"row_key bigint, {_RATING_FIELDS}",
    "rating_feed": f"event_id bigint, {_RATING_FIELDS}, received_at timestamp",
    "rating_lines": _LINES_SCHEMA,
    "movies": _MOVIE_FIELDS,
    "movie_updates": f"update_id bigint, {_MOVIE_FIELDS}, changed_at timestamp",
    "movie_lines": _LINES_SCHEMA,
    "patients": f"row_key bigint, {_EXAM_FIELDS}, disease double",
    "patient_intake": f"visit_id bigint, {_EXAM_FIELDS}, examined_at timestamp",
    "patient_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if the path is a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or results that is read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores, only if it has fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 0 < len(df.inputFiles()) < parallelism else df
