"""Parse raw exam lines and prepare complete, labelled cases from stored exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.numbers import all_finite
from tallyfit.sources.delimited import parse_exams
from tallyfit.sources.tables import MEASUREMENTS, PREDICTORS, read_table

NUMERIC_PREDICTORS = (
    "age",
    "blood_pressure",
    "cholesterol",
    "max_heart_rate",
    "st_depression",
)
CATEGORICAL_PREDICTORS = tuple(
    name for name in PREDICTORS if name not in NUMERIC_PREDICTORS
)
# Predictors whose distributions differ clearly between the diagnosis classes.
SELECTED_PREDICTORS = (
    "sex",
    "chest_pain",
    "max_heart_rate",
    "exercise_angina",
    "slope_peak",
    "major_vessels",
    "defect",
)


def complete_cases(exams: DataFrame) -> DataFrame:
    """Filter to exams with 14 finite measurements; ``label`` is 1 for disease of any severity."""
    complete_exams = exams.filter(all_finite(*MEASUREMENTS))
    return complete_exams.select(
        "row_key", *PREDICTORS, expr("int(disease > 0) AS label")
    )


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete cases from the stored exams, without deduplicating."""
    return complete_cases(read_table(spark, data_dir, "patients"))


def parse_patient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw exam lines into 14 numeric columns; malformed lines get ``ok`` false and nulls."""
    return parse_exams(read_table(spark, data_dir, "patient_lines")).drop("line")


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and seven selected predictors for exams that have all 14 measurements."""
    return load_cases(spark, data_dir).select("row_key", *SELECTED_PREDICTORS, "label")
