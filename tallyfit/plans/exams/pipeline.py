"""End-to-end ``pyspark.ml`` diagnosis pipeline, from raw measurements to predictions."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyfit.models.encoding import IndicatorEncoder
from tallyfit.models.selection import BootstrapValidator
from tallyfit.plans.exams.compare import diagnosis_grids
from tallyfit.plans.exams.design import NUM_RESAMPLES, SEED
from tallyfit.plans.exams.prepare import (
    CATEGORICAL_PREDICTORS,
    SELECTED_PREDICTORS,
    load_cases,
)
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path, scratch_scope, materialize
from tallyfit.sources.tables import read_table, spread


def diagnosis_pipeline(predictors: Sequence[str] = SELECTED_PREDICTORS) -> Pipeline:
    """Build a pipeline that encodes predictors, tunes four classifiers and picks the most accurate.

    Fitting requires ``row_key``, ``label`` and the predictors; scoring needs only the predictors.
    """
    encoder = IndicatorEncoder(
        inputCols=list(predictors), categoricalCols=list(CATEGORICAL_PREDICTORS)
    )
    validator = BootstrapValidator(
        diagnosis_grids(), seed=SEED, numResamples=NUM_RESAMPLES
    )
    return Pipeline(stages=[encoder, validator])


def diagnosis_pipeline_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each new visit with a saved pipeline trained on all complete, labelled exams.

    There is no holdout set, so ``expected_accuracy`` is the best model's out-of-bag accuracy.
    If ``model_dir`` is omitted, the pipeline is first fitted (this requires at least one complete
    exam) and saved in a new commit of ``<output_dir>/model``. ``status`` gives the reason when a
    visit has no prediction.
    """
    output_dir = output_dir or scratch_path(spark, "diagnosis-pipeline")
    model_folder = CommitFolder(spark, model_dir or f"{output_dir}/model")
    with scratch_scope():
        if model_dir is None:
            fitted_pipeline = diagnosis_pipeline().fit(
                spread(load_cases(spark, data_dir))
            )
            model_folder.commit({}, models={"pipeline": fitted_pipeline})
        pipeline_model = PipelineModel.load(model_folder.table_path("pipeline"))
        encoding, validator_model = pipeline_model.stages
        best_candidate = validator_model.tuning.filter("chosen").first()
        intake = read_table(spark, data_dir, "patient_intake")
        visits = materialize(
            intake.select("visit_id", *encoding.predictors).distinct()
        ).frame
        predictions = pipeline_model.transform(visits).select(
            "visit_id",
            lit(best_candidate.method).alias("method"),
            lit(best_candidate.parameter).cast("double").alias("parameter"),
            lit(best_candidate.accuracy).cast("double").alias("expected_accuracy"),
            "status",
            expr("IF(status = 'scored', prediction, NULL) AS prediction"),
        )
        return CommitFolder(spark, output_dir).commit({"predictions": predictions})[
            "predictions"
        ]
