"""Streaming predictions for incoming patient exams."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.models.logistic import LogisticModel
from tallyfit.plans.exams.logistic import publish_model
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path
from tallyfit.sources.tables import stream_table
from tallyfit.streaming.redelivery import deduplicate_by_key
from tallyfit.streaming.sinks import AppendSink, process_available


def score_intake_stream(
    intake_df: DataFrame, model: LogisticModel, output_dir: str
) -> AppendSink:
    """Build a sink that writes each visit's predictors and score once, even if late or duplicated.

    Predictions go to the ``status=scored`` partition. Visits that cannot be scored are quarantined
    in ``status=incomplete`` or ``status=unseen_level``. All three are written in a single commit.
    """
    visits_df = deduplicate_by_key(
        intake_df.select("visit_id", *model.encoding.predictors), "visit_id"
    )
    return AppendSink(
        model.transform(visits_df).drop("log_odds"), output_dir, ["status"]
    )


def stream_score_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all available visits using the model in ``<output_dir>/model``.

    Returns the successfully scored visits. The first run publishes a model fitted on stored exams.
    """
    output_dir = output_dir or scratch_path(spark, "visit-scores")
    model_dir = f"{output_dir}/model"
    if CommitFolder(spark, model_dir).is_empty():
        publish_model(spark, data_dir, model_dir)
    intake_df = stream_table(spark, data_dir, "patient_intake")
    result_df = process_available(
        score_intake_stream(
            intake_df, LogisticModel.published(spark, model_dir), output_dir
        )
    )
    return result_df.filter("status = 'scored'").select(
        "visit_id", "probability", "prediction"
    )
