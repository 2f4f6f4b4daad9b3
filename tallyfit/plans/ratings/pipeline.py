"""The rating model as a ``pyspark.ml`` pipeline, from raw ratings to predictions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyfit.models.features import NearestWeek, TableLookup
from tallyfit.plans.ratings.effects import LAMBDA, make_effects_estimator
from tallyfit.plans.ratings.prepare import load_feed_events, movie_factors, load_ratings
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import measure, scratch_path, scratch_scope
from tallyfit.sources.tables import read_table


def rating_pipeline(movies: DataFrame, penalty: float = LAMBDA) -> Pipeline:
    """Build a pipeline to round ``ts`` to a week, look up genres and year, and fit five effects.

    Fitting requires ``user_id``, ``item_id``, ``ts`` and ``rating``. The fitted pipeline embeds the
    catalog and needs only the first three columns, from a batch or streaming DataFrame.
    """
    estimator = make_effects_estimator(regParam=penalty, stashed=True)
    catalog_lookup = TableLookup(measure(movie_factors(movies)), ["item_id"])
    return Pipeline(stages=[NearestWeek(), catalog_lookup, estimator])


def rating_pipeline_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every feed event with a saved ``PipelineModel`` and write the predictions.

    Without ``model_dir``, the pipeline is first fitted on the stored ratings and saved as a new
    commit in ``<output_dir>/model``. Scoring reads only the saved model and the feed.
    """
    output_dir = output_dir or scratch_path(spark, "rating-pipeline")
    model_store = CommitFolder(spark, model_dir or f"{output_dir}/model")
    with scratch_scope():
        if model_dir is None:
            pipeline = rating_pipeline(read_table(spark, data_dir, "movies"))
            model_store.commit(
                {}, models={"pipeline": pipeline.fit(load_ratings(spark, data_dir))}
            )
        model = PipelineModel.load(model_store.table_path("pipeline"))
        predictions = model.transform(load_feed_events(spark, data_dir)).select(
            "event_id", "week", "genres", "year", "prediction", "prediction_filled"
        )
        return CommitFolder(spark, output_dir).commit({"predictions": predictions})[
            "predictions"
        ]
