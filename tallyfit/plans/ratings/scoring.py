"""Predictions and recommendations from the model fitted on the stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.literals import double
from tallyfit.functions.numbers import all_finite
from tallyfit.models.effects import EffectsModel
from tallyfit.models.recommend import recommend_unseen_items
from tallyfit.operators.metrics import rmse
from tallyfit.plans.ratings.effects import fit_stored_ratings, publish_model
from tallyfit.plans.ratings.prepare import load_feed_events, movie_factors, with_factors
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path
from tallyfit.sources.tables import read_table


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every feed event with a published model and write the predictions.

    The output has one column per effect, which is null for unseen levels. Without
    ``model_dir``, a model fitted on the stored ratings is published first.
    """
    model = EffectsModel.published(spark, model_dir or publish_model(spark, data_dir))
    events = with_factors(
        load_feed_events(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    predictions = model.transform(events).selectExpr(
        "event_id",
        "b_item_id AS b_item",
        "b_user_id AS b_user",
        "b_week",
        "b_genres",
        "b_year",
        "prediction",
        "prediction_filled",
    )
    folder = CommitFolder(
        spark, output_dir or scratch_path(spark, "rating-predictions")
    )
    return folder.commit({"predictions": predictions})["predictions"]


def feed_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on the feed, grouped by whether the movie, user and week were seen in training.

    ``rmse`` is null for a group with any missing prediction. ``rmse_filled`` uses an effect of 0
    for unseen levels, and ``rmse_baseline`` always predicts the global mean.
    """
    model = fit_stored_ratings(spark, data_dir)
    events = load_feed_events(spark, data_dir).filter(all_finite("rating"))
    scored = model.transform(
        with_factors(events, read_table(spark, data_dir, "movies"))
    )
    return scored.groupBy(
        expr("b_item_id IS NOT NULL AS item_known"),
        expr("b_user_id IS NOT NULL AS user_known"),
        expr("b_week IS NOT NULL AS week_known"),
    ).agg(
        expr("count(*) AS n"),
        expr("count_if(prediction IS NULL) AS n_missing"),
        rmse("rating", "prediction").alias("rmse"),
        rmse("rating", "prediction_filled").alias("rmse_filled"),
        rmse("rating", double(model.mu)).alias("rmse_baseline"),
    )


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unseen movies by prediction, among catalog movies with ratings."""
    model = fit_stored_ratings(spark, data_dir)
    candidates = (
        model.restricted_to(["item_id", "genres", "year"])
        .transform(movie_factors(read_table(spark, data_dir, "movies")))
        .selectExpr("item_id", "b_item_id + b_genres + b_year AS score")
        .filter("score IS NOT NULL")
    )
    users = model.tables["user_id"].frame.select("user_id").dropna()
    recommendations = recommend_unseen_items(
        users, candidates, read_table(spark, data_dir, "ratings")
    )
    return (
        model.restricted_to(["user_id"])
        .transform(recommendations)
        .selectExpr(
            "user_id", "position", "item_id", "prediction + score AS prediction"
        )
    )
