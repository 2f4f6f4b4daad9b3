"""Save the k-NN, tree and forest classifiers, and score new exams with the saved models."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.literals import double
from tallyfit.models.encoding import Encoding
from tallyfit.models.neighbours.knn import NeighbourModel, tune_neighbours
from tallyfit.models.trees.forest import ForestModel
from tallyfit.models.trees.tree import TreeModel, tune_tree
from tallyfit.operators.joins import lookup
from tallyfit.plans.exams.design import Design, load_design
from tallyfit.plans.exams.neighbours import K_CANDIDATES
from tallyfit.plans.exams.trees import CP_CANDIDATES, fit_forest
from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import (
    scratch_path,
    scratch_scope,
    materialize,
    materialize_result,
)
from tallyfit.sources.tables import literal_table, read_table


@dataclass(frozen=True)
class Classifiers:
    """Three fitted classifiers and their shared feature encoding."""

    encoding: Encoding
    neighbours: NeighbourModel
    cp: float
    tree: TreeModel
    forest: ForestModel

    @classmethod
    def fit(cls, design: Design) -> "Classifiers":
        """Tune k and cp on the shared resamples, and fit all three models on the training cases."""
        points = design.resampled_points()
        knn_curve, tree_tuning, forest = run_concurrently(
            design.cases.sparkSession,
            [
                partial(tune_neighbours, points, K_CANDIDATES),
                partial(tune_tree, points, CP_CANDIDATES),
                partial(fit_forest, points),
            ],
        )
        cp = tree_tuning.curve.best
        return cls(
            design.encoding,
            NeighbourModel(points, knn_curve.best),
            cp,
            tree_tuning.model(cp),
            forest,
        )

    def save(self, path: str) -> None:
        """Save the models, categorical levels and hyperparameters in a single commit."""
        spark = self.tree.table.frame.sparkSession
        tables = {"pruning": literal_table(spark, [(self.cp,)], "cp double")}
        for model in (self.encoding, self.neighbours, self.tree, self.forest):
            tables |= model.as_tables()
        CommitFolder(spark, path).commit(tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifiers":
        """Load the models from the latest complete commit under ``path``."""
        folder = CommitFolder(spark, path)
        read = partial(folder.read, commits=[folder.latest()])
        model_classes = (Encoding, NeighbourModel, TreeModel, ForestModel)
        encoding, neighbours, tree, forest = (
            model_cls.from_tables(read) for model_cls in model_classes
        )
        return cls(encoding, neighbours, read("pruning").first().cp, tree, forest)

    def transform(self, exams: DataFrame) -> DataFrame:
        """Add ``status`` and, where it is "scored", each model's positive-class vote fraction."""
        encoded = self.encoding.transform(exams)
        scores = materialize_result(
            self._scores, encoded.select("features").dropna().distinct()
        )
        return lookup(encoded, scores, ["features"]).drop("features")

    def _scores(self, features: DataFrame) -> DataFrame:
        features = materialize(features).frame
        models = (self.neighbours, self.tree, self.forest)
        knn_votes, tree_scores, forest_scores = run_concurrently(
            features.sparkSession,
            [partial(model.transform, features) for model in models],
        )
        return (
            knn_votes.selectExpr(
                "features", "try_divide(n_positive, n_neighbours) AS knn_score"
            )
            .join(tree_scores.selectExpr("features", "score AS tree_score"), "features")
            .join(
                forest_scores.selectExpr("features", "score AS forest_score"),
                "features",
            )
        )


def diagnosis_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score deduplicated new visits with saved k-NN, tree and forest models; write the result.

    ``status`` gives the reason when a visit cannot be scored. If ``model_dir`` is omitted, the
    models are first tuned and fitted on the stored exams and saved to ``<output_dir>/models``.
    """
    output_dir = output_dir or scratch_path(spark, "diagnosis-scores")
    if model_dir is None:
        model_dir = f"{output_dir}/models"
        with scratch_scope():
            Classifiers.fit(load_design(spark, data_dir)).save(model_dir)
    models = Classifiers.load(spark, model_dir)
    intake = read_table(spark, data_dir, "patient_intake")

    def prediction_exprs(model_name: str) -> list[str]:
        return [
            f"{model_name}_score",
            f"int({model_name}_score > 0.5) AS {model_name}_prediction",
        ]

    with scratch_scope():
        visits = intake.select("visit_id", *models.encoding.predictors).distinct()
        predictions = models.transform(visits).selectExpr(
            "visit_id",
            "status",
            f"{models.neighbours.k} AS k",
            *prediction_exprs("knn"),
            f"{double(models.cp)} AS cp",
            *prediction_exprs("tree"),
            *prediction_exprs("forest"),
        )
        return CommitFolder(spark, output_dir).commit({"predictions": predictions})[
            "predictions"
        ]
