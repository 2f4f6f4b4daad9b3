"""K-means clustering over sets of strings, such as movie genres."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size, when

from tallyfit.operators.joins import lookup
from tallyfit.session import run_concurrently, task_rows
from tallyfit.sources.scratch import materialize


def with_set_clusters(
    df: DataFrame,
    set_col: str,
    num_clusters: int = 10,
    num_starts: int = 4,
    seed: int = 1,
    max_vocab_size: int = 2**20,
) -> DataFrame:
    """Add a 1-based ``cluster`` id for a column of sorted arrays. Empty arrays get null.

    Each distinct set is clustered once, as a multi-hot vector weighted by its row count. The
    random start with the lowest training cost is kept. Centroids have one dimension per vocabulary
    term and are broadcast to all executors, so exceeding ``max_vocab_size`` raises an error.
    """
    spark = df.sparkSession
    set_counts = materialize(df.filter(size(set_col) > 0).groupBy(set_col).count())
    if set_counts.rows <= 1:
        return df.withColumn("cluster", when(size(set_col) > 0, 1))
    vectorizer = CountVectorizer(
        inputCol=set_col, outputCol="features", vocabSize=max_vocab_size + 1
    )
    vectorizer_model = vectorizer.fit(set_counts.frame)
    if len(vectorizer_model.vocabulary) > max_vocab_size:
        raise ValueError(f"{set_col} holds more than {max_vocab_size} different names")

    # Random initialization depends on partitioning, so fix the layout for reproducibility.
    num_partitions = -(-set_counts.rows // task_rows(spark))
    partitioned = set_counts.frame.repartition(
        num_partitions, set_col
    ).sortWithinPartitions(set_col)
    vectors = vectorizer_model.transform(partitioned).persist()
    estimators = (
        KMeans(
            k=num_clusters, weightCol="count", maxIter=100, tol=0.0, seed=seed + start
        )
        for start in range(num_starts)
    )
    models = run_concurrently(
        spark, [partial(estimator.fit, vectors) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(vectors).select(
        set_col, expr("prediction + 1 AS cluster")
    )
    assignments = materialize(assignments)
    vectors.unpersist()
    return lookup(df, assignments, [set_col])
