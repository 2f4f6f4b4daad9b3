"""Aggregate training rows into weighted points, the input to every classifier.

Rows with identical ``features`` and ``label`` are combined into one point before any shuffle.
With categorical predictors this bounds the table size regardless of the input size, and it
mitigates skew from heavily duplicated rows. Each point has these additional columns:

- ``n``: its row count.
- ``weights``: its weight in each training sample.
- ``held_out``: how many of its rows each sample holds out to evaluate that sample's model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyfit.functions.draws import bootstrap_weights
from tallyfit.functions.literals import array_sql
from tallyfit.sources.scratch import materialize

# A point's per-sample count columns; see Points.by_sample.
COUNT_COLUMNS = ("n", "n_positive", "held", "held_positive")

_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


@dataclass(frozen=True)
class Points:
    """A materialized table of points, with its row, feature and sample counts."""

    frame: DataFrame
    rows: int
    inputs: int
    samples: int

    def unweighted(self) -> "Points":
        """Return the points with a single sample that contains every row once."""
        return Points(
            _with_single_sample_weights(self.frame), self.rows, self.inputs, 1
        )

    def with_whole(self) -> "Points":
        """Return the points with an appended sample that contains every row once."""
        df = self.frame.withColumns(
            {
                "weights": expr("weights || array(n)"),
                "held_out": expr("held_out || array(0L)"),
            }
        )
        return Points(df, self.rows, self.inputs, self.samples + 1)

    def narrowed(self) -> DataFrame:
        """Downcast ``weights`` and ``held_out`` to the smallest integer type that fits them."""
        [max_count] = self.frame.selectExpr(
            "coalesce(max(array_max(weights || held_out)), 0)"
        ).first()
        dtype = next(
            dtype for dtype, bits in _INTEGER_BITS.items() if max_count < 2**bits
        )
        return self.frame.withColumns(
            {
                name: col(name).cast(f"array<{dtype}>")
                for name in ("weights", "held_out")
            }
        )

    def by_sample(self) -> DataFrame:
        """Explode to one row per point and ``sample`` (one-based), replacing the label with counts.

        ``n`` and ``n_positive`` are the sample's training counts; ``held`` and ``held_positive``
        are its held-out counts.
        """
        return self.frame.selectExpr(
            "*", "posexplode(weights) AS (index, weight)"
        ).selectExpr(
            "index + 1 AS sample",
            "features",
            "weight AS n",
            "weight * label AS n_positive",
            "held_out[index] AS held",
            "held_out[index] * label AS held_positive",
        )


def aggregate_points(df: DataFrame, num_features: int) -> Points:
    """Aggregate rows by ``features`` and 0/1 ``label`` into points with a single sample."""
    counts = materialize(df.groupBy("features", "label").agg(expr("count(*) AS n")))
    return Points(
        _with_single_sample_weights(counts.frame), counts.rows, num_features, 1
    )


def aggregate_bootstrap_points(
    df: DataFrame, num_features: int, key: str, seed: int, num_resamples: int
) -> Points:
    """Aggregate points with one sample per bootstrap resample, holding out its out-of-bag rows."""
    weighted_df = df.select(
        "features", "label", bootstrap_weights(seed, key, num_resamples).alias("draws")
    )
    points = materialize(
        weighted_df.groupBy("features", "label").agg(
            expr("count(*) AS n"),
            expr(
                array_sql(f"sum(draws[{i}])" for i in range(num_resamples))
                + " AS weights"
            ),
            expr(
                array_sql(f"count_if(draws[{i}] = 0)" for i in range(num_resamples))
                + " AS held_out"
            ),
        )
    )
    return Points(points.frame, points.rows, num_features, num_resamples)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    flat = pc.list_flatten(column)
    if isinstance(flat, pa.ChunkedArray) and flat.num_chunks > 1:
        # Concatenate in NumPy, which frees a large copy after use; Arrow's pool would retain it.
        values = np.concatenate(
            [chunk.to_numpy(zero_copy_only=False) for chunk in flat.chunks]
        )
    else:
        values = flat.to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _with_single_sample_weights(points_df: DataFrame) -> DataFrame:
    return points_df.withColumns(
        {"weights": expr("array(n)"), "held_out": expr("array(0L)")}
    )
