"""A support vector classifier that computes its high-dimensional kernel features on the fly.

MLlib caches 2 kB of features per row and reads them at every line search step. Here each pass
recomputes them from the few predictors and majorises each row's hinge loss with a quadratic upper
bound (Groenen et al., 2008). The bound has a closed-form minimum, so few passes are needed.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.matrices import as_matrix, sum_over_partitions
from modelyard.operators.training import gaussian_kernel_map

# Compute kernel features in chunks of this many rows so they stay in the CPU cache.
WIDE_ROWS = 512
# Avoids infinite curvature in the quadratic bound of a row that lies exactly on the margin.
MIN_GAP = 1e-6
# Scaling the step to the bound's minimum by less than 2 still lowers the loss, and saves passes.
OVER_RELAXATION = 1.8


def fit_kernel_svm(
    train_df: DataFrame,
    width: int,
    gamma: float,
    frequencies: int,
    seed: int,
    tolerance: float,
) -> Column:
    """Fit on materialised rows with a 0/1 ``label`` and return the decision value for ``vector``.

    Minimises the total hinge loss plus half the squared weights of the ``gaussian_kernel_map``
    features. Stops once the relative improvement of a pass no longer exceeds ``tolerance``.
    """
    feature_map = gaussian_kernel_map(width, gamma, frequencies, seed)
    num_features = 2 * frequencies

    def compute_bound(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> tuple:
        gram = np.zeros((num_features + 2, num_features + 2))
        loss = 0.0
        for batch in batches:
            points = as_matrix(batch["vector"])
            labels = batch["label"].to_numpy()
            for start in range(0, len(batch), WIDE_ROWS):
                chunk = slice(start, start + WIDE_ROWS)
                features = feature_map(points[chunk])
                signs = 2.0 * labels[chunk] - 1
                margin_gaps = 1 - signs * (features @ weights[:-1] + weights[-1])
                abs_gaps = np.maximum(np.abs(margin_gaps), MIN_GAP)
                terms = np.column_stack(
                    [features, np.ones(len(features)), signs * (1 + abs_gaps)]
                )
                terms *= (2 * abs_gaps[:, None]) ** -0.5
                gram += terms.T @ terms
                loss += np.maximum(margin_gaps, 0).sum()
        return gram, loss

    train_df = train_df.select("vector", "label")
    penalty = np.diag([1.0] * num_features + [0.0])
    weights, previous_loss = np.zeros(num_features + 1), math.inf
    while True:
        gram, loss = sum_over_partitions(
            train_df, functools.partial(compute_bound, weights)
        )
        loss += weights @ penalty @ weights / 2
        solution = np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])
        if not previous_loss - loss > tolerance * max(loss, 1):
            break
        weights, previous_loss = weights + OVER_RELAXATION * (solution - weights), loss

    @F.arrow_udf("double")
    def margin(vectors: pa.Array) -> pa.Array:
        return pa.array(feature_map(as_matrix(vectors)) @ solution[:-1] + solution[-1])

    return margin("vector")
