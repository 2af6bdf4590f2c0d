"""Fit models by aggregating any number of rows into a small Gram matrix."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt

from weatherlake.functions.coercion import or_default

# Stop reweighting once an iteration reduces the loss by less than this fraction.
MIN_IMPROVEMENT = 0.01

# Ridge penalty on the feature correlation matrix, so that collinear features share their effect.
FEATURE_RIDGE = 1e-5


def compute_gram_matrix(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the sum of products for each pair of ``columns``, over rows where both are non-null."""
    vectors = df.select(*[column.alias(f"x{i}") for i, column in enumerate(columns)])
    pairs = combinations_with_replacement(map(col, vectors.columns), 2)
    matrix = np.zeros((len(columns), len(columns)))
    if columns:
        matrix[np.triu_indices_from(matrix)] = vectors.agg(
            *[or_default(F.sum(a * b), 0.0) for a, b in pairs]
        ).first()
    return matrix + np.triu(matrix, 1).T


def fit_huber_regression(
    df: DataFrame, features: Sequence[Column], label: Column, delta: float
) -> Column:
    """Fit a linear Huber regression of ``label``, weighting rows by ``count``, and return the prediction column.

    All rows are used, but the loss is linear rather than quadratic for errors above ``delta``, which
    makes the fit robust to outlier labels. The prediction is 0 for empty input.
    """
    prediction, loss = lit(0.0), math.inf
    while True:
        error = F.abs(label - prediction)
        clipped_error = least(error, lit(delta))
        weight = sqrt(col("count") * delta / greatest(error, lit(delta)))
        sqrt_loss = sqrt(col("count") * clipped_error * (2 * error - clipped_error))
        gram = compute_gram_matrix(
            df, [weight, *(weight * value for value in (*features, label)), sqrt_loss]
        )
        if not 0 < gram[-1, -1] < (1 - MIN_IMPROVEMENT) * loss:
            return prediction
        intercept, *slopes = _solve_least_squares(gram[:-1, :-1])
        prediction = intercept + sum(
            slope * feature for slope, feature in zip(slopes, features)
        )
        loss = gram[-1, -1]


def _solve_least_squares(gram: np.ndarray) -> list[float]:
    """Solve for the intercept and slopes, given the Gram matrix of a constant, the features and the label."""
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariance = second_moments - np.outer(means, means)
    # The second term dominates the rounding error in the computed variance of a constant feature.
    ridge = FEATURE_RIDGE * covariance.diagonal() + 1e-10 * second_moments.diagonal()
    slopes = np.linalg.lstsq(
        (covariance + np.diag(ridge))[:-1, :-1], covariance[:-1, -1]
    )[0]
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
