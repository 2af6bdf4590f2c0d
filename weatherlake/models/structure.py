"""Principal component analysis and anomaly detection over the seven measurements of an observation."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    exp,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from weatherlake.functions.coercion import or_default
from weatherlake.models.fitting import compute_gram_matrix
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize, materialize_table

MEASUREMENTS = (
    "temp_c",
    "feels_like_c",
    "humidity",
    "wind_speed_kmh",
    "visibility_km",
    "pressure_mb",
    "uv_index",
)

LOADINGS = pa.schema(
    {
        "component": pa.int32(),
        "metric": pa.string(),
        "explained_share": pa.float64(),
        "loading": pa.float64(),
    }
)

# Shrink each city's variance towards the pooled within-city variance, weighted as this many readings.
PRIOR_READINGS = 10

# A city with less total weight than this has only outliers, so its mean is shrunk towards the global mean.
MIN_CITY_WEIGHT = 0.1

# The feed reports whole units, so a smaller standard deviation would make a one-unit change look anomalous.
MIN_STDDEV = 0.5

# Added to the variances to keep the covariance matrix invertible when measurements are collinear.
RIDGE = 0.02


def metric_principal_components(current: DataFrame, k: int = 3) -> DataFrame:
    """Return the loadings of the top ``k`` principal components of the measurements' correlation matrix.

    Only complete observations are used, and measurements that are constant across them are excluded.
    Each component's sign is chosen so that its largest-magnitude loading is positive. Spark aggregates
    the history into a matrix of at most 7x7 in two scans, without shuffling the input rows.
    """
    complete = current.dropna(subset=MEASUREMENTS)
    summary = complete.agg(
        *[when(F.min(name) < F.max(name), avg(name)) for name in MEASUREMENTS]
    ).first()
    means = {
        name: mean for name, mean in zip(MEASUREMENTS, summary) if mean is not None
    }

    scatter = compute_gram_matrix(
        complete, [col(name) - mean for name, mean in means.items()]
    )
    norms = np.sqrt(scatter.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(norms, norms))

    rows = []
    for component, index in enumerate(np.argsort(-eigenvalues)[:k], start=1):
        vector = eigenvectors[:, index]
        for metric, loading in zip(means, vector * np.sign(max(vector, key=abs))):
            rows.append(
                dict(
                    zip(
                        LOADINGS.names,
                        (component, metric, eigenvalues[index] / len(means), loading),
                    )
                )
            )
    return current.sparkSession.createDataFrame(pa.Table.from_pylist(rows, LOADINGS))


def unusual_observation_scores(
    current: DataFrame, outlier_threshold: float = 5.0
) -> DataFrame:
    """Compute each observation's multivariate anomaly score relative to its city.

    Measurements are converted to per-city z-scores. ``score`` is their Mahalanobis distance, normalised
    for the number of non-null measurements, under a robust covariance pooled across cities. It is near 1
    for typical weather, and high for either a single extreme value or an unlikely combination of
    individually plausible values. ``oddest_metric`` is the measurement least explained by the others.

    Every non-null value contributes to the baseline statistics, even if its row is incomplete. Its
    weight decays as it approaches and exceeds ``outlier_threshold`` standard deviations.
    """
    z_scores = _standardise_by_city(current, outlier_threshold)
    covariance = _compute_pooled_covariance(z_scores, outlier_threshold)
    scored = z_scores.withColumn(
        "oddness", _mahalanobis_score(covariance, MEASUREMENTS)
    )
    return scored.select("fetch_id", "city", "fetched_at", "oddness.*")


def _outlier_weight(z_score: Column, outlier_threshold: float) -> Column:
    """Return a weight near 1 up to half of ``outlier_threshold``, 1/e at the threshold, and near 0 at twice it."""
    return exp(-F.pow(z_score / outlier_threshold, 4))


def _compute_pooled_covariance(
    z_scores: DataFrame, outlier_threshold: float
) -> np.ndarray:
    """Estimate the measurements' covariance matrix, using pairwise-complete rows for each correlation."""
    max_abs_z = greatest(*map(F.abs, MEASUREMENTS))
    weighted = z_scores.withColumn(
        "weight", _outlier_weight(max_abs_z, outlier_threshold)
    )
    weight = col("weight")
    columns = [col(name) for name in MEASUREMENTS]
    size = len(MEASUREMENTS)

    # For each pair of measurements, sum the weights and squares over rows where the other is non-null.
    terms = product([lit(1.0), *(column * column for column in columns)], columns)
    sums = weighted.agg(
        *[
            or_default(F.sum(when(other.isNotNull(), weight * term)), 0.0)
            for term, other in terms
        ]
    )
    weight_sums, sum_squares = np.split(
        np.reshape(sums.first(), (size + 1, size)) + PRIOR_READINGS, [1]
    )
    scatter = compute_gram_matrix(
        weighted, [sqrt(weight) * column for column in columns]
    )
    correlation = (scatter + PRIOR_READINGS * np.eye(size)) / np.sqrt(
        sum_squares * sum_squares.T
    )
    stddevs = np.sqrt(sum_squares.diagonal() / weight_sums)

    # Correlations estimated from different rows can be inconsistent, so clip any negative eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(correlation * np.outer(stddevs, stddevs))
    return eigenvectors * (eigenvalues.clip(0) + RIDGE) @ eigenvectors.T


def _standardise_by_city(current: DataFrame, outlier_threshold: float) -> DataFrame:
    """Replace each measurement with its z-score, using the city's mean and standard deviation."""
    id_columns = ["fetch_id", "city", "fetched_at"]
    city_stats = _compute_city_stats(current, outlier_threshold)
    observations = salted_join(
        current.select(*id_columns, *MEASUREMENTS), city_stats, ["city"]
    )
    z_scores = {
        name: (col(name) - col(f"{name}_mean")) * col(f"{name}_scale")
        for name in MEASUREMENTS
    }
    return observations.withColumns(z_scores).select(*id_columns, *MEASUREMENTS)


def _compute_city_stats(current: DataFrame, outlier_threshold: float) -> DataFrame:
    """Compute each measurement's ``_mean`` and ``_scale`` (inverse standard deviation) per city."""
    global_stats = current.agg(
        *[struct(avg(name), stddev_pop(name)) for name in MEASUREMENTS]
    ).first()

    def compute_moments(name: str, mean: float | None, stddev: float | None) -> Column:
        offset = col(name) - (mean or 0.0)
        weight = _outlier_weight(offset / (stddev or 1.0), outlier_threshold)
        mean_offset = F.sum(weight * offset) / greatest(
            F.sum(weight), lit(MIN_CITY_WEIGHT)
        )
        sum_squares = F.sum(weight * offset * offset) - mean_offset * F.sum(
            weight * offset
        )
        return struct(
            or_default(F.sum(weight), 0.0).alias("readings"),
            (or_default(mean_offset, 0.0) + (mean or 0.0)).alias("mean"),
            greatest(sum_squares, lit(0.0)).alias("squares"),
        ).alias(name)

    city_moments = materialize(
        current.groupBy("city").agg(
            *[
                compute_moments(name, *stats)
                for name, stats in zip(MEASUREMENTS, global_stats)
            ]
        )
    )
    pooled_var_exprs = [
        try_divide(F.sum(f"{name}.squares"), F.sum(f"{name}.readings"))
        for name in MEASUREMENTS
    ]
    stat_columns = {}
    for name, pooled_var in zip(
        MEASUREMENTS, city_moments.agg(*pooled_var_exprs).first()
    ):
        moments = col(name)
        variance = (moments["squares"] + PRIOR_READINGS * (pooled_var or 0.0)) / (
            moments["readings"] + PRIOR_READINGS
        )
        stat_columns[f"{name}_mean"] = moments["mean"]
        stat_columns[f"{name}_scale"] = 1 / greatest(sqrt(variance), lit(MIN_STDDEV))
    return materialize_table(
        city_moments.withColumns(stat_columns).select("city", *stat_columns)
    )


def _mahalanobis_score(covariance: np.ndarray, column_names: Sequence[str]) -> Column:
    """Score the z-scores in ``column_names``. Rows with the same null pattern share a precision matrix."""

    @arrow_udf("measurements int, score double, oddest_metric string")
    def score_rows(*columns: pa.Array) -> pa.Array:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        is_present = ~np.isnan(values)
        patterns = is_present @ 2 ** np.arange(len(column_names))
        scores = np.zeros(len(values))
        top_metric_indices = np.zeros(len(values), dtype=int)
        for pattern in np.unique(patterns[patterns > 0]):
            row_idx = np.flatnonzero(patterns == pattern)
            col_idx = np.flatnonzero(is_present[row_idx[0]])
            precision = np.linalg.inv(covariance[np.ix_(col_idx, col_idx)])
            observed = values[np.ix_(row_idx, col_idx)]
            precision_weighted = np.einsum("ij,jk->ik", observed, precision)
            scores[row_idx] = np.sqrt((precision_weighted * observed).mean(axis=1))
            top_metric_indices[row_idx] = col_idx[
                (precision_weighted**2 / precision.diagonal()).argmax(axis=1)
            ]
        fields = [
            is_present.sum(axis=1, dtype=np.int32),
            scores,
            pa.array(column_names).take(top_metric_indices),
        ]
        return pa.StructArray.from_arrays(
            fields, ["measurements", "score", "oddest_metric"]
        )

    return score_rows(*column_names)
