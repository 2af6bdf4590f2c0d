"""Compare the fitted models with NumPy references and check their accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from tests.building import hour, june
from tests.comparing import assert_same_rows, collect_tuples
from weatherlake.models import climate, predictions, queries, structure, trends
from weatherlake.models.queries import TRAINING_CUTOFF
from weatherlake.schemas import METRICS, WEATHER_CURRENT, WEATHER_FORECAST
from weatherlake.sources.tables import read_table

CUTOFF_TIMESTAMP = hour(24 * (TRAINING_CUTOFF.day - 1))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(tables):
    return pd.read_parquet(f"{tables}/{WEATHER_CURRENT.name}.parquet")


@pytest.fixture
def profiles(readings):
    means = readings.groupby("city")[list(METRICS)].mean().dropna()
    return ((means - means.min()) / (means.max() - means.min())).fillna(0)


@pytest.fixture
def current(spark, sample_tables):
    return read_table(spark, sample_tables, WEATHER_CURRENT)


def replace_values_since(df, cutoff, column, value):
    return df.withColumn(
        column, when(col("fetched_at") < cutoff, col(column)).otherwise(value)
    )


def fit_levels_by_least_squares(readings):
    """Fit daily levels and city offsets by least squares, then centre the offsets in each connected component."""
    daily_means = (
        readings.groupby(["city", readings.fetched_at.dt.date.rename("day")])
        .temp_c.mean()
        .reset_index()
    )
    day_dummies = pd.get_dummies(daily_means.day, dtype=float)
    city_dummies = pd.get_dummies(daily_means.city, dtype=float)
    design = np.hstack([day_dummies, city_dummies])
    coefs = np.linalg.lstsq(design, daily_means.temp_c)[0]
    eigenvalues, eigenvectors = np.linalg.eigh(design.T @ design)
    null_space = eigenvectors[:, eigenvalues < 1e-8]
    num_days = day_dummies.shape[1]
    coefs -= null_space @ np.linalg.lstsq(null_space[num_days:], coefs[num_days:])[0]
    return zip(
        day_dummies.columns,
        daily_means.groupby("day").size(),
        daily_means.groupby("day").temp_c.mean(),
        coefs[:num_days],
    )


def test_adjusted_means_match_least_squares(spark, tables, readings):
    assert_same_rows(
        collect_tuples(queries.coverage_adjusted_daily_mean(spark, tables)),
        fit_levels_by_least_squares(readings),
    )


def test_adjusted_means_handle_chained_dates_and_disconnected_components(build):
    rows = [
        (f"link {n}", n + step, (7 * n + 3 * step) % 11)
        for n in range(40)
        for step in (0, 1)
    ]
    rows += [
        ("apart", 60, 5),
        ("apart", 61, 9),
        ("apart too", 61, 29),
        ("alone", 70, 13),
    ]
    current_df = build.current(
        *[
            {"city": city, "fetched_at": hour(24 * n), "temp_c": temp}
            for city, n, temp in rows
        ]
    )
    expected = fit_levels_by_least_squares(current_df.toArrow().to_pandas())
    assert_same_rows(
        collect_tuples(trends.coverage_adjusted_daily_mean(current_df)), expected
    )


def test_temperature_trends_for_rising_flat_and_single_timestamp_series(build):
    series = {
        "rising": [(0, 10), (12, 11), (48, 14)],
        "flat": [(0, 0.1), (5, 0.1), (9, 0.1)],
        "once": [(3, 1), (3, 2)],
    }
    current_df = build.current(
        *[
            {"city": city, "fetched_at": hour(offset), "temp_c": temp}
            for city, rows in series.items()
            for offset, temp in rows
        ]
    )
    expected = [
        ("rising", 3, 10, 2, 1),
        ("flat", 3, 0.1, 0, None),
        ("once", 2, None, None, None),
    ]
    assert_same_rows(
        collect_tuples(trends.city_temperature_trends(current_df)), expected
    )


def test_similar_cities_match_exact_nearest_neighbours(spark, tables, profiles):
    expected = []
    for city, profile in profiles.iterrows():
        distances = np.sqrt(
            ((profiles.drop(city) - profile) ** 2).sum(axis=1)
        ).sort_values(kind="stable")
        expected += [
            (city, rank, *pair)
            for rank, pair in enumerate(distances.head(5).items(), start=1)
        ]
    assert_same_rows(
        collect_tuples(queries.similar_climate_cities(spark, tables)), expected
    )


def test_clusters_are_compact_and_non_empty(spark, tables, profiles):
    clusters_pdf = (
        queries.climate_clusters(spark, tables)
        .toPandas()
        .set_index("city")
        .loc[profiles.index]
    )
    points = clusters_pdf[list(climate.PROFILE_FEATURES)]
    labels = clusters_pdf.cluster_id
    assert points.to_numpy() == pytest.approx(profiles.to_numpy()) and set(
        labels
    ) == set(range(6))
    squared_distances = (
        (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(points)), labels].sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("temps", [[5], [5, 9, 30], [0, 1e-6, 2e-6, 40, 40.000001, 60]])
def test_one_cluster_per_profile_with_at_most_k_distinct_profiles(build, temps):
    defaults = {"humidity": 50, "wind_speed_kmh": 5, "feels_like_c": 20}
    cities = [
        defaults | {"city": f"c{n}", "temp_c": temp}
        for n, temp in enumerate(temps + temps[:1] * 50)
    ]
    assignments = set(
        collect_tuples(
            climate.climate_clusters(build.current(*cities)),
            "temp_scaled",
            "cluster_id",
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(range(len(temps)))


def test_principal_components_match_numpy(spark, tables, readings):
    complete_pdf = readings[list(structure.MEASUREMENTS)].dropna()
    features_pdf = complete_pdf.loc[:, complete_pdf.nunique() > 1]
    _, singular_values, vectors = np.linalg.svd(
        (features_pdf - features_pdf.mean()) / features_pdf.std(), full_matrices=False
    )
    expected = [
        (
            n + 1,
            metric,
            singular_values[n] ** 2 / (singular_values**2).sum(),
            loading * np.sign(max(vectors[n], key=abs)),
        )
        for n in range(3)
        for metric, loading in zip(features_pdf.columns, vectors[n])
    ]
    assert_same_rows(
        collect_tuples(queries.metric_principal_components(spark, tables)), expected
    )


def test_multivariate_outlier_ranks_first_despite_all_null_measurement(build):
    rng = np.random.default_rng(7)
    inliers = [
        {
            "temp_c": temp,
            "feels_like_c": temp + rng.normal(0, 0.5),
            "humidity": 40 + n % 20 if n % 2 else None,
        }
        for n, temp in enumerate(rng.normal(30, 5, 400))
    ]
    scores_df = structure.unusual_observation_scores(
        build.current({"temp_c": 37, "feels_like_c": 23}, *inliers)
    )
    (top_id, top_score), (_, second_score) = collect_tuples(
        scores_df.orderBy(desc("score")).limit(2), "fetch_id", "score"
    )
    assert top_id == 1 and top_score > 2 * second_score


def test_kmeans_reseeds_empty_clusters_and_converges(build):
    points = [(0.1 * n + 0.01 * (n % 3), 0.0, 0.0, 0.0) for n in range(10)]
    profiles_df = build.frame(
        points, **dict.fromkeys(climate.PROFILE_FEATURES, "double")
    )
    clusters_pdf = climate.run_kmeans_to_convergence(
        profiles_df, [[0.0] * 4, [0.0] * 4, [9.0] * 4], 4
    ).toPandas()
    centroids = clusters_pdf.groupby("cluster_id").temp_scaled.mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert [
        (centroids - temp).abs().idxmin() for temp in clusters_pdf.temp_scaled
    ] == list(clusters_pdf.cluster_id)


def test_feels_like_model_learns_severe_wind_chill_despite_outlier_labels(build):
    rng = np.random.default_rng(1)
    temp = rng.uniform(-45, -28, 3000)
    wind = rng.uniform(40, 70, 3000)
    chill = 13.12 + 0.6215 * temp - 11.37 * wind**0.16 + 0.3965 * temp * wind**0.16
    rows = [
        {"temp_c": t, "wind_speed_kmh": w, "feels_like_c": c, "humidity": 70}
        for t, w, c in zip(temp, wind, chill)
    ]
    outliers = [row | {"feels_like_c": 999} for row in rows[:30]]
    current_df = build.current(
        *outliers,
        *rows[30:1500],
        *[row | {"fetched_at": hour(24)} for row in rows[1500:]],
    )
    holdout_pdf = predictions.feels_like_model(current_df, june(2)).toPandas()
    assert (
        len(holdout_pdf) == 1500
        and (holdout_pdf.predicted_c - holdout_pdf.feels_like_c).abs().mean() < 0.5
    )


@pytest.mark.usefixtures("heavy_keys_split")
def test_injected_anomalies_get_highest_scores(build):
    rng = np.random.default_rng(7)

    def make_observation(city, mean_temp):
        temp = mean_temp + rng.normal(0, 5)
        readings = {
            "feels_like_c": temp + rng.normal(0, 0.5),
            "pressure_mb": rng.normal(1010, 5),
            "uv_index": 3,
        }
        weather = {
            "humidity": rng.integers(40, 60),
            "wind_speed_kmh": rng.uniform(5, 15),
            "visibility_km": 10,
        }
        return {"city": city, "temp_c": temp, **readings, **weather}

    anomalies = [
        make_observation("warm", 30) | {"pressure_mb": 0},
        make_observation("warm", 30) | {"temp_c": 37, "feels_like_c": 23},
        {"city": "cold", "temp_c": 30},
    ]
    inliers = [
        make_observation(city, mean_temp)
        for city, mean_temp in [("warm", 30), ("cold", -10)] * 200
    ] + [{"city": "seen once"}]
    scores_pdf = (
        structure.unusual_observation_scores(build.current(*anomalies, *inliers))
        .toPandas()
        .set_index("fetch_id")
    )
    assert (
        len(scores_pdf) == len(anomalies) + len(inliers)
        and np.isfinite(scores_pdf.score).all()
    )
    assert (
        set(scores_pdf.score.nlargest(3).index) == {1, 2, 3}
        and 0.5 < scores_pdf.score.median() < 1.5
    )
    assert list(scores_pdf.oddest_metric[[1, 3]]) == ["pressure_mb", "temp_c"]


def test_feels_like_model_beats_temperature_baseline_without_label_leakage(
    spark, sample_tables, current
):
    predictions_df = queries.feels_like_model(spark, sample_tables)
    pdf = predictions_df.toPandas()
    complete_df = current.dropna(subset=["humidity", "wind_speed_kmh"])
    assert len(pdf) == complete_df.where(current.fetched_at >= CUTOFF_TIMESTAMP).count()
    assert np.isfinite(pdf.predicted_c).all()
    assert (pdf.predicted_c - pdf.feels_like_c).abs().mean() <= 0.6 * (
        pdf.temp_c - pdf.feels_like_c
    ).abs().mean()
    masked_df = predictions.feels_like_model(
        replace_values_since(current, CUTOFF_TIMESTAMP, "feels_like_c", 20.0),
        TRAINING_CUTOFF,
    )
    assert_same_rows(
        collect_tuples(masked_df, "fetch_id", "predicted_c"),
        collect_tuples(predictions_df, "fetch_id", "predicted_c"),
    )


def test_bias_correction_beats_raw_forecasts_without_data_leakage(
    spark, sample_tables, current
):
    corrected_df = queries.forecast_bias_correction(spark, sample_tables)
    pdf = corrected_df.toPandas()
    assert np.isfinite(pdf.corrected_c).all()
    assert (pdf.corrected_c - pdf.observed_c).abs().mean() <= 0.8 * (
        pdf.avg_temp_c - pdf.observed_c
    ).abs().mean()
    masked_df = predictions.forecast_bias_correction(
        read_table(spark, sample_tables, WEATHER_FORECAST),
        replace_values_since(current, CUTOFF_TIMESTAMP, "temp_c", 0.0),
        TRAINING_CUTOFF,
    )
    columns = ["fetch_id", "day_idx", "corrected_c"]
    assert_same_rows(
        collect_tuples(masked_df, *columns), collect_tuples(corrected_df, *columns)
    )


def test_rain_probabilities_rank_rainy_days_above_dry_days(spark, sample_tables):
    pdf = queries.next_day_rain_model(spark, sample_tables).toPandas()
    assert pdf.probability.between(0, 1).all()
    rainy, dry = (
        pdf.probability[pdf.rained_next_day.eq(outcome)].to_numpy()
        for outcome in (True, False)
    )
    assert min(len(rainy), len(dry)) >= 100 and (rainy[:, None] > dry).mean() >= 0.8


def test_rain_model_does_not_leak_future_features_or_post_cutoff_labels(current):
    def predict_second_day(df):
        predictions_df = predictions.next_day_rain_model(df, TRAINING_CUTOFF)
        return collect_tuples(
            predictions_df.where(col("obs_date") == june(13)), "city", "probability"
        )

    keep_original = (col("fetched_at") < CUTOFF_TIMESTAMP) | col("fetched_at").between(
        hour(24 * 12), hour(24 * 13, -1)
    )
    perturbed_df = current.withColumn(
        "weather_desc", when(keep_original, col("weather_desc")).otherwise("Rain")
    )
    assert_same_rows(predict_second_day(perturbed_df), predict_second_day(current))


def test_models_return_fallback_predictions_without_training_data(build):
    current_df = build.current({"humidity": 50, "wind_speed_kmh": 10})
    forecast_df = build.forecast({"avg_temp_c": 25})
    assert collect_tuples(
        predictions.feels_like_model(current_df, june(1)), "predicted_c"
    ) == [(20,)]
    assert collect_tuples(
        predictions.forecast_bias_correction(forecast_df, current_df, june(1)),
        "corrected_c",
    ) == [(25,)]
    assert collect_tuples(predictions.next_day_rain_model(current_df, june(1))) == [
        ("A", june(1), None, 0.5)
    ]


@pytest.mark.usefixtures("heavy_keys_split", "unusual_session")
def test_predictions_are_finite_on_edge_case_tables(spark, awkward_tables):
    current_df = read_table(spark, awkward_tables, WEATHER_CURRENT)
    forecast_df = read_table(spark, awkward_tables, WEATHER_FORECAST)
    for result_df in (
        predictions.feels_like_model(current_df, june(7)),
        predictions.forecast_bias_correction(forecast_df, current_df, june(7)),
        predictions.next_day_rain_model(current_df, june(7)),
    ):
        predicted = result_df.toPandas().iloc[:, -1]
        assert len(predicted) > 0 and np.isfinite(predicted).all()
