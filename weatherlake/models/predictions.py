"""Predictive models that train on data before a cutoff date and score data from that date onwards.

The cutoff is midnight UTC. Each prediction is returned with its observed outcome, so the result
can also be used for out-of-sample evaluation.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    lit,
    sqrt,
    when,
)

from weatherlake.analytics.daily import city_date_window
from weatherlake.analytics.forecasts import join_observed_means
from weatherlake.functions.coercion import clamp, or_default
from weatherlake.functions.readings import FORECAST_ORDER, obs_date, reports_rain
from weatherlake.ingest.validation import has_required
from weatherlake.models.fitting import fit_huber_regression
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize, materialize_table

# Shrink each city's bias towards zero, as if it had this many additional zero-error forecasts.
PRIOR_FORECASTS = 3


def feels_like_model(
    current: DataFrame,
    cutoff: date,
    huber_delta_c: float = 2.0,
    max_wind_kmh: float = 150.0,
) -> DataFrame:
    """Predict the feels-like temperature from temperature, humidity and wind, for imputing missing values.

    A linear model fits the difference between feels-like and measured temperature using humid heat and
    wind chill features. Without training data the predicted difference is 0. All labelled rows are used,
    but those with residuals above ``huber_delta_c`` are downweighted. Wind speed is clamped between 0
    and ``max_wind_kmh`` so that a faulty value cannot dominate the fit.
    """
    valid_df = current.filter(has_required("humidity", "wind_speed_kmh"))
    temp = col("temp_c")
    wind = clamp(col("wind_speed_kmh"), 0.0, max_wind_kmh)
    # Water vapour pressure in hPa, from the Magnus formula.
    vapour_pressure = col("humidity") / 100 * 6.105 * exp(17.27 * temp / (237.7 + temp))
    features = [
        temp,
        col("humidity"),
        vapour_pressure,
        wind,
        sqrt(wind),
        temp * sqrt(wind),
    ]

    train_df = valid_df.filter(_fetched_before(cutoff) & has_required("feels_like_c"))
    examples = materialize_table(
        train_df.groupBy("temp_c", "humidity", "wind_speed_kmh", "feels_like_c").count()
    )
    predicted_offset = fit_huber_regression(
        examples, features, col("feels_like_c") - temp, huber_delta_c
    )
    return valid_df.filter(~_fetched_before(cutoff)).select(
        "fetch_id",
        "city",
        "temp_c",
        "feels_like_c",
        (temp + predicted_offset).alias("predicted_c"),
    )


def forecast_bias_correction(
    forecast: DataFrame,
    current: DataFrame,
    cutoff: date,
    max_error_c: float = 12.0,
    lead_range_days: tuple[int, int] = (-1, 7),
) -> DataFrame:
    """Correct forecast daily means for the bias estimated from earlier forecasts.

    The bias is a global linear function of lead time plus each city's mean residual, shrunk towards zero.
    Cities without past forecasts get only the global term. Error magnitudes are capped at ``max_error_c``
    so that one faulty value cannot dominate a city's bias. Lead time is clamped to ``lead_range_days``
    because forecasts outside that range are too sparse to extend the fit.
    """
    error = col("avg_temp_c") - col("observed_c")
    lead = clamp(col("lead_days"), *lead_range_days)
    train_df = join_observed_means(
        forecast.filter(_fetched_before(cutoff)),
        current.filter(_fetched_before(cutoff)),
    )
    error_stats = materialize_table(
        train_df.filter(error.isNotNull())
        .groupBy("city", lead.alias("lead_days"))
        .agg(
            count("*").alias("forecasts"),
            avg(clamp(error, -max_error_c, max_error_c)).alias("mean_miss"),
        )
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("forecasts") * value)

    group_error = col("mean_miss")
    terms = (lead, group_error, lead * lead, lead * group_error)
    moments = [
        or_default(weighted_sum(term) / F.sum("forecasts"), 0.0) for term in terms
    ]
    mean_lead, mean_error, mean_squared_lead, cross_moment = error_stats.agg(
        *moments
    ).first()
    lead_variance = mean_squared_lead - mean_lead**2
    slope = (
        (cross_moment - mean_lead * mean_error) / lead_variance
        if lead_variance > 0
        else 0.0
    )
    global_bias = mean_error + slope * (lead - mean_lead)
    city_bias = weighted_sum(group_error - global_bias) / (
        F.sum("forecasts") + PRIOR_FORECASTS
    )
    city_biases = error_stats.groupBy("city").agg(city_bias.alias("city_bias"))

    test_df = forecast.filter(~_fetched_before(cutoff)).select(
        "city", "forecast_date", *FORECAST_ORDER, "avg_temp_c"
    )
    corrected = col("avg_temp_c") - global_bias - or_default(col("city_bias"), 0.0)
    return join_observed_means(
        salted_join(test_df, city_biases, ["city"], "left"), current, "city_bias"
    ).select(
        "fetch_id",
        "day_idx",
        "city",
        "forecast_date",
        "avg_temp_c",
        "observed_c",
        corrected.alias("corrected_c"),
    )


def next_day_rain_model(
    current: DataFrame,
    cutoff: date,
    pressure_range_mb: tuple[float, float] = (850, 1100),
) -> DataFrame:
    """Predict, for each city and date, the probability that the city reports rain the next day.

    The logistic regression uses only same-day means as features, imputing nulls with the training mean.
    If the training data lacks either class, the prediction falls back to its smoothed rain rate.
    Pressure outside ``pressure_range_mb`` is treated as missing; the feed uses 0 for "unknown".
    """
    is_raining = reports_rain()
    pressure = when(col("pressure_mb").between(*pressure_range_mb), col("pressure_mb"))
    feature_aggs = {
        "pressure": avg(pressure),
        "humidity": avg("humidity"),
        "wind": avg("wind_speed_kmh"),
        "visibility": avg("visibility_km"),
        "rain_share": avg(is_raining.cast("int")),
    }
    has_next_day = (
        datediff(F.lead("obs_date").over(city_date_window()), "obs_date") == 1
    )
    daily = materialize(
        current.groupBy("city", obs_date())
        .agg(
            F.max(is_raining).alias("rained"),
            *[expr.alias(name) for name, expr in feature_aggs.items()]
        )
        .withColumn(
            "rained_next_day",
            when(has_next_day, F.lead("rained").over(city_date_window())),
        )
    )

    # Exclude the last date before the cutoff to avoid leakage: its label falls in the test period.
    label = col("rained_next_day")
    train_df = daily.filter((date_add("obs_date", 1) < cutoff) & label.isNotNull())
    num_examples, num_rainy, *means = train_df.agg(
        count("*"), count_if(label), *map(avg, feature_aggs)
    ).first()
    probability = lit((num_rainy + 1) / (num_examples + 2))
    if 0 < num_rainy < num_examples:
        features = [
            or_default(col(name) - mean, 0.0) for name, mean in zip(feature_aggs, means)
        ]
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            _to_training_examples(train_df, features, label)
        )
        probability = 1 / (1 + exp(-_linear_predictor(model, features)))
    return daily.filter(col("obs_date") >= cutoff).select(
        "city", "obs_date", label, probability.alias("probability")
    )


def _fetched_before(cutoff: date) -> Column:
    return col("fetched_at") < datetime.combine(cutoff, time(), timezone.utc)


def _to_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    """Return the model's linear predictor as a column expression, to score rows without building vectors."""
    return model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
