"""Parse landed responses and flatten them into observations and daily forecasts.

Parsing and flattening never shuffle and also work on streams. Redelivered payloads are dropped
afterwards by ``deduplicate_fetches``, so only narrow rows are shuffled, never the response bodies.
"""

import uuid
from collections.abc import Callable, Collection
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bround,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    rint,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from weatherlake.functions.arrays import array_sum, first_element
from weatherlake.functions.coercion import number, or_default, whole_number
from weatherlake.functions.compass import compass_point
from weatherlake.operators.ranking import deduplicate_by_key
from weatherlake.schemas import (
    LEAF_KEYS,
    MEASUREMENT_KEYS,
    POSITION_KEYS,
    TEXT_KEYS,
    WEATHER_CURRENT,
    build_responses_schema,
)

REQUEST_FAILED = "request_failed"
BAD_JSON = "bad_json"

# Used when the feed reports no country for a city.
DEFAULT_COUNTRY = "IR"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The key used to wrap a body. It is random so that a body cannot inject JSON that closes and reopens the wrapper.
WRAPPER_KEY = f"wrapped_{uuid.uuid4().hex}"

# Matches a possible object or array in a leaf field: after a leaf key, or after any key followed by whitespace.
NESTED_LEAF = (
    r":(?=\s*[\[{])(?:(?<=\s:)|" + "|".join(f'(?<="{key}":)' for key in LEAF_KEYS) + ")"
)

# Like NESTED_LEAF, but matches an unquoted number in a leaf field that is stored as a string.
NUMBER_AS_TEXT = (
    r":(?=\s*[-\d])(?:(?<=\s:)|" + "|".join(f'(?<="{key}":)' for key in TEXT_KEYS) + ")"
)

# Captures the end of a key and its unquoted number. In valid JSON, a quote after a letter or digit closes a string.
BARE_NUMBER = r'(\w"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?)(?=\s*[,}])'

# Letters in a key may also be written as Unicode escapes.
ESCAPED_LETTER = r"\\u00[4-7]"


def parse_payloads(
    payloads: DataFrame, leaves: Collection[str] | None = None
) -> DataFrame:
    """Parse each payload, adding ``failure`` (the failure reason, if any) and ``doc`` (the parsed body on success).

    A body is valid if it is exactly one JSON object that matches the response schema and has no
    object or array in a leaf field.

    ``leaves`` lists the leaf fields that ``doc`` must contain, all by default. Pruning the others
    speeds up parsing and does not change which bodies are valid.
    """
    wrapped = _parse_with_sentinel(
        _normalize_body(), build_responses_schema(leaves, seal=WRAPPER_KEY)
    )
    doc = get(WRAPPER_KEY, 0)
    sentinel = get(WRAPPER_KEY, 1)[WRAPPER_KEY]
    is_valid = col("corrupt").isNull() & sentinel & doc.isNotNull()
    failure = (
        when(col("error").isNotNull(), REQUEST_FAILED)
        .when(is_valid, None)
        .otherwise(BAD_JSON)
    )
    # Use a generator so the body is parsed once. With a plain projection, every filter would parse it again.
    return payloads.select("*", inline(array(wrapped))).select(
        *payloads.columns,
        failure.alias("failure"),
        when(failure.isNull(), doc).alias("doc"),
    )


def answered(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("failure").isNull())


def deduplicate_fetches(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop duplicate rows from redelivered payloads. ``extra_keys`` identify a row within one fetch."""
    return deduplicate_by_key(df, ["fetch_id", *extra_keys])


def fetch_failures(parsed: DataFrame) -> DataFrame:
    """Return the requests that produced no data, with the failure ``reason``."""
    failed = parsed.filter(col("failure").isNotNull())
    return failed.select(
        "fetch_id", "city", "url", "fetched_at", col("failure").alias("reason"), "error"
    )


def explode_forecast_days(parsed: DataFrame) -> DataFrame:
    """Return one row per forecast day, with the raw ``day`` struct and its ``forecast_date`` string."""
    days = parsed.select(
        "fetch_id",
        "city",
        "fetched_at",
        posexplode("doc.weather").alias("day_idx", "day"),
    )
    return days.withColumn("forecast_date", col("day.date"))


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Return one narrow row per payload: its metadata, ``failure``, the typed observation and a ``days`` array."""
    metadata_cols = [column for column in payloads.columns if column != "body"]
    return parse_payloads(payloads).select(
        *metadata_cols,
        "failure",
        *_typed_response_columns(payloads.sparkSession.sparkContext),
    )


def parse_observations(payloads: DataFrame) -> DataFrame:
    """Return the same rows as ``extract_current`` directly from payloads, for jobs that need no forecasts."""
    parsed = parse_payloads(payloads, [*MEASUREMENT_KEYS, *POSITION_KEYS, "value"])
    return extract_current(parsed.select("*", *_observation_columns(col("doc"))))


def extract_current(fetches: DataFrame) -> DataFrame:
    """Return the unvalidated observation from each successful row of ``flatten_payloads``."""
    return answered(fetches).select(WEATHER_CURRENT.columns)


def extract_forecast(fetches: DataFrame) -> DataFrame:
    """Explode the output of ``flatten_payloads`` to one row per forecast day. ``forecast_date`` is still a raw string."""
    days = fetches.select(
        "fetch_id", "city", "fetched_at", posexplode("days").alias("day_idx", "day")
    )
    return days.select("fetch_id", "day_idx", "city", "day.*", "fetched_at")


def daily_avg_temp(slots: Column) -> Column:
    """Average the hourly temperatures that parse as numbers, rounding half to even to one decimal place."""
    return bround(_mean(slots["tempC"], number), 1)


def daily_avg_humidity(slots: Column) -> Column:
    """Average the hourly humidity values that parse as integers, rounding half to even to an integer."""
    return rint(_mean(slots["humidity"], whole_number)).try_cast("bigint")


def first_slot_rain(slots: Column) -> Column:
    """Return the rainfall in a day's first hourly slot, which the history table stores as ``total_rain_mm``."""
    return number(or_default(first_element(slots)["precipMM"], "0"))


def _parse_with_sentinel(body: Column, responses_schema: str) -> Column:
    """Parse the body as the first element of a ``responses_schema`` array, followed by a sentinel.

    Spark's JSON parser ignores trailing content after the first value. The sentinel detects this:
    it is the second element only if the body is exactly one value.
    """
    wrapped_json = concat(
        lit(f'{{"{WRAPPER_KEY}":['), body, lit(f',{{"{WRAPPER_KEY}":true}}]}}')
    )
    return from_json(
        wrapped_json, f"{WRAPPER_KEY} {responses_schema}, corrupt string", STRICT_JSON
    )


def _normalize_body() -> Column:
    """Normalize the body so Spark reads leaf values verbatim. Return null if a leaf is an object or array.

    Spark would coerce such a leaf to a string, and would reformat an unquoted ``1.50`` as ``1.5``.
    A cheap regex check rules out both cases for nearly all bodies. The rest are parsed with variant
    leaves and reserialized without undeclared keys, which makes the nested-leaf check exact.
    Their unquoted numbers are then quoted.
    """
    body = col("body")
    unquoted_leaf_pattern = f':(?! ?")(?:{NESTED_LEAF.removeprefix(":")}|{NUMBER_AS_TEXT.removeprefix(":")})'
    needs_full_check = body.rlike(unquoted_leaf_pattern) | (
        body.contains(r"\u00") & body.rlike(ESCAPED_LETTER)
    )
    pruned_json = to_json(
        _parse_with_sentinel(body, build_responses_schema(leaf_type="variant"))
    )
    is_invalid = pruned_json.rlike(f'{NESTED_LEAF}|[{{,]"corrupt":')
    return when(~needs_full_check, body).when(
        ~is_invalid, regexp_replace(body, BARE_NUMBER, '$1"$2"')
    )


@lru_cache(maxsize=1)
def _typed_response_columns(application: SparkContext) -> tuple[Column, ...]:
    """Build the typed columns once per ``application``, as building them is slower than evaluating them on a small batch."""
    doc = col("doc")
    return *_observation_columns(doc), transform(
        doc["weather"], _forecast_day_struct
    ).alias("days")


def _observation_columns(doc: Column) -> list[Column]:
    """Build the observation columns. Defaults fill missing values before casting, so unparseable values stay null."""
    current = first_element(doc["current_condition"])
    area = first_element(doc["nearest_area"])
    return [
        or_default(first_element(area["country"])["value"], DEFAULT_COUNTRY).alias(
            "country"
        ),
        number(or_default(area["latitude"], "0")).alias("latitude"),
        number(or_default(area["longitude"], "0")).alias("longitude"),
        number(current["temp_C"]).alias("temp_c"),
        number(current["FeelsLikeC"]).alias("feels_like_c"),
        whole_number(current["humidity"]).alias("humidity"),
        number(current["windspeedKmph"]).alias("wind_speed_kmh"),
        compass_point(whole_number(or_default(current["winddirDegree"], "0"))).alias(
            "wind_direction"
        ),
        or_default(first_element(current["weatherDesc"])["value"], "").alias(
            "weather_desc"
        ),
        number(current["visibility"]).alias("visibility_km"),
        number(current["pressure"]).alias("pressure_mb"),
        whole_number(current["uvIndex"]).alias("uv_index"),
    ]


def _forecast_day_struct(day: Column) -> Column:
    slots = day["hourly"]
    astronomy = first_element(day["astronomy"])
    return struct(
        day["date"].alias("forecast_date"),
        number(day["maxtempC"]).alias("max_temp_c"),
        number(day["mintempC"]).alias("min_temp_c"),
        daily_avg_temp(slots).alias("avg_temp_c"),
        daily_avg_humidity(slots).alias("avg_humidity"),
        first_slot_rain(slots).alias("total_rain_mm"),
        or_default(astronomy["sunrise"], "").alias("sunrise"),
        or_default(astronomy["sunset"], "").alias("sunset"),
    )


def _mean(raw_values: Column, parse: Callable[[Column], Column]) -> Column:
    """Return the mean of the ``raw_values`` that ``parse`` accepts, or null if there are none."""

    def mean(values: Column) -> Column:
        return try_divide(array_sum(values), array_size(values))

    # Wrap the values in a single-element array so they are parsed once rather than at each reference.
    return first_element(
        transform(array(array_compact(transform(raw_values, parse))), mean)
    )
