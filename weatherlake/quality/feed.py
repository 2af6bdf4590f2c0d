"""Feed health checks on the raw responses. Redelivered payloads are counted once."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    flatten,
    grouping,
    lit,
    pandas_udf,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from weatherlake.functions.arrays import first_element
from weatherlake.functions.coercion import number, or_default, whole_number
from weatherlake.functions.readings import TIME_ORDER
from weatherlake.ingest.payloads import answered, deduplicate_fetches, parse_payloads
from weatherlake.operators.stretches import find_consecutive_runs
from weatherlake.schemas import MEASUREMENT_KEYS, POSITION_KEYS
from weatherlake.session import materialize

INTEGER_FIELDS = ("humidity", "winddirDegree", "uvIndex", "hourly_humidity")

# Matches a string or numeric value of an object member. In valid JSON a match cannot start inside a string:
# a quote after a letter or digit is neither escaped nor an opening quote, so it must close a key.
SCALAR_VALUE_PATTERN = r':(?<=\w":)\s*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-\d][-+.\deE]*+)'


def fetch_outages(payloads: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return each city's sequences of consecutive failed fetches, with the time of the next successful fetch."""
    failed = col("failure").isNotNull().alias("failed")
    attempts = materialize(
        deduplicate_fetches(
            parse_payloads(payloads, leaves=[]).select("city", *TIME_ORDER, failed)
        )
    )
    outages = find_consecutive_runs(
        attempts, ["city"], TIME_ORDER, ["failed"], min_failures
    ).where("failed")
    return outages.select(
        "city",
        col("first.fetch_id").alias("first_fetch_id"),
        col("first.fetched_at").alias("started_at"),
        col("last.fetched_at").alias("last_failed_at"),
        col("length").alias("failures"),
        col("following.fetched_at").alias("recovered_at"),
    )


def field_quality_profile(payloads: DataFrame) -> DataFrame:
    """Profile each numeric field: counts of missing, unparseable and parsed values, and the parsed min and max.

    Ingestion silently converts missing and unparseable values to nulls or defaults. The fields have low
    cardinality, so raw strings are counted first and each distinct value is parsed only once.
    """
    fields = _extract_numeric_strings(col("doc"))
    counts = (
        deduplicate_fetches(
            answered(parse_payloads(payloads))
            .withColumns(fields)
            .select("fetch_id", *fields)
        )
        .unpivot([], list(fields), "field", "texts")
        .select("field", explode("texts").alias("text"))
        .groupBy("field", "text")
        .count()
    )
    all_fields = payloads.sparkSession.tvf.explode(lit(list(fields))).toDF("field")

    text = col("text")
    value = when(col("field").isin(*INTEGER_FIELDS), whole_number(text)).otherwise(
        number(text)
    )
    outcomes = {
        "missing": text.isNull(),
        "unparseable": text.isNotNull() & value.isNull(),
        "parsed": value.isNotNull(),
    }
    return (
        counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *[
                or_default(F.sum(when(outcome, col("count"))), 0).alias(name)
                for name, outcome in outcomes.items()
            ],
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def _extract_numeric_strings(doc: Column) -> dict[str, Column]:
    """Map each numeric field to an array of its raw strings, with one element per expected occurrence."""
    current = first_element(doc["current_condition"])
    area = first_element(doc["nearest_area"])
    days = doc["weather"]
    hourly = flatten(array_compact(days["hourly"]))
    return {
        **{key: array(current[key]) for key in MEASUREMENT_KEYS},
        **{key: array(area[key]) for key in POSITION_KEYS},
        "maxtempC": days["maxtempC"],
        "mintempC": days["mintempC"],
        "tempC": hourly["tempC"],
        "hourly_humidity": hourly["humidity"],
        "precipMM": hourly["precipMM"],
    }


def payload_key_census(payloads: DataFrame) -> DataFrame:
    """Return the payload count and first and last seen times of every key path in the parseable bodies.

    Paths outside the declared schema are included. Masking a body's scalar values gives its structure,
    stored as ``outline``. Most responses share a structure, so only distinct outlines are shuffled and
    traversed. Per-fetch rows carry only the outline's hash.
    """
    parsed = answered(parse_payloads(payloads, leaves=[]))
    masked = parsed.select(
        "fetch_id",
        "fetched_at",
        regexp_replace("body", SCALAR_VALUE_PATTERN, ":0").alias("outline"),
    )
    # Grouping sets produce fetch rows and outline rows in one scan, and each task deduplicates both locally.
    fetches_and_outlines = (
        masked.withColumn("digest", unhex(sha2("outline", 256)))
        .groupingSets(
            [["digest", *TIME_ORDER], ["digest", "outline"]],
            "digest",
            *TIME_ORDER,
            "outline",
        )
        .agg(grouping("outline").cast("boolean").alias("is_fetch"))
    )
    outlines = fetches_and_outlines.groupBy("digest").agg(
        F.max("outline").alias("outline"),
        count_if("is_fetch").alias("payloads"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    return (
        outlines.withColumn("key_path", explode(_extract_key_paths(col("outline"))))
        .groupBy("key_path")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _extract_key_paths(document: Column) -> Column:
    """Return the distinct dotted key paths in a JSON string at any depth. Arrays add no path segment."""

    def collect_paths(text: str) -> list[str]:
        # Parse objects as tuples of key-value pairs to preserve duplicate keys.
        paths = set()
        stack = [("", json.loads(text, object_pairs_hook=tuple))]
        while stack:
            prefix, value = stack.pop()
            if isinstance(value, list):
                stack.extend((prefix, element) for element in value)
            elif isinstance(value, tuple):
                paths.update(prefix + key for key, _ in value)
                stack.extend(
                    (f"{prefix}{key}.", child) for key, child in value if child
                )
        # An escaped lone surrogate is valid JSON but cannot be encoded as UTF-8.
        return list({path.encode(errors="replace").decode() for path in paths})

    @pandas_udf("array<string>")
    def collect_paths_udf(texts: pd.Series) -> pd.Series:
        return texts.map(collect_paths)

    return collect_paths_udf(document)
