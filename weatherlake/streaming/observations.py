"""Streaming jobs over validated observations, each of which is delivered exactly once."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import DataStreamWriter

from weatherlake.functions.readings import country_or_blank, hottest_first
from weatherlake.functions.times import to_micros, micros_between, period_index
from weatherlake.operators.ranking import top_per_group
from weatherlake.plans.incremental import union_with_stored
from weatherlake.reports.snapshot import CONDITION_COLUMNS, latest_per_city
from weatherlake.schemas import WEATHER_CURRENT, Table
from weatherlake.session import materialize, materialize_table
from weatherlake.sources.store import Batch, Store
from weatherlake.streaming.sink import idempotent_batch_writer

LIVE_CONDITIONS = Table(
    "live_conditions",
    WEATHER_CURRENT.types_of("city", "fetch_id", "fetched_at", *CONDITION_COLUMNS),
    key=("city",),
)
CITY_STANDINGS = Table(
    "city_standings",
    WEATHER_CURRENT.types_of("city", "fetch_id", "fetched_at", "country", "temp_c"),
    key=("city",),
)
LEADING_CITIES = Table("leading_cities", CITY_STANDINGS.types)
HOTTEST_BOARD = Table(
    "hottest_board",
    {
        "country": "string",
        "city_rank": "int",
        **WEATHER_CURRENT.types_of("city", "temp_c", "fetched_at"),
    },
)
REPORTING_SESSIONS = Table(
    "reporting_sessions",
    {
        "city": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "readings": "bigint",
    },
    key=("city",),
)


def stream_latest(observations: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each city's latest observation. The state is one row per city, and inactive cities never expire."""
    return idempotent_batch_writer(
        latest_per_city(observations),
        store,
        lambda df, batch: store.append({LIVE_CONDITIONS: df}, batch),
    )


def stream_hottest_cities(
    observations: DataFrame, store: Store, k: int = 5
) -> DataStreamWriter:
    """Publish the ``k`` hottest cities per country after each batch, ranked by their latest observation.

    Updated cities are merged into the previous leaderboard. All cities are also stored, but are read only
    for countries where a leader has been demoted or changed country, since an unchanged city may then move up.
    """

    def update_leaderboard(batch_df: DataFrame, batch: Batch) -> None:
        updates = materialize_table(
            batch_df.withColumn("country", country_or_blank()).select(
                CITY_STANDINGS.columns
            )
        )
        store.append({CITY_STANDINGS: updates})
        leaders = store.read(LEADING_CITIES)
        candidates = updates.union(leaders.join(updates, "city", "anti"))
        countries_to_rerank = materialize_table(
            _find_countries_with_demoted_leaders(leaders, updates)
        )
        if not countries_to_rerank.isEmpty():
            cities_to_rerank = store.read_matching(CITY_STANDINGS, countries_to_rerank)
            candidates = candidates.join(
                countries_to_rerank, "country", "anti"
            ).unionByName(cities_to_rerank)
        leaderboard = materialize(
            top_per_group(candidates, ["country"], hottest_first(), k, "city_rank")
        )
        store.replace({HOTTEST_BOARD: leaderboard, LEADING_CITIES: leaderboard}, batch)

    return idempotent_batch_writer(
        latest_per_city(observations, ["country", "temp_c"]), store, update_leaderboard
    )


def _find_countries_with_demoted_leaders(
    leaders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the countries where one of the ``leaders`` now sorts lower than before or has changed country."""
    sort_key = struct(*hottest_first()).cast(
        "struct<heat: double, age: bigint, fetch_id: bigint>"
    )
    new_standings = updates.select(
        "city", col("country").alias("country_now"), sort_key.alias("standing_now")
    )
    is_demoted = (col("country_now") != col("country")) | (
        col("standing_now") > sort_key
    )
    return (
        leaders.join(new_standings, "city")
        .filter(is_demoted)
        .select("country")
        .distinct()
    )


def stream_reporting_sessions(
    observations: DataFrame, store: Store, gap: timedelta = timedelta(hours=30)
) -> DataStreamWriter:
    """Sessionize each city's observations, starting a new session after inactivity longer than ``gap``.

    A late reading can extend a session or merge two, so each batch rewrites the sessions of its cities.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    return idempotent_batch_writer(
        observations.select("city", "fetched_at"),
        store,
        partial(_extend_sessions, store, gap),
    )


def _extend_sessions(
    store: Store, gap: timedelta, readings: DataFrame, batch: Batch
) -> None:
    # Readings in the same gap-sized time bucket share a session. Pre-aggregating them limits each
    # city to one row per bucket, however often it reports.
    intervals = materialize(
        readings.groupBy("city", period_index("fetched_at", gap).alias("period")).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("readings"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        union_with_stored(store, REPORTING_SESSIONS, intervals)
        .withColumn(
            "after_silence",
            micros_between(max_previous_end, "started_at") > to_micros(gap),
        )
        .withColumn("session", count_if("after_silence").over(city_window))
        .groupBy("city", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
    )
    store.append({REPORTING_SESSIONS: sessions}, batch)
