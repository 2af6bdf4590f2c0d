"""Tests for the streaming jobs, which receive one input batch at a time and are restarted for each."""

from functools import partial

import pytest

from tests.building import hour
from tests.comparing import collect_tuples
from weatherlake.plans.histories import CURRENT_HISTORY
from weatherlake.schemas import FEED_ITEMS, PAYLOADS, WEATHER_CURRENT
from weatherlake.sources.landing import stream_landed, write_landed
from weatherlake.sources.store import Store
from weatherlake.streaming import ingest, items, observations
from weatherlake.streaming.replay import process_available


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to the landing zone, runs a job on the available data and returns its store."""
    landed = []

    def run_job(job, table, df, checkpoint="checkpoint"):
        landed.append(write_landed(df, str(tmp_path / "landing" / str(len(landed)))))
        store = Store(spark, str(tmp_path / "store"))
        process_available(
            job(stream_landed(spark, str(tmp_path / "landing"), table), store),
            str(tmp_path / checkpoint),
        )
        return store

    return run_job


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Let the next store append commit, then fail the stream before Spark checkpoints the batch."""
    original_append = Store.append

    def append_then_crash(self, *args):
        original_append(self, *args)
        monkeypatch.undo()
        raise OSError("crashed after publishing")

    monkeypatch.setattr(Store, "append", append_then_crash)
    return pytest.raises(Exception, match="crashed after publishing")


def test_restart_with_new_checkpoint_loads_only_new_payloads(deliver, build):
    deliver(ingest.stream_ingest, PAYLOADS, build.payloads({}))
    store = deliver(
        ingest.stream_ingest,
        PAYLOADS,
        build.payloads({}, {"fetched_at": hour(-900)}),
        "new checkpoint",
    )
    assert sorted(collect_tuples(store.read(CURRENT_HISTORY), "fetch_id")) == [
        (1,),
        (2,),
    ]


def test_feed_health_counts_late_payloads_by_event_time_and_ignores_duplicates(
    deliver, build
):
    deliver(
        ingest.stream_feed_health,
        PAYLOADS,
        build.payloads({}, {"fetched_at": hour(900)}),
    )
    store = deliver(
        ingest.stream_feed_health,
        PAYLOADS,
        build.payloads({}, {"fetch_id": 3, "body": ""}),
    )
    assert sorted(collect_tuples(ingest.feed_health(store))) == [
        (hour(0), 2, 0, 1, 0.5),
        (hour(900), 1, 0, 0, 0.0),
    ]


def test_latest_state_survives_batch_replay_and_is_not_overwritten_by_late_row(
    deliver, build, crash_after_publishing
):
    run_batch = partial(deliver, observations.stream_latest, WEATHER_CURRENT)
    with crash_after_publishing:
        run_batch(build.current({"fetched_at": hour(6)}, {"city": "silent"}))
    store = run_batch(build.current({"fetch_id": 3}, {"fetch_id": 4, "city": "new"}))
    expected = [("A", 1), ("new", 4), ("silent", 2)]
    assert (
        sorted(
            collect_tuples(store.read(observations.LIVE_CONDITIONS), "city", "fetch_id")
        )
        == expected
    )


def test_city_without_updates_enters_top_k_when_top_city_changes_country(
    deliver, build
):
    run_batch = partial(
        deliver, partial(observations.stream_hottest_cities, k=1), WEATHER_CURRENT
    )
    store = run_batch(
        build.current(
            {"country": "X", "temp_c": 40}, {"country": "X", "city": "silent"}
        )
    )
    assert collect_tuples(
        store.read(observations.HOTTEST_BOARD), "country", "city"
    ) == [("X", "A")]
    store = run_batch(
        build.current({"fetch_id": 3, "fetched_at": hour(6), "temp_c": 40})
    )
    assert sorted(
        collect_tuples(store.read(observations.HOTTEST_BOARD), "country", "city")
    ) == [("", "A"), ("X", "silent")]


def test_late_reading_merges_sessions_and_replay_is_idempotent(
    deliver, build, crash_after_publishing
):
    run_batch = partial(
        deliver, observations.stream_reporting_sessions, WEATHER_CURRENT
    )
    with crash_after_publishing:
        run_batch(
            build.current({}, {}, {"fetched_at": hour(60)}, {"fetched_at": hour(90, 1)})
        )
    store = run_batch(build.current({"fetch_id": 9, "fetched_at": hour(30)}))
    expected = [("A", hour(0), hour(60), 4), ("A", hour(90, 1), hour(90, 1), 1)]
    assert (
        sorted(collect_tuples(store.read(observations.REPORTING_SESSIONS))) == expected
    )


def test_late_arriving_older_forecast_replaces_stored_first_forecast(deliver, build):
    forecast = {"item_type": "forecast", "forecast_date": "2024-06-01"}
    deliver(items.stream_first_forecast, FEED_ITEMS, build.items(forecast))
    late_batch = build.items(forecast | {"item_id": 2, "fetched_at": hour(-900)})
    store = deliver(items.stream_first_forecast, FEED_ITEMS, late_batch)
    assert collect_tuples(store.read(items.FIRST_FORECASTS), "item_id") == [(2,)]


def test_observation_counts_once_in_each_of_four_sliding_windows(deliver, build):
    deliver(items.stream_country_windows, FEED_ITEMS, build.items({}))
    duplicate_and_late_items = build.items(
        {}, {"fetched_at": hour(0, -1), "temp_c": 10}
    )
    store = deliver(items.stream_country_windows, FEED_ITEMS, duplicate_and_late_items)
    means = dict(
        collect_tuples(items.country_windows(store), "window_start", "mean_temp_c")
    )
    assert means == {
        hour(-24): 10,
        hour(-18): 15,
        hour(-12): 15,
        hour(-6): 15,
        hour(0): 20,
    }


def test_observation_and_forecast_join_in_either_arrival_order(deliver, build):
    forecast = {"item_type": "forecast", "day_idx": 0, "city": None, "min_temp_c": 20}
    first = [
        {"item_id": 1, "fetch_id": 1},
        forecast | {"item_id": 2, "fetch_id": 2, "max_temp_c": 20},
    ]
    second = [forecast | {"item_id": 3, "fetch_id": 1}, {"item_id": 4, "fetch_id": 2}]
    deliver(items.stream_observation_vs_forecast, FEED_ITEMS, build.items(*first))
    store = deliver(
        items.stream_observation_vs_forecast,
        FEED_ITEMS,
        build.items(*first, *second, *second),
    )
    pairs = collect_tuples(
        store.read(items.OBSERVED_VS_FORECAST), "item_id", "forecast_item_id", "in_band"
    )
    assert sorted(pairs) == [(1, 3, None), (4, 2, True)]


def test_record_alerts_are_emitted_once_and_do_not_update_thresholds(deliver, build):
    job = partial(
        items.stream_record_alerts,
        current=build.current({"temp_c": 10}, {"temp_c": 20}),
    )
    deliver(job, FEED_ITEMS, build.items({"temp_c": 40}))
    next_batch = build.items(
        {"temp_c": 40},
        {"temp_c": 30},
        {"temp_c": 20},
        {"temp_c": 5},
        {"city": "B", "temp_c": 50},
    )
    alerts = collect_tuples(
        deliver(job, FEED_ITEMS, next_batch).read(items.RECORD_ALERTS),
        "item_id",
        "kind",
        "record_c",
    )
    assert sorted(alerts) == [(1, "high", 20), (2, "high", 20), (4, "low", 10)]


def test_ranking_state_is_read_only_for_countries_whose_top_city_cooled(
    deliver, build, monkeypatch
):
    requested_keys = []
    read_matching = Store.read_matching
    monkeypatch.setattr(
        Store,
        "read_matching",
        lambda *args: requested_keys.extend(collect_tuples(args[2]))
        or read_matching(*args),
    )
    run_batch = partial(
        deliver, partial(observations.stream_hottest_cities, k=1), WEATHER_CURRENT
    )

    def build_readings(batch_id, **temps):
        rows = [
            {"city": city, "country": city[0], "temp_c": temp}
            for city, temp in temps.items()
        ]
        rows_with_ids = enumerate(rows, start=10 * batch_id)
        return build.current(
            *[
                row | {"fetch_id": n, "fetched_at": hour(batch_id)}
                for n, row in rows_with_ids
            ]
        )

    run_batch(build_readings(0, X1=30, X2=20, Y1=30, Y2=20))
    run_batch(build_readings(1, X1=31, Y2=35))
    store = run_batch(build_readings(2, X1=10, Y1=10))
    assert requested_keys == [("X",)] and sorted(
        collect_tuples(store.read(observations.HOTTEST_BOARD), "city")
    ) == [("X2",), ("Y2",)]
