"""Recorded tables kept as folders of files stream like tables of one file."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from aqflow.plans import stream_jobs
from aqflow.schemas import WIRE_KEYS
from aqflow.sources.recorded import SCHEMAS

START = dt.datetime(2026, 3, 1, 10, 0)


def _reading(name: str, aqi: int) -> str:
    """A reading made up for the test."""
    values = {key: 1.5 for key in WIRE_KEYS} | {"message_id": name, "date": "2026-03-01", "time": "10:00", "city": "Velm", "aqi": aqi}
    return json.dumps(values)


def _answer(aqi: int) -> str:
    """A lookup answer made up for the test."""
    gases = dict.fromkeys(("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"), 1.5)
    return json.dumps({"coord": {"lat": 1.5, "lon": 2.5}, "list": [{"main": {"aqi": aqi}, "components": gases, "dt": 1}]})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Six records in each topic, readings a to f, the last three of them alerts; six lookup answers alike."""
    tables = {
        "reading_messages": [(i, START, _reading(name, i + 1)) for i, name in enumerate("abcdef")],
        "alert_messages": [(i, START, None if i == 5 else f"alert {i}") for i in range(6)],
        "stored_readings": [],
        "stations": [{"station_id": 7, "name": "Velm", "lat": 1.5, "lon": 2.5, "added_at": START}],
        "api_responses": [
            {"response_id": i, "station_id": 7, "polled_at": START, "http_status": 200, "body": _answer(i + 1)} for i in range(6)
        ],
    }
    path = tmp_path_factory.mktemp("tables")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_the_monitor_shows_every_message(spark, folder):
    assert sorted(r.value for r in stream_jobs.alert_monitor_job(spark, folder).collect()) == [f"alert {i}" for i in range(5)]


def test_a_restarted_monitor_shows_every_message(spark, folder):
    shown = stream_jobs.alert_monitor_restart(spark, folder).collect()
    assert sorted(map(tuple, shown)) == [(i, f"alert {i}") for i in range(5)]


def test_every_alert_is_sent_as_a_message(spark, folder):
    sent = {json.loads(r.value)["message_id"] for r in stream_jobs.alerts_sink(spark, folder).collect()}
    assert sent == set("def")


def test_every_high_reading_is_published(spark, folder):
    assert sorted(r.message_id for r in stream_jobs.published_alerts(spark, folder).collect()) == list("def")


def test_every_record_is_routed(spark, folder):
    routes = sorted(map(tuple, stream_jobs.stream_fanout(spark, folder).collect()))
    assert routes == [(i, None, True, i > 2) for i in range(6)]
