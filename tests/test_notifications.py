"""Notifications against a pass over each city's alerts in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from aqflow.operators.notifications import notifications
from aqflow.plans import readings_jobs
from aqflow.settings import apply_json_settings


def _expected(alerts, minutes=60):
    """alerts: (published_at, offset, message_id, city)."""
    cities = defaultdict(list)
    for at, offset, name, city in sorted(alerts, key=lambda a: a[:2]):
        own = cities[city]
        if not own or at - own[-1][2] >= dt.timedelta(minutes=minutes):
            own.append([name, city, at, 0])
        own[-1][3] += 1
    return sorted((tuple(n) for own in cities.values() for n in own), key=repr)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_quiet_time(spark, batch_rows):
    """Alerts are made up for the test: ties, exact hours, repeats, cities that are no text."""
    apply_json_settings(spark)
    rng, start = random.Random(6), dt.datetime(2026, 2, 1)
    texts = ['"city": "Velm"', '"city": "velm"', '"city": null', '"city": 7', '"x": 1']
    names = {'"city": "Velm"': "Velm", '"city": "velm"': "velm"}
    rows, alerts = [], []
    for k in range(300):
        at, text = start + dt.timedelta(minutes=rng.choice([0, 20, 60]) + 20 * rng.randint(0, 90)), rng.choice(texts)
        rows.append((k, at, f'{{"message_id": "m{k}", {text}}}'))
        alerts.append((at, k, f"m{k}", names.get(text)))
    rows += rows[:20] + [(400, start, None), (401, start, "text"), (402, start + dt.timedelta(9), json.dumps({"message_id": "m3"}))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = notifications(spark.createDataFrame(rows, "msg_offset long, published_at timestamp, msg_value string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=repr) == _expected(alerts)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_recorded_alerts(spark, data_dir, scale):
    folder = str(data_dir / scale)
    published = {r.msg_offset: r.published_at for r in spark.read.parquet(f"{folder}/alert_messages.parquet").collect()}
    alerts = []
    for r in readings_jobs.alert_dedupe(spark, folder).collect():
        city = json.loads(r.value).get("city")
        alerts.append((published[r.msg_offset], r.msg_offset, r.message_id, city if isinstance(city, str) else None))
    assert sorted(map(tuple, readings_jobs.alert_notify_job(spark, folder).collect()), key=repr) == _expected(alerts)
