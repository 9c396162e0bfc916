"""Daily summaries and episodes against plain-Python readings of the same table."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest
from aqflow.plans import stream_jobs
from aqflow.sinks.readings_table import read_readings_folder


def _same(found, expected):
    assert found.keys() == expected.keys()
    for day, values in expected.items():
        for a, b in zip(found[day], values, strict=True):
            assert math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b)), (day, a, b)


def _episodes(readings):
    minutes = defaultdict(lambda: defaultdict(int))
    for city, date, time, aqi in readings:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", date) and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", time):
            try:
                at = dt.datetime.fromisoformat(f"{date} {time}")
            except ValueError:
                continue
            minutes[city][at] = max(minutes[city][at], aqi)
    found = set()
    for city, observed in minutes.items():
        run = []
        for at in [*sorted(observed), None]:
            if at and observed[at] > 3:
                run.append(at)
            elif run:
                found.add((city, run[0], run[-1], len(run), max(observed[m] for m in run)))
                run = []
    return found


def test_episodes_of_the_recorded_tables(spark, data_dir):
    folder = str(data_dir / "odd")
    table = stream_jobs.store_and_alert_job(spark, folder).select("city", "date", "time", "aqi").collect()
    assert set(map(tuple, stream_jobs.pollution_episodes(spark, folder).collect())) == _episodes(table)


def test_monitor_shows_every_record_after_a_restart(spark, data_dir):
    """A record that the topic holds twice is shown twice."""
    folder = str(data_dir / "odd")
    records = spark.read.parquet(f"{folder}/alert_messages.parquet").where("msg_value is not null")
    shown = stream_jobs.alert_monitor_restart(spark, folder)
    assert sorted(map(tuple, shown.collect())) == sorted(map(tuple, records.select("msg_offset", "msg_value").collect()))
