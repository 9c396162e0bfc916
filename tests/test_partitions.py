"""Topics with several partitions: equal offsets are different records."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute
from aqflow.plans import stream_jobs
from aqflow.schemas import STORED_READING, WIRE_KEYS


def _message(name: str, aqi=5) -> str:
    """A reading made up for the test."""
    values = {key: 1.5 for key in WIRE_KEYS} | {"message_id": name, "date": "2026-03-01", "time": "10:00", "city": "Velm", "aqi": aqi}
    return json.dumps(values)


def _records(spark, rows):
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_value string")


def _id(value):
    try:
        held = json.loads(value or "")
    except ValueError:
        return None
    found = held.get("message_id") if isinstance(held, dict) else None
    return found if isinstance(found, str) else None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_repartitioned_topic(spark, data_dir, scale):
    folder = str(data_dir / scale)
    found = stream_jobs.topic_repartition_job(spark, folder).collect()
    topic = spark.read.parquet(f"{folder}/reading_messages.parquet").collect()
    held = {r.message_id for r in spark.read.parquet(f"{folder}/stored_readings.parquet").select("message_id").collect()}
    assert Counter((r.msg_offset, r.value) for r in found) == Counter((r.msg_offset, r.msg_value) for r in topic)
    partitions, homes, stored = defaultdict(list), defaultdict(set), set()
    for r in sorted(found, key=lambda r: (r.partition, r.partition_offset)):
        partitions[r.partition].append(r)
        reason, values = brute.decode(r.value)
        homes[_id(r.value)].add(r.partition)
        new = reason is None and values["message_id"] not in held | stored
        assert r.stored == new, r
        if new:
            stored.add(values["message_id"])
    for rows in partitions.values():
        assert [r.partition_offset for r in rows] == list(range(len(rows)))
        assert [r.msg_offset for r in rows] == sorted(r.msg_offset for r in rows)
    assert all(len(own) == 1 for i, own in homes.items() if i is not None)
    if len(homes) > 1000:
        sizes = Counter(next(iter(own)) for i, own in homes.items() if i is not None)
        assert set(sizes) == set(range(8)) and min(sizes.values()) >= sum(sizes.values()) / 16
