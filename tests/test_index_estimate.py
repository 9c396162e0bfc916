"""Estimates of the air-quality index: who gets one, how good it is, and that it ignores the own index."""

from __future__ import annotations

import json
import math
import statistics

import pytest

from aqflow.operators.index_estimate import estimate_index, measured_readings
from aqflow.plans import readings_jobs
from aqflow.schemas import COMPONENT_FIELDS, WIRE_KEY_OF

POLLUTANTS = [WIRE_KEY_OF.get(field, field) for _, field in COMPONENT_FIELDS]


def _measured(records):
    found = {}
    for r in sorted(records, key=lambda r: r.msg_offset):
        try:
            held = json.loads(r.msg_value or "")
        except ValueError:
            continue
        if isinstance(held, dict) and isinstance(held.get("message_id"), str):
            amounts = [held.get(p) for p in POLLUTANTS]
            if all(type(a) in (int, float) and math.isfinite(a) for a in amounts):
                aqi = held.get("aqi")
                found.setdefault(held["message_id"], aqi if type(aqi) is int and 1 <= aqi <= 5 else None)
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimates(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rows = readings_jobs.aqi_estimate_job(spark, folder).collect()
    assert len(rows) == len({r.message_id for r in rows})
    assert {r.message_id: r.aqi for r in rows} == _measured(spark.read.parquet(f"{folder}/reading_messages.parquet").collect())
    assert all(1 <= r.estimated_aqi <= 5 for r in rows)
    known = [r for r in rows if r.aqi]
    error = math.sqrt(statistics.fmean((r.estimated_aqi - r.aqi) ** 2 for r in known))
    assert len(known) < 500 or error <= 0.75 * statistics.pstdev(r.aqi for r in known)
    assert sorted(readings_jobs.aqi_estimate_job(spark, folder).collect()) == sorted(rows)


def test_the_own_index_has_no_part(spark):
    def rows(changed):
        values = {p: 1.0 for p in POLLUTANTS}
        return [(k, json.dumps(values | {"ozone": k * 3.0, "message_id": f"m{k}", "aqi": 5 if k == changed else 1 + k // 20})) for k in range(100)]

    def estimates(changed):
        records = spark.createDataFrame(rows(changed), "msg_offset long, msg_value string")
        return {r.message_id: r.estimated_aqi for r in estimate_index(measured_readings(records)).collect()}

    before, after = estimates(None), estimates(7)
    assert before["m7"] == after["m7"] and before != after


def test_nothing_to_learn_from(spark):
    record = json.dumps({p: 1 for p in POLLUTANTS} | {"message_id": "a", "aqi": None})
    records = spark.createDataFrame([(0, record), (1, None)], "msg_offset long, msg_value string")
    assert [tuple(r) for r in estimate_index(measured_readings(records)).collect()] == [("a", None, 3.0)]
    assert estimate_index(measured_readings(records.limit(0))).collect() == []
