"""Alert payloads, the alert consumer's steps and the one-row-per-id choice."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

import brute
from aqflow.functions import json_doc
from aqflow.operators import alerts, keys, readings
from aqflow.schemas import STORED_READING, TOPIC_RECORD
from aqflow.settings import apply_json_settings
from aqflow.sinks import readings_table

# Invented messages: two ids, one repeated at a later offset, one with a NaN.
A = '{"message_id": "a", "date": "2026-3-1", "time": "10:00", "lat": 1.5, "lon": 2, "city": "Ost", "aqi": 4, "carbon_monoxide": 201.94, "nitrogen_monoxide": null, "nitrogen_dioxide": 1, "ozone": NaN, "sulphur_dioxide": 1, "fine_particles2.5": 1, "coarse_particles10": 1, "ammonia": 1}'
B = A.replace('"a"', '"b"').replace('"aqi": 4', '"aqi": 3').replace("NaN", "2.5").replace("null", "0.5")


def _records(spark, rows):
    return spark.createDataFrame([(o, None, t) for o, t in rows], TOPIC_RECORD)


def test_alert_payload_round_trip(spark):
    apply_json_settings(spark)
    decoded = readings.decode_readings(_records(spark, [(1, A), (2, B)]))
    payload = alerts.alert_payload(readings.parse_readings(decoded)).collect()
    assert [p.msg_offset for p in payload] == [1]
    alert = json.loads(payload[0].value)
    assert set(alert) == set(brute.FIELDS) | {"message"}
    assert alert["message"] == "Pollution Level High" and alert["date"] == "2026-03-01"
    assert alert["nitrogen_monoxide"] is None and math.isnan(alert["ozone"])
    assert alert["carbon_monoxide"] == 201.94 and alert["fine_particles2_5"] == 1.0


def test_drop_null_messages_keeps_everything_else(spark):
    rows = [(1, None), (2, ""), (3, "not json"), (3, "not json"), (4, "{}")]
    kept = alerts.drop_null_messages(_records(spark, rows)).collect()
    assert sorted((r.msg_offset, r.value) for r in kept) == [(2, ""), (3, "not json"), (3, "not json"), (4, "{}")]


def test_alert_dedupe_keeps_the_earliest(spark):
    apply_json_settings(spark)
    rows = [(5, '{"message_id": "x", "n": 2}'), (3, '{"message_id": "x", "n": 1}'),
            (4, '{"message_id": "X"}'), (6, '{"message_id": 7}'), (7, "junk"), (8, None)]
    out = {r.message_id: (r.msg_offset, r.value) for r in alerts.alert_dedupe(_records(spark, rows)).collect()}
    assert out == {"x": (3, '{"message_id": "x", "n": 1}'), "X": (4, '{"message_id": "X"}')}


def test_first_by_offset_with_a_hot_key(spark):
    hot = [(i, "hot", f"v{i}") for i in range(5000, 0, -1)]
    rows = spark.createDataFrame(hot + [(7, "cold", "c")], "msg_offset long, message_id string, v string")
    out = {r.message_id: (r.msg_offset, r.v) for r in keys.first_by_offset(rows, "message_id").collect()}
    assert out == {"hot": (1, "v1"), "cold": (7, "c")}
    plan = keys.first_by_offset(rows, "message_id")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan  # aggregated before the shuffle


def test_unique_message_id_matches_brute_force(spark, data_dir):
    apply_json_settings(spark)
    folder = data_dir / "odd"
    records = spark.read.parquet(str(folder / "reading_messages.parquet"))
    stored = spark.read.schema(STORED_READING).parquet(str(folder / "stored_readings.parquet"))
    chosen = keys.unique_message_id(readings.cast_storage_types(readings.decode_readings(records)), stored)
    got = {r.message_id: r.msg_offset for r in chosen.collect()}
    held = {r.message_id for r in stored.select("message_id").collect()}
    want = {}
    for r in records.collect():
        reason, values = brute.decode(r.msg_value)
        if reason is None and values["message_id"] not in held:
            prev = want.get(values["message_id"])
            want[values["message_id"]] = r.msg_offset if prev is None else min(prev, r.msg_offset)
    assert got == want


def test_table_loads_replay_and_split(spark, data_dir, scratch):
    """Inserting twice changes nothing; two batches in offset order equal one."""
    apply_json_settings(spark)
    folder = data_dir / "odd"
    records = spark.read.parquet(str(folder / "reading_messages.parquet"))
    stored = spark.read.schema(STORED_READING).parquet(str(folder / "stored_readings.parquet"))
    storable = readings.cast_storage_types(readings.decode_readings(records))

    one = f"{scratch}/one"
    readings_table.create_readings_folder(spark, one, stored)
    readings_table.insert_new_readings(storable, one, "all")
    first = sorted(readings_table.read_readings_folder(spark, one).collect())
    readings_table.insert_new_readings(storable, one, "all")
    readings_table.insert_new_readings(storable, one, "again")
    assert sorted(readings_table.read_readings_folder(spark, one).collect()) == first

    two = f"{scratch}/two"
    readings_table.create_readings_folder(spark, two, stored)
    readings_table.insert_new_readings(storable.where(F.col("msg_offset") < 5000), two, "b0")
    readings_table.insert_new_readings(storable.where(F.col("msg_offset") >= 5000), two, "b1")
    assert sorted(readings_table.read_readings_folder(spark, two).collect()) == first
    ids = [r.message_id for r in readings_table.read_readings_folder(spark, two).collect()]
    assert len(ids) == len(set(ids))


def test_plain_append_refuses_a_held_id(spark, data_dir, scratch):
    folder = data_dir / "sf0.001"
    stored = spark.read.schema(STORED_READING).parquet(str(folder / "stored_readings.parquet"))
    table = f"{scratch}/t"
    readings_table.create_readings_folder(spark, table, stored)
    try:
        readings_table.append_readings(stored.limit(1), table, "again")
    except readings_table.DuplicateKeyError:
        pass
    else:
        raise AssertionError("a held id was appended")
    assert readings_table.read_readings_folder(spark, table).count() == stored.count()


def test_messages_are_parsed_once_for_a_filtered_member(spark):
    rows = _records(spark, [(1, A), (2, '{"message_id": 7}'), (3, "junk"), (4, None)])
    values = json_doc.with_text_member(rows, "msg_value", "message_id", "id").where("id is not null")
    assert [(r.msg_offset, r.id) for r in values.collect()] == [(1, "a")]
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") <= 3  # strictly, leniently, and for a stray bracket
