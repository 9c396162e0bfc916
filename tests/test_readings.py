"""Decoding readings-topic messages: the rules, their order, and the values."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

import brute
from aqflow.functions import json_doc
from aqflow.operators import alerts, readings
from aqflow.schemas import PARSED_READING, TOPIC_RECORD
from aqflow.settings import apply_json_settings

# An invented reading; every case below changes one thing in it.
BASE = {
    "message_id": "0123456789abcdef0123456789abcdef", "date": "2024-10-05", "time": "09:30",
    "lat": 12.5, "lon": -45.25, "city": "Sampleton", "aqi": 4, "carbon_monoxide": 201.94,
    "nitrogen_monoxide": 0.02, "nitrogen_dioxide": 18.5, "ozone": 68.66, "sulphur_dioxide": 3.1,
    "fine_particles2.5": 61.4, "coarse_particles10": 88.2, "ammonia": 1.7,
}


def _text(**changes) -> str:
    record = dict(BASE)
    for key, value in changes.items():
        if value is _DROP:
            record.pop(key)
        else:
            record[key] = value
    return json.dumps(record)


_DROP = object()
_BASE_TEXT = _text()

# (case, message text, expected reason, alerts)
CASES = [
    ("plain", _BASE_TEXT, None, 1),
    ("aqi on the threshold", _text(aqi=3), None, 0),
    ("aqi far above", _text(aqi=9), None, 1),
    ("date not zero-padded", _text(date="2024-1-5"), None, 1),
    ("impossible date", _text(date="2024-02-30"), "bad_date", 0),
    ("date with a time", _text(date="2024-10-05 10:00"), "bad_date", 0),
    ("year zero", _text(date="0000-01-01"), "bad_date", 0),
    ("leap day", _text(date="2028-2-29"), None, 1),
    ("null date", _text(date=None), "bad_date", 0),
    ("time out of range", _text(time="99:99"), None, 1),
    ("key removed", _text(ammonia=_DROP), "missing_key", 0),
    ("pollutant null", _text(ammonia=None), "null_value", 1),
    ("aqi null", _text(aqi=None), "null_value", 0),
    ("aqi as text", _text(aqi="4"), "bad_type", 0),
    ("aqi fractional", _text(aqi=3.5), "bad_type", 0),
    ("aqi written with fraction", _BASE_TEXT.replace('"aqi": 4', '"aqi": 4.0'), "bad_type", 0),
    ("aqi beyond 32 bits", _text(aqi=2**40), "bad_type", 0),
    ("integer pollutant", _text(nitrogen_monoxide=0), None, 1),
    ("number as city", _text(city=5), "bad_type", 0),
    ("text as pollutant", _text(ozone="68.66"), "bad_type", 0),
    ("boolean as pollutant", _text(ozone=True), "bad_type", 0),
    ("extra key", _text(note="x"), None, 1),
    ("PM2.5 key underscored", _BASE_TEXT.replace("fine_particles2.5", "fine_particles2_5"), "missing_key", 0),
    ("key in other case", _BASE_TEXT.replace('"ozone"', '"Ozone"'), "missing_key", 0),
    ("closing brace removed", _BASE_TEXT[:-1], "malformed_json", 0),
    ("single quotes", _BASE_TEXT.replace('"', "'"), "malformed_json", 0),
    ("city of 256 letters", _text(city="x" * 256), "too_long", 1),
    ("city of 255 letters", _text(city="x" * 255), None, 1),
    ("non-ASCII city", _text(city="São Paulo"), None, 1),
    ("text after the object", _BASE_TEXT + " trailing", "malformed_json", 0),
    ("second object", _BASE_TEXT + "\n{}", "malformed_json", 0),
    ("stray bracket after", _BASE_TEXT + "] [1]", "malformed_json", 0),
    ("white space around", "  \n" + _BASE_TEXT + " \t", None, 1),
    ("bare NaN", _BASE_TEXT.replace('"ozone": 68.66', '"ozone": NaN'), None, 1),
    ("bare infinity", _BASE_TEXT.replace('"ozone": 68.66', '"ozone": -Infinity'), None, 1),
    ("NaN as aqi", _BASE_TEXT.replace('"aqi": 4', '"aqi": NaN'), "bad_type", 0),
    ("repeated key, last wins", _BASE_TEXT.replace('"aqi": 4', '"aqi": 1, "aqi": 4'), None, 1),
    ("empty text", "", "malformed_json", 0),
    ("array", "[]", "malformed_json", 0),
    ("plain text", "Pollution Level High", "malformed_json", 0),
    ("no value", None, "malformed_json", 0),
]


@pytest.fixture(scope="module")
def decoded(spark):
    apply_json_settings(spark)
    rows = [(i, None, text) for i, (_, text, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    return {r.msg_offset: r for r in readings.decode_readings(records).collect()}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_rule(decoded, index):
    name, text, reason, _ = CASES[index]
    assert decoded[index].reason == reason, name
    assert brute.decode(text)[0] == reason, name


def test_alerts_follow_the_rules(spark, decoded):
    apply_json_settings(spark)
    records = spark.createDataFrame(
        [(i, None, text) for i, (_, text, _, _) in enumerate(CASES)], TOPIC_RECORD
    )
    parsed = readings.parse_readings(readings.decode_readings(records))
    fired = {r.msg_offset for r in alerts.threshold_filter(parsed).collect()}
    assert fired == {i for i, case in enumerate(CASES) if case[3]}


def test_values(decoded):
    plain = decoded[0]
    assert plain.fine_particles2_5 == 61.4 and plain.aqi == 4 and plain.city == "Sampleton"
    assert decoded[3].date == "2024-01-05"
    assert decoded[9].time == "99:99"
    nan = next(i for i, c in enumerate(CASES) if c[0] == "bare NaN")
    assert math.isnan(decoded[nan].ozone)
    inf = next(i for i, c in enumerate(CASES) if c[0] == "bare infinity")
    assert decoded[inf].ozone == float("-inf")
    assert decoded[next(i for i, c in enumerate(CASES) if c[0] == "non-ASCII city")].city == "São Paulo"


def test_storage_narrowing(spark, decoded):
    apply_json_settings(spark)
    records = spark.createDataFrame([(0, None, _BASE_TEXT)], TOPIC_RECORD)
    stored = readings.cast_storage_types(readings.decode_readings(records)).first()
    assert stored.carbon_monoxide == pytest.approx(201.94000244140625, abs=0)
    alert = alerts.alert_rows(readings.parse_readings(readings.decode_readings(records))).first()
    assert alert.carbon_monoxide == 201.94 and alert.message == "Pollution Level High"


def test_matches_record_at_a_time_rules(spark, data_dir):
    """Every message of the odd tables: same reason and values as the Python rules."""
    apply_json_settings(spark)
    records = spark.read.parquet(str(data_dir / "odd" / "reading_messages.parquet"))
    rows = readings.decode_readings(records).collect()
    assert len(rows) == records.count()
    for row in rows:
        reason, values = brute.decode(row.msg_value)
        assert row.reason == reason, row.msg_value
        if values is not None:
            for field, expected in values.items():
                assert brute.same(row[field], expected), (field, row.msg_value)


def test_summary_adds_up(spark, data_dir):
    apply_json_settings(spark)
    records = spark.read.parquet(str(data_dir / "odd" / "reading_messages.parquet"))
    decoded = readings.decode_readings(records)
    summary = {r.reason: r.rows for r in readings.quarantine_summary(decoded).collect()}
    assert sum(summary.values()) == readings.readings_quarantine(decoded).count()
    stored = readings.cast_storage_types(decoded).count()
    assert stored + sum(summary.values()) == records.count()


def test_decode_plan_stays_on_the_jvm(spark, data_dir):
    records = spark.read.parquet(str(data_dir / "sf0.001" / "reading_messages.parquet"))
    quarantined = readings.readings_quarantine(readings.decode_readings(records))
    plan = quarantined._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The filter on the reason stays above the decode, so the text is parsed once.
    optimized = quarantined._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("try_parse_json(concat([") <= 2
    assert len(optimized) < 40000


def test_offset_filter_reaches_the_scan(spark, data_dir):
    records = spark.read.parquet(str(data_dir / "sf0.001" / "reading_messages.parquet"))
    late = readings.decode_readings(records).where(F.col("msg_offset") > 100)
    assert "PushedFilters: [IsNotNull(msg_offset), GreaterThan(msg_offset,100)]" in (
        late._jdf.queryExecution().executedPlan().toString()
    )


def test_non_finite_rewriting_leaves_strings_alone(spark):
    """Made-up messages whose texts look like bare NaN, or like the rewriting's own mark."""
    apply_json_settings(spark)
    fields = dict.fromkeys(
        ("lat", "lon", "carbon_monoxide", "nitrogen_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide",
         "fine_particles2.5", "coarse_particles10", "ammonia"), 1.5
    ) | {"message_id": "m", "date": "2026-03-05", "time": "10:00", "aqi": 2}
    cities = ["Block [4],NaN,x", "a,NaN,b", '\u0000NaN', 'quote \\" ,NaN,', "plain"]
    texts = [json.dumps(fields | {"city": c, "ozone": o}) for c in cities for o in (1.5, float("nan"))]
    texts.append(json.dumps(fields | {"city": "x", "ozone": "\u0000NaN"}))
    texts.append(json.dumps(fields | {"city": "x", "date": "2026-03-05\n"}))
    rows = [(i, None, text) for i, text in enumerate(texts)]
    got = readings.decode_readings(spark.createDataFrame(rows, TOPIC_RECORD)).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == [None] * 10 + ["bad_type", "bad_date"]
    assert [r.city for r in got[:10]] == [c for c in cities for _ in (0, 1)]


def test_parsing_can_fail_on_the_first_bad_record(spark):
    apply_json_settings(spark)
    layout = "msg_offset long, msg_value string"
    good = readings.decode_readings(spark.createDataFrame([(1, _text()), (2, _text(city=None))], layout))
    assert readings.parse_readings(good, fail_on_error=True).count() == 2
    bad = readings.decode_readings(spark.createDataFrame([(1, _text()), (7, "{")], layout))
    with pytest.raises(Exception, match="msg_offset 7, malformed_json"):
        readings.parse_readings(bad, fail_on_error=True).collect()


def test_faultless_messages_need_one_typed_pass(spark, data_dir):
    """Few messages of a topic are left to be taken apart value by value."""
    apply_json_settings(spark)
    records = spark.read.parquet(str(data_dir / "sf0.01" / "reading_messages.parquet"))
    decoded = readings.decode_readings(records)
    assert "from_json" in decoded._jdf.queryExecution().optimizedPlan().toString()
    storable = decoded.where("reason is null")
    read = storable.select(json_doc.flat_object(F.col("msg_value"), PARSED_READING).alias("read"))
    assert read.where("read is null or read._broken is not null").count() < storable.count() / 50


def test_typed_pass_accepts_nothing_that_the_rules_refuse(spark):
    """Made-up messages that a looser JSON reader takes for readings, and odd but right ones."""
    apply_json_settings(spark)

    def ending(more: str) -> str:
        return _BASE_TEXT[:-1] + more

    texts = [
        ending(', "city": 5}'), ending(', "c\\u0069ty": 5}'), ending(', "city": NaN}'), ending(', "aqi": "x"}'), ending(', "aqi": null}'),
        ending(', "ozone": "NaN"}'), ending(', "ozone": ""}'), ending(', "city": {"a": 1}}'), ending(', "note": {"a": [1, "}"]}}'),
        ending(', "note": "} {"}'), ending(', "note": 01}'), ending(",}"), ending("}\x0b"), ending("}}"), ending(', "note": "a\tb"}'),
        ending(', "city": "a \\"b\\", \\\\"}'), ending(', "ozone": 1e3}'), ending(', "ozone": 12345678901234567890123}'), ending(', "date": "2024-2-9"}'),
    ]
    rows = readings.decode_readings(spark.createDataFrame(list(enumerate(texts)), "msg_offset long, msg_value string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        reason, values = brute.decode(row.msg_value)
        assert row.reason == reason, row.msg_value
        assert all(brute.same(row[field], expected) for field, expected in (values or {}).items()), row.msg_value
