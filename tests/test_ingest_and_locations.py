"""Lookup responses to readings, and the location table's operations."""

from __future__ import annotations

import json

import pytest

import brute
from aqflow.operators import readings
from aqflow.schemas import LOCATION, LOCATION_FEED, LOOKUP_RESPONSE, TOPIC_RECORD
from aqflow.sinks import catalog


def _tables(spark, data_dir, name):
    folder = data_dir / name
    resp = spark.read.schema(LOOKUP_RESPONSE).parquet(str(folder / "api_responses.parquet"))
    stations = spark.read.schema(LOCATION).parquet(str(folder / "stations.parquet"))
    return resp, stations


def test_ensure_table_twice_changes_nothing(spark, data_dir, scratch):
    stored = spark.read.parquet(str(data_dir / "sf0.001" / "stored_readings.parquet"))
    stored.write.parquet(f"{scratch}/t")
    first = catalog.ensure_readings_table(spark, "aq_test", "readings_t", f"{scratch}/t").collect()
    second = catalog.ensure_readings_table(spark, "aq_test", "readings_t", f"{scratch}/t").collect()
    assert first == second and [r.column_name for r in first][-1] == "ammonia"
    assert dict((r.column_name, r.data_type) for r in first)["city"] == "varchar(255)"
    assert spark.table("aq_test.readings_t").count() == stored.count()
