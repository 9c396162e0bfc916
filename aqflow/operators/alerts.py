"""The alert branch and the alert consumer's steps.

Alerts are computed from decoded readings, never from rows newly stored, so a
replayed batch raises its alerts again instead of losing them. A reading alerts
when its aqi is non-null and strictly above the threshold; null pollutants and
over-long strings do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.functions import json_doc
from aqflow.functions.encoding import alert_message
from aqflow.operators.keys import first_by_offset, position
from aqflow.schemas import ALERT_MESSAGE, AQI_THRESHOLD, READING_FIELDS


def threshold_filter(readings: DataFrame, threshold: int = AQI_THRESHOLD) -> DataFrame:
    """Readings whose aqi is above `threshold` (strictly; no upper bound)."""
    return readings.where(F.col("aqi").isNotNull() & (F.col("aqi") > F.lit(threshold)))


def alert_rows(readings: DataFrame, threshold: int = AQI_THRESHOLD) -> DataFrame:
    """The alerts raised by parsed readings: the fifteen fields plus the message."""
    return threshold_filter(readings, threshold).select(
        *READING_FIELDS, F.lit(ALERT_MESSAGE).alias("message")
    )


def alert_payload(readings: DataFrame, threshold: int = AQI_THRESHOLD) -> DataFrame:
    """The position and the 16-key alert JSON of each reading above the threshold."""
    return threshold_filter(readings, threshold).select(
        *position(readings), alert_message().alias("value")
    )


def drop_null_messages(records: DataFrame) -> DataFrame:
    """Topic records with a value, passed on unparsed: their position and value."""
    return records.where(F.col("msg_value").isNotNull()).select(
        *position(records), F.col("msg_value").alias("value")
    )


def alert_dedupe(records: DataFrame, *kept: str) -> DataFrame:
    """One alert per message id, from its record with the lowest offset, with its columns `kept`.

    Only records holding one JSON object with a text `message_id` are considered.
    The selection aggregates per id with a map-side partial step, so an id repeated
    many times costs one row per partition in the shuffle.
    """
    values = records.select("msg_offset", F.col("msg_value").alias("value"), *kept)
    considered = json_doc.with_text_member(values, "value", "message_id", "message_id")
    return first_by_offset(considered, "message_id").select("msg_offset", "message_id", "value", *kept)
