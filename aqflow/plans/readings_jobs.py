"""Jobs over the readings topic, run on a folder of recorded tables.

Each function takes a Spark session and the folder holding the recorded tables
(`reading_messages`, `stored_readings`, `alert_messages`, ...) and returns a
DataFrame. Jobs that write (the readings table, the quarantine, the alerts topic)
do so under a fresh folder in the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.functions import json_doc
from aqflow.functions.dates import normalize_date as normalize_date_expr
from aqflow.operators import alerts as alert_ops
from aqflow.operators import keys
from aqflow.operators import readings as reading_ops
from aqflow.operators.index_estimate import estimate_index, measured_readings
from aqflow.operators.notifications import notifications
from aqflow.operators.plausibility import suspect_observations
from aqflow.plans.parallelism import spread
from aqflow.plans.staging import stage
from aqflow.schemas import ALERT, READING_FIELDS
from aqflow.settings import apply_json_settings, new_run_folder
from aqflow.sinks import readings_table
from aqflow.sinks.files import read_line_batches
from aqflow.sources.recorded import read_table

# Topic names shared with the producers and consumers of the service.
READINGS_TOPIC = "openWeather_pollution_data"
ALERTS_TOPIC = "high_pollution_data"

# SQL stating the alerts-topic filter's result (tables as views under their names).
DROP_NULL_MESSAGES_SQL = (
    "SELECT msg_offset, msg_value AS value FROM alert_messages WHERE msg_value IS NOT NULL"
)


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    apply_json_settings(spark)
    return reading_ops.decode_readings(spread(read_table(spark, folder, "reading_messages")))


def decode_alert_values(values: DataFrame) -> DataFrame:
    """Alert JSON text (`value`) back to the sixteen alert columns."""
    parsed = F.from_json("value", ALERT, {"allowNonNumericNumbers": "true"})
    return values.select(parsed.alias("a")).select("a.*")


# Decoding and validation -------------------------------------------------------


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record that cannot be stored, with the first rule it breaks.

    The rejected records are written to a quarantine table, which is returned.
    """
    run = new_run_folder(spark, "readings-quarantine")
    return stage(reading_ops.readings_quarantine(_decoded(spark, folder)), f"{run}/quarantine")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rejected topic records per rejection reason."""
    return reading_ops.quarantine_summary(_decoded(spark, folder))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded into the fifteen typed fields, with msg_offset.

    Records that do not decode are written to a quarantine table with their reason.
    """
    run = new_run_folder(spark, "parse-readings")
    decoded = stage(_decoded(spark, folder), f"{run}/decoded")
    undecodable = decoded.where(F.col("reason").isin(*reading_ops.DECODE_REASONS))
    stage(undecodable.select("msg_offset", "reason", "msg_value"), f"{run}/quarantine")
    return reading_ops.parse_readings(decoded)


def normalize_date(spark: SparkSession, folder: str) -> DataFrame:
    """The raw date text of each record holding an object with a text date, and
    the same date zero-padded (null when it is no real yyyy-M-d date)."""
    apply_json_settings(spark)
    records = read_table(spark, folder, "reading_messages").select("msg_offset", "msg_value")
    raw = json_doc.with_text_member(records, "msg_value", "date", "raw_date").where("raw_date is not null")
    return raw.select("msg_offset", "raw_date", normalize_date_expr(F.col("raw_date")).alias("date"))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table's verdict on each decoded reading (null: may be stored)."""
    return reading_ops.check_constraints(reading_ops.parse_readings(_decoded(spark, folder)))


def cast_storage_types(spark: SparkSession, folder: str) -> DataFrame:
    """Storable readings narrowed to the table's types, with msg_offset."""
    return reading_ops.cast_storage_types(_decoded(spark, folder))


# Alerts ------------------------------------------------------------------------


def threshold_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings whose aqi is above 3."""
    return alert_ops.threshold_filter(reading_ops.parse_readings(_decoded(spark, folder)))


def alert_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The alert JSON of each reading above the threshold, with msg_offset."""
    return alert_ops.alert_payload(reading_ops.parse_readings(_decoded(spark, folder)))


def alerts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert the readings topic archive should have raised, in one batch.

    The alerts are written as JSON lines to an alerts folder; the written alerts
    are returned decoded.
    """
    run = new_run_folder(spark, "alerts-backfill")
    payload = alert_ops.alert_payload(reading_ops.parse_readings(_decoded(spark, folder)))
    payload.select("value").write.mode("overwrite").text(f"{run}/alerts")
    return decode_alert_values(read_line_batches(spark, f"{run}/alerts"))


def drop_null_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts-topic records with a value, unparsed: msg_offset, value."""
    return alert_ops.drop_null_messages(read_table(spark, folder, "alert_messages"))


def alert_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per message id from the alerts topic, the earliest by offset."""
    apply_json_settings(spark)
    return alert_ops.alert_dedupe(read_table(spark, folder, "alert_messages"))


def alert_notify_job(spark: SparkSession, folder: str) -> DataFrame:
    """One notification when a city's alerts begin, then at most one an hour while they go on."""
    apply_json_settings(spark)
    return notifications(read_table(spark, folder, "alert_messages"))


def aqi_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """The index that each reading's pollutants suggest, next to the one it was delivered with."""
    apply_json_settings(spark)
    measured = measured_readings(spread(read_table(spark, folder, "reading_messages")))
    return estimate_index(stage(measured, f"{new_run_folder(spark, 'aqi-estimate')}/measured"))


# The readings table ----------------------------------------------------------------


def unique_message_id(spark: SparkSession, folder: str) -> DataFrame:
    """The readings to insert: one per message id the table does not hold yet."""
    storable = reading_ops.cast_storage_types(_decoded(spark, folder))
    return keys.unique_message_id(storable, read_table(spark, folder, "stored_readings"))


def _seeded_table(spark: SparkSession, folder: str, run: str) -> str:
    path = f"{run}/readings"
    readings_table.create_readings_folder(
        spark, path, read_table(spark, folder, "stored_readings")
    )
    return path


def merge_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the storable readings into the readings table, inserting new ids only."""
    run = new_run_folder(spark, "merge-readings")
    table = _seeded_table(spark, folder, run)
    storable = reading_ops.cast_storage_types(_decoded(spark, folder))
    readings_table.insert_new_readings(storable, table, "merge")
    return readings_table.read_readings_folder(spark, table)


def readings_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-load the whole readings topic archive into the readings table.

    Decodes every record once (staged), writes the rejected ones to the quarantine
    and merges the storable ones into the table by message_id, insert only.
    """
    run = new_run_folder(spark, "readings-backfill")
    table = _seeded_table(spark, folder, run)
    decoded = stage(_decoded(spark, folder), f"{run}/decoded")
    stage(reading_ops.readings_quarantine(decoded), f"{run}/quarantine")
    readings_table.insert_new_readings(reading_ops.cast_storage_types(decoded), table, "backfill")
    return readings_table.read_readings_folder(spark, table)


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations that a sensor is unlikely to have made, with what is wrong with them."""
    return suspect_observations(readings_backfill(spark, folder))


def jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Plain INSERT of the new readings into the readings table.

    The offline table stands in for the database: the append fails on an id the
    table already holds. `aqflow.sinks.readings_table.insert_into_database` is the
    database form (200-row statement batches, five retries).
    """
    run = new_run_folder(spark, "jdbc-append")
    table = _seeded_table(spark, folder, run)
    storable = reading_ops.cast_storage_types(_decoded(spark, folder))
    rows = keys.unique_message_id(storable, read_table(spark, folder, "stored_readings"))
    rows = stage(rows.select(*READING_FIELDS), f"{run}/new")  # checked twice, then written
    readings_table.append_readings(rows, table, "append")
    return readings_table.read_readings_folder(spark, table)

