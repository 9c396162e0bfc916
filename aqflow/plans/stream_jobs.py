"""Streaming jobs run over a folder of recorded tables.

The recorded topic tables are read as streams from their earliest record, each
job keeps a checkpoint under a fresh run folder in the session's shared checkpoint
folder, and the function returns what the job wrote, read back. The `*_restart`
jobs stop the stream with a failure at chosen points and restart it from its
checkpoint until it completes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from aqflow.operators import summaries
from aqflow.plans.readings_jobs import ALERTS_TOPIC, READINGS_TOPIC, decode_alert_values
from aqflow.schemas import TOPIC_RECORD
from aqflow.settings import apply_json_settings, new_run_folder
from aqflow.sinks import readings_table
from aqflow.sinks.city_days import create_city_days, read_city_days
from aqflow.sinks.partitions import write_partitioned
from aqflow.sinks.topics import TopicTarget
from aqflow.sources.recorded import read_table, stream_path
from aqflow.sources.topics import TopicSource, read_topic_stream
from aqflow.streaming.monitor import start_alert_monitor
from aqflow.streaming.store_and_alert import StoreAndAlertOutputs, start_store_and_alert

# SQL stating what the sources and the monitor hand on (tables as views).
READINGS_SOURCE_SQL = "SELECT msg_offset, published_at, msg_value AS value FROM reading_messages"
ALERTS_SOURCE_SQL = "SELECT msg_offset, published_at, msg_value AS value FROM alert_messages"
ALERT_MONITOR_SQL = "SELECT msg_value AS value FROM alert_messages WHERE msg_value IS NOT NULL"


def recorded_topic(folder: str, table: str, topic: str) -> TopicSource:
    """A recorded topic table as a topic source."""
    return TopicSource(topic=topic, folder=stream_path(folder, table))


class InjectedFailure(RuntimeError):
    """A failure raised on purpose to exercise recovery."""


@dataclass
class FailOnce:
    """Raise once at each listed (stage, batch id) pair, then let the job pass."""

    points: tuple

    def __post_init__(self):
        self.pending = set(self.points)

    def __call__(self, stage: str, batch_id: int) -> None:
        if (stage, batch_id) in self.pending:
            self.pending.discard((stage, batch_id))
            raise InjectedFailure(f"stopped after {stage} of batch {batch_id}")


def run_until_done(start, max_restarts: int = 20) -> int:
    """Start a stream, restarting it from its checkpoint after an injected failure.

    `start` builds and starts the query. Any other failure is raised. Returns the
    number of restarts.
    """
    restarts = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return restarts
        except StreamingQueryException as err:
            if InjectedFailure.__name__ not in str(err):
                raise
            restarts += 1
            if restarts > max_restarts:
                raise


@dataclass
class StoreAndAlertRun:
    """Folders of one store-and-alert run."""

    run: str
    outputs: StoreAndAlertOutputs
    checkpoint: str


def run_store_and_alert(
    spark: SparkSession,
    folder: str,
    on_error: str = "quarantine",
    routes: bool = False,
    city_days: bool = False,
    fault=None,
    console: bool = True,
    source: TopicSource | None = None,
) -> StoreAndAlertRun:
    """Stream a readings topic (the recorded one) through the store-and-alert job.

    The readings table starts as the recorded `stored_readings`.
    """
    apply_json_settings(spark)
    run = new_run_folder(spark, "store-and-alert")
    table = f"{run}/readings"
    stored = read_table(spark, folder, "stored_readings")
    readings_table.create_readings_folder(spark, table, stored)
    if city_days:
        create_city_days(stored, f"{run}/city_days")
    out = StoreAndAlertOutputs(
        table=table,
        alerts=TopicTarget(ALERTS_TOPIC, folder=f"{run}/alerts"),
        quarantine=f"{run}/quarantine" if on_error == "quarantine" else None,
        routes=f"{run}/routes" if routes else None,
        city_days=f"{run}/city_days" if city_days else None,
        console=console,
        on_error=on_error,
        fault=fault,
    )
    checkpoint = f"{run}/checkpoint"
    source = source or recorded_topic(folder, "reading_messages", READINGS_TOPIC)

    def start():
        records = read_topic_stream(spark, source, checkpoint, start="earliest")
        return start_store_and_alert(records, out, checkpoint, available_now=True)

    if on_error == "fail":
        query = start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if out.failure is None:
                raise
    else:
        run_until_done(start)
    return StoreAndAlertRun(run, out, checkpoint)


def _published(spark: SparkSession, run: StoreAndAlertRun) -> DataFrame:
    records = spark.read.schema(TOPIC_RECORD).parquet(run.outputs.alerts.folder)
    return decode_alert_values(records.select(F.col("msg_value").alias("value")))


def store_and_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table after the job has streamed the whole readings topic."""
    run = run_store_and_alert(spark, folder)
    return readings_table.read_readings_folder(spark, run.outputs.table)


def published_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts the store-and-alert job publishes, decoded."""
    return _published(spark, run_store_and_alert(spark, folder))


def store_and_alert_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table after a run stopped between writes and restarted.

    The job fails once after the quarantine write, once between the table write
    and the alert publish and once after the publish, restarting from its
    checkpoint each time.
    """
    fault = FailOnce((("quarantine", 0), ("table", 0), ("alerts", 0)))
    run = run_store_and_alert(spark, folder, fault=fault)
    return readings_table.read_readings_folder(spark, run.outputs.table)


def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures of every city, kept up to date while the readings topic streams in.

    The job stops once after storing a batch and once after counting it, and goes on from
    its checkpoint.
    """
    fault = FailOnce((("table", 0), ("city_days", 0)))
    run = run_store_and_alert(spark, folder, city_days=True, fault=fault, console=False)
    return read_city_days(spark, run.outputs.city_days)


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each city's index rose above 3, how long it stayed there and how high it went."""
    return summaries.pollution_episodes(store_and_alert_job(spark, folder))


def store_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """The strict mode: the offset and reason of the record that stopped the job.

    Empty when every record can be stored.
    """
    run = run_store_and_alert(spark, folder, on_error="fail")
    rows = [run.outputs.failure] if run.outputs.failure else []
    return spark.createDataFrame(rows, "msg_offset bigint, reason string")


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Where the store-and-alert job routed each readings-topic record."""
    run = run_store_and_alert(spark, folder, routes=True)
    return spark.read.parquet(run.outputs.routes).select("msg_offset", "reason", "stored", "alerted")


def _source_rows(spark: SparkSession, folder: str, table: str, topic: str, group: str) -> DataFrame:
    run = new_run_folder(spark, group)
    checkpoint = f"{run}/checkpoint"
    source = TopicSource(topic=topic, folder=stream_path(folder, table), consumer_group=group)
    records = read_topic_stream(spark, source, checkpoint, start="earliest")
    query = (
        records.writeStream.format("parquet")
        .option("path", f"{run}/records")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(TOPIC_RECORD).parquet(f"{run}/records").select(
        "msg_offset", "published_at", F.col("msg_value").alias("value")
    )


def readings_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every readings-topic record from the earliest offset, value as text."""
    return _source_rows(spark, folder, "reading_messages", READINGS_TOPIC, "readings-consumer")


def alerts_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every alerts-topic record from the earliest offset, under its own group."""
    return _source_rows(spark, folder, "alert_messages", ALERTS_TOPIC, "alerts-consumer")


def _run_monitor(spark: SparkSession, folder: str, fault_batches: int = 0) -> str:
    run = new_run_folder(spark, "alert-monitor")
    checkpoint = f"{run}/checkpoint"
    source = recorded_topic(folder, "alert_messages", ALERTS_TOPIC)
    fault = FailOnce(tuple(("shown", batch_id) for batch_id in range(fault_batches)))

    def start():
        records = read_topic_stream(spark, source, checkpoint, start="earliest")
        return start_alert_monitor(records, checkpoint, shown=f"{run}/shown", available_now=True, fault=fault)

    run_until_done(start)
    return run


def alert_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null alerts-topic message, shown unparsed as it arrives."""
    run = _run_monitor(spark, folder)
    return spark.read.parquet(f"{run}/shown").select("value")


def alert_monitor_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor's output over a run stopped and restarted from its checkpoint.

    A batch shown again replaces what it kept the first time, so every record is there as
    often as the topic holds it.
    """
    run = _run_monitor(spark, folder, fault_batches=1)
    return spark.read.parquet(f"{run}/shown").select("msg_offset", "value")


def alerts_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The messages the store-and-alert job published to the alerts topic.

    The run fails once right after publishing and restarts, so the topic shows
    at-least-once delivery: every alert is there, each as one unkeyed message.
    """
    run = run_store_and_alert(spark, folder, fault=FailOnce((("alerts", 0),)), console=False)
    records = spark.read.schema(TOPIC_RECORD).parquet(run.outputs.alerts.folder)
    return records.select(F.col("msg_value").alias("value"))


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """What the jobs print on the console: the alerts raised by the readings
    topic and every non-empty alerts-topic message, one line each.
    """
    from aqflow.sinks.console import print_values

    apply_json_settings(spark)
    from aqflow.operators import alerts as alert_ops
    from aqflow.operators import readings as reading_ops

    raised = alert_ops.alert_payload(
        reading_ops.parse_readings(reading_ops.decode_readings(read_table(spark, folder, "reading_messages")))
    ).select("value")
    monitored = alert_ops.drop_null_messages(read_table(spark, folder, "alert_messages")).select("value")
    run = new_run_folder(spark, "console")
    printed = raised.unionByName(monitored)
    printed.write.parquet(f"{run}/printed")
    lines = spark.read.parquet(f"{run}/printed")
    print_values(lines)
    return lines


def topic_repartition_job(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Spread the readings topic over several partitions and store its readings from there.

    Returns the new topic's records: partition, partition_offset, their old msg_offset,
    value, and whether the record's reading entered the readings table.
    """
    apply_json_settings(spark)
    topic = f"{new_run_folder(spark, 'topic-repartition')}/topic"
    write_partitioned(read_table(spark, folder, "reading_messages"), topic, partitions)
    source = TopicSource(READINGS_TOPIC, folder=f"{topic}/records", partitioned=True)
    run = run_store_and_alert(spark, folder, routes=True, fault=FailOnce((("table", 0),)), console=False, source=source)
    stored = spark.read.parquet(run.outputs.routes).select("msg_partition", "msg_offset", "stored")
    return (
        spark.read.parquet(f"{topic}/records")
        .join(stored, ["msg_partition", "msg_offset"])
        .select(
            F.col("msg_partition").alias("partition"),
            F.col("msg_offset").alias("partition_offset"),
            F.col("old_offset").alias("msg_offset"),
            F.col("msg_value").alias("value"),
            "stored",
        )
    )
