"""The ingest job: location lookups -> flat, stamped, identified reading messages.

Every poll requests the current reading of each location. Live, a tick stream
fires one poll per interval; each micro-batch reloads the location table (rows
added since the last poll take part), looks every location up through
`aqflow.sources.lookup.http_lookup` and turns the responses into readings.
Offline, recorded responses replay the lookups, one micro-batch per batch of
recorded files.

Per batch: responses that cannot become a reading go to the response quarantine
with their reason (they stop nothing); the rest become readings that are
published as JSON messages on the readings topic and printed on the console.

Message ids are derived from the request (recorded: the response id; live: the
poll time and the location), never drawn at random, so a batch replayed from the
checkpoint republishes the same readings under the same ids.

Live answers are saved before they are used. A repeated batch finds them and does not
ask the service again, whatever had stopped it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqflow.functions.encoding import reading_message
from aqflow.operators.responses import decode_responses, ingest_readings, response_quarantine
from aqflow.sinks.console import print_values
from aqflow.sinks.files import batch_folder, write_batch_parquet
from aqflow.sinks.topics import TopicTarget


@dataclass
class IngestOutputs:
    """Where the ingest job writes.

    `readings` is the readings topic, `quarantine` receives unusable responses and
    `responses` (live polling) keeps every raw lookup answer. `fault` is called
    after each write (used to test recovery).
    """

    readings: TopicTarget
    quarantine: str | None = None
    responses: str | None = None
    console: bool = True
    fault: Callable[[str, int], None] | None = None

    def _after(self, stage: str, batch_id: int) -> None:
        if self.fault is not None:
            self.fault(stage, batch_id)


def process_responses(
    responses: DataFrame, locations: DataFrame, batch_id: int, out: IngestOutputs, identity: list[Column] | None = None
) -> None:
    """Turn one batch of lookup responses into published reading messages.

    `identity` makes up a reading's message id, by default the response id.
    """
    decoded = decode_responses(responses, locations).persist()
    try:
        if out.quarantine:
            write_batch_parquet(response_quarantine(decoded), out.quarantine, batch_id)
            out._after("quarantine", batch_id)
        messages = ingest_readings(decoded, identity).select(reading_message().alias("value"))
        out.readings.publish(messages, batch_id)
        out._after("readings", batch_id)
        if out.console:
            print_values(messages)
    finally:
        decoded.unpersist()


def start_recorded_ingest(
    responses: DataFrame,
    load_locations: Callable[[], DataFrame],
    out: IngestOutputs,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ingest over a stream of recorded responses (`api_responses` rows).

    `load_locations` is called for every batch, so the location table is read
    afresh each time.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        process_responses(df, load_locations(), batch_id, out)

    writer = responses.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def poll_ticks(spark, interval: str = "10 seconds") -> DataFrame:
    """One row per poll: the poll clock, fixed when the micro-batch is planned.

    The clock is recorded with the batch in the checkpoint, so a replayed poll
    keeps its time (and its readings their ids).
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return ticks.select(F.current_timestamp().alias("polled_at"))


def live_identity() -> list[Column]:
    """A live reading is known by its poll and its location."""
    return [F.unix_micros("polled_at"), F.col("station_id")]


def process_polls(
    polls: DataFrame,
    locations: DataFrame,
    lookup: Callable[[DataFrame], DataFrame],
    batch_id: int,
    out: IngestOutputs,
) -> None:
    """Look up the polls (polled_at, station_id) of one batch and publish the readings.

    Polls of locations that are gone ask nothing.
    """
    spark = polls.sparkSession
    requests = polls.join(locations.select("station_id", "lat", "lon", "name"), "station_id")
    if not out.responses:
        return process_responses(lookup(requests), locations, batch_id, out, live_identity())
    saved = batch_folder(spark, out.responses, batch_id)
    try:
        responses = spark.read.parquet(saved)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        write_batch_parquet(lookup(requests), out.responses, batch_id)
        responses = spark.read.parquet(saved)
    out._after("answers", batch_id)
    process_responses(responses, locations, batch_id, out, live_identity())


def start_live_ingest(
    polls: DataFrame,
    load_locations: Callable[[], DataFrame],
    lookup: Callable[[DataFrame], DataFrame],
    out: IngestOutputs,
    checkpoint: str,
    interval: str = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Look up every location of a stream of polls and publish the readings.

    `polls` holds polled_at and station_id; without station_id (see `poll_ticks`) a poll asks
    for every location. `lookup` takes requests (station_id, lat, lon, name, polled_at) and
    returns responses (response_id, station_id, polled_at, http_status, body); see
    `aqflow.sources.lookup.http_lookup`.
    """

    def batch(due: DataFrame, batch_id: int) -> None:
        locations = load_locations()
        if "station_id" not in due.columns:
            tick = due.first()
            if tick is None:
                return
            due = locations.select("station_id", F.lit(tick["polled_at"]).alias("polled_at"))
        process_polls(due, locations, lookup, batch_id, out)

    writer = polls.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
