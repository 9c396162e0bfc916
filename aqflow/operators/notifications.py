"""From a flood of alerts to notifications: one when a city's alerts begin, then few."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.functions import json_doc
from aqflow.operators.alerts import alert_dedupe

QUIET_MINUTES = 60


def notifications(records: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """The alerts that notify, each with the number of alerts it stands for.

    `records` are those of the alerts topic; of repeated alerts the first counts. A city's
    first alert notifies, and later ones do once `quiet_minutes` have passed since the last
    that did. Alerts without a city in their text are one group. Output: message_id, city,
    notified_at and alerts (itself and the silent ones that follow).

    Whether an alert notifies depends on all before it, so each city's alerts pass through
    one task in order. The task reads them as a stream and keeps only the last notification.
    """
    alerts = json_doc.with_text_member(alert_dedupe(records, "published_at"), "value", "city", "city")
    in_order = ["city", "published_at", "msg_offset"]
    return (
        alerts.select(*in_order, "message_id")
        .repartition("city")
        .sortWithinPartitions(*in_order)
        .mapInArrow(lambda batches: _notify(batches, quiet_minutes * 60_000_000), "message_id string, city string, notified_at timestamp, alerts long")
    )


def _notify(batches: Iterator[pa.RecordBatch], quiet: int) -> Iterator[pa.RecordBatch]:
    last = None  # the notification that may still gather silent alerts: id, city, time, alerts
    for batch in batches:
        found = []
        times = batch["published_at"].cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_numpy()
        ids, at = batch["message_id"], 0
        for city, rows in groupby(batch["city"].to_pylist()):
            end = at + sum(1 for _ in rows)
            if last and last[1] != city:
                found.append(last)
                last = None
            while at < end:
                due = at if last is None else at + int(np.searchsorted(times[at:end], last[2] + quiet))
                if last:
                    last = (*last[:3], last[3] + due - at)
                if due < end:
                    if last:
                        found.append(last)
                    last, due = (ids[due].as_py(), city, int(times[due]), 1), due + 1
                at = due
        yield _rows(found)
    yield _rows([last] if last else [])


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    kinds = {"message_id": pa.string(), "city": pa.string(), "notified_at": pa.timestamp("us", "UTC"), "alerts": pa.int64()}
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))
