"""Estimating the air-quality index of a reading from its pollutants.

A linear model of the pollutants' logarithms and their squares, fitted to the readings that
have an index. Readings fall into folds by their id, and each fold is estimated by a model of
the others, so a reading's own index has no part in its estimate. Fitting takes only sums
over the readings; these are of whole numbers, so they come out the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.functions import json_doc
from aqflow.operators.keys import first_by_offset
from aqflow.schemas import COMPONENT_FIELDS, WIRE_KEY_OF

FOLDS = 5
LOWEST, MIDDLE, HIGHEST = 1, 3, 5
_UNIT = 1000  # features are kept in thousandths
_WIDTH = 2 * len(COMPONENT_FIELDS) + 1
_RIDGE = 1e-3


def measured_readings(records: DataFrame) -> DataFrame:
    """message_id, aqi and features of readings with all pollutants, one row per id.

    Other fields may be faulty: aqi is null unless it is a whole number from 1 to 5. Of
    records with one id that with the lowest offset counts.
    """
    keys = [WIRE_KEY_OF.get(field, field) for _, field in COMPONENT_FIELDS]
    parsed = json_doc.with_json_object(records.select("msg_offset", "msg_value"), "msg_value", "_doc")
    held = parsed.select("msg_offset", json_doc.members(F.col("_doc"), ("message_id", "aqi", *keys)).alias("held"))

    def when_kind(key: str, kinds: tuple[str, ...], value: Column) -> Column:
        return F.when(json_doc.kind(F.col("held").getField(key)).isin(*kinds), value)

    amounts = [when_kind(key, ("integer", "number"), json_doc.as_double(F.col("held").getField(key), F.lit("number"))) for key in keys]
    index = when_kind("aqi", ("integer",), json_doc.as_int(F.col("held").aqi))
    values = F.struct(
        when_kind("message_id", ("string",), json_doc.as_string(F.col("held").message_id)).alias("message_id"),
        F.when(index.between(LOWEST, HIGHEST), index).alias("aqi"),
        F.array(*amounts).alias("amounts"),
    )
    rows = held.select("msg_offset", F.inline(F.array(values)))
    finite = F.forall("amounts", lambda a: a.isNotNull() & (F.abs(a) < float("inf")))
    logs = F.transform("amounts", lambda a: F.round(F.log(F.greatest(a, F.lit(0.0)) + 0.1) * _UNIT).cast("long"))
    return first_by_offset(rows.where(finite), "message_id").select("message_id", "aqi", logs.alias("logs"))


def _features(logs: np.ndarray) -> np.ndarray:
    return np.hstack([logs, logs * logs // _UNIT, np.full((len(logs), 1), _UNIT)])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By fold, the summed products of all features with each other and with the index."""
    for batch in batches:
        x = _features(batch["logs"].flatten().to_numpy().reshape(len(batch), -1))
        both = np.hstack([x, (batch["aqi"].to_numpy() - MIDDLE).astype(np.int64)[:, None]])
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            own = folds == fold
            sums = (x[own].T @ both[own]).ravel()
            place = np.arange(len(sums), dtype=np.int32)
            yield pa.record_batch([pa.array(np.full(len(sums), fold, np.int32)), pa.array(place), pa.array(sums)], names=["fold", "place", "n"])


def estimate_index(measured: DataFrame) -> DataFrame:
    """message_id, aqi and estimated_aqi, from 1 to 5, for `measured_readings`.

    Without any index to learn from the estimate is 3. `measured` is read twice.
    """
    rows = measured.withColumn("fold", F.pmod(F.xxhash64("message_id"), F.lit(FOLDS)).cast("int"))
    sums = rows.where("aqi is not null").mapInArrow(_products, "fold int, place int, n long")
    sums = sums.groupBy("fold", "place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()  # 1,530 numbers
    by_fold = np.zeros((FOLDS, _WIDTH * (_WIDTH + 1)))
    for fold, place, n in sums:
        by_fold[fold, place] = float(n)
    models = []
    for fold in range(FOLDS):
        others = np.delete(by_fold, fold, axis=0).sum(axis=0).reshape(_WIDTH, _WIDTH + 1)
        square, target = others[:, :-1] / _UNIT**2, others[:, -1] / _UNIT
        models.append(np.linalg.solve(square + _RIDGE * np.eye(_WIDTH), target) / _UNIT)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(models)
        for batch in batches:
            x = _features(batch["logs"].flatten().to_numpy().reshape(len(batch), -1))
            found = MIDDLE + (x * weights[batch["fold"].to_numpy()]).sum(axis=1)
            columns = [batch["message_id"], batch["aqi"], pa.array(np.clip(found, LOWEST, HIGHEST))]
            yield pa.record_batch(columns, names=["message_id", "aqi", "estimated_aqi"])

    return rows.mapInArrow(estimate, "message_id string, aqi int, estimated_aqi double")
