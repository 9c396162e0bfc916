"""The log of sent lookup requests: what each asked for, and what that tells of its location.

A logged query holds key=value pairs, form-encoded in UTF-8. Of a repeated key the first
pair counts. Everything is column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class Parameter(NamedTuple):
    """Whether a query has a parameter, and its value: null if absent or undecodable."""

    present: Column
    value: Column


def decode_form(encoded: Column) -> Column:
    """Form-encoded text decoded; null for a broken %XX or bytes that are no UTF-8."""
    pieces = F.split(F.translate(encoded, "+", " "), "%")
    # Every piece but the first starts with the two digits of a byte.
    digits = F.transform(
        pieces, lambda p, i: F.when(i == 0, F.hex(p)).otherwise(F.concat(F.substring(p, 1, 2), F.hex(F.substring(p, 3, 2**31 - 1))))
    )
    decoded = F.try_validate_utf8(F.unhex(F.array_join(digits, "")).cast("string"))
    return F.when(~encoded.rlike("%(?![0-9A-Fa-f]{2})"), decoded)


def text_parameter(query: Column, key: str) -> Parameter:
    pairs = F.filter(F.split(query, "&"), lambda pair: pair.startswith(f"{key}="))
    return Parameter(F.size(pairs) > 0, decode_form(F.substring(F.get(pairs, 0), len(key) + 2, 2**31 - 1)))


def number_parameter(query: Column, key: str) -> Parameter:
    """A decimal number, exponents allowed."""
    present, text = text_parameter(query, key)
    return Parameter(present, F.when(text.rlike(_DECIMAL), text.cast("double")))


def _sent(query: Column) -> dict[str, Parameter]:
    return {"lat": number_parameter(query, "lat"), "lon": number_parameter(query, "lon"), "name": text_parameter(query, "name")}


def lookup_replay(responses: DataFrame, requests: DataFrame, locations: DataFrame) -> DataFrame:
    """What each answered request had asked for, and whether it would ask the same today.

    unchanged compares lat, lon and name with the location table, null equal to null; it is
    false for a location that is gone. All is null where the request wasn't logged.
    """
    sent = requests.select(
        F.col("request_id").alias("response_id"),
        F.col("query_text").isNotNull().alias("logged"),
        *[parameter.value.alias(f"sent_{c}") for c, parameter in _sent(F.col("query_text")).items()],
    )
    same = F.col("known").isNotNull()
    for c in ("lat", "lon", "name"):
        same = same & F.col(c).eqNullSafe(F.col(f"sent_{c}"))
    known = locations.select("station_id", "lat", "lon", "name", F.lit(True).alias("known"))
    return (
        responses.select("response_id", "station_id")
        .join(sent, "response_id", "left")
        .join(known, "station_id", "left")
        .select(
            "response_id",
            *[F.col(f"sent_{c}").alias(c) for c in ("lat", "lon", "name")],
            F.when(F.col("logged"), same).alias("unchanged"),
        )
    )


def location_history(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The versions of each location: lat, lon, name, valid_from, valid_to and polls.

    A version is a run of polls that asked for the same values; valid_to is the next one's
    start, null for the last. A parameter that a request left out was null in the location.
    Requests with an undecodable parameter don't count, and of several in one poll only the
    last sent does.
    """
    parameters = _sent(F.col("query_text"))
    readable = F.col("query_text").isNotNull()
    for parameter in parameters.values():
        readable = readable & (~parameter.present | parameter.value.isNotNull())
    sent = requests.where(readable).select(
        F.col("request_id").alias("response_id"),
        F.struct("sent_at", "request_id", *[p.value.alias(c) for c, p in parameters.items()]).alias("sent"),
    )
    polls = responses.join(sent, "response_id").groupBy("station_id", "polled_at").agg(F.max("sent").alias("sent"))
    polls = polls.select("station_id", "polled_at", F.struct("sent.lat", "sent.lon", "sent.name").alias("place"))
    in_order = Window.partitionBy("station_id").orderBy("polled_at")
    before = F.lag("place").over(in_order)
    versions = (
        polls.withColumn("new", (~before.eqNullSafe(F.col("place"))).cast("long"))
        .withColumn("version", F.sum("new").over(in_order))
        .groupBy("station_id", "version", "place")
        .agg(F.min("polled_at").alias("valid_from"), F.count("*").alias("polls"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("version"))
    return versions.select("station_id", "place.*", "valid_from", valid_to.alias("valid_to"), "polls")
