"""From readings-topic records to typed readings, rejected records and stored rows.

`decode_readings` does all of the per-record work in one projection: it parses the
message once, checks the keys and types, validates the date and applies the table's
constraints, then names the first rule a record breaks in a `reason` column (null
when the record may be stored). The other functions select from that result, so a
batch that feeds several outputs is decoded only once.

Rules, first failure wins:

1. ``malformed_json`` - no text, or not exactly one JSON object.
2. ``missing_key`` - one of the fifteen wire keys is absent (case matters).
3. ``bad_type`` - a non-null value of the wrong JSON type: text for message_id,
   date, time and city; numbers for coordinates and pollutants; an integer that
   fits 32 bits, written without fraction or exponent, for aqi.
4. ``bad_date`` - date null, or not a real yyyy-M-d date.
5. ``null_value`` - any of the fifteen values is null.
6. ``too_long`` - message_id, date, time or city over 255 characters.

Records failing rules 1 to 4 cannot be decoded; those failing 5 or 6 decode (and may
still alert) but cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow.functions import json_doc
from aqflow.functions.dates import normalize_date
from aqflow.operators.keys import position
from aqflow.schemas import (
    DECODE_REASONS,
    INTEGER_FIELDS,
    MAX_TEXT_LENGTH,
    NUMBER_FIELDS,
    PARSED_READING,
    READING_FIELDS,
    STRING_FIELDS,
    WIRE_KEY_OF,
    WIRE_KEYS,
)

# Expected JSON kind of each field's value (see json_doc.kind).
_EXPECTED_KINDS = {
    **{f: ("string",) for f in STRING_FIELDS},
    **{f: ("integer", "number", "nonfinite") for f in NUMBER_FIELDS},
    **{f: ("integer",) for f in INTEGER_FIELDS},
}


def _value_of(field: str, value: Column, value_kind: Column) -> Column:
    if field in STRING_FIELDS:
        return json_doc.as_string(value)
    if field in INTEGER_FIELDS:
        return json_doc.as_int(value)
    return json_doc.as_double(value, value_kind)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, failed in checks:
        out = (F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason)))
    return out


# A reading's members under their wire keys.
_WIRE_READING = T.StructType([T.StructField(WIRE_KEY_OF.get(f.name, f.name), f.dataType) for f in PARSED_READING])


def _with_faultless(records: DataFrame, value_col: str) -> DataFrame:
    """Add `_good`: the decoded message if a single typed pass shows that it breaks no rule.

    Null for all others, whose first broken rule, if any, takes a closer look.
    """
    read = records.select("*", json_doc.flat_object(F.col(value_col), _WIRE_READING).alias("_read"))
    values = {f: F.col("_read").getField(WIRE_KEY_OF.get(f, f)) for f in READING_FIELDS}
    dated = read.select("*", normalize_date(values["date"]).alias("_date"))
    values["date"] = F.col("_date")
    good = F.col("_read").isNotNull() & F.col("_read").getField("_broken").isNull()
    for f in READING_FIELDS:
        good = good & values[f].isNotNull()
    for f in STRING_FIELDS:
        good = good & (F.char_length(values[f]) <= MAX_TEXT_LENGTH)
    reading = F.struct(F.lit(None).cast("string").alias("reason"), *[values[f].alias(f) for f in READING_FIELDS])
    return dated.select(*records.columns, F.when(good, reading).alias("_good"))


def _examined(doc: Column) -> Column:
    """The reason and the fields of a parsed message (see `json_object`), taken apart value by value."""

    def each(of) -> Column:
        return F.struct(*[of(f).alias(f) for f in READING_FIELDS])

    def typed(members: Column) -> Column:
        def member(f: str) -> Column:
            return members.getField(WIRE_KEY_OF.get(f, f))

        def valued(kinds: Column) -> Column:
            def value(f: str) -> Column:
                kind = kinds.getField(f)
                found = F.when(kind.isin(*_EXPECTED_KINDS[f]), _value_of(f, member(f), kind))
                return json_doc.bound(found, normalize_date) if f == "date" else found

            return json_doc.bound(each(value), lambda values: _judged(doc, kinds, values))

        schemas = each(lambda f: F.schema_of_variant(member(f)))
        kinds = json_doc.bound(schemas, lambda held: each(lambda f: json_doc.kind_of(held.getField(f), member(f))))
        return json_doc.bound(kinds, valued)

    return json_doc.bound(json_doc.members(doc, WIRE_KEYS), typed)


def _judged(doc: Column, kinds: Column, values: Column) -> Column:
    """The first rule that a message breaks, and its values."""
    missing = F.lit(False)
    bad_type = F.lit(False)
    any_null = F.lit(False)
    for f in READING_FIELDS:
        kind = kinds.getField(f)
        missing = missing | (kind == "absent")
        bad_type = bad_type | ~kind.isin("absent", "null", *_EXPECTED_KINDS[f])
        if f in INTEGER_FIELDS:
            bad_type = bad_type | ((kind == "integer") & values.getField(f).isNull())
        any_null = any_null | (kind == "null")
    too_long = F.lit(False)
    for f in STRING_FIELDS:
        too_long = too_long | (F.char_length(values.getField(f)) > MAX_TEXT_LENGTH)

    reason = _first_reason(
        [
            ("malformed_json", doc.isNull()),
            ("missing_key", missing),
            ("bad_type", bad_type),
            ("bad_date", values.getField("date").isNull()),
            ("null_value", any_null),
            ("too_long", too_long),
        ]
    )
    return F.struct(reason.alias("reason"), *[values.getField(f).alias(f) for f in READING_FIELDS])


def decode_readings(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add `reason` and the fifteen parsed reading fields to each topic record.

    Input columns are kept. Field values are those of the JSON text: strings
    unescaped and otherwise unchanged, numbers as 64-bit floats (NaN and infinities
    kept), aqi as an integer, date zero-padded and time copied unchecked. They are
    only meaningful when `reason` is null, ``null_value`` or ``too_long``.

    Most messages break no rule and are read in one typed pass; only the others are taken
    apart value by value. The decoded columns come out of a one-row
    generator: Catalyst pushes filters through projections by substituting their
    expressions, which here would re-parse the message once per use, but it
    never pushes a filter on generator output below the generator.
    """
    read = _with_faultless(records, value_col)
    decoded = F.coalesce("_good", json_doc.bound(json_doc.json_object(F.col(value_col)), _examined))
    return read.select(*records.columns, F.inline_outer(F.array(decoded)))


def readings_quarantine(decoded: DataFrame) -> DataFrame:
    """Records that cannot be stored: their position, reason, msg_value unchanged."""
    return decoded.where(F.col("reason").isNotNull()).select(*position(decoded), "reason", "msg_value")


def parse_readings(decoded: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Records that decode to a reading: their position and the fifteen parsed fields.

    Nulls and over-long strings pass; they only keep a reading out of the table. With
    `fail_on_error` the first other record that a task meets ends the job with an error
    that names its position and reason.
    """
    decodable = F.col("reason").isNull() | ~F.col("reason").isin(*DECODE_REASONS)
    if fail_on_error:
        place = [F.concat(F.lit(f"{c} "), F.col(c).cast("string")) for c in position(decoded)]
        error = F.concat_ws(", ", F.lit("a record is no reading"), *place, "reason")
        decodable = F.when(decodable, True).otherwise(F.raise_error(error).cast("boolean"))
    return decoded.where(decodable).select(*position(decoded), *READING_FIELDS)


def constraint_reason(readings: DataFrame) -> Column:
    """The readings table's verdict on a parsed reading (null: may be stored).

    ``null_value`` when any field is null (NaN is a value), else ``too_long`` when a
    text field exceeds 255 characters.
    """
    any_null = F.lit(False)
    for f in READING_FIELDS:
        any_null = any_null | F.col(f).isNull()
    too_long = F.lit(False)
    for f in STRING_FIELDS:
        too_long = too_long | (F.char_length(F.col(f)) > MAX_TEXT_LENGTH)
    return F.when(any_null, F.lit("null_value")).when(too_long, F.lit("too_long"))


def check_constraints(readings: DataFrame) -> DataFrame:
    """Position, message_id and the table's verdict for each parsed reading."""
    return readings.select(*position(readings), "message_id", constraint_reason(readings).alias("reason"))


def to_storage_types(readings: DataFrame) -> DataFrame:
    """Narrow parsed readings to the table's types: ten 32-bit floats, one integer.

    Doubles round to the nearest float (201.94 is stored as 201.94000244140625);
    NaN stays NaN. Columns other than the fifteen fields are kept in front.
    """
    others = [c for c in readings.columns if c not in READING_FIELDS]
    narrowed = [
        F.col(f).cast("float").alias(f) if f in NUMBER_FIELDS else F.col(f).cast("int").alias(f)
        if f in INTEGER_FIELDS else F.col(f)
        for f in READING_FIELDS
    ]
    return readings.select(*others, *narrowed)


def cast_storage_types(decoded: DataFrame) -> DataFrame:
    """Storable readings (every rule passed) in stored form, with their position."""
    valid = decoded.where(F.col("reason").isNull()).select(*position(decoded), *READING_FIELDS)
    return to_storage_types(valid)


def quarantine_summary(decoded: DataFrame) -> DataFrame:
    """Number of rejected records per reason (reasons that never occur are absent)."""
    return (
        decoded.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
