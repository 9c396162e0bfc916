"""JSON text of outgoing messages: readings for the readings topic, alerts.

`to_json` writes every field (nulls as null) in the declared key order. Jackson
writes non-finite doubles as the strings "NaN" and "Infinity"; for number fields
those are turned back into bare literals so the text decodes to the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqflow.schemas import ALERT_MESSAGE, NUMBER_FIELDS, READING_FIELDS, WIRE_KEY_OF

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _bare_nonfinite(text: Column, number_keys: list[str], fields: list[Column]) -> Column:
    keys = "|".join(k.replace(".", "\\.") for k in number_keys)
    pattern = '("(?:' + keys + ')":)"(NaN|Infinity|-Infinity)"'
    nonfinite = F.lit(False)
    for c in fields:
        nonfinite = nonfinite | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(nonfinite, F.regexp_replace(text, pattern, "$1$2")).otherwise(text)


def reading_message(prefix: str = "") -> Column:
    """A reading as the readings topic carries it: the fifteen wire keys."""
    cols = [F.col(prefix + f).alias(WIRE_KEY_OF.get(f, f)) for f in READING_FIELDS]
    text = F.to_json(F.struct(*cols), _JSON_OPTIONS)
    return _bare_nonfinite(
        text,
        [WIRE_KEY_OF.get(f, f) for f in NUMBER_FIELDS],
        [F.col(prefix + f) for f in NUMBER_FIELDS],
    )


def alert_message(prefix: str = "") -> Column:
    """An alert: the fifteen stored field names plus the constant message."""
    cols = [F.col(prefix + f) for f in READING_FIELDS] + [F.lit(ALERT_MESSAGE).alias("message")]
    text = F.to_json(F.struct(*cols), _JSON_OPTIONS)
    return _bare_nonfinite(text, list(NUMBER_FIELDS), [F.col(prefix + f) for f in NUMBER_FIELDS])
