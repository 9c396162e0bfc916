"""Record-at-a-time Python versions of the rules, used as test oracles.

They follow the written rules directly with Python's json module (which, like the
service, accepts bare NaN and Infinity and rejects trailing text), so they are slow
but easy to check by eye.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WIRE_KEYS = (
    "message_id", "date", "time", "lat", "lon", "city", "aqi", "carbon_monoxide",
    "nitrogen_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide",
    "fine_particles2.5", "coarse_particles10", "ammonia",
)
FIELDS = tuple(k.replace("2.5", "2_5") for k in WIRE_KEYS)
STRINGS = ("message_id", "date", "time", "city")
INTEGERS = ("aqi",)
NUMBERS = tuple(f for f in FIELDS if f not in STRINGS + INTEGERS)
DATE_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def loads_one(text):
    """The JSON value of text, or raise ValueError."""
    if text is None:
        raise ValueError("null")
    return json.loads(text)


def normalize_date(raw):
    if not isinstance(raw, str):
        return None
    m = DATE_RE.fullmatch(raw)
    if not m:
        return None
    try:
        d = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return f"{m.group(1)}-{d.month:02d}-{d.day:02d}"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(text):
    """(reason, fields dict or None) for one readings-topic message."""
    try:
        obj = loads_one(text)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    if any(k not in obj for k in WIRE_KEYS):
        return "missing_key", None
    vals = {f: obj[k] for f, k in zip(FIELDS, WIRE_KEYS)}
    for f, v in vals.items():
        if v is None:
            continue
        if f in STRINGS and not isinstance(v, str):
            return "bad_type", None
        if f in INTEGERS and not (_is_int(v) and -(2**31) <= v < 2**31):
            return "bad_type", None
        if f in NUMBERS and not _is_number(v):
            return "bad_type", None
    vals["date"] = normalize_date(vals["date"])
    if vals["date"] is None:
        return "bad_date", None
    for f in NUMBERS:
        if vals[f] is not None:
            vals[f] = float(vals[f])
    if any(v is None for v in vals.values()):
        return "null_value", vals
    if any(len(vals[f]) > 255 for f in STRINGS):
        return "too_long", vals
    return None, vals


COMPONENTS = (("co", "carbon_monoxide"), ("no", "nitrogen_monoxide"), ("no2", "nitrogen_dioxide"),
              ("o3", "ozone"), ("so2", "sulphur_dioxide"), ("pm2_5", "fine_particles2_5"),
              ("pm10", "coarse_particles10"), ("nh3", "ammonia"))


def flatten(body, known: bool):
    """(reason, reading fields or None) for one lookup response."""
    if not known:
        return "unknown_location", None
    try:
        obj = loads_one(body)
    except ValueError:
        return "bad_body", None
    coord = obj.get("coord") if isinstance(obj, dict) else None
    if not isinstance(coord, dict) or not all(_is_number(coord.get(k)) for k in ("lat", "lon")):
        return "bad_body", None
    items = obj.get("list")
    if not isinstance(items, list) or not items:
        return "empty_list", None
    first = items[0]
    main = first.get("main") if isinstance(first, dict) else None
    aqi = main.get("aqi") if isinstance(main, dict) else None
    comps = first.get("components") if isinstance(first, dict) else None
    if not (_is_int(aqi) and -(2**31) <= aqi < 2**31) or not isinstance(comps, dict):
        return "missing_field", None
    out = {"lat": float(coord["lat"]), "lon": float(coord["lon"]), "aqi": aqi}
    for key, field in COMPONENTS:
        if key not in comps or not (comps[key] is None or _is_number(comps[key])):
            return "missing_field", None
        out[field] = None if comps[key] is None else float(comps[key])
    return None, out


LOCATION_KEYS = ("station_id", "name", "lat", "lon", "country")


def location_row(text):
    """The accepted location values of one offered JSON row, or None if refused."""
    try:
        obj = loads_one(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(k not in LOCATION_KEYS for k in obj):
        return None
    sid = obj.get("station_id")
    if not (_is_int(sid) and -(2**63) <= sid < 2**63):
        return None
    for k in ("name", "country"):
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return None
    for k in ("lat", "lon"):
        if obj.get(k) is not None and not _is_number(obj[k]):
            return None
    vals = {k: obj.get(k) for k in LOCATION_KEYS}
    for k in ("lat", "lon"):
        if vals[k] is not None:
            vals[k] = float(vals[k])
    return vals


def same(a, b) -> bool:
    """Equality that treats two NaNs as equal."""
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b
