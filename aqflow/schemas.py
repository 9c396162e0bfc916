"""Record layouts of the air-quality service and the constants that define them.

A reading travels as JSON text on the readings topic, is stored as a row of the
relational readings table and, when its air-quality index is high, is re-published
as an alert. The three forms share fifteen fields but differ in one key name
(the PM2.5 key is dotted on the wire) and in numeric width (the table stores
32-bit floats, alerts keep the parsed 64-bit values).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen reading fields in their stored order (stored and alert names).
READING_FIELDS = (
    "message_id",
    "date",
    "time",
    "lat",
    "lon",
    "city",
    "aqi",
    "carbon_monoxide",
    "nitrogen_monoxide",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
    "fine_particles2_5",
    "coarse_particles10",
    "ammonia",
)

# The one field whose key differs on the readings topic: stored name -> wire key.
WIRE_KEY_OF = {"fine_particles2_5": "fine_particles2.5"}

# Wire keys of a reading message, in the same order as READING_FIELDS.
WIRE_KEYS = tuple(WIRE_KEY_OF.get(f, f) for f in READING_FIELDS)

# Fields carried as text, as floating-point numbers and as an integer.
STRING_FIELDS = ("message_id", "date", "time", "city")
NUMBER_FIELDS = (
    "lat",
    "lon",
    "carbon_monoxide",
    "nitrogen_monoxide",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
    "fine_particles2_5",
    "coarse_particles10",
    "ammonia",
)
INTEGER_FIELDS = ("aqi",)

# Alerts fire when the air-quality index is strictly above this value.
AQI_THRESHOLD = 3

# Text every alert carries in its extra `message` key.
ALERT_MESSAGE = "Pollution Level High"

# The readings table declares its text columns as VARCHAR(255).
MAX_TEXT_LENGTH = 255

# Reasons a readings-topic record cannot be stored, in the order they are tested.
REJECT_REASONS = (
    "malformed_json",
    "missing_key",
    "bad_type",
    "bad_date",
    "null_value",
    "too_long",
)
# Reasons that also stop the alert branch (a reading must decode to alert).
DECODE_REASONS = REJECT_REASONS[:4]

# Keys of a lookup response's pollutant block, mapped to reading fields.
COMPONENT_FIELDS = (
    ("co", "carbon_monoxide"),
    ("no", "nitrogen_monoxide"),
    ("no2", "nitrogen_dioxide"),
    ("o3", "ozone"),
    ("so2", "sulphur_dioxide"),
    ("pm2_5", "fine_particles2_5"),
    ("pm10", "coarse_particles10"),
    ("nh3", "ammonia"),
)

# Reasons a lookup response cannot become a reading, in the order they are tested.
RESPONSE_REASONS = ("unknown_location", "bad_body", "empty_list", "missing_field")


def _reading_type(name: str, number_type: T.DataType) -> T.DataType:
    if name in STRING_FIELDS:
        return T.StringType()
    if name in INTEGER_FIELDS:
        return T.IntegerType()
    return number_type


# A decoded reading: 64-bit floats, as parsed from the topic.
PARSED_READING = T.StructType(
    [T.StructField(f, _reading_type(f, T.DoubleType()), True) for f in READING_FIELDS]
)

# A stored reading: the table narrows every number but aqi to a 32-bit float.
STORED_READING = T.StructType(
    [T.StructField(f, _reading_type(f, T.FloatType()), True) for f in READING_FIELDS]
)

# An alert: the parsed reading plus the constant message.
ALERT = T.StructType(
    list(PARSED_READING.fields) + [T.StructField("message", T.StringType(), True)]
)

# DDL of the relational readings table (column constraints included).
READINGS_TABLE_COLUMNS = (
    ("message_id", "VARCHAR(255)"),
    ("date", "VARCHAR(255)"),
    ("time", "VARCHAR(255)"),
    ("lat", "FLOAT"),
    ("lon", "FLOAT"),
    ("city", "VARCHAR(255)"),
    ("aqi", "INT"),
    ("carbon_monoxide", "FLOAT"),
    ("nitrogen_monoxide", "FLOAT"),
    ("nitrogen_dioxide", "FLOAT"),
    ("ozone", "FLOAT"),
    ("sulphur_dioxide", "FLOAT"),
    ("fine_particles2_5", "FLOAT"),
    ("coarse_particles10", "FLOAT"),
    ("ammonia", "FLOAT"),
)

# A topic record as every source hands it on: position, broker time, raw text.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("msg_value", T.StringType(), True),
    ]
)

# Where a record stands in its topic. A topic with one partition may leave the first out.
POSITION = ("msg_partition", "msg_offset")

# The location dimension.
LOCATION = T.StructType(
    [
        T.StructField("station_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("added_at", T.TimestampType(), True),
    ]
)

# One recorded request to the lookup service.
LOOKUP_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("station_id", T.LongType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# A JSON row offered for appending to the location table.
LOCATION_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("row_json", T.StringType(), True),
    ]
)

# One request sent to the lookup service, with its parameters as sent.
LOOKUP_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("query_text", T.StringType(), True),
    ]
)
