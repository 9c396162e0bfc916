"""Readers for the recorded tables of the service, one Parquet table per name.

A table is one Parquet file or a folder of them.

A folder of recorded tables stands in for the live systems: the location table of
the warehouse, the responses of the lookup service, the two topics (one row per
record, in offset order), the relational readings table and a feed of new
location rows. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqflow import schemas

SCHEMAS = {
    "stations": schemas.LOCATION,
    "api_responses": schemas.LOOKUP_RESPONSE,
    "reading_messages": schemas.TOPIC_RECORD,
    "alert_messages": schemas.TOPIC_RECORD,
    "stored_readings": schemas.STORED_READING,
    "station_rows": schemas.LOCATION_FEED,
    "lookup_requests": schemas.LOOKUP_REQUEST,
}


def table_path(folder: str, name: str) -> str:
    """Where table `name` lives in a folder of recorded tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one recorded table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """The path under which a stream finds table `name`, be it one file or a folder of files.

    Spark's file stream takes a single file only where a pattern leads to it, so this is a
    pattern that fits nothing but the table.
    """
    return table_path(folder, name).removesuffix("t") + "[t]"


def stream_table(spark: SparkSession, folder: str, name: str, **options: str) -> DataFrame:
    """Streaming read of one recorded table, from the start."""
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(stream_path(folder, name))
