"""Join helper for tables that are usually, but not provably, small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aqflow.settings import new_run_folder


def counted(table: DataFrame) -> DataFrame:
    """The table, written and read again.

    Spark then knows its size in bytes: below `spark.sql.autoBroadcastJoinThreshold` it
    broadcasts the table to join it, and beyond that it shuffles both sides.
    """
    folder = new_run_folder(table.sparkSession, "joined")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
