"""Folder outputs that a replayed batch rewrites instead of duplicating.

Each micro-batch writes into its own sub-folder, named by its streaming query and its
number, replacing it if it exists. A batch replayed after a failure therefore replaces
its own earlier, possibly partial, output, and reading the parent folder yields every
batch once. A query keeps its id in its checkpoint: a job started with a new checkpoint
adds to the folder and never replaces what earlier jobs wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """The batch's number, after the id of the streaming query that runs it, if one does."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{batch_id:012d}" if query else f"direct-{batch_id:012d}"


def batch_folder(spark: SparkSession, folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_name(spark, batch_id)}"


def write_batch_parquet(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write `df` as batch `batch_id` of a Parquet folder, replacing a previous try."""
    df.write.mode("overwrite").parquet(batch_folder(df.sparkSession, folder, batch_id))


def write_batch_lines(df: DataFrame, folder: str, batch_id: int, column: str = "value") -> None:
    """Write one text line per row (`column`) as batch `batch_id` of a folder."""
    df.select(column).write.mode("overwrite").text(batch_folder(df.sparkSession, folder, batch_id))


def read_parquet_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All batches of a Parquet folder (an absent folder reads as no rows)."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_line_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of a line folder, as `value` (an absent folder reads as no rows)."""
    try:
        return spark.read.text(folder).select("value")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "value string")
        raise
