"""Materializing an intermediate result once, in the shared checkpoint folder.

A batch job that feeds several outputs from one expensive step (decoding every
message, say) writes that step's result once and reads it back for each output.
The written table also cuts the lineage: a lost executor costs a re-read of the
staged files, not a re-run of the step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
