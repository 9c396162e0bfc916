"""Spreading CPU-heavy row work over every core of the cluster.

A source can hand Spark fewer partitions than the cluster has cores: a topic with
one partition, or a small file with two row groups. Decoding JSON is CPU-bound, so
such input is first spread round-robin over the default parallelism. Input that
already has enough partitions is left alone: at scale, re-shuffling every raw
message would cost far more than it saves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """`df`, repartitioned round-robin when it has fewer partitions than cores."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
