"""Printing passing records, as the jobs' console output.

Rows are printed where they are processed, by the executors, one line each and
never truncated, so nothing is funnelled through the driver. In local mode the
executors share the driver's console.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_values(df: DataFrame, column: str = "value") -> None:
    """Print every row's `column` on the console."""

    def print_partition(rows) -> None:
        import sys

        for row in rows:
            sys.stdout.write(f"{row[0]}\n")
        sys.stdout.flush()

    df.select(column).foreachPartition(print_partition)
