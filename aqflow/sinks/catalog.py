"""Warehouse table operations: ensure a table exists, append rows, run SQL.

Failures raise. A query that cannot run, or a table that cannot be created, is an
error, never an empty result: an outage must not look like an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.operators.readings import constraint_reason
from aqflow.schemas import READING_FIELDS, READINGS_TABLE_COLUMNS


def readings_table_ddl(namespace: str, table: str, location: str | None = None) -> str:
    """CREATE TABLE IF NOT EXISTS statement of the readings table."""
    columns = ",\n  ".join(f"`{name}` {kind} NOT NULL" for name, kind in READINGS_TABLE_COLUMNS)
    where = f"\nLOCATION '{location}'" if location else ""
    return (
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` (\n  {columns}\n)\nUSING parquet{where}"
    )


def ensure_readings_table(
    spark: SparkSession, namespace: str, table: str, location: str | None = None
) -> DataFrame:
    """Create the namespace, then the readings table, each unless it exists.

    An existing table is left exactly as it is. Returns the table's columns:
    position (1-based), column_name, data_type (the catalog's type name).
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    spark.sql(readings_table_ddl(namespace, table, location))
    return describe_columns(spark, f"`{namespace}`.`{table}`")


def insert_readings(rows: DataFrame, table: str) -> None:
    """Append stored-form readings to a catalog table, all or none.

    A null or a text over 255 characters fails the insert. The catalog keeps no NOT NULL for
    Parquet tables, so the rule is applied to the rows on their way.
    """
    reason = constraint_reason(rows)
    broken = F.assert_true(reason.isNull(), F.concat(F.lit("a reading breaks the table's rule "), reason))
    rows.where(broken.isNull()).select(*READING_FIELDS).write.insertInto(table)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """position, column_name and data_type of each column of a catalog table."""
    described = spark.sql(f"DESCRIBE TABLE {table}").collect()
    rows = []
    for row in described:
        if not row["col_name"] or row["col_name"].startswith("#"):
            break
        rows.append((len(rows) + 1, row["col_name"], row["data_type"]))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def sql_extract(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run `query` over `tables` (registered as views under their names).

    Returns the query's rows as a distributed DataFrame; a failing query raises.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
