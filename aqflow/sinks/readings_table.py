"""The relational readings table: insert-only writes keyed by message_id.

The table's primary key is message_id. Writes never update a row and never insert
an id twice.

Offline, the table is a Parquet folder partitioned by `load`: every write (one
micro-batch of one job, or one batch run) owns the partition named after it. To
insert, a load drops the ids held by every *other* partition (an anti-join on the
message_id column) and then replaces its own partition. Replaying a load after a
failure therefore rebuilds exactly the rows it inserted the first time: nothing is
inserted twice and nothing is lost, whether the failure hit before, during or after
the write.

`JdbcTarget` describes the same table in a relational database. There the index of the
primary key finds the ids already held, so what a load costs depends on its own rows and
not on the size of the table.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow.operators.keys import unique_message_id
from aqflow.schemas import READING_FIELDS, STORED_READING

# Partition column naming the load that inserted a row.
LOAD_COLUMN = "load"

_TABLE_SCHEMA = T.StructType(
    list(STORED_READING.fields) + [T.StructField(LOAD_COLUMN, T.StringType(), True)]
)


class DuplicateKeyError(RuntimeError):
    """A plain append met a message_id the readings table already holds."""


def _load_folder(path: str, load: str) -> str:
    return f"{path.rstrip('/')}/{LOAD_COLUMN}={load}"


def create_readings_folder(
    spark: SparkSession, path: str, initial: DataFrame | None = None, load: str = "initial"
) -> None:
    """Create the readings table at `path`, empty or holding `initial` as one load.

    Fails if that load already exists; an existing table is never replaced.
    """
    rows = initial if initial is not None else spark.createDataFrame([], STORED_READING)
    rows.select(*READING_FIELDS).write.mode("errorifexists").parquet(_load_folder(path, load))


def read_table_loads(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the readings table with the load that inserted it."""
    return spark.read.schema(_TABLE_SCHEMA).parquet(path)


def read_readings_folder(spark: SparkSession, path: str) -> DataFrame:
    """The readings table as it stands: the fifteen stored columns."""
    return read_table_loads(spark, path).select(*READING_FIELDS)


def new_readings(storable: DataFrame, path: str, load: str) -> DataFrame:
    """The rows load `load` inserts: one per message id not held by other loads.

    `storable` holds stored-form readings with msg_offset; among rows sharing an
    id the lowest msg_offset wins. The result keeps msg_offset.
    """
    spark = storable.sparkSession
    others = read_table_loads(spark, path).where(F.col(LOAD_COLUMN) != F.lit(load))
    return unique_message_id(storable, others)


def insert_new_readings(storable: DataFrame, path: str, load: str) -> None:
    """Insert each new message id of `storable` once, as load `load`.

    Safe to repeat with the same `load` and rows: the load's partition is rebuilt
    with the same content.
    """
    write_load(new_readings(storable, path, load), path, load)


def write_load(rows: DataFrame, path: str, load: str) -> None:
    """Make `rows` (see `new_readings`) the content of load `load`."""
    rows.select(*READING_FIELDS).write.mode("overwrite").parquet(_load_folder(path, load))


def loaded_rows(spark: SparkSession, path: str, load: str) -> DataFrame:
    """The rows inserted by one load."""
    return read_table_loads(spark, path).where(F.col(LOAD_COLUMN) == F.lit(load)).select(
        *READING_FIELDS
    )


def append_readings(rows: DataFrame, path: str, load: str) -> None:
    """Plain INSERT of stored-form rows; a message_id already held is an error.

    Nothing is written when any id is held by another load or repeated in `rows`.
    """
    spark = rows.sparkSession
    others = read_table_loads(spark, path).where(F.col(LOAD_COLUMN) != F.lit(load))
    clash = rows.select("message_id").join(others.select("message_id"), "message_id", "left_semi")
    repeated = rows.groupBy("message_id").count().where("count > 1")
    if not clash.isEmpty() or not repeated.isEmpty():
        raise DuplicateKeyError("the rows hold a message_id that is already stored or repeated")
    write_load(rows, path, load)


@dataclass(frozen=True)
class JdbcTarget:
    """A readings table in a PostgreSQL database whose primary key is message_id.

    `execute` runs one SQL statement and commits it, over a connection of the caller's
    own. Rows go out through Spark's JDBC writer in statement batches of `batch_size`;
    `connections` caps the number of partitions writing at once; a failed step is retried
    `max_retries` times. Credentials belong in `properties`, filled from a secret store by
    the caller.
    """

    url: str
    execute: Callable[[str], None]
    table: str = "air_pollution_data"
    driver: str = "org.postgresql.Driver"
    batch_size: int = 200
    max_retries: int = 5
    connections: int = 8
    backoff_seconds: float = 1.0
    properties: dict = field(default_factory=dict)

    def writer_options(self) -> dict:
        return {
            "url": self.url,
            "driver": self.driver,
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
            **self.properties,
        }

    def retried(self, step: Callable[[], None]) -> None:
        """Run a step that may be repeated, again after each failure."""
        for attempt in range(1, self.max_retries + 2):
            try:
                return step()
            except Exception:
                if attempt > self.max_retries:
                    raise
                time.sleep(self.backoff_seconds * attempt)


def insert_into_database(rows: DataFrame, target: JdbcTarget, load: str, skip_held: bool = True) -> None:
    """INSERT stored-form rows, one per message id, into a database table: all or none.

    The rows first go to a staging table of this load. Spark's writer replaces it on every
    try, so a try that failed half-way leaves nothing behind. One statement then inserts
    them. With `skip_held` it leaves out ids that the table holds, and a load can be
    repeated without harm. Without it such an id is the database's key error; that
    statement is never repeated, since a failed answer does not tell whether it committed.
    """
    staging = f"{target.table}_{hashlib.md5(load.encode()).hexdigest()[:16]}"
    columns = ", ".join(f'"{name}"' for name in READING_FIELDS)
    insert = f"INSERT INTO {target.table} ({columns}) SELECT {columns} FROM {staging}"
    target.retried(lambda: _write_staging(rows.select(*READING_FIELDS), target, staging))
    if skip_held:
        target.retried(lambda: target.execute(f"{insert} ON CONFLICT (message_id) DO NOTHING"))
    else:
        target.execute(insert)
    target.retried(lambda: target.execute(f"DROP TABLE IF EXISTS {staging}"))


def _write_staging(rows: DataFrame, target: JdbcTarget, staging: str) -> None:
    options = {**target.writer_options(), "dbtable": staging}
    rows.write.format("jdbc").options(**options).mode("overwrite").save()
