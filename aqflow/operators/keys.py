"""Key-based selection: one row per message id, and only ids not yet stored.

The readings table has message_id as its primary key. Within a batch the row with
the lowest topic offset wins (of equal ones in two partitions, the first partition's); against the table an anti-join drops ids it already
holds. Both steps are skew-safe: the per-id choice is an aggregate with partial
aggregation before the shuffle (not a window, which would send every row of a hot
id to one task), and the anti-join lets Spark pick broadcast or sort-merge from the
measured sizes of its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.schemas import POSITION


def position(records: DataFrame) -> list[str]:
    """The columns that tell where each record stands in its topic."""
    return [c for c in POSITION if c in records.columns]


def first_by_offset(rows: DataFrame, key: str, order: str = "msg_offset") -> DataFrame:
    """One row per `key`: the row with the smallest `order` (ties: smallest row).

    Rows with a null key are dropped. Columns keep their names and order.
    """
    rest = [c for c in rows.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in rows.columns])
    )


def new_ids_only(rows: DataFrame, table: DataFrame, key: str = "message_id") -> DataFrame:
    """Rows whose `key` the table does not hold (exact, case-sensitive match)."""
    return rows.join(table.select(key), on=key, how="left_anti")


def unique_message_id(storable: DataFrame, table: DataFrame) -> DataFrame:
    """The readings to insert: one per new message id, lowest msg_offset first.

    `storable` holds stored-form readings with msg_offset; `table` is the readings
    table as it stands. Columns are those of `storable`.
    """
    return new_ids_only(first_by_offset(storable, "message_id"), table).select(*storable.columns)
