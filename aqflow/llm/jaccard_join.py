"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents link when their shingle sets (see `shingles`) have at least
SIMILARITY_PERCENT per cent of their union in common. Comparing all pairs is out of the
question, so candidates come from token-combination prefixes:

* All shingles stand in one fixed order: those of the rare class, then those of the
  frequent class, each by hash. Similar sets of n and m shingles differ in so few that a
  prefix of each must agree somewhere.
* Rare shingles are indexed one by one; 0.2 n of them may be missing from the other set,
  so one more than that is enough.
* Frequent shingles are indexed as combinations of two neighbours in the order. A
  missing shingle breaks two combinations and an extra one breaks one, so the prefix is
  extended to twice the remaining allowance plus two. A passage that many documents share
  then brings together only those that share most of their other shingles too.
* Shingles of long documents (LONG or more) count as frequent throughout: some single
  shingle is bound to be shared by unrelated long texts. Documents just above the limit
  are indexed both ways, so that none misses a partner just below it.

Which shingles are called frequent changes only the cost, never the result.

Every signature that several sets hold names its least set as a pivot, and all sets that
share a pivot meet in one cell, where their sets are rebuilt from the texts and compared
exactly. Cells have a bounded number of shingles. A larger group is cut into blocks, each
with a copy of the pivot. Sets that links connect to the pivot within their block are then
connected with each other too; only the others meet the rest of the group, block by block.
A large group of near copies thus costs about one comparison of each text. A cell returns
a spanning forest of its links, never all pairs, and connected components join the forests.
Documents with equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.components import connected_components
from aqflow.llm.joins import counted
from aqflow.llm.shingles import mix, shingle_sets
from aqflow.settings import checkpoint_root

SIMILARITY_PERCENT = 80
LONG = 100
FREQUENT = 50
FREQUENT_TABLE = 1 << 17  # most shingles in the table of frequent ones (1 MB)
FILTER_BITS = 1 << 26  # most bits in the filter of shared signatures (8 MB)
CELL_SHINGLES = 1_000_000
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles and component_id.

    component_id is the least id reachable over links, the row's own included. Rows with
    null text or without words have n_shingles 0 and stay alone. Rows with equal texts
    are in one component, also when they repeat an id; a null id counts as no id (a
    component with null ids only has a null component_id). Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    profile = texts.mapInArrow(_profile, f"doc_id {id_type}, n_shingles long, set_key binary, set long").checkpoint()
    sets = (
        profile.where("n_shingles > 0")
        .groupBy("set_key", "set", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    component = connected_components(_links(texts, _groups(texts, sets))).withColumnRenamed("node", "set_key")
    named = sets.join(component, "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("component", "set_key").alias("component")
    )
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_key", "component_id")
    return profile.join(by_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _set_key(own: np.ndarray) -> bytes:
    """128 bits that stand for a set, equal for equal sets. Candidates go by the first 64."""
    return np.array([own.sum(), mix(own ^ _PAIR).sum()], np.uint64).tobytes()


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(own), _set_key(own) if len(own) else None) for own in shingle_sets(batch["text"])]
        short = [key and int.from_bytes(key[:8], "little", signed=True) for _, key in sets]
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array([n for n, _ in sets], pa.int64()),
                pa.array([key for _, key in sets], pa.binary()),
                pa.array(short, pa.int64()),
            ],
            names=["doc_id", "n_shingles", "set_key", "set"],
        )


def _groups(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """pivot, set, doc_id and n_shingles: the sets that share a signature with others."""
    spark = texts.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_shingles(texts))
    layout = "signature long, set long"
    signatures = texts.select("text").mapInArrow(lambda b: _signatures(b, frequent.value, None), layout)
    shared = (
        signatures.groupBy("signature")
        .agg(F.min("set").alias("pivot"), F.max("set").alias("last"))
        .where("pivot < last")
        .select("signature", "pivot")
        .checkpoint()
    )
    bits = spark.sparkContext.broadcast(_bit_filter(shared))
    again = texts.select("text").mapInArrow(lambda b: _signatures(b, frequent.value, bits.value), layout)
    members = again.join(shared.hint("shuffle_hash"), "signature").select("pivot", "set").distinct()
    return members.join(sets.select("set", "doc_id", "n_shingles"), "set").checkpoint()


def _links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b): links between set keys that connect all sets which links connect."""
    sizes = members.groupBy("pivot").agg(F.sum("n_shingles").alias("size"))
    members = members.select("pivot", F.col("set").alias("member"), F.col("doc_id").alias("member_id"), "n_shingles")
    members = members.join(sizes, "pivot")
    links = _compared(texts, _place(members).hint("shuffle_hash")).checkpoint()
    apart = links.where("apart is not null").select(F.col("cell").alias("pivot"), F.col("apart").alias("member"))
    if not apart.isEmpty():
        links = links.union(_compared(texts, counted(_place_apart(members, apart))))
    return links.where("b is not null").select("a", "b")


def _compared(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """What `_compare` finds in every cell of `placed`.

    Only the texts of members go on, one copy of each: the one with the least id.
    """
    found = texts.alias("t").join(placed, F.col("t.doc_id").eqNullSafe(F.col("member_id")))
    return found.groupBy("cell", "i", "j").applyInArrow(_compare, "a binary, b binary, cell long, apart long")


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that most often occur in documents short enough to index them singly."""
    counts = (
        texts.select("text")
        .mapInArrow(_short_texts_shingles, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > FREQUENT)
        .orderBy(F.desc("n"), "shingle")
        .limit(FREQUENT_TABLE)
    )
    return np.sort(counts.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def _short_texts_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        short = batch.filter(pc.less(pc.binary_length(batch["text"]), 40 * LONG))
        own = {_set_key(s): s for s in shingle_sets(short["text"]) if 0 < len(s) <= LONG * 5 // 4}
        shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *own.values()]), return_counts=True)
        yield pa.record_batch([pa.array(shingles.view(np.int64)), pa.array(n)], names=["shingle", "n"])


def _signatures(
    batches: Iterator[pa.RecordBatch], frequent: np.ndarray, bits: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """The signatures of every distinct set of a batch; with `bits`, only those it may hold."""
    for batch in batches:
        found, keys, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], set()
        for own in shingle_sets(batch["text"]):
            key = _set_key(own)
            if not len(own) or key in seen:
                continue
            seen.add(key)
            signature = _prefix(own, frequent)
            if bits is not None:
                signature = signature[_in_filter(signature, bits)]
            found.append(signature)
            keys.append(np.repeat(np.frombuffer(key[:8], np.uint64), len(signature)))
        yield pa.record_batch(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (found, keys)], names=["signature", "set"]
        )


def _prefix(own: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of one set (sorted hashes), as the module's docstring describes."""
    n, out = len(own), []
    if 4 * n <= 5 * LONG:
        common = np.isin(own, frequent, assume_unique=True)
        rare = own[~common][: n // 5 + 1]
        out.append(rare)
        if 5 * len(rare) <= n:
            out.append(_pairs(own[common][: 2 * (n - 5 * len(rare)) // 5 + 2]))
    if n >= LONG:
        out.append(_pairs(own[: 2 * n // 5 + 2]) + _PAIR)
    return np.concatenate(out)


def _pairs(shingles: np.ndarray) -> np.ndarray:
    return mix(shingles[:-1] * _PAIR + shingles[1:])


def _bit_filter(shared: DataFrame) -> np.ndarray:
    """A bit for the hash of every shared signature, in words of 32; its size is bounded."""
    size = FILTER_BITS
    n = shared.count()
    while size > 1 << 16 and size >= 32 * n:
        size //= 2
    place = F.col("signature").bitwiseAND(F.lit(size - 1))
    bit = F.expr("shiftleft(1L, cast(signature & 31 as int))")
    words = shared.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return bits


def _in_filter(signatures: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = signatures & np.uint64(32 * len(bits) - 1)
    return (bits[(place >> np.uint64(5)).astype(np.int64)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 == 1


def _place(members: DataFrame) -> DataFrame:
    """Assign members to cells: small groups share one, large ones are cut into blocks.

    Block i of a large group is the cell (pivot, i, -1), and the pivot is in all of them.
    """
    cells = (members.agg(F.sum("n_shingles")).first()[0] or 0) // CELL_SHINGLES + 1
    small = members.where(F.col("size") <= CELL_SHINGLES).select(
        "member_id", "member", F.pmod(F.xxhash64("pivot"), F.lit(cells)).alias("cell"), F.lit(-1).alias("i"), F.lit(-1).alias("j")
    )
    blocks = _blocks("size", CELL_SHINGLES)
    own = F.when(F.col("member") == F.col("pivot"), _all(blocks)).otherwise(F.array(_block(blocks)))
    large = members.where(F.col("size") > CELL_SHINGLES).select(
        "member_id", "member", F.col("pivot").alias("cell"), F.explode(own).alias("i"), F.lit(-1).alias("j")
    )
    return small.distinct().union(large)


def _place_apart(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Cells in which the members `apart` (pivot, member) meet all members of their group.

    Block i of those apart and block j of the whole group meet in the cell (pivot, i, j).
    """
    apart = members.join(apart, ["pivot", "member"], "left_semi")
    sizes = apart.groupBy("pivot").agg(F.sum("n_shingles").alias("apart_size"))
    rows, columns = _blocks("apart_size", CELL_SHINGLES // 2), _blocks("size", CELL_SHINGLES // 2)
    place = ["member_id", "member", F.col("pivot").alias("cell")]
    group = members.join(sizes, "pivot").withColumn("i", F.explode(_all(rows))).select(*place, "i", _block(columns).alias("j"))
    apart = apart.join(sizes, "pivot").withColumn("j", F.explode(_all(columns))).select(*place, _block(rows).alias("i"), "j")
    return group.union(apart).distinct()


def _blocks(size: str, most: int) -> Column:
    return F.ceil(F.col(size) / most).cast("int")


def _all(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("member"), blocks).cast("int")


def _compare(table: pa.Table) -> pa.Table:
    """The links (a, b) among the texts of one cell, as a spanning forest.

    For a block of a large group, more rows name the members that stay apart from its pivot.
    """
    sets = {}
    for batch in table.select(["text", "member"]).to_batches():
        for own, member in zip(shingle_sets(batch["text"]), batch["member"].to_pylist()):
            key = _set_key(own)
            if int.from_bytes(key[:8], "little", signed=True) == member:  # an id may repeat with another text
                sets[key] = own
    keys = list(sets)
    links, component = _forest([sets[key] for key in keys])
    cell, i, j = (table[name][0].as_py() for name in ("cell", "i", "j"))
    apart = []
    if i >= 0 and j < 0:
        short = [int.from_bytes(key[:8], "little", signed=True) for key in keys]
        reached = {component[x] for x, member in enumerate(short) if member == cell}
        apart = [member for x, member in enumerate(short) if component[x] not in reached]
    none = [None] * len(apart)
    return pa.table(
        {
            "a": pa.array([keys[x] for x, _ in links] + none, pa.binary()),
            "b": pa.array([keys[y] for _, y in links] + none, pa.binary()),
            "cell": pa.array([cell] * (len(links) + len(apart)), pa.int64()),
            "apart": pa.array([None] * len(links) + apart, pa.int64()),
        }
    )


def _forest(sets: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Also returns a number for every set, equal for those that are connected.

    Overlaps are counted through an inverted list. Once a set has joined the component of
    the set with the most company it needs no row of its own: any link to a set outside is
    found from there. A large group of near copies thus costs little more than a few rows.
    """
    if len(sets) < 2:
        return [], list(range(len(sets)))
    size = np.array([len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    owner, shingle = owner[times[shingle] > 1], shingle[times[shingle] > 1]
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    times = np.where(times > 1, times, 0)
    start = np.cumsum(times) - times
    own = np.searchsorted(owner, np.arange(len(sets) + 1))
    company = np.bincount(owner, weights=times[shingle], minlength=len(sets))
    parent = np.arange(len(sets))
    links = []
    order = np.argsort(-company, kind="stable")
    for x in order.tolist():
        if x != order[0] and parent[x] == parent[order[0]]:
            continue
        mine = shingle[own[x] : own[x + 1]]
        if not len(mine):
            continue
        length = times[mine]
        at = np.repeat(start[mine] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        common = np.bincount(by_shingle[at], minlength=len(sets))
        similar = 100 * common >= SIMILARITY_PERCENT * (size[x] + size - common)
        for y in np.flatnonzero(similar & (parent != parent[x])).tolist():
            if parent[y] != parent[x]:
                links.append((x, y))
                parent[parent == parent[y]] = parent[x]
    return links, parent.tolist()
