"""Exact top-k search by inner product, over norm-sorted vectors.

Candidates are sorted into bands of descending length, and a band into slices of bounded
size. Every candidate goes to its one slice. Queries travel instead, as they are few: each
first meets some of the longest vectors, whose k-th best score is its threshold, and is then
sent only to bands whose longest vector times its own length reaches that threshold.

Inside a slice, candidates come by descending length, rotated so that their first coordinates
carry most of the variance (the eigenvectors of the sum of outer products over all vectors,
which is the SVD of the table). For each query:

* the length of the next candidates times the query's own bounds their scores, so the
  search ends once that falls below the threshold, which rises with every better score;
* the partial sum over the first coordinates plus the product of the residual lengths
  (Cauchy-Schwarz) bounds one score; only candidates whose bound reaches the threshold
  are scored exactly, in integers.

The best k of every slice are merged per query. Queries stream through a slice, so a task
holds one slice and one batch of queries, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqflow.settings import checkpoint_root

BANDS = 16  # bands of length
SLICE = 1 << 23  # most components expected in a slice (64 MB)
FIRST = 1 << 17  # most components in the vectors that give queries their first threshold
QUERIES = 1_024  # queries searched at a time
HEAD_SHARE = 0.8  # share of the squared length that the partial sums cover
_PAIRS = 1 << 16  # pairs scored at a time
_NO_SCORE = np.iinfo(np.int64).min


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, as longs; null where any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k best candidates of every query.

    vectors: vec_id (long) and vector (array of longs); is_query selects the queries by
    these columns. Every row is a candidate, save for queries of its own id. Equal scores
    go by the smaller vec_id. Rows with a null id or vector take no part and repeated rows
    count once; a shorter vector counts as padded with zeros. Scores must fit in a long.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null").distinct()
    vectors = vectors.withColumns({"asks": F.coalesce(is_query, F.lit(False)), "length": length}).checkpoint()

    edges = vectors.agg(F.percentile_approx("length", [i / BANDS for i in range(1, BANDS)])).first()[0] or [0.0]
    vectors = vectors.withColumn("band", F.size(F.filter(F.lit(edges), lambda edge: edge < F.col("length"))))
    bands = vectors.groupBy("band").agg(
        F.count("*").alias("n"), F.max("length").alias("longest"), F.max(F.size("vector")).alias("width")
    ).orderBy(F.desc("band")).collect()  # at most BANDS rows
    width = max((band["width"] for band in bands), default=0)
    room = max(1, min(sum(band["n"] for band in bands) // BANDS + 1, SLICE // max(width, 1)))
    slices = [-(-band["n"] // room) for band in bands]
    starts = np.cumsum([0, *slices]).tolist()

    longest = vectors.where(F.col("band") == (bands[0]["band"] if bands else 0)).select("vec_id", "vector")
    longest = pd.DataFrame(longest.take(max(k + 1, FIRST // max(width, 1))), columns=["vec_id", "vector"])
    shared = spark.sparkContext.broadcast((_rotation(vectors, width), longest))
    queries = vectors.where("asks").select("vec_id", "vector", "length").mapInPandas(
        lambda frames: _thresholds(frames, k, *shared.value), "vec_id long, vector array<long>, length double, least long"
    )

    place, reached = F.lit(0), F.array().cast("array<int>")
    for band, start, count in zip(bands, starts, slices):
        dealt = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int") + start
        place = F.when(F.col("band") == band["band"], dealt).otherwise(place)
        reach = F.col("length") * (band["longest"] * (1 + 1e-9)) + 1e-6 >= F.col("least")
        own = F.sequence(F.lit(start), F.lit(start + count - 1))
        reached = F.concat(reached, F.when(reach, own).otherwise(F.array().cast("array<int>")))
    candidates = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), F.lit(_NO_SCORE).alias("least"), place.alias("slice"))
    sent = queries.select("vec_id", "vector", F.lit(True).alias("asks"), "least", F.explode(reached).alias("slice"))
    best = (
        candidates.union(sent)
        .repartitionById(max(starts[-1], 1), F.col("slice"))
        .sortWithinPartitions("asks")
        .drop("slice")
        .mapInPandas(lambda frames: _search(frames, k, shared.value[0]), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal directions as columns, those that carry most squared length first."""

    def products(frames):
        total = np.zeros((width, width))
        for frame in frames:
            x = _matrix(frame["vector"], width).astype(float)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})

    sums = vectors.select("vector").mapInPandas(products, "i int, j int, x double")
    sums = sums.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()  # width * width rows
    total = np.zeros((width, width))
    total[sums["i"], sums["j"]] = sums["x"]
    size, directions = np.linalg.eigh(total)
    head = int(np.searchsorted(np.cumsum(size[::-1]), HEAD_SHARE * size.sum())) + 1
    return np.vstack([directions[:, ::-1], np.arange(width) < head]) if width else total


class _Slice:
    """Candidates by descending length, ready to be searched."""

    def __init__(self, candidates: pd.DataFrame, k: int, rotation: np.ndarray):
        self.k, self.directions, self.head = k, rotation[:-1], int(rotation[-1:].sum())
        ids, vectors = candidates["vec_id"].to_numpy(np.int64), _matrix(candidates["vector"], rotation.shape[1])
        # Of equal vectors only the k + 1 smallest ids can be among a query's best k.
        order = np.argsort(ids, kind="stable")
        copies = pd.Series([vectors[i].tobytes() for i in order], dtype=object)
        order = order[copies.groupby(copies).cumcount().to_numpy() <= k] if len(order) else order
        length = np.linalg.norm(vectors[order].astype(float), axis=1)
        by_length = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order][by_length], vectors[order][by_length], length[by_length]
        rotated = self.vectors @ self.directions
        self.start, self.rest = rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Query (its place), score and vec_id of the best k that reach `least`, which rises to the k-th best."""
        q = queries @ self.directions
        q_length, q_rest = np.linalg.norm(q, axis=1), np.linalg.norm(q[:, self.head :], axis=1)
        best = np.zeros((3, 0), np.int64)
        at, step = 0, 8 * self.k
        while at < len(self.ids):
            part = slice(at, at + step)
            slack = 1e-9 * q_length * self.length[at] + 1e-6
            active = np.flatnonzero(q_length * self.length[at] + slack >= least)
            if not len(active):
                break
            bound = q[active, : self.head] @ self.start[part].T + np.outer(q_rest[active], self.rest[part])
            reach = (bound + slack[active, None] >= least[active, None]) & (query_ids[active, None] != self.ids[part])
            rows, columns = np.nonzero(reach)
            for i in range(0, len(rows), _PAIRS):
                a, b = active[rows[i : i + _PAIRS]], columns[i : i + _PAIRS] + at
                scores = np.einsum("ij,ij->i", queries[a], self.vectors[b])
                kept = scores >= least[a]
                best = np.hstack([best, np.vstack([a, scores, self.ids[b]])[:, kept]])
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                least[best[0][rank == self.k - 1]] = best[1][rank == self.k - 1]
                best = best[:, rank < self.k]
            at, step = at + step, min(2 * step, 1_024)
        return best


def _thresholds(frames: Iterator[pd.DataFrame], k: int, rotation: np.ndarray, longest: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The queries with `least`, their k-th best score among some of the longest vectors."""
    first = _Slice(longest, k, rotation)
    for frame in frames:
        least = np.full(len(frame), _NO_SCORE)
        for at in range(0, len(frame), QUERIES):
            part = frame[at : at + QUERIES]
            first.best(part["vec_id"].to_numpy(np.int64), _matrix(part["vector"], rotation.shape[1]), least[at : at + QUERIES])
        yield frame.assign(least=least)


def _search(frames: Iterator[pd.DataFrame], k: int, rotation: np.ndarray) -> Iterator[pd.DataFrame]:
    """The best k candidates of one slice for each of its queries. All candidates come first."""
    candidates, ready = [], None
    for frame in frames:
        asks = frame["asks"].to_numpy(bool)
        candidates.append(frame.loc[~asks, ["vec_id", "vector"]])
        queries = frame[asks]
        for at in range(0, len(queries), QUERIES):
            if ready is None:
                ready = _Slice(pd.concat(candidates), k, rotation)
                candidates.clear()
            part = queries[at : at + QUERIES]
            ids, least = part["vec_id"].to_numpy(np.int64), part["least"].to_numpy(np.int64, copy=True)
            best = ready.best(ids, _matrix(part["vector"], rotation.shape[1]), least)
            yield pd.DataFrame({"query_id": ids[best[0]], "vec_id": best[2], "score": best[1]})
