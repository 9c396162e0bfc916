"""Benchmark decontamination: find test passages in training documents and take them out.

The benchmark's windows of n normalised words are hashed into one table, which is
broadcast while its row count is small and joined by shuffle beyond that. Documents are
scanned twice. The first scan looks up only every few words: a window of n words covers an
aligned block of half its length, wherever it lies, so a document without such a block is
clean. In the others every window is looked up, and hits are verified on the words
themselves. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.joins import counted

WINDOW = 10
# Everything in ASCII that is not a letter or digit separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, A-Z lowered; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, _SEPARATORS), lambda word: word != "")


def _runs(listed: Column, length: int | Column, step: int = 1) -> Column:
    """(at, run) for runs of `length` words that start at every `step`-th word, from 0."""
    last = F.size(listed) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice(listed, at + 1, length).alias("run")))


def benchmark_windows(items: DataFrame, n: int = WINDOW) -> DataFrame:
    """run, length and item_ids: every distinct window of n words, and the items that have it.

    An item of fewer words is one window; an item without words has none.
    """
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    listed = listed.withColumn("length", F.least(F.size("words"), F.lit(n)))
    runs = listed.select("item_id", "length", F.explode(_runs(F.col("words"), F.col("length"))["run"]).alias("run"))
    return runs.groupBy("run", "length").agg(F.collect_set("item_id").alias("item_ids"))


def contamination(docs: DataFrame, items: DataFrame, n: int = WINDOW) -> DataFrame:
    """doc_id, n_words, hits and item_ids for every row of docs (doc_id, text).

    hits are the places (from 0, ascending) of the words that lie in any occurrence of a
    benchmark window; item_ids are the items with such windows. Both are empty for clean
    rows. Null and empty texts have no words. Rows that repeat an id are judged each by
    its own text. Other columns are ignored.
    """
    windows = counted(benchmark_windows(items, n))
    lengths = [row[0] for row in windows.select("length").distinct().collect()]  # n values at most
    listed = docs.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
    found = _hits(listed, windows, lengths)
    return (
        listed.select("doc_id", "version", F.size("words").alias("n_words"))
        .join(found.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("found")), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
            F.coalesce("item_ids", F.array().cast(found.schema["item_ids"].dataType)).alias("item_ids"),
        )
    )


def _hits(listed: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """doc_id, found (the text's hash), hits and item_ids of the rows with hits."""

    def all_of(kind) -> Column:
        return F.flatten(F.array(*[kind(length) for length in lengths]))

    def hashes(length: int, step: int, of: Column) -> Column:
        return F.transform(_runs(of, length, step), lambda r: F.xxhash64(r["run"]))

    if not lengths:
        return listed.limit(0).selectExpr("doc_id", "version as found", "array(0) as hits", "array(0L) as item_ids")
    blocks = sorted({(length + 1) // 2 for length in lengths})
    known = counted(
        windows.select(F.explode(F.flatten(F.array(*[hashes(b, 1, F.col("run")) for b in blocks]))).alias("block")).distinct()
    )
    seen = F.flatten(F.array(*[hashes(b, b, F.col("words")) for b in blocks]))
    suspects = listed.select("doc_id", "version", F.explode(seen).alias("block")).join(known, "block")
    suspects = counted(suspects.select(F.col("doc_id").alias("id"), F.col("version").alias("found")).distinct())
    texts = listed.join(suspects, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("found")), "left_semi")
    runs = texts.dropDuplicates(["doc_id", "version"]).select(
        "doc_id", F.col("version").alias("found"), F.inline(all_of(lambda length: _runs(F.col("words"), length)))
    )
    return (
        runs.join(windows, "run")
        .groupBy("doc_id", "found")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1))))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame, n: int = WINDOW) -> DataFrame:
    """The rows of docs that share no window with the benchmark, with all their columns."""
    windows = counted(benchmark_windows(items, n))
    lengths = [row[0] for row in windows.select("length").distinct().collect()]
    listed = docs.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
    found = counted(_hits(listed, windows, lengths).select(F.col("doc_id").alias("_id"), F.col("found").alias("_found")))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_found"))
    return docs.join(found, same, "left_anti")


def without_spans(text: Column, hits: Column) -> Column:
    """The text without the words at `hits` and the separators that follow them."""
    pieces = F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+" + _SEPARATORS[:-1] + "*"), F.lit(0))
    lead = F.regexp_extract(text, "^" + _SEPARATORS, 0)
    kept = F.filter(pieces, lambda piece, at: ~F.array_contains(hits, at))
    return F.when(F.size(hits) > 0, F.concat(lead, F.array_join(kept, ""))).otherwise(text)
