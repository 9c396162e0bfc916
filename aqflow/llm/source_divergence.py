"""How far the sources of a corpus differ in what they talk about, language by language.

Comparing sources needs every term's count in every source, but most terms of a large
corpus are noise that a document or two hold. Those are kept out of the big shuffle by
iceberg refinement: the documents that hold each byte prefix of a term are counted, level
by level, and only terms below a prefix with enough documents go on to a longer prefix.
What is left after the last level are complete terms, whose documents are then counted
exactly. A level's prefixes come back to the tasks as a table of bits of bounded size; a bit
that two prefixes share lets a term through, never stops one.

A term's share in a source is in parts per billion, smoothed by one occurrence. Sources
diverge by the sum, over all kept terms, of the squared difference over the other's share.
All arithmetic is on integers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.llm.jaccard_join import _bit_filter, _in_filter
from aqflow.llm.shingles import mix
from aqflow.settings import checkpoint_root, new_run_folder

LEAST_DOCS = 3
TOP_TERMS = 200
PREFIX_BYTES = (8, 16)  # levels of refinement before complete terms, in steps of 8
_PIECE = 8 << 20  # bytes of text handled at a time; a longer text is handled alone
_BILLION = 10**9
# A-Z lowered; what is neither a letter nor outside ASCII becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank, for every source of every language.

    docs: text, lang and source; every row is a document, repeated ones too, and nulls count
    as ''. Terms are runs of letters, with A-Z lowered; a language keeps those in at least
    `least_docs` of its documents. Part `pair` holds the divergence from each other source of
    the language (0 without kept terms), part `term` the `top` terms by which the source stands
    out from its whole language. rank counts from 1 in each part, by value, then item.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    run = new_run_folder(spark, "source-divergence")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    rows.select("lang", "source").distinct().withColumn("no", number).write.parquet(f"{run}/sources")
    sources = spark.read.parquet(f"{run}/sources")
    _kept_terms(rows, sources, least_docs).write.parquet(f"{run}/terms")
    terms = spark.read.parquet(f"{run}/terms")
    _sizes(terms, sources).write.parquet(f"{run}/languages")
    sized = terms.join(spark.read.parquet(f"{run}/languages"), "lang")

    names = sources.select("lang", F.col("no").alias("other"), F.col("source").alias("item"))
    # Every pair starts at 0, so that languages without kept terms have theirs too.
    zeros = F.transform("sizes", lambda _: F.lit(0).cast("long"))
    start = spark.read.parquet(f"{run}/languages").select("lang", F.posexplode(zeros).alias("no", "zero"), zeros.alias("sums")).drop("zero")
    sums = sized.select("lang", "cells", "sizes").mapInArrow(_pair_sums, "lang string, no int, sums array<long>").union(start)
    pairs = (
        sums.select("lang", "no", F.posexplode("sums").alias("other", "value"))
        .where("no != other")
        .groupBy("lang", "no", "other")
        .agg(F.sum("value").alias("value"))
        .join(names, ["lang", "other"])
        .select("lang", "no", F.lit("pair").alias("part"), "item", "value")
    )
    standing_out = sized.mapInArrow(_standing_out, "lang string, no int, item string, value long")
    by_value = Window.partitionBy("lang", "no").orderBy(F.desc("value"), "item")
    standing_out = standing_out.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    found = pairs.withColumn("rank", F.row_number().over(by_value)).union(
        standing_out.select("lang", "no", F.lit("term"), "item", "value", "rank")
    )
    return found.join(sources, ["lang", "no"]).select("lang", "source", "part", "item", "value", "rank")


def _kept_terms(rows: DataFrame, sources: DataFrame, least_docs: int) -> DataFrame:
    """lang, term, n and cells (no, n): the frequent terms, with their count in each source."""
    spark, filters = rows.sparkSession, []
    for size in PREFIX_BYTES:
        known = list(filters)
        prefixes = rows.select("lang", "text").mapInArrow(lambda b: _prefixes(b, size, known), "signature long, docs long")
        prefixes = prefixes.groupBy("signature").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        filters.append((size, spark.sparkContext.broadcast(_bit_filter(prefixes.select("signature").checkpoint()))))
    counted = rows.mapInArrow(lambda b: _terms(b, filters), "lang string, source string, term string, n long, docs long")
    return (
        counted.join(sources, ["lang", "source"])
        .select("lang", "term", "no", "n", "docs")
        .repartition("lang", "term")  # serves both aggregates
        .groupBy("lang", "term", "no")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("no", "n")).alias("cells"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )


def _sizes(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Per language: its size, and sizes, those of its sources by number.

    A size is the number of occurrences of kept terms, plus the number of kept terms.
    """
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    counts = terms.select("lang", F.inline("cells")).groupBy("lang", "no").agg(F.sum("n").alias("n"))
    sized = sources.join(counts, ["lang", "no"], "left").join(kept, "lang", "left").na.fill(0, ["n", "kept"])
    sized = sized.groupBy("lang", "kept").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("no", "n"))).alias("own"))
    return sized.select(
        "lang", (F.col("n") + F.col("kept")).alias("size"), F.transform("own", lambda s: s["n"] + F.col("kept")).alias("sizes")
    )


class _Words(NamedTuple):
    """The words of some texts: their letters, and where each starts, its bytes and its text."""

    letters: bytes
    start: np.ndarray
    length: np.ndarray
    doc: np.ndarray


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + _PIECE, side="right")))
            yield batch.slice(at, end - at)
            at = end


def _words(texts: pa.Array) -> _Words:
    own = texts.cast(pa.binary()).to_pylist()
    letters = b" ".join([*own, b" " * 8]).translate(_LETTERS)
    edges = np.flatnonzero(np.diff(np.frombuffer(letters, np.uint8) != 32, prepend=False))
    start = edges[::2]
    doc = np.searchsorted(np.cumsum([len(text) + 1 for text in own]), start, side="right")
    return _Words(letters, start, edges[1::2] - start, doc)


def _prefix_keys(words: _Words, size: int, seeds: np.ndarray) -> np.ndarray:
    """A hash of each word's first `size` bytes and its language. Shorter words are complete."""
    eights = np.ndarray(len(words.letters) - 7, "<u8", words.letters, strides=(1,))
    keys = seeds[words.doc]
    for at in range(0, size, 8):
        left = np.clip(words.length - at, 0, 8)
        keys = mix(keys + (eights[np.minimum(words.start + at, len(eights) - 1)] & _FIRST_BYTES[left]))
    return keys


def _candidates(batch: pa.RecordBatch, filters: list) -> tuple[_Words, np.ndarray]:
    """The words whose prefixes pass all filters, and a seed for each text's language."""
    words = _words(batch["text"])
    seeds = np.array([zlib.crc32(lang.encode()) for lang in batch["lang"].to_pylist()], np.uint64)
    for size, bits in filters:
        keep = _in_filter(_prefix_keys(words, size, seeds), bits.value)
        words = _Words(words.letters, words.start[keep], words.length[keep], words.doc[keep])
    return words, seeds


def _tally(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key first stands, how often it stands, and in how many texts."""
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    first = np.flatnonzero(new)
    docs = np.add.reduceat((new | np.r_[True, doc[1:] != doc[:-1]]).astype(np.int64), first)
    return order[first], np.diff(np.r_[first, len(keys)]), docs


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, filters: list) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        words, seeds = _candidates(batch, filters)
        if len(words.start):
            keys = _prefix_keys(words, size, seeds)
            first, _, docs = _tally(keys, words.doc)
            yield pa.record_batch([pa.array(keys[first].view(np.int64)), pa.array(docs)], names=["signature", "docs"])


def _terms(batches: Iterator[pa.RecordBatch], filters: list) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        words, _ = _candidates(batch, filters)
        if not len(words.start):
            continue
        ends = np.cumsum(words.length)
        at = np.repeat(words.start - ends + words.length, words.length) + np.arange(ends[-1])
        letters = np.frombuffer(words.letters, np.uint8)[at]
        buffers = [None, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(letters)]
        terms = pa.Array.from_buffers(pa.large_string(), len(ends), buffers).dictionary_encode()
        sources, seen = batch.select(["lang", "source"]), {}
        of_doc = np.array([seen.setdefault(tuple(own.values()), len(seen)) for own in sources.to_pylist()])
        keys = terms.indices.to_numpy().astype(np.int64) * len(seen) + of_doc[words.doc]
        first, n, docs = _tally(keys, words.doc)
        own = sources.take(pa.array(words.doc[first]))
        names = terms.dictionary.take(terms.indices.take(pa.array(first))).cast(pa.string())
        yield pa.record_batch(
            [own["lang"], own["source"], names, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"]
        )


def _shares(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Smoothed shares in parts per billion, from 1; exact whatever the counts."""
    if n.size and n.max() >= 1 << 33:  # a billion times that needs more than 64 bits
        n, size = n.astype(object), size.astype(object)
    return (1 + _BILLION * (n + 1) // size).astype(np.int64)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, source number and count of every cell."""
    cells = batch["cells"].flatten()
    row = pc.list_parent_indices(batch["cells"]).to_numpy(zero_copy_only=False)
    return row, cells.field("no").to_numpy(zero_copy_only=False), cells.field("n").to_numpy(zero_copy_only=False)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source of a batch's terms, the summed divergence from every source."""
    for batch in batches:
        for lang, own in _by_language(batch):
            sizes = np.array(own["sizes"][0].as_py(), np.int64)
            step = max(1, (1 << 20) // len(sizes))
            for at in range(0, len(own), step):
                part = own.slice(at, step)
                row, no, n = _cells(part)
                counts = np.zeros((len(part), len(sizes)), np.int64)
                counts[row, no] = n
                shares = _shares(counts, np.broadcast_to(sizes, counts.shape))
                for source in range(len(sizes)):
                    apart = shares[:, source, None] - shares
                    sums = (apart * apart // shares).sum(axis=0)
                    yield pa.record_batch(
                        [pa.array([lang]), pa.array([source], pa.int32()), pa.array([sums], pa.list_(pa.int64()))],
                        names=["lang", "no", "sums"],
                    )


def _standing_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms that a source uses more than its language does, and by how much."""
    for batch in batches:
        for lang, own in _by_language(batch):
            row, no, n = _cells(own)
            whole = _shares(own["n"].to_numpy(), own["size"].to_numpy())[row]
            share = _shares(n, np.array(own["sizes"][0].as_py(), np.int64)[no])
            more = np.flatnonzero(share > whole)
            apart = share[more] - whole[more]
            yield pa.record_batch(
                [
                    pa.array([lang] * len(more), pa.string()),
                    pa.array(no[more], pa.int32()),
                    own["term"].take(pa.array(row[more])),
                    pa.array(apart * apart // whole[more]),
                ],
                names=["lang", "no", "item", "value"],
            )
