"""Exact token counts of whole texts, in bounded memory for huge documents.

In texts of ordinary length, every distinct word (a run between ASCII white space) is
encoded once and its count reused. A huge text, whose words would fill the memory, is
encoded in overlapping chunks with offsets, and neighbouring chunks are spliced where both provably agree: at a single white
space character between two others, inside the overlap, that no token of either chunk
crosses, and after which both chunks give the same tokens up to the next such place. No
pattern, merge or normalisation of the tokenizer reaches over white space, so each side
counts as it would in the whole text. If an overlap has no such place it is doubled and
encoded again, up to the end of the text if need be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK = 1 << 16  # bytes or characters; longer texts count as huge
OVERLAP = 1 << 9
KNOWN_WORDS = 1 << 21  # most words whose counts a Python worker keeps
_GAP = re.compile(r"(?<=\S)\s(?=\S)")


@lru_cache
def _known_words(path: str) -> dict[str, int]:
    """Token counts by word, kept from task to task."""
    return {}


@lru_cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens), per row.

    tokenizer: path of a file of the tokenizers library that every executor can read, for
    a vocabulary whose words end at white space. No begin, end or other tokens are added;
    special strings inside a text are special tokens, as is the library's default. A null
    or empty text has no bytes and no tokens. Repeated rows are counted each; other
    columns are ignored.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _count(batches, tokenizer),
        f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_bytes long, n_tokens long",
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer, known = _tokenizer(path), _known_words(path)
    for batch in batches:
        texts = batch["text"].fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        huge = sizes > CHUNK
        counts = _by_word(tokenizer, pc.if_else(pa.array(huge), "", texts), known)
        for i in np.flatnonzero(huge):
            counts[i] = count_huge(tokenizer, texts[i].as_py())
        yield pa.record_batch([batch["doc_id"], pa.array(sizes), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])


def _by_word(tokenizer: Tokenizer, texts: pa.Array, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text, as the sum over its words. known: counts by word, added to."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [word for word in distinct if word not in known]
    for i in range(0, len(new), 4096):  # a call for many words costs far less than one for each
        part = new[i : i + 4096]
        until = np.cumsum([len(word) + 1 for word in part])
        places = _tokens(tokenizer, " ".join(part), 0, None)[:, 0]
        known.update(zip(part, np.diff(np.searchsorted(places, until), prepend=0).tolist()))
    each = np.array([known[word] for word in distinct], np.int64)[coded.indices.to_numpy()]
    until = np.cumsum(np.r_[0, each])
    return np.diff(until[np.cumsum(np.r_[0, pc.list_value_length(words).to_numpy(zero_copy_only=False)]).astype(np.int64)])


def count_huge(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, from overlapping chunks that are spliced where they agree."""
    total, since, end = 0, 0, min(chunk, len(text))  # tokens before `since` are counted
    left = _tokens(tokenizer, text, 0, end)
    while end < len(text):
        shared, splice = overlap, None
        while splice is None:
            begin = max(since, end - shared)
            stop = min(len(text), end + chunk)
            right = _tokens(tokenizer, text, begin, stop)
            splice = _common_boundary(text, left, right, begin, end)
            if splice is None:
                # Nowhere to splice: widen the overlap, on both sides of the chunk's end.
                shared *= 2
                end = min(len(text), end + shared)
                left = _tokens(tokenizer, text, since, end)
                if end == len(text):
                    return total + int((left[:, 0] >= since).sum())
        total += int(((left[:, 0] >= since) & (left[:, 0] < splice)).sum())
        left, since, end = right, splice, stop
    return total + int((left[:, 0] >= since).sum())


def _tokens(tokenizer: Tokenizer, text: str, start: int, end: int | None) -> np.ndarray:
    """Rows (start, end, id) for the tokens of text[start:end], by places in the whole text."""
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    places = np.fromiter(chain.from_iterable(encoded.offsets), np.int64).reshape(-1, 2) + start
    return np.column_stack([places, np.array(encoded.ids, np.int64)])


def _common_boundary(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """A stable place in text[begin:end] from which both encodings agree, or None."""
    gaps = [m.start() for m in _GAP.finditer(text, begin, end)]
    # What stands before the first gap and after the last may be cut, so it proves nothing.
    for splice, after in zip(gaps[:-1], gaps[1:]):
        one, other = (side[(side[:, 1] > splice) & (side[:, 0] < after)] for side in (left, right))
        if np.array_equal(one, other) and (one[:, 0] >= splice).all() and (one[:, 1] <= after + 1).all():
            return splice
    return None
