"""Toxicity of documents and their sentences, learned from document labels alone.

Multiple-instance learning: a document is toxic if one of its sentences is. A sentence's
probability is the logistic function of the summed weights of its words, and a document's
is the noisy-or of its sentences, 1 - prod(1 - p). Sentences without any known feature are
clean. Training fits the weights to document
labels through that formula, so the model learns which sentences offend without being told.

A word's weight is that of its features: the word and its beginnings, so that unseen
inflections count too. The model is fitted on a bounded sample of labelled rows; scoring
runs over whole texts in Spark tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # most labelled documents a model is fitted on
FEATURES = 50_000  # most features of a model
LEAST_DOCS = 3  # toxic documents of the sample that must have a feature
_SENTENCE = re.compile(r"[^.!?\n]+(?:[.!?]+(?!\s)[^.!?\n]+)*")
_WORD = re.compile(r"[^\W\d_]+")
_KNOWN_WORDS = 1 << 20  # most words whose weights a task keeps


def features(word: str) -> list[str]:
    """The word, marked by its end, and its beginnings of three to seven letters."""
    return [word + "$", *(word[:k] for k in range(3, min(len(word), 7) + 1))]


class ToxicityModel:
    """Feature weights and the log-odds of a sentence without any of them."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self._known = weights, bias, {}

    def word(self, word: str) -> float:
        weight = self._known.get(word)
        if weight is None:
            if len(self._known) >= _KNOWN_WORDS:
                self._known.clear()
            weight = self._known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of every sentence with a weighted word."""
        found = []
        for sentence in _SENTENCE.finditer(text):
            weights = [w for w in map(self.word, _WORD.findall(sentence[0].lower())) if w]
            if weights:
                found.append((sentence.start(), sentence.end(), float(_logistic(self.bias + sum(weights)))))
        return found


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model to docs (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    At most `sample` labels are used, those with the least hash; null labels and null ids
    are not. Without labels of both kinds the model calls everything clean.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    rows = rows.checkpoint()
    counts = rows.mapInArrow(_count_features, "feature string, toxic long, n long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    totals = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < totals[1] < totals[0]:
        return ToxicityModel({}, -30.0)
    rate = totals[1] / totals[0]
    telling = (F.col("toxic") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n"))
    best = counts.where(F.col("toxic") >= LEAST_DOCS).withColumn("telling", telling).where("telling > 3")
    names = [r["feature"] for r in best.orderBy(F.desc("telling"), "feature").limit(FEATURES).select("feature").collect()]
    number = {name: i for i, name in enumerate(names)}
    bags = rows.mapInPandas(lambda frames: _bags(frames, number), "toxic int, sentence array<int>, feature array<int>")
    weights, bias = _fit(bags.toArrow().to_pandas(), len(names))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if w}, bias)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and how many toxic ones, have each feature."""
    for batch in batches:
        toxic, n = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            own = {f for word in set(_WORD.findall(text.lower())) for f in features(word)}
            n.update(own)
            if label:
                toxic.update(own)
        columns = [pa.array(n, pa.string()), pa.array([toxic[f] for f in n], pa.int64()), pa.array(n.values(), pa.int64())]
        yield pa.record_batch(columns, names=["feature", "toxic", "n"])


def _bags(frames: Iterator[pd.DataFrame], number: dict[str, int]) -> Iterator[pd.DataFrame]:
    """Per document: its label, and (sentence, feature) pairs."""
    for frame in frames:
        out = []
        for text, label in zip(frame["text"], frame["toxic"]):
            sentence, feature = [], []
            for i, part in enumerate(_SENTENCE.findall(text.lower())):
                own = [number[f] for word in _WORD.findall(part) for f in features(word) if f in number]
                sentence += [i] * len(own)
                feature += own
            out.append((label, sentence, feature))
        yield pd.DataFrame(out, columns=["toxic", "sentence", "feature"])


def _fit(bags: pd.DataFrame, n_features: int, rounds: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent (Adam) on the noisy-or log-likelihood."""
    toxic = bags["toxic"].to_numpy(float)
    lengths = bags["sentence"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(bags)), lengths)
    feature = np.concatenate([np.zeros(0, int), *bags["feature"]]).astype(int)
    inside = np.concatenate([np.zeros(0, int), *bags["sentence"]]).astype(int)
    key = doc * (int(inside.max(initial=0)) + 1) + inside
    _, first, sentence = np.unique(key, return_index=True, return_inverse=True)
    owner = doc[first]
    x = np.zeros(n_features + 1)
    x[:-1], x[-1] = 0.5, -3.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, rounds + 1):
        p = _logistic(x[-1] + np.bincount(sentence, x[feature], minlength=len(owner)))
        clean = np.bincount(owner, np.log1p(-p), minlength=len(bags))
        clean = np.minimum(clean, -1e-9)  # log-probability that no sentence is toxic
        # d(-log-likelihood)/d(clean), then through each sentence: d(clean)/d(score) = -p
        slope = np.where(toxic > 0, np.exp(clean) / -np.expm1(clean), -1.0)
        by_sentence = -slope[owner] * p
        gradient = np.append(np.bincount(feature, by_sentence[sentence], minlength=n_features), by_sentence.sum())
        gradient = gradient / len(bags) + penalty * np.append(x[:-1], 0.0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x[:-1], float(x[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs (which must have `text`) with a column toxicity: score and offending.

    score is the document's, from 0 to 1. offending lists start, end (places in the text)
    and score of the sentences that are toxic by themselves (0.5 or more). Null and empty
    texts score 0. All rows and other columns are kept; a column named toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            found = [own.sentences(text) if text else [] for text in texts]
            clean = [float(np.log1p(-np.array([p for *_, p in s])).sum()) if s else 0.0 for s in found]
            toxic = [[{"start": a, "end": b, "score": p} for a, b, p in s if p >= 0.5] for s in found]
            yield pd.DataFrame({"score": -np.expm1(clean), "offending": toxic})

    return docs.withColumn("toxicity", toxicity("text"))
