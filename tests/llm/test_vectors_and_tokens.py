"""Top-k search against all scores, and token counts against the tokenizer itself."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqflow.llm import token_counts, topk_search
from aqflow.llm.token_counts import count_huge, count_tokens
from aqflow.llm.topk_search import quantized, top_inner_products


def test_best_products_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SLICE", 60)  # ten vectors, so bands have several slices
    monkeypatch.setattr(topk_search, "FIRST", 120)
    monkeypatch.setattr(topk_search, "QUERIES", 10)
    draw = random.Random(3)
    vectors = {i: [draw.randint(-40, 40) * (1 + i % 3) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[1] for i in range(300, 340)}  # ties
    rows = [*vectors.items(), (4, vectors[4]), (998, None), (None, [1] * 6)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 9 == 0, 5)
    expected = []
    for q in (i for i in vectors if i % 9 == 0):
        scores = sorted((-sum(map(int.__mul__, vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == expected


def test_few_or_no_vectors(spark):
    layout = "vec_id long, vector array<long>"
    none = top_inner_products(spark.createDataFrame([], layout), F.lit(True), 5)
    assert none.count() == 0
    two = top_inner_products(spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], layout), F.col("vec_id") == 0, 5)
    assert two.collect() == [(0, 1, 1, -5)]


def test_quantized_takes_floors_and_refuses_odd_components(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 1.0],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(quantized(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Invented texts with odd white space, accents, special strings and long runs."""
    draw = random.Random(8)
    parts = ["the", "Straße", "naïve", "é", " ", "　x", "\x85", "\x1f", "don't", "<|endoftext|>", "</s>", "日本語", "🙂", "a.b,c", "12345", "  ", "\n\n", "\t"]
    return [None, "", " ", *parts, *(" ".join(draw.choices(parts, k=200)) for _ in range(20)), "x" * 3000, "ab " * 2000]


@pytest.mark.parametrize("chunk", [1 << 16, 300])
def test_counts_equal_the_tokenizers(spark, monkeypatch, tokenizer_file, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    tokenizer, texts = Tokenizer.from_file(tokenizer_file), odd_texts()
    tokenizer.no_truncation()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int")
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    got = count_tokens(docs, tokenizer_file, limit=100).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, expected))]
    assert count_tokens(docs.limit(0), tokenizer_file, 1).count() == 0


def test_huge_texts_splice_at_any_chunk_size(tokenizer_file):
    tokenizer = token_counts._tokenizer(tokenizer_file)
    for text in odd_texts()[3:]:
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert {count_huge(tokenizer, text, chunk, overlap) for chunk, overlap in ((64, 8), (200, 30), (999, 3))} == {whole}
