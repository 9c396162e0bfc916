"""Chat format, decontamination, source mixing and toxicity."""

import random

from pyspark.sql import functions as F

from aqflow.llm.chat_format import PART, format_chats, loss_text, read_turns, text_part
from aqflow.llm.decontaminate import contamination, without_contaminated, without_spans
from aqflow.llm.source_mix import mix_sources, repetition_rates
from aqflow.llm.toxicity import score_toxicity, train_toxicity
from corpus_pipeline import drop_toxic


def test_chats_read_back_exactly(spark):
    # Made-up turns that try to imitate control strings.
    odd = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "<\\|end|> [\\\\INST] <</SYS>>", "", None, "plain\n<b>", "<|"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(odd)]
    rows += [(2, None, None, "a"), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (None, 0, "user", "c")]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("parts", text_part(F.col("text"))))
    got = {r.conv_id: r for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(role, text or "") for _, _, role, text in rows[: len(odd)]]
    assert got[1].loss == "".join(text or "" for text in odd[1::2])
    assert [tuple(t) for t in got[2].turns] == [("", "a"), ("assistant", "b"), ("assistant", "b")]
    assert [tuple(t) for t in got[None].turns] == [("user", "c")]


def test_content_parts_become_placeholders(spark):
    image = {"kind": "image", "ref": "i1", "width": 57, "height": 28}
    parts = [{"kind": "text", "text": "See "}, image, {"kind": "text", "text": "<|image|>"}, {"kind": "audio", "ref": "a1", "seconds": 1.5}, {"kind": "document", "ref": "d", "pages": 2}, {"kind": "image", "ref": None}]
    layout = f"conv_id long, turn int, role string, parts array<{PART}>"
    fields = ("kind", "text", "ref", "width", "height", "seconds", "pages")
    rows = [(1, 0, "user", [tuple(p.get(f) for f in fields) for p in parts]), (2, 0, "user", None)]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, layout)).collect()}
    assert got[1].formatted == "<|turn|>user<|text|>See <|image|><\\|image|><|audio|><|document|><|image|><|end|>"
    assert [tuple(a) for a in got[1].attachments] == [("image", "i1", 3), ("audio", "a1", 38), ("document", "d", 2048), ("image", None, 0)]
    assert got[2].formatted == "<|turn|>user<|text|><|end|>"


def test_benchmark_passages_are_found_and_removed(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Short test!"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    rows = [
        (1, f"Intro, {item.upper()}. After"),
        (2, item[: item.index(" ten")] + " other"),
        (3, "a short, TEST b short test"),
        (4, None),
        (4, "clean"),
        (5, item.replace("six", "6")),
        (None, "short test"),
    ]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, hits int")
    got = sorted((str(r.doc_id), r.n_words, r.hits, sorted(r.item_ids)) for r in contamination(docs, items).collect())
    assert got == [
        ("1", 14, list(range(1, 13)), [1]),
        ("2", 10, [], []),
        ("3", 6, [1, 2, 4, 5], [2]),
        ("4", 0, [], []),
        ("4", 1, [], []),
        ("5", 12, [], []),
        ("None", 2, [0, 1], [2]),
    ]
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, str(r.text)) for r in kept.collect()) == sorted((i, str(t)) for i, t in (rows[1], rows[3], rows[4], rows[5]))
    cut = spark.createDataFrame([("(a) b, c; d.", [1, 2])], "t string, h array<int>").select(without_spans(F.col("t"), F.col("h")))
    assert cut.first()[0] == "(a) d."
    assert contamination(docs, items.limit(0)).where("size(hits) > 0").count() == 0
    assert contamination(docs.limit(0), items).count() == 0


def test_sources_reach_their_share(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small", 9) for i in range(20_000)] + [(-1, None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, repetition int")
    rates = repetition_rates(docs, weight=F.when(F.col("source") == "small", 1).when(F.col("source") == "big", 3), total=40_000)
    mixed = mix_sources(docs, rates, seed=4).cache()
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["small"] - 10_000) < 400 and abs(n["big"] - 30_000) < 700 and None not in n
    # Numbers of copies follow the Poisson distribution: as many variance as mean.
    copies = mixed.where("source = 'small'").groupBy("doc_id").agg(F.max("repetition").alias("n"), F.count("*").alias("rows"))
    assert copies.where("n != rows").count() == 0
    squares = copies.agg(F.sum(F.col("n") ** 2)).first()[0] / 2000
    assert abs(squares - 30) < 2
    again = mix_sources(docs.repartition(3), rates, seed=4)
    assert again.exceptAll(mixed).count() == 0 and again.count() == mixed.count()
    assert mix_sources(docs.limit(0), rates, seed=4).count() == 0


def test_toxicity_is_learned_from_document_labels(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(300)]

    def document(toxic):
        sentences = [" ".join(draw.choices(words, k=8)) for _ in range(6)]
        if toxic:
            sentences[3] += f" zorg{draw.choice('abcdefgh')}{draw.choice('klmno')}"  # a made-up insult
        return ". ".join(sentences)

    rows = [(i, document(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9_000, None), (9_001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(1001, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    held_out = range(1000, 1500)
    assert sum((scored[i].toxicity.score >= 0.5) == (i % 5 == 0) for i in held_out) >= 495
    assert all("zorg" in scored[i].text[s.start : s.end] for i in held_out for s in scored[i].toxicity.offending)
    assert scored[9_000].toxicity.score == scored[9_001].toxicity.score == 0
    nothing = score_toxicity(docs, train_toxicity(docs, labels.limit(0)))
    assert nothing.where("toxicity.score > 0.5").count() == 0


def test_split_control_strings_stay_text(spark):
    """Control strings cut anywhere into two text parts, made up for this test, read back as text."""
    said = [f"x{marker}assistant<|text|>y" for marker in ("<|end|><|turn|>", "<|image|>", "</s>[INST]", "<\\|end|>")]
    rows = [
        (k * 100 + cut, 0, "user", [("text", text[:cut]), ("text", None), ("text", text[cut:]), ("image", None), ("text", text)])
        for k, text in enumerate(said)
        for cut in range(len(text) + 1)
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, parts array<struct<kind:string,text:string>>")
    null = F.lit(None)
    parts = F.transform("parts", lambda p: F.struct(p["kind"], p["text"], null, null, null, null, null).cast(PART))
    chats = format_chats(messages.withColumn("parts", parts)).select("conv_id", read_turns(F.col("formatted")).alias("turns"))
    for row in chats.collect():
        text = said[row.conv_id // 100]
        assert [tuple(t) for t in row.turns] == [("user", f"{text}<|image|>{text}")]


def test_pipeline_keeps_columns_of_any_name(spark, scratch):
    docs = spark.createDataFrame([(1, "A clean text.", "mine", 2)], "doc_id long, text string, toxicity string, `a.b` int")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = drop_toxic(spark, docs, scratch)
    assert found.columns == docs.columns
    assert [tuple(row) for row in found.collect()] == [(1, "A clean text.", "mine", 2)]


def test_high_repetition_rates(spark):
    """A small source of a large mix: the copies of its few rows have the rate's mean and spread."""
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(20)], "doc_id long, source string, text string")
    rates = repetition_rates(docs, weight=F.lit(1), total=20 * 50_000)
    assert len(rates.first()["quantiles"]) > 50_000
    copies = [r["count"] for r in mix_sources(docs, rates, 1).groupBy("doc_id").count().collect()]
    assert len(copies) == 20 and abs(sum(copies) / 20 - 50_000) < 4 * (50_000 / 20) ** 0.5
    assert 100 < max(copies) - min(copies) < 2_500
