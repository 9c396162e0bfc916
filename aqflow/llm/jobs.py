"""Training-data jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.llm.chat_format import format_chats, loss_text, read_turns, text_part
from aqflow.llm.decontaminate import contamination
from aqflow.llm.html_text import main_texts
from aqflow.llm.jaccard_join import near_duplicate_groups
from aqflow.llm.license_scan import scan_licenses
from aqflow.llm.source_divergence import source_divergence
from aqflow.llm.source_mix import mix_sources, repetition_rates
from aqflow.llm.token_counts import count_tokens
from aqflow.llm.topk_search import quantized, top_inner_products
from aqflow.llm.toxicity import score_toxicity, train_toxicity
from aqflow.llm.url_filters import judge_urls, page_links

CONTEXT_TOKENS = 2048
MIX_SEED = 17
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding against all others."""
    rows = _table(spark, folder, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, F.col("vec_id") % 50 == 0, k=5)


def chat_digests(messages: DataFrame) -> DataFrame:
    """Digests of conversations (conv_id, turn, role, text), read back from their formatted text."""
    chats = format_chats(messages.withColumn("parts", text_part(F.col("text"))))
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss_text(F.col("segments"))})
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    return main_texts(_table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed the context of a model."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(_table(spark, folder, "documents"), tokenizer, CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may use each page, by its URL or by an alias of it."""
    pages = _table(spark, folder, "pages")
    rules = [F.struct(*map(F.lit, rule)).cast("struct<host:string,path:string,verdict:string>") for rule in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rules)))
    return judge_urls(pages, page_links(pages), rules)


def tempered_mix(docs: DataFrame) -> DataFrame:
    """The documents at about their number of characters, sources weighted by its square root."""
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    return mix_sources(docs, repetition_rates(docs, weight=F.sqrt("n_size"), size=size), MIX_SEED)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that large sources do not drown small ones."""
    return tempered_mix(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the ids is kept out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.offending",
    )


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source of a language is from the others, and the terms it stands out by."""
    return source_divergence(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, and where its plainest notices stand."""
    base = F.filter("detections", lambda d: d["base"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score"),
        "detections",
    )
