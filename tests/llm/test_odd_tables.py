"""Every job on empty tables, and on tables with further columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aqflow.llm import jobs
from aqflow.llm.chat_repair import repair_conversations
from aqflow.llm.revisits import resolve_revisits

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")
CLASHES = (
    "a b band cell changed component detections docs features formatted hash hits host id item items length "
    "n no offending parts path pivot rank rate row rule score segments set shingles signature size slice "
    "term toxicity turns vector verdict window words"
).split()


def _read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def formatted_chats(spark, folder):
    return jobs.chat_digests(_read(spark, folder, "conversations"))


def repaired_chats(spark, folder):
    return repair_conversations(_read(spark, folder, "conversations"))


def revisits(spark, folder):
    """Two captures of every page, the second not modified."""
    rows = _read(spark, folder, "pages").withColumn("capture", F.explode(F.array(F.lit(0), F.lit(1))))
    rows = rows.withColumns(
        {
            "record_id": F.col("page_id") * 2 + F.col("capture"),
            "kind": F.when(F.col("capture") == 0, "response").otherwise("revisit"),
            "captured_at": F.timestamp_seconds(F.col("page_id") * 10 + F.col("capture")),
            "headers": F.create_map(F.lit("ETag"), F.lit("1")),
        }
    )
    return resolve_revisits(rows.drop("capture"))


JOBS = [
    jobs.nearest_vectors,
    revisits,
    formatted_chats,
    jobs.page_texts,
    jobs.document_tokens,
    jobs.near_duplicate_documents,
    jobs.judged_urls,
    jobs.benchmark_leaks,
    jobs.mixed_documents,
    jobs.toxic_documents,
    jobs.diverging_sources,
    repaired_chats,
    jobs.document_licenses,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """Folders of the odd tables, with further columns, and without rows."""
    out = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        table = _read(spark, data_dir / "odd", name)
        wide = table.select("*", *[F.lit("clash").alias(c) for c in CLASHES if c not in table.columns])
        wide.write.parquet(f"{out}/wide/{name}.parquet")
        wide.limit(0).write.parquet(f"{out}/empty/{name}.parquet")
    return data_dir / "odd", out / "wide", out / "empty"


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_further_columns_change_nothing_and_no_rows_give_none(spark, folders, job):
    plain, wide, empty = (job(spark, str(folder)) for folder in folders)
    expected = sorted(map(repr, plain.collect()))
    assert expected
    assert sorted(map(repr, wide.select(*plain.columns).collect())) == expected
    assert empty.collect() == []
