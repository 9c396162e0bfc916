"""Clean and mix a folder's documents for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays, documents with
benchmark passages go, and what is left is mixed by source. Every stage is written before
the next reads it, so a failed run can go on from the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.llm.decontaminate import without_contaminated
from aqflow.llm.jaccard_join import near_duplicate_groups
from aqflow.llm.jobs import tempered_mix
from aqflow.llm.toxicity import score_toxicity, train_toxicity
from aqflow.settings import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, fitted on the folder's labels, doesn't call toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = docs.select("text", F.struct("*").alias("_document"))  # whatever its columns are called
    return score_toxicity(rows, model).where("toxicity.score < 0.5").select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near duplicates, once."""
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("version")))  # ids may repeat
    groups = near_duplicate_groups(rows, doc_id="_row").where("doc_id = component_id")
    kept = rows.join(groups.select(F.col("doc_id").alias("_row")), "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the folder's benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their share, in random order."""
    return tempered_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made of the folder's documents."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
