"""Mix sources to target weights by Poisson replication.

A source's mean repetition rate is what its rows need to reach their share of the mix. Each
document gets a number of copies from the Poisson distribution with that mean: a hash of
the document and a seed picks the quantile, so the same seed gives the same mix, whatever
the partitions. All copies are then shuffled by a hash. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqflow.llm.joins import counted


def repetition_rates(docs: DataFrame, weight: Column, total: float | None = None, size: Column | None = None) -> DataFrame:
    """source, rate and quantiles: the mean number of copies of each source's documents.

    weight: the source's share of the mix, in any unit, from the columns source, n_rows and
    n_size (the sum of `size` over its rows; by default each counts 1). total: the size of
    the mix (by default that of docs). A source with a null or negative weight gets none.
    A null source is a source like others.
    """
    size = F.lit(1) if size is None else size
    sources = docs.groupBy("source").agg(F.count("*").alias("n_rows"), F.sum(size).cast("double").alias("n_size"))
    sources = counted(sources.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0))))
    sums = sources.agg(F.sum("weight"), F.sum("n_size")).first()
    scale = (total if total is not None else sums[1] or 0.0) / (sums[0] or 1.0)
    rates = sources.select("source", F.coalesce(F.try_divide(F.col("weight") * scale, "n_size"), F.lit(0.0)).alias("rate"))
    return counted(_with_quantiles(rates))


def _with_quantiles(rates: DataFrame) -> DataFrame:
    """Add P(X <= k) for k = 0, 1, ... up to where what is left is too small to be drawn."""
    last = (F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    up_to_k = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)).cast("double"))).over(up_to_k)
    log_p = F.col("k") * F.log("rate") - F.col("rate") - log_factorial  # logarithms, as exp(-rate) may vanish
    sums = (
        rates.where("rate > 0")
        .withColumn("k", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("log_p", log_p)
        .withColumn("sum", F.sum(F.exp("log_p")).over(up_to_k))
        .groupBy("source", "rate")
        .agg(F.sort_array(F.collect_list(F.struct("k", "sum"))).alias("sums"))
    )
    never = rates.where("rate <= 0").select("source", "rate", F.array(F.lit(1.0)).alias("quantiles"))
    return sums.select("source", "rate", F.col("sums.sum").alias("quantiles")).union(never)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """docs' rows, each as often as drawn, in random order, with their `repetition` from 1.

    docs needs doc_id, source and text, and keeps its other columns, except for one named
    repetition, which is replaced. Rows that repeat an id and text are drawn alike. Null
    and empty texts are rows like others.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)
    rates = rates.select(F.col("source").alias("_source"), "quantiles")
    copies = F.size(F.filter("quantiles", lambda q: q <= F.col("_drawn")))
    dealt = F.xxhash64(F.lit(seed), F.col("_drawn"), "doc_id", "repetition")
    return (
        docs.withColumn("_drawn", drawn)
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("repetition", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_dealt", dealt)
        .repartition("_dealt")
        .sortWithinPartitions("_dealt")
        .drop("_drawn", "_source", "quantiles", "_copies", "_dealt")
    )
