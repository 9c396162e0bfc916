"""Resolve WARC revisit records ("not modified") to the response they confirm.

A server that answers 304 Not Modified sends no body: the capture stands for the latest
earlier full response of the same canonical URL. The revisit is resolved if its validators
(ETag, Last-Modified) agree with that response's; its headers then replace the stored ones,
as far as a 304 may update them.

The search for the latest earlier response is an as-of join without a join: captures are
cut into spans of time with about equal numbers of rows, each span is searched by itself,
and only the last response of every URL and span is carried on to later spans. A URL with
very many captures is thus spread over all spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 response may update in the stored response.
UPDATABLE = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, and a path of `/` at least."""
    head = F.lower(F.regexp_extract(url, r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1))
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_extract(url, r"(?s)^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    rest = F.rtrim(F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))
    return F.when(head != "", F.concat(head, rest)).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, status, response_id and headers.

    records: record_id, kind (response or revisit), url, captured_at and headers (a map;
    names in any case). status is
      resolved      the revisit stands for the response response_id, with the merged headers;
      changed       the latest earlier response has other validators; headers are the revisit's;
      no_response   there is no earlier response.
    Earlier means a smaller captured_at; of several responses at that time the one with the
    greatest record_id counts. A validator that either side lacks agrees with any, and a weak
    entity tag with the strong one of its name. Revisits
    with a null url or time have no response, and responses with one answer no revisit; null
    headers count as none. Repeated rows are
    all kept; records of other kinds and other columns are ignored.
    """
    spark = records.sparkSession
    rows = records.select(
        "record_id",
        "kind",
        "url",
        "captured_at",
        canonical_url(F.col("url")).alias("resource"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        _fields(F.col("headers")).alias("fields"),
    ).where(F.col("kind").isin("response", "revisit"))
    rows = _with_span(rows, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = F.col("resource").isNotNull() & F.col("at").isNotNull()
    response = F.when((F.col("kind") == "response") & placed, F.struct("at", "record_id", "fields"))
    earlier = Window.partitionBy("resource", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = rows.withColumn("near", F.max(response).over(earlier)).where("kind = 'revisit'")
    before = Window.partitionBy("resource").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("resource", "span").agg(F.max(response).alias("last"))
    last = last.select("resource", "span", F.max("last").over(before).alias("far"))
    found = revisits.join(last, ["resource", "span"], "left").withColumn("found", F.coalesce("near", "far"))
    agrees = F.lit(True)
    for name in ("etag", "last-modified"):
        own, stored = (F.regexp_replace(_value(F.col(fields), name), "^W/", "") for fields in ("fields", "found.fields"))
        agrees = agrees & F.coalesce(own == stored, F.lit(True))
    updates = F.filter("fields", lambda f: f["name"].isin(UPDATABLE))
    kept = F.filter("found.fields", lambda f: ~F.exists(updates, lambda u: u["name"] == f["name"]))
    status = F.when(F.col("found").isNull() | F.col("at").isNull(), "no_response").when(agrees, "resolved").otherwise("changed")
    return found.withColumn("status", status).select(
        "record_id",
        "url",
        "captured_at",
        "status",
        F.when(F.col("status") == "resolved", F.col("found.record_id")).alias("response_id"),
        F.map_from_entries(F.when(F.col("status") == "resolved", F.concat(kept, updates)).otherwise(F.col("fields"))).alias("headers"),
    )


def _fields(headers: Column) -> Column:
    """Headers as (name, value) pairs, names in lower case; of repeated names the last counts."""
    pairs = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    named = F.transform(pairs, lambda p: F.struct(F.lower(p["key"]).alias("name"), p["value"].alias("value")))
    return F.filter(named, lambda f, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda g: g["name"] == f["name"]))


def _value(fields: Column, name: str) -> Column:
    return F.try_element_at(F.filter(fields, lambda f: f["name"] == name), F.lit(1))["value"]


def _with_span(rows: DataFrame, spans: int) -> DataFrame:
    """Number the spans of time; there are at most as many as shuffle partitions."""
    shares = [i / spans for i in range(1, spans)]
    cuts = sorted(set(rows.approxQuantile("at", shares, 1 / (4 * spans)))) if shares else []
    if not cuts:
        return rows.withColumn("span", F.lit(0))
    return rows.withColumn("span", F.size(F.filter(F.lit([int(c) for c in cuts]), lambda c: c <= F.col("at"))))
