r"""URL filters that also judge the aliases of a URL.

Rules allow or block a host with its subdomains, below a path; the longest rule that fits
a URL decides. Where no rule fits, redirects and canonical links do: URLs that they connect
are one resource, and a resource is blocked if a rule blocks one of its URLs and none allows
another. An explicit rule always comes before such an inherited verdict, and a URL that
nothing speaks of is allowed. Column expressions only.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.components import connected_components
from aqflow.llm.joins import counted
from aqflow.llm.revisits import canonical_url
from aqflow.settings import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
_NO_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template)\b.*?(?:</\1\s*>|\z)"
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*['"]?([^"'>]+)"""


def host(url: Column) -> Column:
    """What stands after the first `://` up to `/`, `?`, `#` or the end, A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that stands in the plan once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): from each page's url to the canonical URL and the redirect that its html states.

    Comments, scripts and the like state none.
    """
    pages = pages.select("url", F.regexp_replace("html", _NO_MARKUP, "").alias("html"))
    found = pages.select("url", F.regexp_extract("html", _REFRESH, 1).alias("refresh"), *[
        F.regexp_extract("html", _CANONICAL, group).alias(f"href{group}") for group in (1, 2, 3)
    ])
    targets = F.array(F.concat("href1", "href2", "href3"), F.col("refresh"))
    links = found.select("url", F.explode(targets).alias("target")).where("target != ''")
    target = F.trim(F.regexp_replace(_unescaped(F.col("target")), r"[\t\r\n]", ""))
    links = links.select("url", target.alias("target")).where("target != ''")
    return links.select(F.col("url").alias("a"), _once(F.col("target"), lambda t: _without_dots(_absolute(F.col("url"), t))).alias("b"))


def _unescaped(value: Column) -> Column:
    """An attribute's value with its character references decoded.

    As in browsers, a name without `;` counts only if no letter, digit or `=` follows.
    """
    names = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")

    def character(code: Column) -> Column:
        valid = code.between("00000001", "0000D7FF") | code.between("0000E000", "0010FFFF")
        return F.when(code.isNotNull(), F.decode(F.unhex(F.when(valid, code).otherwise("0000FFFD")), "UTF-32"))

    def decoded(part: Column) -> Column:
        digits = F.regexp_extract(part, r"^#0*([0-9]{1,7})(?![0-9])", 1)
        hexadecimal = F.regexp_extract(part, r"^#[xX]0*([0-9a-fA-F]{1,6})(?![0-9a-fA-F])", 1)
        code = F.when(digits != "", F.conv(digits, 10, 16)).when(hexadecimal != "", F.upper(hexadecimal))
        name = F.regexp_extract(part, r"^([A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=])))", 1)
        number = F.concat(_once(F.lpad(code, 8, "0"), character), F.regexp_replace(part, r"^#(?:[xX][0-9a-fA-F]+|[0-9]+);?", ""))
        named = F.concat(F.try_element_at(names, name), F.substr(part, F.length(name) + 1))
        return F.coalesce(number, named, F.concat(F.lit("&"), part))

    # What stands before the first `&` is no reference.
    return F.array_join(F.transform(F.split(value, "&"), lambda part, i: F.when(i == 0, part).otherwise(decoded(part))), "")


def _absolute(base: Column, target: Column) -> Column:
    scheme = F.regexp_extract(base, r"(?s)^(.*?)://", 1)
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(F.regexp_extract(base, r"(?s)^[^?#]*", 0), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"(?s)^[^#]*", 0), target))
        .otherwise(F.concat(F.regexp_replace(folder, "(?<!/)$", "/"), target))
    )


def _without_dots(url: Column) -> Column:
    """The URL with the `.` and `..` segments of its path resolved."""
    return _once(url, _dots_resolved)


def _dots_resolved(url: Column) -> Column:
    site = F.regexp_extract(url, r"(?s)^[^/?#]*://[^/?#]*", 0)
    below = F.regexp_extract(url, r"(?s)^[^/?#]*://[^/?#]*/([^?#]*)", 1)
    after = F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1)
    up, here = r"(?i)^(\.|%2e){2}$", r"(?i)^(\.|%2e)$"

    def step(done: Column, segment: Column) -> Column:
        return (
            F.when(segment.rlike(up), F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
            .when(segment.rlike(here), done)
            .otherwise(F.concat(done, F.array(segment)))
        )

    # A path that ends in a dot segment names a folder.
    segments = F.split(F.regexp_replace(below, r"(?i)(^|/)((?:\.|%2e){1,2})$", "$1$2/"), "/")
    resolved = F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/")
    dotted = url.rlike(r"(?i)^[^/?#]*://[^/?#]*/(?:[^?#]*/)?(?:\.|%2e){1,2}(?:[/?#]|$)")
    return F.when(dotted, F.concat(site, F.lit("/"), resolved, after)).otherwise(url)


def _resource(url: Column) -> Column:
    """One form for all spellings of a URL; those that differ in their fragment alone are one."""
    return _once(_without_dots(F.regexp_replace(url, r"(?s)#.*", "")), canonical_url)


def _respelled() -> Column:
    """Whether the ends of a link have different hosts or paths, as written."""
    return (host(F.col("a")) != host(F.col("b"))) | (path(F.col("a")) != path(F.col("b")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of pages.

    pages: page_id, url; links: a, b (URLs that stand for one resource); rules: host, path
    and verdict. rule is the host and path of the rule that fits, or null. Null URLs and
    those without `://` have no host or path, so no rule fits them. Rows that repeat are
    all kept; links with a null end are ignored. Of equally long rules that fit, one that
    allows comes first.
    """
    places = pages.select("page_id", F.col("url"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ends = links.select(_resource(F.col("a")).alias("a"), _resource(F.col("b")).alias("b"), _respelled().alias("respelled"))
    checkpoint_root(pages.sparkSession)
    ends = ends.where("respelled or a != b").checkpoint()  # links may come from whole pages, so find them once
    groups = connected_components(ends.select("a", "b"))
    # A link from one spelling to another of the same URL connects nothing, but the other may be ruled.
    alone = ends.where("respelled and a = b").select("a").distinct().join(groups, F.col("a") == F.col("node"), "left_anti")
    groups = groups.union(alone.select("a", "a"))
    members = groups.select("node", "component", host(F.col("node")).alias("host"), path(F.col("node")).alias("path"))
    # The other URLs' places are judged too: an alias need not be among the pages.
    all_places = places.select("host", "path").union(members.select("host", "path")).distinct()
    ruled = _longest_rule(all_places, rules)
    inherited = (
        members.join(ruled, ["host", "path"])
        .groupBy("component")
        .agg(F.min("ruled.verdict").alias("inherited"))  # allow comes before block
        .join(groups, "component")
        .select(F.col("node").alias("resource"), "inherited")
    )
    return (
        places.join(ruled, ["host", "path"], "left")
        .withColumn("resource", _resource(F.col("url")))
        .join(counted(inherited), "resource", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("ruled.rule").alias("rule"),
            F.coalesce("ruled.verdict", "inherited", F.lit("allow")).alias("verdict"),
        )
    )


def _longest_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path and ruled (rule, verdict) for the places that a rule fits."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(
        F.col("host").alias("above"), F.col("path").alias("below"), F.concat("host", "path").alias("rule"), "verdict"
    )
    fits = places.withColumn("above", F.explode(above)).join(rules, "above").where(F.col("path").startswith(F.col("below")))
    order = F.struct(F.length("rule"), F.col("verdict") == "allow", "rule")
    return fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("ruled"))
