"""Main text of web pages, without their site's template.

What a site puts around its articles recurs from page to page. Every element outside the
running text is hashed with all that it holds, Spark counts on how many different pages of
the host each hash occurs, and elements that recur on many are deleted. What markup or
naming already declares to be a menu, footer, advert, form, comment and so on is deleted
wherever it stands. Nothing in an article is taken for template because it recurs, so
passages, list items and table cells that articles share stay. On pages that mark no
article, paragraphs, headings, list items and table cells go only with a recurring element
that holds them: alone, they recur by chance on any large site.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.llm.url_filters import host
from aqflow.settings import new_run_folder

LEAST_PAGES = 10  # different pages of a host that an element of its template is on, at least

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
_UNWANTED = set(
    "applet aside audio button canvas datalist dialog embed footer form head iframe input label map menu nav noscript "
    "object script select style svg template textarea title video".split()
)
_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Class and id names made of these words, and of those for its shape, mark what isn't the article.
_NAMES = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promoted promotion recommended related replies respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
_SHAPES = set(
    "area bar block body bottom box button buttons center column container content count counter dialog entry field group "
    "head heading holder icon icons inner item items label left line link links list main middle module outer page panel "
    "post posts right row section site slot small sticky text title top unit wrap wrapper".split()
)
# Names of what stands beside a page's own article, even if it is an article element itself.
_BESIDE = set("comment commentlist comments disqus recommended related replies reply respond".split())
_TEASERS = {"teaser", "teasers"}
# Names with these words speak of an article that has comments, or of its subject.
_STATES = set("allow category closed disabled enabled has no open tag with without".split())
_CONTENT_NAMES = set("article body content entry main post story text".split())
# Parts of running text, lists and tables: template only as part of something larger.
_PARTS = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre tbody td tfoot th thead tr".split())
_CONTAINERS = _BLOCKS - _PARTS
# An opening tag ends these open elements, up to one of those that hold them.
_ENDS = {
    **{tag: ({"p"}, {"td", "th", "button", "object"}) for tag in _BLOCKS - {"caption", "option", "tbody", "td", "tfoot", "th", "thead", "tr"}},
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th", "p"}, {"tr", "table"}),
    "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}),
}


class _Element:
    __slots__ = ("tag", "parent", "unwanted", "article", "beside", "main", "hash", "holds_main")

    def __init__(self, tag: str, parent: _Element | None, attributes: dict[str, str | None]):
        self.tag, self.parent = tag, parent
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.holds_main = False
        self.hash = blake2b(tag.encode(), digest_size=8)
        label = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower() if attributes else ""
        names = set(re.split(r"[^a-z]+", label)) if label else set()
        named = bool(names & _NAMES) and not (names & _CONTENT_NAMES and not names & {"comment", "comments"})
        named = named and any(map(_is_unwanted, label.split()))
        self.unwanted = tag not in ("html", "body") and (
            tag in _UNWANTED
            or (tag == "header" and not self.article)
            or named
            or (attributes.get("role") or "").lower() in _ROLES
            or "hidden" in attributes
        )
        self.beside = tag not in ("html", "body") and (
            parent.beside
            or tag in _UNWANTED
            or tag == "li"
            or (attributes.get("role") or "").lower() == "complementary"
            or any(_is_beside(tag, name) for name in label.split())
        )
        self.main = tag in ("article", "main") and not self.beside


def _is_unwanted(name: str) -> bool:
    """Whether a class or id names a share button, say, and not a share price."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & _NAMES) and words <= _NAMES | _SHAPES


def _is_beside(tag: str, name: str) -> bool:
    """Whether a class or id says that the element is a comment, a teaser or the like."""
    words = set(re.split(r"[^a-z]+", name))
    return name == "sidebar" or bool(words & _BESIDE and not words & _STATES) or (tag == "article" and bool(words & _TEASERS))


class _Page(HTMLParser):
    """The page's elements in the order in which they end, and its texts by element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements, self.texts, self._block = [], [], 0
        self._open = [_Element("html", None, {})]
        self._count = Counter()  # open elements by tag, but for the first
        self.has_main = False
        self.feed(html)
        self.close()
        self._end(0)

    def handle_starttag(self, tag, attrs):
        self._block += tag in _BLOCKS
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        ends, until = _ENDS.get(tag, ((), ()))
        for i in range(len(self._open) - 1, 0, -1) if any(self._count[end] for end in ends) else ():
            if self._open[i].tag in until:
                break
            if self._open[i].tag in ends:
                self._end(i)
        element = _Element(tag, self._open[-1], dict(attrs))
        self._open.append(element)
        self._count[tag] += 1
        if element.main and not self.has_main:
            self.has_main = True
            for outer in self._open:
                outer.holds_main = True
                # A name is no reason to drop what the article stands in.
                outer.unwanted = outer.unwanted and outer.tag in _UNWANTED

    def handle_endtag(self, tag):
        self._block += tag in _BLOCKS
        for i in range(len(self._open) - 1, 0, -1) if self._count[tag] else ():
            if self._open[i].tag == tag:
                self._end(i)
                break

    def handle_data(self, data):
        element = self._open[-1]
        element.hash.update(data.encode("utf-8", "replace"))
        self.texts.append((self._block, element, data))

    def _end(self, first: int) -> None:
        """End the open elements from `first` on."""
        while len(self._open) > first:
            element = self._open.pop()
            self._count[element.tag] -= 1
            self.elements.append(element)
            if element.parent is not None:
                element.parent.hash.update(element.hash.digest())

    def template_parts(self) -> Iterator[tuple[_Element, int]]:
        """The elements that may belong to a template, with their hashes."""
        for element in self.elements:
            kept = element.holds_main or element.tag in ("html", "body") or element.article
            if element.tag in _CONTAINERS and not kept:
                yield element, int.from_bytes(element.hash.digest(), "little", signed=True)

    def unwanted(self) -> set[_Element]:
        """The elements that are dropped wherever they recur, and all that they hold."""
        found = set()
        for element in reversed(self.elements):  # parents end after their children
            if element.unwanted or element.parent in found:
                found.add(element)
        return found

    def text(self, template: set[int]) -> str:
        """Its blocks of main text, one per line."""
        recurring = {element for element, value in self.template_parts() if value in template} if template else ()
        shown, wanted = {None: True}, {None: not self.has_main}
        for element in reversed(self.elements):  # parents end after their children
            shown[element] = shown[element.parent] and not element.unwanted and element not in recurring
            wanted[element] = shown[element] and (wanted[element.parent] or element.main)
        blocks: dict[int, list[str]] = {}
        for block, element, data in self.texts:
            if wanted[element]:
                blocks.setdefault(block, []).append(data)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def recurring_parts(pages: DataFrame) -> DataFrame:
    """source and template: by page, the hashes of its elements that recur on its host.

    source is the page's `_source`. An element recurs if it is on LEAST_PAGES different
    pages of the host. Pages with the same html count once, so copies of a page don't make
    it a template. Elements that are dropped anyway count, but are not listed.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source, site, html in zip(*(batch[name].to_pylist() for name in ("source", "host", "html"))):
                page = _Page(html)
                whole = int.from_bytes(page.elements[-1].hash.digest(), "little", signed=True)
                found: dict[int, bool] = {}
                dropped = page.unwanted()
                for element, value in page.template_parts():
                    found[value] = found.get(value, False) or element not in dropped
                out += ((source, site, whole, value, listed) for value, listed in found.items())
            columns = zip(*out) if out else ((),) * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.record_batch(arrays, names=["source", "host", "page", "part", "listed"])

    found = pages.where("html is not null").select(F.col("_source").alias("source"), host(F.col("url")).alias("host"), "html")
    found = _stored(found.mapInArrow(parts, "source long, host string, page long, part long, listed boolean"), "page-parts")
    often = found.groupBy("host", "part").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES)
    listed = found.where("listed").select("source", "host", "part").distinct()
    listed = listed.join(often, ["host", "part"]).groupBy("source").agg(F.collect_list("part").alias("template"))
    return _stored(listed, "page-templates")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written and read again, so that joins are planned by its real size."""
    folder = new_run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of pages (page_id, url, html).

    text holds the blocks of the article, or of the page where none is marked, one per
    line, with white space collapsed. Article elements that are comments, teasers or parts
    of a list or an aside don't count as the page's article. text is empty for null or empty
    html and where nothing is left. Rows that repeat are all kept; other columns are ignored.
    A null url counts as a host of its own.
    """
    rows = pages.select("page_id", "url", "html", F.xxhash64(host(F.col("url")), "html").alias("_source"))
    rows = rows.join(recurring_parts(rows).withColumnRenamed("source", "_source"), "_source", "left")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"].to_pylist(), batch["template"].to_pylist())
            text = [_Page(html).text(set(template or ())) if html else "" for html, template in rows]
            n_chars = pa.array([len(t) for t in text], pa.int64())
            columns = [batch["page_id"], batch["url"], pa.array(text, pa.string()), n_chars]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    layout = f"page_id {kind}, url string, text string, n_chars long"
    return rows.select("page_id", "url", "html", "template").mapInArrow(texts, layout)
