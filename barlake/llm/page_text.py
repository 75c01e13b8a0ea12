"""The main text of web pages, without what a site repeats around it.

Each element's subtree gets a hash of its tags and text. Spark counts for each host in how many different
surroundings a subtree stands. Menus, notices and adverts that come with the site's template recur on many
of its pages, each time next to another article, and are deleted; copies of one whole page count once.

What a page says about itself is used as well, since few pages of some hosts are known: elements for
menus, forms or scripts are left out, and if there is an article or main element, only its text is taken.
Paragraphs inside one are never taken for template, as many pages may quote or copy the same article.

Text is cut into blocks where elements such as paragraphs, headings and list items begin or end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barlake.llm.host_reputation import host_of
from barlake.llm.words import blocks
from barlake.session import work_dir

#: A subtree belongs to the template if it is found on this share of the host's pages, in so many surroundings at least.
SHARE, LEAST = 0.5, 5

_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that never hold an article's text.
_ASIDE = set(
    "aside audio button canvas dialog footer form head header iframe math menu nav noscript object script select style svg"
    " template textarea title video".split()
)
#: Words in the class, id or role of such elements.
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related respond search"
    " share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_MAIN = ("article", "main")
#: Those that leave out even an article inside; a form may stand around a whole page.
_NEVER_MAIN = _ASIDE - {"form"}
#: A tag in which a page that was cut off ends.
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
_P, _NOT_P = {"p"}, _BLOCKS - {"p"}
_NONE: set[str] = set()
#: An element ends where another one of its group begins, unless one of the last set was opened in between.
_FOLLOWS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
_FOLLOWS |= {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set())}


def _aside_level(attributes: list[tuple[str, str | None]]) -> int:
    """2 if a whole name says that this is no article text, 1 if a part of one does, else 0."""
    named = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower()
    if any(k == "hidden" for k, _ in attributes) or not _ASIDE_WORDS.isdisjoint(named.split()):
        return 2
    return int(not _ASIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", named)))


class Page(HTMLParser):
    """The elements of a page in order, each with its parent and a hash of its subtree, and the text between tags."""

    def __init__(self, html: str):
        super().__init__()
        self.tags, self.parents, self.aside = ["page"], [0], [0]
        self.hashes, self.holds_main = [0], [False]
        self.texts: list[tuple[int, str | None]] = []  # element and text; None ends a block
        self.stack, self.parts, self.open = [0], [[]], Counter()
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        while self.stack:
            self._pop()

    def _pop(self) -> None:
        element, parts = self.stack.pop(), self.parts.pop()
        tag = self.tags[element]
        self.open[tag] -= 1
        self.hashes[element] = xxh3_64_intdigest("\x00".join([tag, *parts])) - 2**63 if any(parts) else 0
        if self.parts and self.hashes[element]:
            self.parts[-1].append(str(self.hashes[element]))
        if tag in _BLOCKS:
            self.texts.append((element, None))

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost open element of these tags, if no barrier is open inside it."""
        if not any(map(self.open.get, tags)):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tags[self.stack[depth]]
            if tag in tags:
                while len(self.stack) > depth:
                    self._pop()
                return
            if tag in barriers:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end(_P, _NOT_P)
            self.texts.append((self.stack[-1], None))
        if tag in _EMPTY:
            self.texts.append((self.stack[-1], " " if tag == "br" else ""))
            return
        if tag in _FOLLOWS:
            self._end(*_FOLLOWS[tag])
        if tag in _MAIN:
            for element in reversed(self.stack):
                if self.holds_main[element]:
                    break
                self.holds_main[element] = True
        named = attributes and tag not in ("html", "body", "main")
        self.aside.append(_aside_level(attributes) if named else 0)
        self.stack.append(len(self.tags))
        self.parents.append(self.stack[-2])
        self.tags.append(tag)
        self.hashes.append(0)
        self.holds_main.append(False)
        self.parts.append([])
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, _NONE if tag in _BLOCKS else _BLOCKS)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.stack[-1], data))
        self.parts[-1].append(" ".join(data.split()))

    def repeatable(self) -> Iterator[tuple[int, int]]:
        """The hashes of each subtree that may belong to the site's template, and of the one around it."""
        inside = [False] * len(self.tags)
        for k, (tag, parent) in enumerate(zip(self.tags, self.parents)):
            inside[k] = inside[parent] or tag in _MAIN
            if self.hashes[k] and tag in (("div", "section") if inside[k] else _BLOCKS) and not self.holds_main[k]:
                yield self.hashes[k], self.hashes[parent]

    def text(self, template: set[int]) -> str:
        """The main text, less subtrees whose hashes are in ``template``."""
        repeated = {own for own, _ in self.repeatable() if own in template}
        left_out, inside = [False] * len(self.tags), [""] * len(self.tags)
        for k, (tag, parent) in enumerate(zip(self.tags, self.parents)):
            aside = tag in _NEVER_MAIN or self.aside[k] == 2
            if not self.holds_main[k]:  # else it may stand around a whole page
                aside = aside or tag in _ASIDE or self.aside[k] == 1 or self.hashes[k] in repeated
            left_out[k] = left_out[parent] or aside
            inside[k] = inside[parent] or (tag if tag in _MAIN and not left_out[k] else "")
        main = [m for m in _MAIN if m in inside]
        found, block = [], []
        for element, part in [*self.texts, (0, None)]:
            if part is None:
                found.append(" ".join("".join(block).split()))
                block = []
            elif not left_out[element] and (not main or inside[element]):
                block.append(part)
        return "\n".join(b for b in found if b)


def site_templates(pages: DataFrame, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """``host, template``: the hashes of the subtrees that recur on a host's pages, from ``host, html``.

    There are at most as many for a host as its pages have elements on average, divided by ``share``.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "html"):
                rows = [
                    (host, *pair)
                    for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist())
                    for pair in set(Page(html).repeatable())
                ]
                columns = zip(*rows) if rows else ([], [], [])
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["host", "subtree", "around"])

    known = pages.filter("host <> '' and html is not null").select("host", "html")
    sizes = known.groupBy("host").agg(F.count("*").alias("n_pages"))
    found = known.mapInArrow(subtrees, "host string, subtree bigint, around bigint").distinct()
    counts = found.groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    often = counts.join(sizes, "host").filter(F.col("n") >= share * F.col("n_pages"))
    return often.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def main_text(pages: DataFrame, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` has one block a line, with single blanks, and is empty for null or empty pages. Rows that share
    a ``page_id`` are separate pages. Pages without a host are read by their elements alone.
    """
    spark = pages.sparkSession
    placed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    path = work_dir(spark, "site-templates")
    site_templates(placed, share, least).write.parquet(path)  # its size then tells how to join it

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "html"):
                rows = zip(part.column("html").to_pylist(), part.column("template").to_pylist())
                texts = [Page(html).text(set(template or ())) if html else "" for html, template in rows]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = placed.join(spark.read.schema("host string, template array<bigint>").parquet(path), "host", "left")
    joined = joined.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "template")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
