"""Main text of made-up pages, and of the sample pages against a plain reading of their article element."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from barlake.llm import page_text
from tests.llm.rows import made_text, table

SCHEMA = "page_id bigint, url string, html string"


def texts(spark, rows, **options) -> dict[int | None, str]:
    found = page_text.main_text(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def read(page: str) -> str:
    return page_text.Page(page).text(set())


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""), ("plain  text\n here", "plain text here"), ("<p>one<p>two</p>three", "one\ntwo\nthree"),
        ("<article><h1>T &amp; U</h1><p>a<b> b</b>c<br>d &lt;p&gt;</p></article>", "T & U\na bc d <p>"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>", "a\nb\nc"), ("<table><tr><td>a<td>b<tr><th>c</table>d", "a\nb\nc\nd"),
        ("<head><title>x</title><body>y<script>'</p>' < 3</script><style>p{}</style><noscript>z</noscript>", "y"),
        ("<nav>m</nav><article>text<aside>s</aside><form>f</form><footer>g</footer></article><div>other</div>", "text"),
        ("<form><main><p>all in a form</p></main></form>", "all in a form"), ("<p>cut off &am", "cut off &am"), ("<p>cut off <a hre", "cut off"),
        ("<div class='site-header big'>h</div><div id=comments><article>c</article></div><p hidden>x</p><p class=lead>y", "y"),
        ("<body class='no-ad'><div class='page with-sidebar'><article>kept</article></div>", "kept"), ("</p></div>a</b><!-- c --><?php x ?>b", "ab"),
        ("<article><p>one</p><section class=comments><p>reader</p></section></article>", "one"), ("<article></article>stray", ""),
        ("<p>" * 3000 + "deep" + "</div>" * 3000, "deep"), ("<div>" * 3000 + "deeper" + "</b>" * 3000, "deeper"),
    ],
)
def test_elements(page, text):
    assert read(page) == text


def site(k: int) -> str:
    """A made-up page without telling names: the same links, box and closing line around its own text."""
    links = "".join(f"<li><a href=/{x}>{x}</a></li>" for x in ("start", "news", "shop"))
    own = f"<p>{made_text(k, 12)}</p><p>Shared by two.</p>" if k < 2 else f"<p>{made_text(k, 12)}</p>"
    return f"<body><div><ul>{links}</ul></div><div class=x{k}><b>Join us</b></div><div>{own}</div><p>All rights kept.</p>"


def test_what_recurs_on_a_host_is_template(spark):
    rows = [(k, "https://A.example.com/" + str(k), site(k)) for k in range(8)]
    found = texts(spark, rows + [(20, "https://b.example.com/", site(20)), (21, None, site(21))])
    assert found[0] == made_text(0, 12) + "\nShared by two." and found[5] == made_text(5, 12)
    assert found[20] == f"start\nnews\nshop\nJoin us\n{made_text(20, 12)}\nAll rights kept."
    assert found[21].startswith("start\n")


def test_copies_of_a_page_are_no_template(spark):
    copies = [(k, "http://a.example.com/", site(1)) for k in range(30)]
    assert set(texts(spark, copies).values()) == {read(site(1))}
    quoted = [(k, "http://a.example.com/", f"<nav>{k}</nav><article><p>{made_text(k, 5)}</p><p>a common quote</p></article>") for k in range(30)]
    assert all(t.endswith("\na common quote") for t in texts(spark, quoted).values())


def test_odd_rows(spark):
    long = "<article><p>" + made_text(9, 30_000) + "</p></article>"
    rows = [(1, None, None), (2, "http://x.org", None), (2, "http://x.org", ""), (None, "x", "<p>a</p>"), (4, "http://x.org", long), (5, "", " \n ")]
    pages = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("k") for c in ("host", "template", "text", "n", "subtree")})
    found = [(r.page_id, r.text) for r in page_text.main_text(pages).collect()]
    want = [(1, ""), (2, ""), (2, ""), (None, "a"), (4, made_text(9, 30_000)), (5, "")]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert page_text.main_text(pages.limit(0)).collect() == []


def test_sample_pages(spark):
    pages = table(spark, "pages")
    found = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"(?s)<article>(.*?)(</article>|$)", row.html)[1]
        parts = re.split(r"</?(?:p|h1)>|<br>", re.sub(r"</?b>", "", article))
        assert found[row.page_id] == "\n".join(b for b in (" ".join(html.unescape(p).split()) for p in parts) if b)
