"""Benchmark passages against a plain search for every window in every text."""

from __future__ import annotations

import hashlib
import re

import pytest

from barlake.llm import decontamination
from tests.llm.rows import documents, made_text, odd_texts, table, with_clashes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))


def plain_search(docs: list[tuple], items: list[tuple], size: int = 10) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        ids = ",".join(sorted(map(str, found)))
        out.append((doc, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out)


def searched(docs, items) -> list[tuple]:
    return sorted(tuple(r) for r in decontamination.find_benchmark(docs, items).collect())


def planted() -> tuple[list[tuple], list[tuple]]:
    long = made_text(40, 30)
    items = [
        (1, long), (2, long), (3, "Two words"), (4, None), (5, "...  "), (6, "re re re re re re re re re re re"),
        (7, made_text(41, 9)), (8, "É dé ÀB"), (10, "zero"),
    ]
    texts = [
        *[(i, t) for i, t in odd_texts() if i != 8], (20, f"{made_text(42, 20)} {long.upper()} {made_text(43, 20)}"),
        (21, " ".join(long.split()[:10])), (22, " ".join(long.split()[:9])), (23, "(two)-WORDS, and two. words"),
        (24, "re " * 40), (25, made_text(41, 9)), (26, "x É dé Àb y"), (27, "é dé àb"), (28, f"{long} zero {long}"), (29, "two wordsx"),
    ]
    return texts, items


def test_planted_passages(spark):
    texts, items = planted()
    found = searched(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    assert found == plain_search(texts, items)


def test_a_benchmark_in_several_blocks(spark, monkeypatch):
    texts, items = planted()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)
    found = searched(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    assert found == plain_search(texts, items)


def test_the_tables(spark):
    docs, items = table(spark, "documents").select("doc_id", "text"), table(spark, "benchmark").select("item_id", "text")
    found = searched(docs, items)
    assert found == plain_search([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert any(r[-1] for r in found)


@pytest.mark.parametrize("texts", [planted()[0], []])
def test_clean_rows_stay_whole(spark, texts):
    items = spark.createDataFrame(planted()[1], "item_id bigint, text string")
    docs = with_clashes(documents(spark, texts))
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    want = sorted(r[0] for r in plain_search(texts, planted()[1]) if not r[-1])
    assert sorted(r.doc_id for r in clean.collect()) == want


def test_an_empty_benchmark(spark):
    docs = documents(spark, odd_texts())
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([], "item_id bigint, text string"))
    assert clean.count() == len(odd_texts())
