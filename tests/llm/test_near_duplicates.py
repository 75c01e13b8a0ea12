"""Groups of similar documents against a comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from barlake.llm import near_duplicates
from barlake.llm.tables import likely
from tests.llm.rows import documents, made_text, odd_texts, table, with_clashes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_groups(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
        runs = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)] or [tuple(words)] * bool(words)
        sets.append(set(runs))
    label = list(range(len(rows)))

    def root(k: int) -> int:
        while label[k] != k:
            k = label[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    label[root(a)] = root(b)
    smallest: dict[int, int] = {}
    for k, (doc, _) in enumerate(rows):
        smallest[root(k)] = min(doc, smallest.get(root(k), doc))
    return sorted((doc, len(sets[k]), smallest[root(k)]) for k, (doc, _) in enumerate(rows))


def changed(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else f"new{rng.randint(0, 10**6)}" for w in text.split())


def planted() -> list[tuple]:
    """Copies with few and with many changes around the threshold, chains of changes, and short texts."""
    rows = [*odd_texts()]
    for group in range(12):
        text = made_text(100 + group, [12, 30, 80, 200, 700, 2500][group % 6])
        for copy in range(12):
            rows.append((10_000 + 100 * group + copy, changed(text, copy * 0.006, copy)))
            if group % 2:
                text = rows[-1][1]
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_planted_copies(spark, size, percent):
    found = near_duplicates.near_duplicates(documents(spark, planted()), size, percent)
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(planted(), size, percent)


def test_neighbourhoods_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    found = near_duplicates.near_duplicates(documents(spark, planted()), 3, 90)
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(planted(), 3, 90)


def test_a_table(spark):
    docs = table(spark, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, 3, 90)
    assert sorted(tuple(r) for r in found.collect()) == plain_groups([tuple(r) for r in docs.collect()], 3, 90)


def test_one_of_each_group_stays(spark):
    docs = with_clashes(documents(spark, planted()))
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    want = sorted(doc for doc, _, component in plain_groups(planted(), 5, 80) if doc == component)
    assert sorted(r.doc_id for r in kept.collect()) == want


def test_empty_table(spark):
    assert near_duplicates.keep_one(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_cell(percent):
    numbers = np.random.default_rng(percent)
    levels = near_duplicates.size_levels(percent)
    for n in [*range(1, 40), 400, 401, 499, 500, 624, 625]:
        for extra in {0, n * (100 - percent) // 200, n * (100 - percent) // 100}:
            shared = numbers.integers(0, 2**63, n - extra, dtype=np.uint64)
            for own in (extra, 0):  # the other set has as many of its own as the link allows
                most = max(0, len(shared) * 100 // percent - len(shared) - own)
                a, b = (np.unique(np.append(shared, numbers.integers(0, 2**63, k, dtype=np.uint64))) for k in (own, most))
                linked = 100 * len(shared) >= percent * (len(shared) + own + most)
                if linked and own + most:
                    assert np.intersect1d(*(near_duplicates.cells(s, percent, levels) for s in (a, b))).size


def test_few_rows_without_a_key_are_left_for_a_join(spark):
    rows, keys = spark.range(-50_000, 50_000).selectExpr("id as doc_id", "'text' as text"), spark.range(-40_000, 40_000, 40).toDF("doc_id")
    found = likely(rows, keys, "doc_id")
    assert found.columns == rows.columns
    assert found.join(keys, "doc_id").count() == 2000 <= found.count() < 2100
