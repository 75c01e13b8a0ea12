"""Url verdicts, licences, tool calls and toxicity on small rows worked out by hand, and held-out labels."""

from __future__ import annotations

import json
import os
import random

from pyspark.sql import functions as F

from barlake.llm import host_reputation, licenses, queries, tool_calls, toxicity
from tests.llm.rows import documents, odd_texts


def test_rules_come_first_and_bad_hosts_are_blocked(spark):
    urls = {
        1: "https://www.Example.COM/en/a?b=/c", 2: "http://example.com/en/", 3: "http://a.example.com/de#x", 4: "x://shop.net/fr/1",
        5: None, 6: "no host here", 7: "http://notexample.com/en/", 8: "http://unseen.org/a",
    }
    urls |= {100 + k: f"http://{'bad' if k % 2 else 'good'}.org/{k}" for k in range(80)}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    outcomes = spark.createDataFrame([(100 + k, k % 2) for k in range(80)], "page_id bigint, bad int")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, queries.URL_RULES, outcomes).collect()}
    assert len(found) == len(urls)
    assert [found[k].verdict for k in range(1, 9)] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert [found[k].rule for k in (1, 2, 3, 4, 5, 7)] == ["www.example.com/en/", "example.com/en/", "com/", "net/fr/", None, "com/"]
    assert (found[1].host, found[1].path, found[5].host, found[6].path) == ("www.example.com", "/en/a", "", "")
    assert all(found[100 + k].verdict == ("block" if k % 2 else "allow") for k in range(80))


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    urls = {k: f"http://{'abc'[k % 3]}.{'bad' if k < 60 else 'good'}.org/{k}" for k in range(120)} | {200: "http://new.bad.org/", 201: "http://new.good.org/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    outcomes = spark.createDataFrame([(k, int(k < 60)) for k in range(120)], "page_id bigint, bad int")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, queries.URL_RULES, outcomes).collect()}
    assert (found[200].verdict, found[201].verdict) == ("block", "allow")
    assert found[200].bad_share > 0.8 and found[201].bad_share < 0.2


def test_files_have_the_licence_of_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("src/a.py", "x = 1"), ("src/b.py", "# Licensed under the Apache License, Version 2.0.\nx"),
        ("other/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("other/deep/c.txt", None), (None, "x"),
    ]
    found = licenses.scan_licences(spark.createDataFrame(files, "path string, text string"), licenses.template_table(spark))
    assert {(r.path, r.licence, r.declared_in) for r in found.collect()} == {
        ("LICENSE", "MIT", "LICENSE"), ("src/a.py", "MIT", "LICENSE"), ("src/b.py", "Apache-2.0", "src/b.py"),
        ("other/COPYING", "GPL-3.0", "other/COPYING"), ("other/deep/c.txt", "GPL-3.0", "other/COPYING"),
    }


def test_calls_are_linked_ordered_and_validated(spark):
    # this chat is made up for the test
    calls = [
        {"id": "a", "name": "search", "arguments": {"query": "x"}}, {"id": "b", "name": "search", "arguments": {"query": {"$result": "a"}}},
        {"id": "c", "name": "nothing", "arguments": {}}, {"id": "d", "name": "search", "arguments": {"limit": 3}},
        {"id": "e", "name": "search", "arguments": {"query": {"$result": "e"}}},
    ]
    chat = [
        ("k", 1, "user", "Hello"), ("k", 2, "assistant", json.dumps({"tool_calls": calls})), ("k", 3, "tool", '{"call_id": "a", "content": 5}'),
        ("k", 4, "tool", '{"call_id": "z", "content": 1}'), ("k", 5, "assistant", None),
    ]
    tools = tool_calls.tool_table(spark, {"search": {"query": ("string", True), "limit": ("integer", False)}})
    rows = tool_calls.format_chats(spark.createDataFrame(chat, "conv_id string, turn int, role string, text string"), tools).collect()
    linked = {json.loads(r.line)["id"]: (r.status, r.level) for r in rows if r.status != "message"}
    assert linked["a"] == ("ok", 0) and linked["b"] == ("no result", 1)
    assert {k: linked[k][0] for k in "cdez"} == {"c": "unknown tool", "d": "bad arguments", "e": "circular", "z": "no call"}
    assert sum(r.status == "message" for r in rows) == 2


def test_calls_that_cannot_be_linked_have_rows(spark):
    # this chat is made up for the test
    call = lambda **more: json.dumps({"tool_calls": [{"name": "search", "arguments": {"query": "x"}} | more]})
    chat = [
        ("k", 1, "assistant", call()), ("k", 2, "assistant", call(id="a")), ("k", 3, "assistant", call(id="a")), ("k", 4, "tool", '{"call_id": "a", "content": 5}'),
        ("k", 5, "tool", '{"call_id": "a", "content": 6}'), (None, 1, "assistant", call(id="a")), (None, 1, "assistant", call(id="a")),
        (None, 2, "tool", '{"call_id": "a", "content": 7}'), ("k", 6, "assistant", '{"tool_calls": []}'),
    ]
    tools = tool_calls.tool_table(spark, {"search": {"query": ("string", True)}})
    rows = tool_calls.format_chats(spark.createDataFrame(chat, "conv_id string, turn int, role string, text string"), tools).collect()
    assert sorted((r.conv_id or "", r.turn, r.status) for r in rows) == [
        ("", 1, "no chat"), ("", 1, "no chat"), ("", 2, "no chat"),
        ("k", 1, "no id"), ("k", 2, "ok"), ("k", 3, "repeated id"), ("k", 5, "repeated id"), ("k", 6, "message"),
    ]
    assert [json.loads(r.line)["result"] for r in rows if r.status == "ok"] == [5]


def levels_by_hand(needs: dict[str, list[str]]) -> dict[str, int]:
    """Place calls one after another once all that they need are placed."""
    level: dict[str, int] = {}
    while fresh := {c: 1 + max((level[n] for n in own), default=-1) for c, own in needs.items() if c not in level and all(n in level for n in own)}:
        level |= fresh
    return level


def test_levels_of_long_chains_and_tangled_calls(spark):
    rng = random.Random(4)
    chats = {"chain": {f"c{k}": [f"c{k + 1}"] if k < 3000 else [] for k in range(3001)}}
    chats["circle"] = {"a": ["b"], "b": ["c"], "c": ["a"], "d": ["c", "e"], "e": [], "f": ["e"], "g": ["gone"], "h": ["g", "e"]}
    for k in range(6):
        chats[f"r{k}"] = {f"c{i}": [f"c{j}" for j in {rng.randrange(i) for _ in range(rng.randint(0, 3))}] if i else [] for i in range(25)}
    rows = [(chat, call, own) for chat, needs in chats.items() for call, own in needs.items()]
    found = tool_calls._order(spark.createDataFrame(rows, "conv_id string, call_id string, needs array<string>")).collect()
    assert len(found) == sum(len(levels_by_hand(needs)) for needs in chats.values())
    want = {(chat, call): level for chat, needs in chats.items() for call, level in levels_by_hand(needs).items()}
    assert {(r.conv_id, r.call_id): r.level for r in found} == want


def test_hosts_that_all_agree(spark):
    pages = spark.createDataFrame([(k, f"http://{'ab'[k % 2]}.org/") for k in range(20)], "page_id bigint, url string")
    for bad, verdict in ((0, "allow"), (1, "block")):
        outcomes = pages.select("page_id", F.lit(bad).alias("bad"))
        assert {r.verdict for r in host_reputation.judge_urls(pages, [], outcomes).collect()} == {verdict}


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.toxic_documents(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 0.95 * len(scored)


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = documents(spark, odd_texts())
    detector = toxicity.fit(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert [r.score for r in toxicity.score(docs, detector).collect()] == [0.0] * len(odd_texts())


def test_training_texts_are_chosen_once_and_toxic_if_any_copy_is(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b"), (3, "c"), (4, None), (5, "d"), (6, "e"), (None, "f")])
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1), (5, 2), (9, 1), (None, 1)], "doc_id bigint, toxic int")
    assert sorted(map(tuple, toxicity.training_texts(docs, labels).collect())) == [("a b", 1), ("c", 0)]
