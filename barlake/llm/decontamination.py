"""Find benchmark passages in documents, exactly and with DataFrame functions only.

Every benchmark item is a set of windows of consecutive words. A document contains a window only
if it contains the window's rarest word, so that one word is the whole prefix of the join: words
are ordered by how often documents use them, document words meet windows on the rarest one, the
word's place in the window bounds where the window can lie, and what is left is compared in full.

The benchmark is broadcast in blocks of a bounded number of words, normally one, and each block
meets all documents; a larger benchmark needs more passes but no more memory.

Words are runs of letters and digits, with A-Z as a-z; all characters beyond ASCII count as
letters. Null texts have no words, and items without words have no windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of benchmark items that are broadcast at once, about 100 MB with their windows.
BLOCK_WORDS = 300_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z and nothing else changed; ``lower`` is faster but only right for plain ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, phrase, n`` for each window of each item, its words joined by blanks."""
    n = F.size("words")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))))
    found = items.filter(n > 0).select("item_id", "words", starts.alias("at"))
    phrase = F.slice("words", F.col("at"), F.lit(size))
    return found.select("item_id", F.concat_ws(" ", phrase).alias("phrase"), F.size(phrase).alias("n")).distinct()


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, start, n, phrase`` wherever a window occurs; ``windows`` is small enough to broadcast."""
    phrases = windows.select("phrase", "n").distinct()
    tokens = phrases.select("phrase", "n", F.posexplode(F.split("phrase", " ")).alias("place", "word"))
    used = texts.select(F.explode("words").alias("word")).select(ascii_lower(F.col("word")).alias("word"))
    counts = used.join(F.broadcast(tokens.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("used"))
    ordered = tokens.join(counts, "word", "left").groupBy("phrase", "n")
    rarest = ordered.agg(F.min(F.struct(F.coalesce("used", F.lit(0)).alias("used"), "word", "place")).alias("first"))
    prefix = rarest.filter("first.used > 0").select("phrase", "n", "first.word", "first.place")

    places = texts.select("doc_id", "words", F.posexplode("words").alias("at", "raw"))
    places = places.withColumn("word", ascii_lower(F.col("raw"))).drop("raw")
    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.col("n") <= F.size("words"))
    text = F.concat_ws(" ", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n")))
    met = places.join(F.broadcast(prefix), "word").filter(inside & (ascii_lower(text) == F.col("phrase")))
    return met.select("doc_id", start.alias("start"), "n", "phrase")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for each row of ``docs``.

    A window is ``size`` consecutive words of an item (``item_id, text``), or all words of a shorter
    one. ``n_hit`` counts document words inside any occurrence of a window, ``n_items`` the items with
    such windows; ``items_sha256`` is the hash of their ids, sorted as text and joined by commas. An
    item without an id makes hits but isn't counted. Rows that share a ``doc_id`` share their hits.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(ascii_lower(F.col("text"))).alias("words"))
    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    total = items.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    n_blocks = total // BLOCK_WORDS + 1
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks))
    hits = []
    for k in range(n_blocks):
        windows = _windows(items.filter(block == k) if n_blocks > 1 else items, size)
        found = _occurrences(texts, windows)
        hits.append(found.join(windows.select("phrase", "item_id"), "phrase").select("doc_id", "start", "n", "item_id"))
    hits = reduce(DataFrame.unionByName, hits).checkpoint()

    end = F.col("start") + F.col("n")
    before = Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("doc_id", "start", "n").distinct().withColumn("reached", F.max(end).over(before))
    fresh = end - F.greatest("start", F.least(F.coalesce("reached", "start"), end))
    hit = spans.groupBy("doc_id").agg(F.sum(fresh).alias("n_hit"))
    found = hits.select("doc_id", "item_id").distinct().groupBy("doc_id")
    found = found.agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return texts.select("doc_id", F.size("words").cast("long").alias("n_words")).join(hit.join(found, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    found = find_benchmark(docs, benchmark, size).filter("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
