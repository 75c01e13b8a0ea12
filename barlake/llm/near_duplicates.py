"""Documents with nearly the same word shingles, found exactly and grouped.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Documents with equal sets are one node from the start. The join then has two steps:

1. *Cells.* A set's shingles are hashed into more groups than two linked sets of that size can have
   differences, so linked sets agree on at least one whole group, and on one of the larger ones. Nodes that share
   a group's content fall into one neighbourhood. Text that merely quotes the same passages does
   not, as the rest of a group differs.
2. *Count vectors.* Within a neighbourhood, shingles are hashed into 64 groups and the group
   counts are points of an R-tree. The sum of the smaller counts bounds the overlap of two sets,
   and that of two boxes the overlap of all sets in them. Pairs that pass are compared in full,
   unless they are connected already.

A neighbourhood of any size is worked on in blocks of bounded size, two at a time. No pairs are
written out but those that connect two parts of a component.

Texts that are null or have no words have no shingles and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import components, stars
from barlake.llm.tables import likely, scratch, written
from barlake.llm.words import _BASE, blocks, find_words, hash_runs, hash_words, mix

#: Shingles of a neighbourhood that two blocks hold together, about 100 MB with their texts.
BLOCK_SHINGLES = 2_000_000
_GROUPS = 64
_FINE_GROUPS = 256
_LEAF = 32
_SPARE = 1.5


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, A-Z as a-z; a shorter text is one run."""
    words = find_words(texts)
    hashes = hash_words(words, lower=True)
    for start, end in zip(words.first[:-1], words.first[1:]):
        yield np.unique(hash_runs(hashes[start:end], min(size, max(1, end - start))))


def _node(shingles: np.ndarray) -> np.int64:
    """A number for the whole set."""
    return mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]


def _sums(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """The sum of each group's 64-bit values, without the carry."""
    low = np.bincount(groups, (values & np.uint64(0xFFFFFFFF)).astype(float), count).astype(np.uint64)
    high = np.bincount(groups, (values >> np.uint64(32)).astype(float), count).astype(np.uint64)
    return low + (high << np.uint64(32))


def size_levels(percent: int, most: int = 1 << 40) -> list[int]:
    """First set size of each level; the sizes of linked sets lie in one level or in two neighbouring ones."""
    levels = [1]
    while levels[-1] < most:
        levels.append(levels[-1] * 100 // percent + 1)
    return levels


def cells(shingles: np.ndarray, percent: int, levels: list[int]) -> np.ndarray:
    """Keys of which two linked, unequal sets share at least one.

    Linked sets of ``a`` and ``b`` shingles differ in at most ``(a + b) * (100 - percent) / (100 + percent)``, so
    of one more group than that at least one is equal in both. So many of a set's groups have keys, for the
    largest ``b`` that it may link with, and the first ones in an order that is the same for all sets: larger
    groups first, then by their hashes. Of two linked sets take the one whose last key comes earlier in that
    order. One of its groups is equal in the other set, and has a key there too, as that set's keys go on
    further. Groups of few shingles, which sets share by a common phrase, come last.
    """
    size = len(shingles)
    level = int(np.searchsorted(levels, size, "right")) - 1
    keys = []
    for tag in (level, level + 1):  # the level of the larger set of a pair
        most = levels[tag + 1] - 1
        partner = min(most, size * 100 // percent)
        differences = (size + partner) * (100 - percent) // (100 + percent)
        if not differences or partner < levels[tag]:
            continue
        count = int(_SPARE * (2 * most * (100 - percent) // (100 + percent) + 1)) + 1
        groups = (shingles % np.uint64(count)).astype(np.int64)
        sizes = np.bincount(groups, minlength=count)
        own = mix(_sums(shingles, groups, count) + np.arange(count, dtype=np.uint64) * _BASE)
        own = mix(own + np.uint64(tag))
        keys.append(own[np.lexsort([own, -sizes])[: differences + 1]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class _Box(NamedTuple):
    points: np.ndarray
    most: np.ndarray
    smallest: int
    largest: int
    parts: tuple


def _tree(points: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> _Box:
    """An R-tree over the points, halved where they are spread most."""
    own = counts[points]
    parts = ()
    if len(points) > _LEAF:
        order = points[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        half = len(order) // 2
        parts = (_tree(order[:half], counts, sizes), _tree(order[half:], counts, sizes))
    return _Box(points, own.max(axis=0), int(sizes[points].min()), int(sizes[points].max()), parts)


def links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that connect all sets which links connect, each with the first of its component.

    With both sides 0 and 1 present, only pairs across them are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    counts = np.array([np.bincount((s >> np.uint64(40)).astype(np.int64) % _GROUPS, minlength=_GROUPS) for s in sets], np.int32)
    label = np.arange(len(sets))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        both = sizes[a][:, None] + sizes[b]
        open_ = label[a][:, None] != label[b]
        open_ &= np.minimum(counts[a][:, None], counts[b]).sum(axis=2) * (100 + percent) >= percent * both
        for i, j in np.argwhere(open_):
            x, y = a[i], b[j]
            if label[x] == label[y]:
                continue
            common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                low, high = sorted((label[x], label[y]))
                label[label == high] = low

    def join(a: _Box, b: _Box) -> None:
        if a.largest * 100 < b.smallest * percent or b.largest * 100 < a.smallest * percent:
            return
        if np.minimum(a.most, b.most).sum() * (100 + percent) < percent * (a.smallest + b.smallest):
            return
        if not a.parts and not b.parts:
            compare(a.points, b.points)
        elif a is b:
            join(a.parts[0], a.parts[0])
            join(a.parts[1], a.parts[1])
            join(*a.parts)
        elif len(a.points) >= len(b.points):
            for part in a.parts:
                join(part, b)
        else:
            for part in b.parts:
                join(a, part)

    sides = [np.flatnonzero(side == k) for k in (0, 1)]
    trees = [_tree(points, counts, sizes) for points in sides if len(points)]
    join(trees[0], trees[-1])
    return [(int(label[k]), int(k)) for k in np.flatnonzero(label != np.arange(len(sets)))]


def _spread(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of many groups."""
    return np.bincount((shingles >> np.uint64(32)).astype(np.int64) % _FINE_GROUPS, minlength=_FINE_GROUPS)


def _possible(near: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``near`` (``src, dst, members``) without pairs that cannot link, by the summed smaller counts of their groups.

    Only pairs that never shared a cell with others are judged: in larger cells an edge stands for all members.
    """
    pairs = near.filter("members = 2")
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    known = sketches.filter("spread is not null").join(ends, "node", "left_semi")
    known = known.groupBy("node").agg(F.first("spread").alias("spread"), F.first("n_shingles").alias("n"))
    for end in ("src", "dst"):
        pairs = pairs.join(known.select(F.col("node").alias(end), F.col("spread").alias(f"{end}_spread"), F.col("n").alias(f"{end}_n")), end)
    smaller = F.zip_with("src_spread", "dst_spread", lambda a, b: F.least(a, b))
    shared = F.aggregate(smaller, F.lit(0), lambda total, n: total + n)
    able = pairs.filter(shared * (100 + percent) >= percent * (F.col("src_n") + F.col("dst_n")))
    return near.filter("members > 2").select("src", "dst").unionByName(able.select("src", "dst"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents link when ``100 * shared >= percent * all`` of their distinct shingles of ``size`` words;
    ``component_id`` is the smallest ``doc_id`` that links reach. Rows with the same ``doc_id`` are taken
    as separate documents of that id.
    """
    spark = docs.sparkSession
    levels = size_levels(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}  # equal sets need their cells once; this spares most exact copies
        for batch in batches:
            for part in blocks(batch, "text"):
                counts, nodes, keys, spreads = [], [], [], []
                for shingles in shingle_sets(part.column("text"), size):
                    counts.append(len(shingles))
                    nodes.append(int(_node(shingles)) if len(shingles) else None)
                    keys.append([] if nodes[-1] in seen else cells(shingles, percent, levels).view(np.int64))
                    spreads.append(None if nodes[-1] in seen else _spread(shingles))
                    seen.add(nodes[-1])
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64())]
                columns += [pa.array(keys, pa.list_(pa.int64())), pa.array(spreads, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "cells", "spread"])

    def connect(group: pa.Table) -> pa.Table:
        own = group.sort_by("node").combine_chunks()
        parts = [part for batch in own.to_batches() for part in blocks(batch, "text")]
        sets = [s for part in parts for s in shingle_sets(part.column("text"), size)]
        nodes = own.column("node").to_numpy()
        first = {n: k for k, (n, s) in enumerate(zip(nodes, sets)) if _node(s) == n}  # rows may share a doc_id
        rows = np.array(list(first.values()), np.int64)
        side = (own.column("block").to_numpy() != own.column("low").to_numpy()).astype(int)[rows]
        nodes = nodes[rows]
        pairs = np.array(links([sets[k] for k in rows], side, percent), np.int64).reshape(-1, 2)
        return pa.table({"src": nodes[pairs[:, 0]], "dst": nodes[pairs[:, 1]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, node bigint, cells array<bigint>, spread array<int>"
    with scratch(spark, "cells") as write:
        sketches = write(texts.mapInArrow(sketch, schema), "sketches")
        cell = sketches.select(F.explode("cells").alias("cell"), "node")
        group = Window.partitionBy("cell")
        first, members = F.first("node").over(group.orderBy("node")), F.count("*").over(group)
        near = cell.select(first.alias("src"), F.col("node").alias("dst"), members.alias("members")).filter("src <> dst")
        near = written(near.groupBy("src", "dst").agg(F.max("members").alias("members")), "near")
        sketches = written(sketches.drop("cells"), "sketches")
    around = components(stars(_possible(near, sketches, percent))).withColumnRenamed("label", "around")

    one = sketches.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = one.join(around, "node")
    blocks_of = members.groupBy("around").agg(F.ceil(2 * F.sum("n") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    members = members.join(blocks_of, "around").withColumn("block", F.pmod("node", "n_blocks").cast("int"))
    members = written(members, "members")
    others = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    placed = likely(texts, members, "doc_id").join(members, "doc_id").select("node", "text", "around", "block", others.alias("other"))
    grouped = placed.select("node", "text", "block", "around", low, high)
    found = grouped.groupBy("around", "low", "high").applyInArrow(connect, "src bigint, dst bigint")

    linked = components(found)
    groups = one.join(linked, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = groups.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = groups.join(smallest, "label").select("node", "component_id")
    return sketches.join(component, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that ``near_duplicates`` groups with a smaller ``doc_id``."""
    copies = near_duplicates(docs, size, percent).filter("component_id <> doc_id").select("doc_id").distinct()
    copies = written(copies, "copies")  # with its true size known, texts are shuffled only if there are many
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
