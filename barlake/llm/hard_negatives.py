"""Hard negatives for anchor vectors: rows of another label that score almost as high as a positive.

Vectors are rounded down to integers, so that scores are exact. The angles of each row to a few reference
directions are stored with it. By the triangle inequality the angles of an anchor and of a row to one
reference bound the angle between the two; its cosine times both norms bounds their score. Rows with
similar angles lie together in tiles, and only anchors whose bounds for a tile overlap a window of scores
that they look for are multiplied with the tile's rows.

Anchors are a small set of queries against all rows. Both are dealt out in blocks of bounded size, and
each pair of blocks is one task's work, which returns only the best rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import work_dir

#: Rows and anchors of one task at most, about 100 MB together with 64 components each.
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 32_768
#: Reference directions, and the rows they are chosen from.
REFERENCES, SAMPLE = 12, 2_000
#: Integer components stay within this, so that sums of 8192 products fit in 64 bits.
LARGEST = 1 << 25
_TILE, _QUERIES = 512, 2048
_INDEX = "id bigint, label int, vector array<int>, angles array<double>"


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))), values.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference; a right one for vectors of zeros."""
    norms = np.linalg.norm(vectors, axis=1)
    shared = min(vectors.shape[1], references.shape[1])
    products = vectors[:, :shared].astype(float) @ references[:, :shared].T
    return np.arccos(np.clip(products / np.maximum(norms, 1e-300)[:, None], -1, 1))


def choose_references(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other: each is the sampled row with the largest angle to those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors[norms > 0] / norms[norms > 0][:, None]
    if not len(unit):
        return np.eye(1, max(1, vectors.shape[1]))
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def index_vectors(rows: DataFrame, path: str, scale: int = 256) -> DataFrame:
    """Write ``id, label, vector, angles`` of the rows (``id, label, vector``) that can take part to ``path``.

    Left out are rows with a null id, label or vector, or with a component that is null, infinite or not a
    number. A component x becomes ``floor(scale * x)``, at most ``LARGEST`` in size.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    near = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x.cast("double") * scale).cast("double")))
    usable = usable.select(F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), F.transform("vector", lambda x: near(x).cast("int")).alias("vector"))
    sample = usable.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow().column("vector").combine_chunks()
    references = choose_references(_matrix(sample).astype(float))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("vector")), references)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(angles) + 1) * len(references), pa.int32()), pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "vector", "angles"])

    usable.mapInArrow(measure, _INDEX).write.parquet(path)
    return rows.sparkSession.read.schema(_INDEX).parquet(path)


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with rows whose angles lie in ``low`` to ``high`` and norms in ``least`` to ``most``.

    The bounds are wider than needed by more than rounding can change.
    """
    closest = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1)
    farthest = np.where((angles + low <= np.pi) & (angles + high >= np.pi), np.pi, np.where(angles + high < np.pi, angles + high, 2 * np.pi - angles - low)).min(axis=1)
    top, bottom = np.cos(np.maximum(closest - 1e-6, 0)), np.cos(np.minimum(farthest + 1e-6, np.pi))
    spare = 1 + 1e-9 * norms * most
    return norms * np.where(bottom < 0, most, least) * bottom - spare, norms * np.where(top > 0, most, least) * top + spare


def _tiles(angles: np.ndarray) -> list[np.ndarray]:
    """Rows in tiles, by their nearest reference and their angle to it."""
    nearest = angles.argmin(axis=1)
    order = np.lexsort([angles.min(axis=1), nearest])
    return [np.sort(order[k : k + _TILE]) for k in range(0, len(order), _TILE)]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer rows, by floating point where that is exact as well."""
    largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if largest < 2**52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_rows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` best rows in each anchor's windows: position of the anchor, of the window and of the row, and the score.

    Anchors have ``id, label, vector, angles`` and ``low, high``, one score window in each column. Only rows
    of the same label, or only rows of others, are taken, and never the anchor itself.
    """
    norms, row_norms = (np.linalg.norm(x["vector"].astype(float), axis=1) for x in (anchors, rows))
    n, windows = anchors["low"].shape
    none = np.iinfo(np.int64).min
    best = np.full((n, windows, count), none)
    at = np.zeros((n, windows, count), np.int64)
    for tile in _tiles(rows["angles"]) if n and len(rows["id"]) else []:
        own, size = rows["angles"][tile], row_norms[tile]
        least, most = score_bounds(anchors["angles"], norms, own.min(axis=0), own.max(axis=0), size.min(), size.max())
        floor = np.maximum(anchors["low"], best[:, :, -1])  # rows below the last one found are of no use
        overlap = np.flatnonzero(((most[:, None] >= floor) & (least[:, None] <= anchors["high"])).any(axis=1))
        for k in range(0, len(overlap), _QUERIES):
            a = overlap[k : k + _QUERIES]
            score = _product(anchors["vector"][a], rows["vector"][tile])
            taken = (anchors["label"][a][:, None] == rows["label"][tile]) == same
            taken &= anchors["id"][a][:, None] != rows["id"][tile]
            for w in range(windows):
                inside = taken & (score >= floor[a, w][:, None]) & (score <= anchors["high"][a, w][:, None])
                q, r = np.nonzero(inside)
                if not len(q):
                    continue
                hit, q = np.unique(q, return_inverse=True)
                old = best[a[hit], w]
                known = np.nonzero(old > none)
                query = np.concatenate([q, known[0]])
                found = np.concatenate([score[inside], old[known]])
                row = np.concatenate([tile[r], at[a[hit], w][known]])
                order = np.lexsort([rows["id"][row], -found, query])
                query, found, row = query[order], found[order], row[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, found, row, place = (x[place < count] for x in (query, found, row, place))
                best[a[hit], w] = none
                best[a[hit[query]], w, place], at[a[hit[query]], w, place] = found, row
    anchor, window, place = np.nonzero(best > none)
    return anchor, window, at[anchor, window, place], best[anchor, window, place]


def _search(index: DataFrame, anchors: DataFrame, same: bool, count: int, n_rows: int, n_anchors: int) -> DataFrame:
    """``anchor_id, window, id, score``: the best rows in each window of each anchor (``low, high`` arrays)."""
    spark = index.sparkSession
    n_blocks = max(-(-n_rows // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    n_sets = -(-n_anchors // BLOCK_ANCHORS) or 1

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        is_anchor = pc.is_valid(group.column("low"))
        width = max(int(pc.max(pc.list_value_length(group.column("vector"))).as_py() or 0), 1)
        sides = []
        for part in (group.filter(is_anchor), group.filter(pc.invert(is_anchor))):
            side = {c: part.column(c).to_numpy() for c in ("id", "label")}
            lists = {c: part.column(c).combine_chunks() for c in ("vector", "angles", "low", "high")}
            side |= {"vector": _matrix(lists["vector"], width), "angles": _matrix(lists["angles"])}
            sides.append((side, lists))
        (queries, lists), (rows, _) = sides
        windows = np.diff(lists["low"].offsets.to_numpy())
        queries["low"], queries["high"] = _matrix(lists["low"]), _matrix(lists["high"])
        queries["high"][np.arange(queries["high"].shape[1]) >= windows[:, None]] = np.iinfo(np.int64).min  # no window
        anchor, window, row, score = best_rows(queries, rows, same, count)
        columns = {"anchor_id": queries["id"][anchor], "window": window.astype(np.int32), "id": rows["id"][row], "score": score}
        return pa.table(columns)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = F.lit(None).cast("array<bigint>")
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    chosen = F.pmod(F.xxhash64("id"), F.lit(n_sets)).cast("int")
    placed = index.select("*", none.alias("low"), none.alias("high"), block.alias("block"), numbers(n_sets).alias("set"))
    asked = anchors.select(*index.columns, "low", "high", numbers(n_blocks).alias("block"), chosen.alias("set"))
    found = placed.unionByName(asked).groupBy("block", "set").applyInArrow(search, "anchor_id bigint, window int, id bigint, score bigint")
    return found


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, then id, numbered from 1 in ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``id, label, vector``.

    An anchor's positives are the best other rows of its label. Each of them gets the best rows of other
    labels that score at most as high, and at least ``least_percent`` of it. Ties go to the smaller id.
    ``is_anchor`` is a condition on ``id`` or ``label``. Ids are unique, as those of rows that share one
    could not be told apart; of anchors with the same id one is used. Shorter vectors count as filled up
    with zeros. Rows that ``index_vectors`` leaves out are neither anchors, positives nor negatives.
    """
    spark = rows.sparkSession
    index = index_vectors(rows, work_dir(spark, "vectors"), scale)
    anchors = index.filter(is_anchor).dropDuplicates(["id"])
    n_rows, n_anchors = index.count(), anchors.count()
    whole = np.iinfo(np.int64)
    window = [F.array(F.lit(int(x)).cast("long")).alias(c) for c, x in (("low", whole.min + 1), ("high", whole.max))]
    found = _search(index, anchors.select("*", *window), True, positives, n_rows, n_anchors)
    near = _best(found, ["anchor_id"], positives)
    path = work_dir(spark, "positives")
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    near.write.parquet(path)
    near = spark.read.parquet(path)

    high = F.transform("positives", lambda p: p["score"])
    low = F.expr(f"transform(positives, p -> (p.score * {least_percent} + 99) div 100)")
    asked = anchors.join(near, F.col("id") == F.col("anchor_id")).select(*index.columns, low.alias("low"), high.alias("high"))
    found = _best(_search(index, asked, False, negatives, n_rows, n_anchors), ["anchor_id", "window"], negatives)
    positive = F.get("positives", "window")
    return found.join(near, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
