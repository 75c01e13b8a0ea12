"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence. Their pieces are packed by bin
completion on the histogram of lengths, which has at most ``capacity`` entries whatever the
number of documents: for the largest length left, a branch-and-bound search enumerates the
undominated ways to fill the rest of that sequence, starting from the best-fit filling, and the
best one is repeated while its lengths last. Spark then deals the pieces out to that plan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.token_ids import encoder
from barlake.llm.words import blocks
from barlake.session import work_dir

#: Fillings that one search may look at before it keeps the best so far.
EFFORT = 2000
#: Pieces of one length are numbered in so many groups, so that a very common length has no single task.
GROUPS = 64


class Filling(NamedTuple):
    """``repeat`` sequences that each hold ``copies`` pieces of each length in ``lengths``."""

    lengths: tuple[int, ...]
    copies: tuple[int, ...]
    repeat: int


def best_filling(room: int, lengths: list[int], counts: dict[int, int], effort: int = EFFORT) -> list[int]:
    """Pieces, largest first, that leave as little of ``room`` as possible; ``lengths`` ascend.

    The search takes large pieces first, so its first filling is the best-fit one, and it ends
    early where nothing is left over. A piece after which no other fits is only tried if it is the
    largest that fits: any smaller one in its place is dominated.
    """
    best: list[int] = []
    least, looked = room, 1
    path: list[int] = []
    used: Counter[int] = Counter()
    steps = [(room, bisect_right(lengths, room) - 1, True)]  # room left, next length to try, and whether it is the first
    while steps:
        left, at, first = steps.pop()
        if at < 0 or not least or (looked >= effort and len(best) != len(path)):
            if path:
                used[path.pop()] -= 1
            continue
        length = lengths[at]
        if used[length] == counts[length]:
            steps.append((left, at - 1, first))
            continue
        steps.append((left, (min(at, bisect_right(lengths, left - lengths[0])) if first else at) - 1, False))
        path.append(length)
        used[length] += 1
        left -= length
        looked += 1
        if left < least:
            best, least = path.copy(), left
        steps.append((left, bisect_right(lengths, min(left, length)) - 1, True))
    return best


def plan(counts: dict[int, int], capacity: int, effort: int = EFFORT) -> list[Filling]:
    """Fillings that use up ``counts`` pieces of each length in few sequences of ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    fillings = []
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        chosen = [largest, *best_filling(capacity - largest, lengths, left, effort)]
        left[largest] += 1
        own = sorted(set(chosen), reverse=True)
        copies = tuple(chosen.count(length) for length in own)
        repeat = min(left[length] // k for length, k in zip(own, copies))
        fillings.append(Filling(tuple(own), copies, repeat))
        for length, k in zip(own, copies):
            left[length] -= k * repeat
            if not left[length]:
                lengths.remove(length)
    return fillings


def fewest(counts: dict[int, int], capacity: int) -> list[Filling]:
    """The better of bin completion and plain best fit, which is bin completion without a search."""
    plans = [plan(counts, capacity, effort) for effort in (EFFORT, 1)]
    return min(plans, key=lambda p: sum(f.repeat for f in p))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece of at most ``capacity`` ids.

    ``end_id`` closes each document; null or empty texts consist of it alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, first = encoder(tokenizer).encode(part.column("text"))
                raw = np.insert(ids, first[1:], end_id).astype("<u4")
                lengths = np.diff(first) + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                begin = (np.cumsum(lengths) - lengths)[row] + start
                sums = [crc32(raw[a : a + n].tobytes()) for a, n in zip(begin, length)]
                columns = [piece.astype(np.int32), start, length, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), *map(pa.array, columns)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read more than once and must give the same rows each time, as a table does.
    Sequences have no gaps: each starts at offset 0 and its pieces follow one another.
    """
    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(GROUPS)).cast("int")
    pieces = pieces.withColumn("length_group", group)
    counts = pieces.groupBy("length", "length_group").agg(F.count("*").alias("n"))
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # capacity rows at most
    table = []
    sequences = 0
    used = dict.fromkeys([r["length"] for r in histogram], 0)
    for filling in fewest({r["length"]: r["n"] for r in histogram}, capacity):
        offset = 0
        for length, copies in zip(filling.lengths, filling.copies):
            table.append((length, used[length], sequences, copies, offset))
            used[length] += copies * filling.repeat
            offset += copies * length
        sequences += filling.repeat
    steps = np.array(sorted(table), np.int64).reshape(-1, 5)
    keys = steps[:, 0] << 48 | steps[:, 1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            step = steps[np.searchsorted(keys, length << 48 | nth, "right") - 1].T
            since = nth - step[1]
            sequence = step[2] + since // step[3]
            offset = step[4] + since % step[3] * length
            batch = batch.drop_columns(["nth"])
            yield batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    before = Window.partitionBy("length").orderBy("length_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "length_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "length_group").orderBy(*[c for c in pieces.columns if c != "length_group"])
    numbered = pieces.withColumn("row", F.row_number().over(own)).join(bases, ["length", "length_group"])
    numbered = numbered.withColumn("nth", F.col("base") + F.col("row") - 1).drop("base", "row", "length_group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "nth")
    return numbered.mapInArrow(deal, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset`` beside the piece's columns.

    Texts are encoded once; the pieces (without ids) are written under ``spark.checkpoint.dir``.
    """
    path = work_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, end_id, capacity).write.parquet(path)
    return place(docs.sparkSession.read.parquet(path), capacity)
