"""Token-id files: texts as token ids in patched frame-of-reference blocks.

A file set is a folder of Parquet files with one row for each segment, a run of whole
documents in ascending ``doc_id`` order:

* ``shard``, ``segment``: order of the segments;
* ``doc_ids``, ``lengths``: the documents and their numbers of ids;
* ``n_ids``, ``starts``, ``data``: number of ids, byte position of each block, the blocks.

A block holds 1024 ids (the last one is filled up) as an 8-byte header (least id, bit width,
number of exceptions), the ids minus the least id in that many bits each, and the exceptions
that need more bits (position and value). The width fits 99 of 100 ids of the block.

Null or empty texts hold only the end id; rows that share a ``doc_id`` stay next to each
other; rows with a null ``doc_id`` come first. An empty table gives an empty file set.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.token_ids import encoder
from barlake.llm.words import blocks

BLOCK = 1024
PERCENTILE = 99
_HEADER = np.dtype([("least", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("position", "<u2"), ("value", "<u4")])
SEGMENTS = (
    "shard int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, starts binary, data binary"
)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def _place(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Write each row of bytes to its position."""
    out[at[:, None] + np.arange(rows.shape[1])] = rows


def _spread(width: int) -> list[tuple[int, int, int]]:
    """For each of 32 ids of so many bits: the 32-bit word it begins in, at which bit, and how many of its bits that word holds."""
    return [(k * width // 32, k * width % 32, 32 - k * width % 32) for k in range(32)]


def _narrow(ids: np.ndarray, width: int) -> np.ndarray:
    """Each row of ids in ``width`` bits each, as bytes."""
    ids = np.ascontiguousarray(ids.reshape(-1, 32).T)
    words = np.zeros((width, ids.shape[1]), np.uint32)
    for own, (word, bit, held) in zip(ids, _spread(width)):
        words[word] |= own << np.uint32(bit)
        if held < width:
            words[word + 1] |= own >> np.uint32(held)
    return np.ascontiguousarray(words.T).astype("<u4").view(np.uint8).reshape(-1, width * (BLOCK // 8))


def _widen(packed: np.ndarray, width: int) -> np.ndarray:
    """The ids of ``_narrow``, a row for each row of bytes."""
    words = np.ascontiguousarray(np.ascontiguousarray(packed).view("<u4").reshape(-1, width).T)
    ids = np.empty((32, words.shape[1]), np.uint32)
    for k, (word, bit, held) in enumerate(_spread(width)):
        ids[k] = words[word] >> np.uint32(bit)
        if held < width:
            ids[k] |= words[word + 1] << np.uint32(held)
    return (ids & np.uint32((1 << width) - 1)).T.reshape(-1, BLOCK)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of the ids, and the byte position of each block."""
    if not len(ids):
        return b"", np.zeros(0, np.uint32)
    table = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1])).astype(np.uint32).reshape(-1, BLOCK)
    least = table.min(axis=1)
    table = table - least[:, None]
    rank = BLOCK * PERCENTILE // 100
    width = _bits(np.partition(table, rank, axis=1)[:, rank])
    block, position = np.nonzero(table >> np.minimum(width, 31)[:, None].astype(np.uint32) * (width < 32)[:, None])
    count = np.bincount(block, minlength=len(table))
    sizes = _HEADER.itemsize + width * (BLOCK // 8) + count * _EXCEPTION.itemsize
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    header = np.zeros(len(table), _HEADER)
    header["least"], header["width"], header["exceptions"] = least, width, count
    _place(out, starts, header.view(np.uint8).reshape(len(table), -1))
    for bits in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == bits)
        inside = table[rows] & np.uint32((1 << int(bits)) - 1)
        _place(out, starts[rows] + _HEADER.itemsize, _narrow(inside, int(bits)))
    if len(block):
        exception = np.zeros(len(block), _EXCEPTION)
        exception["position"], exception["value"] = position, table[block, position]
        nth = np.arange(len(block)) - (np.cumsum(count) - count)[block]
        at = starts[block] + _HEADER.itemsize + width[block] * (BLOCK // 8) + nth * _EXCEPTION.itemsize
        _place(out, at, exception.view(np.uint8).reshape(len(block), -1))
    return out.tobytes(), starts.astype(np.uint32)


def unpack_blocks(data: bytes, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The first ``n_ids`` ids of the blocks at ``starts`` (any run of whole blocks)."""
    raw, starts = np.frombuffer(data, np.uint8), np.asarray(starts, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint32)
    header = raw[starts[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER)[:, 0]
    table = np.zeros((len(starts), BLOCK), np.uint32)
    for bits in np.unique(header["width"][header["width"] > 0]).astype(np.int64):
        rows = np.flatnonzero(header["width"] == bits)
        packed = raw[(starts[rows] + _HEADER.itemsize)[:, None] + np.arange(bits * (BLOCK // 8))]
        table[rows] = _widen(packed, int(bits))
    for row in np.flatnonzero(header["exceptions"]):
        at = starts[row] + _HEADER.itemsize + int(header["width"][row]) * (BLOCK // 8)
        found = np.frombuffer(data, _EXCEPTION, int(header["exceptions"][row]), int(at))
        table[row, found["position"]] = found["value"]
    return (table + header["least"][:, None]).ravel()[:n_ids]


def _one(value: object, kind: pa.DataType) -> pa.Array:
    """An array of this value alone; lists are taken as they are, without an object for each entry."""
    if pa.types.is_list(kind):
        return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value, kind.value_type))
    return pa.array([value], kind)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the column ``text`` of ``docs`` and write it to ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is a file that every executor can read; ``end_id`` follows each document.
    The rows are dealt out by ranges of ``doc_id``, so a file holds neighbouring documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = 0
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, first = encoder(tokenizer).encode(part.column("text"))
                ids = np.insert(ids, first[1:], end_id).astype(np.uint32)
                data, starts = pack_blocks(ids)
                row = {
                    "shard": part.column("shard")[0].as_py(),
                    "segment": segment,
                    "doc_ids": part.column("doc_id"),
                    "lengths": np.diff(first) + 1,
                    "n_ids": len(ids),
                    "starts": starts.tobytes(),
                    "data": data,
                }
                segment += 1
                types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([_one(v, t) for v, t in zip(row.values(), types)], list(row))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of a file set: ``doc_id, start, n_tokens, ids_crc32``, and ``ids`` if asked for.

    ``start`` counts the ids of all documents before this one in the whole file set.
    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                ids = unpack_blocks(row["data"].as_py(), np.frombuffer(row["starts"].as_py(), np.uint32), row["n_ids"].as_py())
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                own = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                columns = {
                    "shard": pa.repeat(row["shard"], len(own)),
                    "segment": pa.repeat(row["segment"], len(own)),
                    "doc_id": row["doc_ids"].values,
                    "within": pa.array(ends - lengths),
                    "n_tokens": row["lengths"].values,
                    "ids_crc32": pa.array([crc32(x.astype("<u4", copy=False)) for x in own], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(own, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.schema(SEGMENTS).parquet(path)
    schema = "shard int, segment int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint"
    found = files.mapInArrow(decode, schema + ", ids array<int>" * with_ids)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("shard", "segment", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # one row for each file
    shards = shards.select("shard", F.sum("n_ids").over(before.orderBy("shard")).alias("shard_start"))
    inner = F.sum("n_ids").over(before.partitionBy("shard").orderBy("segment"))
    bases = sizes.withColumn("segment_start", inner).join(shards, "shard").select(
        "shard",
        "segment",
        (F.coalesce("shard_start", F.lit(0)) + F.coalesce("segment_start", F.lit(0))).alias("base"),
    )
    columns = ["doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"]
    return found.join(bases, ["shard", "segment"]).select(*columns, *["ids"] * with_ids)
