"""Intermediate tables that are written once and read by several steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import work_dir

#: Bits of the map that ``likely`` sends to each executor (2 MB), and of one of its rows, as Spark builds them.
_BITS, _ROW_BITS = 1 << 24, 1 << 15


def written(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The table written to the shared work folder and read back.

    Its lineage ends there, and Spark plans with its true size. A checkpoint keeps the estimated size of
    what made it, which grows with each join of a loop until the estimate itself fills the memory.
    """
    return _written(table, work_dir(table.sparkSession, name), compression)


def _written(table: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[..., DataFrame]]:
    """A function like ``written`` for tables that are needed inside this block only; they are removed at its end."""
    folder = work_dir(spark, name)
    try:
        yield lambda table, name, compression="snappy": _written(table, f"{folder}/{name}", compression)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def likely(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others.

    A join that follows then shuffles few other rows, however wide they are. What is broadcast is a map of
    hashed keys, whose size is fixed: more keys only let more other rows pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(_BITS))
    place = F.floor(bit / _ROW_BITS).alias("_place")
    seen = keys.groupBy(place).agg(F.bitmap_construct_agg(bit % _ROW_BITS).alias("_seen"))
    marked = rows.withColumns({"_place": place, "_bit": (bit % _ROW_BITS).cast("int")}).join(F.broadcast(seen), "_place")
    byte = F.conv(F.hex(F.expr("substring(_seen, _bit div 8 + 1, 1)")), 16, 10).cast("long")
    return marked.filter(F.getbit(byte, F.col("_bit") % 8) == 1).select(*rows.columns)
