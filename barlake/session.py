"""Session settings the library relies on: checkpoint and table storage locations.

On a cluster, ``spark.checkpoint.dir`` names a shared folder that every
executor can reach; the library keeps its checkpoints and written tables
under it.  Only where it is unset (a local run or a test) does the library
make a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task sorts at once in jobs that deal them by ``spread``.
TASK_ROWS = 250_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or made locally if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = tempfile.mkdtemp(prefix="barlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over tasks of about ``TASK_ROWS`` rows each, ``count`` being their number.

    A task's memory then stays the same however many rows there are and whatever the session's number of
    shuffle partitions is.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, count // TASK_ROWS + 1)
    return rows.repartition(tasks, *keys)


def spread_if_large(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``spread`` if they are more than all cores can sort at once without spilling.

    Spark sizes tasks by compressed bytes, which say little about the memory that sorting takes. Fewer rows are
    left to it, as it writes fewer files then.
    """
    large = count > TASK_ROWS * rows.sparkSession.sparkContext.defaultParallelism
    return spread(rows, count, *keys) if large else rows
