"""Connected components of large graphs, in few shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import checkpoint_dir


def stars(edges: DataFrame) -> DataFrame:
    """Fewer edges (``src, dst``) with the same components.

    Each ``dst`` keeps its edge to the smallest of its sources, and the other sources get an edge to
    that one. Members of a large group share most sources, so few edges are left for each.
    """
    sources = edges.dropna().groupBy("dst").agg(F.array_sort(F.collect_set("src")).alias("sources"))
    ends = F.explode(F.array_append("sources", F.col("dst"))).alias("end")
    linked = sources.select(F.col("sources")[0].alias("src"), ends).filter("src <> end")
    return linked.select("src", F.col("end").alias("dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, label`` for each node of the edges (``src, dst``); the label is the component's smallest node.

    In each round a node takes the smallest label around it and then that label's own label, so that long
    chains shorten by more than half. Each round is checkpointed; a lost executor costs one round at most.
    Edges with a null end are left out.
    """
    checkpoint_dir(edges.sparkSession)
    src, dst = F.col("src"), F.col("dst")
    ends = F.array(*[F.struct(a.alias("src"), b.alias("dst")) for a, b in ((src, dst), (dst, src), (src, src), (dst, dst))])
    both = edges.dropna().select(F.explode(ends).alias("edge")).select("edge.*").distinct()
    both = both.repartition("src").checkpoint()
    labels = both.groupBy(src.alias("node")).agg(F.min("dst").alias("label"))
    while True:
        around = both.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(dst.alias("node"))
        own = F.max(F.when(src == dst, F.col("label"))).alias("old")
        around = around.agg(F.min("label").alias("label"), own)
        above = around.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = around.join(above, "label").select("node", F.col("up").alias("label"), "old").checkpoint()
        if labels.filter("label <> old").isEmpty():
            return labels.select("node", "label")
