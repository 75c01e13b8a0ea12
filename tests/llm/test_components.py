"""Connected components and their thinned-out edges against a plain search."""

import random

from barlake.llm.components import components, stars


def _smallest_reached(edges):
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_stars_keep_the_components(spark):
    rng = random.Random(4)
    edges = [tuple(sorted(rng.sample(range(60), 2))) for _ in range(45)]
    found = components(stars(spark.createDataFrame(edges, "src bigint, dst bigint")))
    assert {r.node: r.label for r in found.collect()} == _smallest_reached(edges)


def test_members_with_the_same_sources_keep_one_edge_each(spark):
    edges = [(src, dst) for src in range(10) for dst in range(10, 200)]
    thin = stars(spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert thin.count() == 199  # one for each node but the smallest


def test_no_edges(spark):
    assert components(stars(spark.createDataFrame([], "src bigint, dst bigint"))).count() == 0
