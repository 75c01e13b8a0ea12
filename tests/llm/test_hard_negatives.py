"""Hard negatives against a search through all pairs of rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import hard_negatives
from tests.llm.rows import table

SCHEMA = "id bigint, label int, vector array<float>"


def plain(rows: list[tuple], anchors: int) -> list[tuple]:
    usable = []
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, label, [math.floor(256 * float(np.float32(x))) for x in vector]))

    out = []
    for i, label, vector in usable:
        if i % anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), j, l) for j, l, v in usable if j != i)
        for negated, positive, _ in [s for s in scored if s[2] == label][:5]:
            score = -negated
            window = [(j, -s) for s, j, l in scored if l != label and 80 * score <= -100 * s <= 100 * score]
            out += [(i, positive, k + 1, j, score, s) for k, (j, s) in enumerate(window[:5])]
    return sorted(out)


def found(rows, anchors: int) -> list[tuple]:
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(rows, F.col("id") % anchors == 0).collect())


def clustered(n: int, width: int, seed: int, copies: int = 0) -> list[tuple]:
    """Vectors around a few centres, some of them equal, so that scores tie and windows leave tiles out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    vectors = centres[rng.integers(5, size=n)] + 0.2 * rng.normal(size=(n, width))
    vectors[:copies] = vectors[0]
    labels = rng.integers(3, size=n)
    return [(int(i), int(l), [float(x) for x in v]) for i, l, v in zip(rng.permutation(n), labels, vectors.astype(np.float32))]


def test_all_pairs(spark):
    rows = clustered(900, 8, 1, copies=200)
    got = found(spark.createDataFrame(rows, SCHEMA), 20)
    assert got == plain(rows, 20)
    assert len(got) > 500


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = clustered(120, 4, 2) + [
        (200, None, [1.0] * 4), (210, 1, None), (220, 1, [1.0, None, 0.0, 0.0]), (230, 1, [nan] * 4), (240, 2, [1.0, inf, 0.0, 0.0]),
        (None, 1, [1.0] * 4), (250, 1, []), (260, 1, [0.0] * 4), (270, 2, [3.0, -0.001]), (280, 1, [-0.0, 1e-30, -1e-30, 2.0]),
    ]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("angles", "low", "rank", "block")})
    assert found(frame, 10) == plain(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0])], [(0, 1, [1.0]), (5, 1, [1.0])], [(0, None, None)]])
def test_nothing_to_find(spark, rows):
    assert found(spark.createDataFrame(rows, SCHEMA), 5) == []


def test_huge_components_stay_in_range(spark):
    rows = [(0, 1, [3e38, 1.0]), (1, 1, [-3e38, 0.0]), (2, 1, [2e38, 0.0]), (3, 2, [1e38, 0.0])]
    limit = hard_negatives.LARGEST
    assert found(spark.createDataFrame(rows, SCHEMA), 4) == [(0, 2, 1, 3, limit**2, limit**2)]


def test_table(spark):
    vectors = table(spark, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    assert found(vectors, 10) == plain([tuple(r) for r in vectors.collect()], 10)


def test_bounds_hold_every_score():
    rng = random.Random(3)
    for width in (1, 2, 3, 16):
        rows = np.array([[rng.choice([0, rng.randint(-300, 300)]) for _ in range(width)] for _ in range(60)])
        references = hard_negatives.choose_references(rows.astype(float), 4)
        angles, norms = hard_negatives._angles(rows, references), np.linalg.norm(rows, axis=1)
        for k in range(0, 60, 5):
            own = slice(k, k + 5)
            least, most = hard_negatives.score_bounds(angles, norms, angles[own].min(axis=0), angles[own].max(axis=0), norms[own].min(), norms[own].max())
            scores = rows @ rows[own].T
            assert (least[:, None] <= scores).all() and (scores <= most[:, None]).all()
