"""Small document tables with odd rows, and columns whose names clash with those inside the operators."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLASHES = [
    "row", "node", "cell", "cells", "label", "lines", "line", "template", "dropped_lines", "word", "words", "at", "n",
    "kept", "language", "length", "piece", "nth", "sequence_id", "component_id", "contaminated", "item_id", "score",
]


def made_text(seed: int, n_words: int, lines: int = 1) -> str:
    """Invented words, the same for each seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(n_words)]
    for k in range(1, lines):
        words[k * n_words // lines] = "\n" + words[k * n_words // lines]
    return " ".join(words)


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    made = [(i, t, ["en", "de", None][k % 3], f"s{k % 2}" if k % 5 else None, len(t) if t else None) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(made, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and blank texts, few words, other white space, repeated rows, and one very long text."""
    long = made_text(1, 30_000, lines=900)
    return [
        (0, None), (1, ""), (2, " \t\n\r\n "), (3, "one"), (4, "One TWO three\x0bfour\x0cfive"), (5, "é à ü   ÀÉ 日本語 😀 x"),
        (6, "a b c d e a b c d e a b c d e"), (7, "same line here\nsame line here\n\nsame line here\n# $ % & | < > *"),
        (8, made_text(2, 60)), (8, made_text(2, 60)), (9, made_text(2, 60)), (10, long), (11, long + " more"), (12, None),
        (13, "x" * 50_000), (14, "\n".join(["- item"] * 40)), (2**40, made_text(3, 25)),
    ]


def with_clashes(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[F.lit(k).alias(name) for k, name in enumerate(CLASHES)])


def table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
