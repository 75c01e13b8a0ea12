"""Toxicity of texts by a string-kernel support vector machine over their words.

The kernel compares two words by the runs of four letters they have in common, where a run may
skip letters: the more it skips, the less it counts. Inserted or changed characters therefore lower
a word's likeness to an insult but don't remove it. Punctuation inside a word is skipped, digits and
signs that stand for letters are read as those, and single letters in a row count as one word.

Nyström landmarks, words of the training texts, span the space in which the machine is trained. As
such runs are few, the trained machine folds into one table with a weight for each run, and scoring
a text is a sum of table entries for each word; the highest word decides.

Training uses a bounded sample of the labelled texts; scoring reads all texts in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import written
from barlake.llm.words import blocks, find_words

#: Labelled texts used for training, of each label at most.
SAMPLE = 10_000
#: Words that the machine learns from, and landmarks of each kind.
TOXIC_WORDS, CLEAN_WORDS, LANDMARKS = 1000, 10_000, 120
#: A word is taken as toxic if clean texts hardly have it and chance would spread it so with odds of exp(-14).
#: It counts once for each word it follows, so that copies of a text don't add up.
CERTAIN = 14.0
#: What each skipped letter leaves of a run's weight, and the most letters a run spans.
DECAY, SPAN = 0.6, 7

_START = 31
_PLACES = [(0, *rest) for rest in combinations(range(1, SPAN), 3)]


def _letters() -> np.ndarray:
    """Letter by byte: 1 to 26 for a to z, 27 to 30 for others, 0 for what is skipped."""
    table = np.zeros(256, np.uint8)
    for first in (ord("A"), ord("a")):
        table[first : first + 26] = np.arange(1, 27)
    for sign, letter in zip(b"013457@$!", b"oieastasi"):
        table[sign] = letter - ord("a") + 1
    table[0x80:0xC0] = np.arange(0x40) % 4 + 27
    return table


_LETTER = _letters()


class Runs(NamedTuple):
    """Letters of all words, each word after a start sign; ``word`` numbers them, ``first`` has each text's first."""

    letters: np.ndarray
    word: np.ndarray
    first: np.ndarray

    def weigh(self, table: np.ndarray) -> np.ndarray:
        """The sum of the table's entries for each word's runs."""
        total = np.zeros(len(self.letters))
        for key, inside, weight in self.keys():
            total[: len(key)] += table[key] * inside * weight
        return np.bincount(self.word, total, self.first[-1])

    def keys(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each way to skip letters: the key of each run, whether it lies in one word, and its weight."""
        letters = self.letters.astype(np.int32)
        for places in _PLACES:
            n = max(0, len(letters) - places[-1])
            key = np.zeros(n, np.int32)
            for k in places:
                key = key << 5 | letters[k : k + n]
            yield key, self.word[:n] == self.word[places[-1] :][:n], DECAY ** (places[-1] - 3)


def word_runs(texts: pa.Array) -> Runs:
    """The letters of each text's words."""
    words = find_words(texts)
    letters = _LETTER[words.data]
    count = np.concatenate([[0], np.cumsum(letters > 0)])
    size = count[words.ends] - count[words.starts]
    filled = np.flatnonzero(size)  # words that have letters
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[filled]
    size = size[filled]
    joins = np.zeros(len(size), bool)
    joins[1:] = (size[1:] == 1) & (size[:-1] == 1) & (text[1:] == text[:-1])
    size = np.bincount(np.cumsum(~joins) - 1, size, (~joins).sum()).astype(np.int64) if len(size) else size
    text = text[~joins]
    starts = np.cumsum(size) - size
    stream = np.insert(letters[letters > 0], starts, _START)
    return Runs(stream, np.repeat(np.arange(len(size)), size + 1), np.searchsorted(text, np.arange(len(words.first))))


class Detector(NamedTuple):
    """A weight for each run, and what turns a text's highest word into a probability."""

    table: np.ndarray
    slope: float
    offset: float

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The sum of the text's most toxic word; 0, which says nothing, is the least."""
        runs = word_runs(texts)
        sums = np.append(runs.weigh(self.table), 0.0)
        out = np.maximum.reduceat(sums, runs.first[:-1]) if len(runs.first) > 1 else sums[:0]
        return np.where(np.diff(runs.first) > 0, np.maximum(out, 0), 0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.offset, -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, penalty: float, weight: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``y`` is 1 or -1."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        lack = 1 - y * (x @ w)
        on = lack > 0
        gradient = penalty * w - x[on].T @ (weight[on] * y[on] * lack[on])
        step = np.linalg.solve(penalty * np.eye(len(w)) + (x[on] * weight[on][:, None]).T @ x[on], gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _listed(runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, key and weight of every run, by word."""
    parts = [(runs.word[: len(key)][on], key[on], np.full(on.sum(), weight)) for key, on, weight in runs.keys()]
    word, key, weight = map(np.concatenate, zip(*parts))
    order = np.argsort(word, kind="stable")
    return word[order], key[order], weight[order]


def train(toxic: list[str], clean: list[str], landmarks: list[str]) -> np.ndarray:
    """The weight of each run, from toxic and clean words."""
    word, key, weight = _listed(word_runs(pa.array(landmarks)))
    known, at = np.unique(key, return_inverse=True)
    space = np.zeros((len(known), len(landmarks)))
    np.add.at(space, (at, word), weight)
    space /= np.maximum(np.linalg.norm(space, axis=0), 1e-9)

    runs = word_runs(pa.array(toxic + clean))
    word, key, weight = _listed(runs)
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    word, at, weight = (x[known[at] == key] for x in (word, at, weight))
    likeness = np.zeros((runs.first[-1], len(landmarks)))
    for begin in range(0, len(word), 100_000):
        part = slice(begin, begin + 100_000)
        own, first = np.unique(word[part], return_index=True)
        likeness[own] += np.add.reduceat(space[at[part]] * weight[part][:, None], first)

    values, vectors = np.linalg.eigh(space.T @ space)
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([likeness @ root, np.ones(len(likeness))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    w = _newton(x, y, 0.1, np.where(y > 0, len(clean) / len(toxic), 1.0))
    table = np.zeros(1 << 20, np.float32)
    table[known] = space @ (root @ w[:-1])
    return table


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of at most ``SAMPLE`` different texts of each label, those with the smallest hashes.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1). A text counts as toxic if
    any of its copies is labelled so. The sample is chosen by ids and hashes, so that no other texts are moved.
    """
    hashed = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
    known = hashed.join(labels.filter("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    texts = known.groupBy("hash").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    chosen = [texts.filter(F.col("toxic") == k).orderBy("hash").limit(SAMPLE) for k in (0, 1)]
    chosen = written(chosen[0].unionByName(chosen[1]), "training-ids")
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), ["doc_id", "hash"])
    return written(found.dropDuplicates(["hash"]).select("text", "toxic"), "training-texts")


def fit(docs: DataFrame, labels: DataFrame) -> Detector | None:
    """A detector from the texts of ``docs`` (``doc_id, text``) that ``labels`` has (``doc_id, toxic``); None without both labels.

    Toxic words are also learnt with a letter inserted, so that such spellings lie on the right side.
    """
    sample = training_texts(docs, labels)
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    found = sample.select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.word", "pair.before")
    found = found.filter(F.length("word") > 2)
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return None
    before = F.when(F.col("toxic") == 1, F.col("before"))
    counts = found.groupBy("word").agg(F.count_distinct(before).alias("contexts"), F.count_if(F.col("toxic") == 0).alias("n_clean"))
    needed = CERTAIN / np.log((n[0] + n[1]) / n[1])
    telling = counts.filter((F.col("contexts") >= needed) & (F.col("n_clean") * 50 <= F.col("contexts")))
    toxic = [r["word"] for r in telling.orderBy(F.desc("contexts"), "word").limit(TOXIC_WORDS).collect()]
    others = counts.filter("n_clean > 0 and contexts <= n_clean").orderBy(F.xxhash64("word")).limit(CLEAN_WORDS)
    clean = [r["word"] for r in others.select("word").collect()]
    if not toxic or not clean:
        return None
    broken = [w[:k] + letter + w[k:] for w in toxic if len(w) > 4 for k, letter in ((len(w) // 2, "x"), (len(w) // 2 + 1, "q"))]
    detector = Detector(train(toxic + broken, clean, toxic[:LANDMARKS] + clean[:LANDMARKS]), 1.0, 0.0)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(detector.highest(part.column("text")))], ["toxic", "x"])

    found = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(highest, "toxic int, x double").toArrow()
    y, x = (found.column(c).to_numpy() for c in ("toxic", "x"))
    return detector._replace(**_calibrate(x, y))


def _calibrate(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Logistic slope and offset whose middle is the cut with the fewest errors."""
    order = np.argsort(x)
    x, y = x[order], y[order]
    errors = np.concatenate([[0], np.cumsum(y == 1)]) + np.concatenate([np.cumsum((y == 0)[::-1])[::-1], [0]])
    errors[1:-1][x[1:] == x[:-1]] = len(x) + 1  # no cut between equal values
    at = int(np.median(np.flatnonzero(errors == errors.min())))
    cut = (x[max(at - 1, 0)] + x[min(at, len(x) - 1)]) / 2
    slope = 4 / max(np.std(x), 1e-9)
    return {"slope": slope, "offset": -slope * max(cut, 1e-6)}


def score(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for each row; null and empty texts get the least score there is.

    Without a detector, as when nothing toxic is labelled, all scores are 0.
    """
    if detector is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                scores = pa.array(shared.value.scores(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id bigint, score double")
