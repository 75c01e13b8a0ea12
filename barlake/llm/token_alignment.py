"""Align the tokens of two tokenizers on the same texts, and count which tokens end together.

One tokenizer is a byte-level BPE in a file of the ``tokenizers`` library, the other a ``sentencepiece``
model. The first is run by ``tiktoken``, which gives the same ids in a fraction of the time. Both cut the bytes of a blank and the text. Tokens whose bytes overlap belong to one group, so groups
end where tokens of both end. Groups are found for many texts at once by pointer jumping: each token
points to the farthest-right token that overlaps it, and pointers are followed by doubling until each
leads to the last token of its group.

Two tokens that end together are linked. The shorter one is then an ending of the longer one, so there
are at most as many different pairs as the tokens of both vocabularies have endings, however many texts
there are. This table of pairs is therefore small enough to be sent to every executor.

Null and empty texts have no tokens, nor have texts that a tokenizer changes, as by normalising
characters. Rows that share a ``doc_id`` are separate texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barlake.llm.words import blocks
from barlake.session import work_dir

_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, a array<int>, b array<int>"
_SEPARATORS = (",", "|", ";")
#: How byte-level tokenizers cut a text before they join bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text aligned at once.
_TOGETHER = 1 << 18
#: Texts whose links are looked up at once.
_LOOKED_UP = 500
_NO_IDS = np.zeros(0, np.int64)


def _byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible ones are themselves, others follow U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token id, and the ids written out with each separator."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.written = np.array([[f"{i}{s}" for i in range(len(tokens))] for s in _SEPARATORS], object)


def _byte_level(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """The tokenizer in the file, without its special tokens, whose strings are plain text here."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    signs, vocabulary = _byte_signs(), {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(signs[c] for c in token)
    merges = ("".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in content["model"]["merges"])
    order = [vocabulary[token] for token in merges]
    if order != sorted(order):
        raise ValueError(f"the merges in {path} are not in the order of their ids")
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding(path, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), Vocabulary(tokens)


class Aligner:
    """The two tokenizers, from files that every executor can read."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.a = _byte_level(byte_level)
        self.second = SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        single = [self.second.is_byte(i) for i in range(len(names))]
        self.b = Vocabulary([bytes([int(n[3:5], 16)]) if s else n.replace("▁", " ").encode() for n, s in zip(names, single)])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the text by both tokenizers; none where either changes the text."""
        spaced = " " + (text or "")
        first, second = self.first.encode_to_numpy(spaced, disallowed_special=()), self.second.encode(text or "")
        raw = spaced.encode()
        same = len(raw) > 1 and self.a.lengths[first].sum() == len(raw) and b"".join(map(self.b.tokens.__getitem__, second)) == raw
        return (first.astype(np.int64), np.array(second, np.int64)) if same else (_NO_IDS, _NO_IDS)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides the position of the last ``b`` token of its group.

    Both arrays hold the ends of tokens that cover the same bytes without gaps.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the token that holds the last byte
    over_b = np.searchsorted(a_ends, b_ends)
    shared = a_ends[over_b] == b_ends if n else np.zeros(0, bool)
    pointer = np.concatenate([n + over_a, np.where(shared, n + np.arange(len(b_ends)), over_b)])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer[:n] - n, pointer[n:] - n
        pointer = farther


def align(aligner: Aligner, texts: list[str | None]) -> dict[str, list | np.ndarray]:
    """Columns of ``_ALIGNED`` without ``doc_id`` for the texts."""
    ids = [aligner.encode(text) for text in texts]
    a, b = (np.concatenate([_NO_IDS, *side]) for side in zip(*ids)) if ids else (_NO_IDS, _NO_IDS)
    n_a, n_b = (np.array([len(own[side]) for own in ids], np.int64) for side in (0, 1))
    a_last, b_last = last_of_group(np.cumsum(aligner.a.lengths[a]), np.cumsum(aligner.b.lengths[b]))
    ends = np.flatnonzero(b_last == np.arange(len(b)))
    group = np.concatenate([np.searchsorted(ends, a_last), np.searchsorted(ends, b_last)])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(2 * group + side, kind="stable")
    part = (2 * group + side)[order]
    closes = np.append(part[1:] != part[:-1], True) if len(part) else np.zeros(0, bool)
    separator = closes * (1 + side[order])
    ids, own = np.concatenate([a, b])[order], side[order]
    written = np.empty(len(ids), object)
    for k, vocabulary in enumerate((aligner.a, aligner.b)):
        written[own == k] = vocabulary.written[separator[own == k], ids[own == k]]
    bounds = np.concatenate([[0], np.cumsum(n_a + n_b)])
    digests = [sha256("".join(written[i:j].tolist())[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:])]
    first_group = np.searchsorted(ends, np.concatenate([[0], np.cumsum(n_b)]))
    a_ends = np.flatnonzero(np.append(a_last[1:] != a_last[:-1], True)) if len(a) else ends
    linked = [pa.ListArray.from_arrays(pa.array(first_group, pa.int32()), pa.array(x, pa.int32())) for x in (a[a_ends], b[ends])]
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(first_group), "groups_sha256": digests, "a": linked[0], "b": linked[1]}


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    """This Python worker's tokenizers."""
    if paths not in _ALIGNERS:
        _ALIGNERS[paths] = Aligner(*paths)
    return _ALIGNERS[paths]


def aligned_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, a, b`` for each row of ``docs``.

    ``a`` and ``b`` hold the ids of linked tokens. ``groups_sha256`` is the digest of the groups as
    ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", _TOGETHER):
                columns = align(_aligner(byte_level, pieces), part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **columns})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, is_best`` for each pair of linked ids: how often it is linked, and whether no other ``a`` is so more often with ``b``."""
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("n"))
    best = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(best, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``docs``.

    ``n_best`` counts the links whose pair is linked as often as any with the same ``b`` in all texts, and
    ``count_sum`` adds up how often the pair of each link is linked.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "aligned")
    aligned_texts(docs, byte_level, pieces).write.parquet(path)
    aligned = spark.read.schema(_ALIGNED).parquet(path)

    found = pair_counts(aligned).toArrow()
    keys = found.column("a").to_numpy().astype(np.int64) << 32 | found.column("b").to_numpy()
    order = np.argsort(keys)
    table = [keys[order], found.column("n").to_numpy()[order], found.column("is_best").to_numpy()[order].astype(np.int64)]
    shared = spark.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in (whole.slice(k, _LOOKED_UP) for whole in batches for k in range(0, whole.num_rows, _LOOKED_UP)):
            a, b = batch.column("a"), batch.column("b")
            at = np.searchsorted(keys, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())
            links = pc.list_value_length(a).to_numpy()
            ends = np.cumsum(links)
            sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (best, n)]
            n_best, count_sum = (s[ends] - s[ends - links] for s in sums)
            kept = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
            kept |= {"n_links": links.astype(np.int64), "n_best": n_best, "count_sum": count_sum}
            yield pa.RecordBatch.from_pydict({**kept, "groups_sha256": batch.column("groups_sha256")})

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return aligned.mapInArrow(look_up, schema)
