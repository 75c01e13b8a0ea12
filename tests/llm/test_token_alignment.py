"""Aligned tokens against groups and counts worked out one token at a time."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlake.llm import token_alignment
from tests.llm.rows import documents, odd_texts, table, with_clashes

TRICKY = [
    (200, "tabs\tand\r\nlines\n\n\n  x"), (201, "<|endoftext|> </s> <s> <unk> ▁under ▁▁"), (202, "ﬁ Å Å ８ ｶﾞ"), (203, "日本語のテキスト 😀😀 \x00 \x7f"),
    (204, "     "), (205, "a" * 3000), (206, "don't 12345.678 $%& http://a.b/c?d=e"), (207, "ends with blank "), (208, " hard blanks"),
]


def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_ends(texts: list[str | None]) -> list[tuple[list[tuple[int, int]], list[tuple[int, int]]]]:
    """Id and end of each token by both tokenizers, from the bytes of each token."""
    byte_level, pieces = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    byte_level.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def piece(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        spaced = (" " + (text or "")).encode()
        sides = []
        for ids, spell in (
            (byte_level.encode(spaced.decode(), add_special_tokens=False).ids, lambda i: bytes(signs[c] for c in byte_level.id_to_token(i))),
            (pieces.encode(text or ""), piece),
        ):
            joined, own = b"", []
            for i in ids:
                joined += spell(i)
                own.append((i, len(joined)))
            sides.append(own if joined == spaced else None)
        found.append(([], []) if not text or None in sides else tuple(sides))
    return found


def plain(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    tokens = token_ends([t for _, t in rows])
    links = []
    for a, b in tokens:
        ends = {end: i for i, end in a}
        links.append([(ends[end], i) for i, end in b if end in ends])
    counts = Counter(pair for own in links for pair in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for (doc_id, _), (a, b), own in zip(rows, tokens, links):
        cuts = sorted({end for _, end in a} & {end for _, end in b})
        groups = [
            "|".join(",".join(str(i) for i, end in side if low < end <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)
        ]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[pair] == best[pair[1]] for pair in own)
        out.append((doc_id, len(a), len(b), len(cuts), len(own), n_best, sum(counts[p] for p in own), digest))
    return out


def in_order(rows: list) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_odd_texts(spark):
    rows = [(i, t) for i, t in odd_texts() if len(t or "") < 20_000] + TRICKY + [(None, "no id")]
    found = token_alignment.align_tokens(with_clashes(documents(spark, rows)), *files())
    want = plain(rows)
    assert in_order(found.collect()) == in_order(want)
    assert sum(r[1] > 0 for r in want) > 15


def test_whole_table(spark):
    docs = table(spark, "documents")
    found = token_alignment.align_tokens(docs, *files()).collect()
    assert in_order(found) == in_order(plain([(r.doc_id, r.text) for r in docs.collect()]))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_without_tokens(spark, rows):
    found = token_alignment.align_tokens(documents(spark, rows), *files()).collect()
    assert in_order(found) == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]


def test_long_groups_are_followed_to_their_end():
    a, b = [2, 4, 6, 8, 9, 12], [1, 3, 5, 7, 9, 12]
    last_a, last_b = token_alignment.last_of_group(np.array(a), np.array(b))
    assert last_a.tolist() == last_b.tolist() == [4, 4, 4, 4, 4, 5]
