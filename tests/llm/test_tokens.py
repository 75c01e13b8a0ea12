"""Token-id files and packed sequences against the tokenizer's own ids."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from barlake.llm import packing, token_files
from barlake.session import work_dir
from tests.llm.rows import documents, made_text, odd_texts, table, tokenizer

#: Texts on which word-wise encoding could go wrong.
TRICKY = [
    (100, "It's 3.14, isn't it?! <|endoftext|> <|startoftext|>x ... a.b. U.S.A. I'LL we'VE 'tis"), (101, "İstanbul ǅ ß ẞ ﬁ Ω Å é ​‍ zero­width﻿"),
    (102, "tab\tand hard blanks　here\x85next\x1cfile"), (103, "Ünder. ÀÉ. é, 日本. x, 5. 5, a., ,. .. ,,"), (104, "don't DON'T can't've o'clock 12345 a1b2 $5.00 50% #tag @you"),
]


@cache
def whole_texts() -> Tokenizer:
    return Tokenizer.from_file(tokenizer())


def plain_ids(text: str | None, end: int) -> np.ndarray:
    ids = whole_texts().encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


def test_files_give_back_every_id(spark):
    rows = sorted([*odd_texts(), *TRICKY], key=lambda r: r[0])
    path = work_dir(spark, "ids")
    token_files.write_token_files(documents(spark, rows[::-1]), path, tokenizer(), 2)
    found = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    start = 0
    for row, (_, text) in zip(found, rows):
        ids = plain_ids(text, 2)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(ids.tobytes())), text
        assert row.ids == ids.tolist()
        start += len(ids)


def test_files_of_a_table(spark):
    docs = table(spark, "documents")
    path = work_dir(spark, "ids")
    token_files.write_token_files(docs, path, tokenizer(), 2)
    found = sorted(tuple(r) for r in token_files.read_token_files(spark, path).collect())
    start, want = 0, []
    for row in docs.orderBy("doc_id").collect():
        ids = plain_ids(row.text, 2)
        want.append((row.doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert found == want


def test_no_documents_make_no_ids(spark):
    path = work_dir(spark, "ids")
    token_files.write_token_files(documents(spark, []), path, tokenizer(), 2)
    assert token_files.read_token_files(spark, path).collect() == []


@pytest.mark.parametrize("top", [1, 2, 1000, 2**16, 2**32])
def test_blocks_of_any_width(top):
    rng = np.random.default_rng(top % 97)
    for n in (1, 1023, 1024, 5000):
        ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        ids[rng.random(n) < 0.005] = 2**32 - 1  # outliers, kept as exceptions
        data, starts = token_files.pack_blocks(ids)
        assert (token_files.unpack_blocks(data, starts, n) == ids).all()


def test_few_outliers_cost_little():
    ids = np.arange(10_240, dtype=np.uint32) % 16
    ids[::1024] = 2**31
    assert len(token_files.pack_blocks(ids)[0]) < 10 * (8 + 512 + 10)


def check_sequences(rows: list, texts: list[tuple], capacity: int) -> int:
    """All pieces are there, right and in gapless sequences; the number of sequences."""
    want = []
    for doc, text in texts:
        ids = plain_ids(text, 1)
        want += [(doc, k, at, len(p := ids[at : at + capacity]), crc32(p.tobytes())) for k, at in enumerate(range(0, len(ids), capacity))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def first_fit(lengths: list[int], capacity: int) -> int:
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((k for k, r in enumerate(room) if r >= length), None)
        if at is None:
            room.append(capacity - length)
        else:
            room[at] -= length
    return len(room)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packed_odd_texts(spark, capacity):
    rows = [*odd_texts(), *TRICKY]
    found = packing.pack_documents(documents(spark, rows), tokenizer(), 1, capacity).collect()
    assert check_sequences(found, rows, capacity) <= first_fit([r.length for r in found], capacity)


def test_packed_table(spark):
    docs = table(spark, "documents")
    found = packing.pack_documents(docs, tokenizer(), 1, 4096).collect()
    n = check_sequences(found, [(r.doc_id, r.text) for r in docs.collect()], 4096)
    assert n <= first_fit([r.length for r in found], 4096)


def test_a_filling_that_best_fit_misses():
    # best fit takes 6 first and wastes 1; 5 and 5 fill the sequence
    assert sorted(packing.best_filling(10, [5, 6], {5: 2, 6: 1})) == [5, 5]
    assert sum(f.repeat for f in packing.fewest({6: 2, 5: 4, 4: 2}, 10)) == 4


def test_nothing_to_pack(spark):
    assert packing.pack_documents(documents(spark, []), tokenizer(), 1, 4096).collect() == []


def test_one_very_common_length(spark):
    rows = [(k, made_text(7, 20)) for k in range(3000)]
    found = packing.pack_documents(documents(spark, rows), tokenizer(), 1, 4096).collect()
    assert check_sequences(found, rows, 4096) == -(-3000 // (4096 // found[0].length))


def test_thousands_of_empty_texts_fill_sequences(spark):
    rows = [(k, [None, ""][k % 2]) for k in range(5000)]
    found = packing.pack_documents(documents(spark, rows), tokenizer(), 1, 4096).collect()
    assert check_sequences(found, rows, 4096) == 2
