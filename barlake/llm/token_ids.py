"""Token ids of Arrow text columns, by the ``tokenizers`` library.

The vocabularies used here drop white space, ignore case and never join characters across
white space, so a text's ids are those of its words, one after another. Each word form is
encoded once and looked up from then on, which saves most of the work on natural text. A
last full stop or comma counts as a word of its own, and a first capital as a small letter,
so that there are fewer forms.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barlake.llm.words import _LOWER, _SPACE, find_words

#: Word forms remembered by one Python worker, about 150 MB; the memory starts afresh beyond.
REMEMBERED = 500_000
#: Word forms encoded in one call; each call costs as much as many words.
TOGETHER = 1000
_LETTER = (_LOWER >= ord("a")) & (_LOWER <= ord("z"))
_STOP = np.isin(np.arange(256), [ord("."), ord(",")])


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path`` (one that drops white space and case)."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if self.suffix and token.endswith(self.suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = [0]

    def _learn(self, forms: list[str]) -> None:
        fresh = [w for w in forms if w not in self.known]
        plain = [w for w in fresh if w.isalpha()]
        for at in range(0, len(plain), TOGETHER):
            part = plain[at : at + TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids)
            ends = np.flatnonzero(self.closes[ids]) + 1  # letters alone are one word to the tokenizer as well
            if len(ends) == len(part):
                self._keep(part, ids, ends)
        rest = [w for w in fresh if w not in self.known]
        for at in range(0, len(rest), TOGETHER):
            part = rest[at : at + TOGETHER]
            encoding = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in part])  # where each word starts in the joined text
            places = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
            self._keep(part, np.array(encoding.ids, np.uint32), np.searchsorted(places, begins[1:]))

    def _keep(self, forms: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        used, count = self.ends[-1], len(self.ends) - 1
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[used : used + len(ids)] = ids
        self.known.update(zip(forms, range(count, count + len(forms))))
        self.ends.extend((ends + used).tolist())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start (one more entry than texts)."""
        words = find_words(texts)
        lengths = words.ends - words.starts
        if not len(lengths):
            return np.zeros(0, np.uint32), np.zeros(len(words.first), np.int64)
        stop = (lengths > 1) & _STOP[words.data[words.ends - 1]] & _LETTER[words.data[words.ends - 2]]
        extra = np.concatenate([[0], np.cumsum(stop)])
        parts = np.ones(len(lengths) + extra[-1], np.int64)
        parts[np.arange(len(lengths)) + extra[:-1]] = lengths - stop
        offsets = np.concatenate([[0], np.cumsum(parts)])
        letters = words.data[~_SPACE[words.data]]
        letters[offsets[:-1]] = _LOWER[letters[offsets[:-1]]]
        column = pa.LargeStringArray.from_buffers(len(parts), pa.py_buffer(offsets), pa.py_buffer(letters))
        coded = column.dictionary_encode()
        forms = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn(forms)
        ends = np.array(self.ends)
        form = np.fromiter(map(self.known.__getitem__, forms), np.int64, len(forms))
        form = form[coded.indices.to_numpy()]
        counts = ends[form + 1] - ends[form]
        total = np.concatenate([[0], np.cumsum(counts)])
        take = np.arange(total[-1]) + np.repeat(ends[form] - total[:-1], counts)
        return self.ids[take], total[words.first + extra[words.first]]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for the file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
