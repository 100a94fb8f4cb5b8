"""Token ids of many texts at once: every different word is tokenized once.

For tokenizers that lower-case, drop white space and split letters from other characters,
which makes a text's ids those of its words, one after another.
"""

from __future__ import annotations

import os
import unicodedata
from dataclasses import replace
from functools import lru_cache
from itertools import chain

import numpy as np

from tabforge.llm.words import Texts

MAX_KNOWN_WORDS = 2_000_000
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
# Byte-level vocabularies spell bytes as characters: these as themselves, others from 256 up.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordEncoder:
    """Ids of whole texts, with the words met so far remembered up to a bounded number."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self, words: int = MAX_KNOWN_WORDS) -> None:
        """Start an empty hash table: a slot holds a word's hash and the bounds of its ids."""
        self.hashes = np.zeros(2 * words, np.uint64)
        self.starts, self.counts = np.zeros(2 * words, np.int64), np.zeros(2 * words, np.int32)
        self.ids, self.used, self.known = np.zeros(1 << 16, np.uint32), 0, 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in row order, and each row's bounds among them."""
        texts = _split_punctuation(texts)
        if not len(texts.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts.word_bounds), np.int64)
        hashes = texts.word_hashes(lower=b"<|" not in texts.data.tobytes())
        at = self._find(hashes, texts)
        counts = self.counts[at]
        ends = np.cumsum(counts)
        places = np.repeat(self.starts[at] - ends + counts, counts) + np.arange(ends[-1])
        return self.ids[places], np.concatenate([[0], ends])[texts.word_bounds]

    def _find(self, hashes: np.ndarray, texts: Texts) -> np.ndarray:
        """The slot of every word, after adding those not yet known."""
        at = self._slots(hashes)
        unknown = np.flatnonzero(self.hashes[at] != hashes)
        if not len(unknown):
            return at
        new, first = np.unique(hashes[unknown], return_index=True)
        if self.known + len(new) > len(self.hashes) // 2:
            self._forget(max(MAX_KNOWN_WORDS, len(hashes)))
            return self._find(hashes, texts)
        first = unknown[first]
        data = texts.data.tobytes()
        ids = self._encode_words([data[a:b].decode() for a, b in zip(
            texts.starts[first].tolist(), texts.ends[first].tolist())])
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum())
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        slots = self._add(new)
        self.starts[slots] = self.used + np.cumsum(counts) - counts
        self.counts[slots] = counts
        self.used += len(flat)
        self.known += len(new)
        return self._slots(hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's slot, or the free one where its search ends."""
        at = (hashes % np.uint64(len(self.hashes))).astype(np.int64)
        going = np.flatnonzero((self.hashes[at] != hashes) & (self.hashes[at] != 0))
        while len(going):
            at[going] = (at[going] + 1) % len(self.hashes)
            held = self.hashes[at[going]]
            going = going[(held != hashes[going]) & (held != 0)]
        return at

    def _add(self, new: np.ndarray) -> np.ndarray:
        """Take a slot for each new word; of words that meet in one, the rest search on."""
        waiting = np.arange(len(new))
        while len(waiting):
            at = self._slots(new[waiting])
            self.hashes[at] = new[waiting]
            waiting = waiting[self.hashes[at] != new[waiting]]
        return self._slots(new)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Words of letters go straight to the model, which is all that applies to them."""
        found, others = [None] * len(words), []
        tokenize = self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            small = word.lower()
            if word.isalpha() and small.isalpha() and (
                    word.isascii() or max(word) < "ƀ" and unicodedata.is_normalized("NFC", word)):
                word = small
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(_SPELLED)
                found[i] = [token.id for token in tokenize(word)]
            else:
                others.append(i)
        encoded = self.tokenizer.encode_batch([words[i] for i in others],
                                              add_special_tokens=False)
        for i, one in zip(others, encoded):
            found[i] = one.ids
        return found


def _split_punctuation(texts: Texts) -> Texts:
    """Make a word's trailing ASCII punctuation a word of its own, as the tokenizer does."""
    data = texts.data
    marked = np.flatnonzero(_PUNCTUATION[data[texts.ends - 1]]) if len(texts.ends) else []
    if not len(marked) or b"<|" in data.tobytes():
        return texts
    solid = np.where(_PUNCTUATION[data], 0, np.arange(1, len(data) + 1))
    cuts = np.maximum.accumulate(solid)[texts.ends[marked] - 1]
    cuts = cuts[(cuts > texts.starts[marked])]
    cuts = cuts[_ALNUM[data[cuts - 1]]]
    starts = np.sort(np.concatenate([texts.starts, cuts]))
    return replace(texts, starts=starts, ends=np.sort(np.concatenate([texts.ends, cuts])),
                   word_bounds=np.searchsorted(starts, texts.bounds))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept while a Python worker lives."""
    return WordEncoder(path)
