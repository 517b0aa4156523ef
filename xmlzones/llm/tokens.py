"""Encoding whole texts with a tokenizer, one distinct word at a time.

Merges never cross certain spaces, so a text's ids are those of its words (with the space
before them) put together.  Each task encodes a word once and reuses its ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from xmlzones.llm import units

# Words whose ids a task's process keeps at most; beyond it, it forgets those that came once.
KEPT_WORDS = 300_000
# Words joined into one text for a call of the tokenizer.
_JOINED = 100


def take_ranges(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The elements of the given ranges of ``flat``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class WordCache:
    """Encodes texts by their words.

    ``cuts`` marks the bytes of a buffer at which a word may start, given the buffer;
    every text's first byte starts a word too.  ``encode`` gives the ids of words."""

    def __init__(self, encode: Callable[[list[str]], list], cuts: Callable[[np.ndarray], np.ndarray]) -> None:
        self.encode, self.cuts = encode, cuts
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)  # whether a later buffer had the word too

    def forget_rare(self, room: int) -> None:
        """Keeps the words that came again, if that leaves room for so many others."""
        kept = np.flatnonzero(self.again)
        if len(kept) + room > KEPT_WORDS:
            self.forget()
            return
        self.flat = take_ranges(self.flat, self.starts[kept], self.lengths[kept])
        self.keys, self.lengths = self.keys[kept], self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.again = np.zeros(len(kept), bool)

    def _unknown(self, distinct: np.ndarray) -> np.ndarray:
        """The places of words that aren't kept; the others are marked as seen again."""
        if not len(self.keys):
            return np.arange(len(distinct))
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        known = self.keys[at] == distinct
        self.again[at[known]] = True
        return np.flatnonzero(~known)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a buffer, and the texts' n+1 offsets in them."""
        mark = self.cuts(data)
        mark[offsets[:-1][offsets[:-1] < len(data)]] = True
        begin = np.flatnonzero(mark)
        end = np.append(begin[1:], len(data))[: len(begin)]
        words, distinct = pd.factorize(units.hashes(data, begin, end))
        new = self._unknown(distinct)
        if len(new):
            if len(self.keys) + len(new) > KEPT_WORDS and len(self.keys):
                self.forget_rare(len(new))
                new = self._unknown(distinct)
            first = np.zeros(len(distinct), np.int64)
            first[words[::-1]] = np.arange(len(words))[::-1]
            raw = data.tobytes()
            found = self.encode([raw[b:e].decode() for b, e in zip(begin[first[new]].tolist(), end[first[new]].tolist())])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            starts = len(self.flat) + np.cumsum(sizes) - sizes
            self.flat = np.concatenate([self.flat, *[np.asarray(x, np.uint32) for x in found]])
            order = np.argsort(distinct[new])
            keys = distinct[new][order]
            place = np.searchsorted(self.keys, keys)
            self.keys, self.again = np.insert(self.keys, place, keys), np.insert(self.again, place, False)
            self.starts, self.lengths = np.insert(self.starts, place, starts[order]), np.insert(self.lengths, place, sizes[order])
        at = np.searchsorted(self.keys, distinct)
        sizes = self.lengths[at][words]
        ids = take_ranges(self.flat, self.starts[at][words], sizes)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(begin, offsets)]


# A word may start at a space before a byte that begins neither white space nor a special
# token (`<`).  White space outside ASCII begins with one of the four lead bytes here.
_WORD_START = np.ones(256, bool)
_WORD_START[[*range(0x21), 0x7F, ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def single_spaces(data: np.ndarray) -> np.ndarray:
    mark = data == 0x20
    mark[:-1] &= _WORD_START[data[1:]]
    mark[-1:] = False
    return mark


@lru_cache(maxsize=4)
def word_tokenizer(path: str, separator: str) -> WordCache:
    """A cache over a tokenizer file of the tokenizers library.

    ``separator`` is a text with one id that the tokenizer keeps apart from a word before
    it and from a space after it; it lets one call encode many words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    (mark,) = tokenizer.encode(separator, add_special_tokens=False).ids
    odd = set(separator.strip(" ") or separator) | set("\t\n\x0b\f\r<")

    def encode(words: list[str]) -> list:
        out: list = [None] * len(words)
        plain = [i for i, w in enumerate(words) if w[0] == " " and w[-1] > " " and odd.isdisjoint(w)]
        for k in range(0, len(plain), _JOINED):
            part = plain[k : k + _JOINED]
            text = separator.join([words[i] for i in part])
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == mark)
            if len(cuts) != len(part) - 1:
                continue
            for i, x, y in zip(part, np.append(0, cuts + 1).tolist(), np.append(cuts, len(ids)).tolist()):
                out[i] = ids[x:y]
        left = [i for i, x in enumerate(out) if x is None]
        for i, found in zip(left, tokenizer.encode_batch_fast([words[i] for i in left], add_special_tokens=False)):
            out[i] = found.ids
        return out

    return WordCache(encode, single_spaces)


def encode_texts(tokens: WordCache, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text followed by ``end_id``, and the texts' n+1 offsets."""
    ids, offsets = tokens(*units.text_bytes(text))
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
