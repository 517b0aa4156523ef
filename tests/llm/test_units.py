"""Hashes of words, also of those made to collide."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from xmlzones.llm import pieces, tokens, units


def twins(letters: str, size: int) -> tuple[str, str]:
    """Two different words whose sums of powers are equal modulo 2^64, whatever the odd base:
    the letters follow the parity of ones in the place's number."""
    ones = [bin(i).count("1") % 2 for i in range(size)]
    return "".join(letters[k] for k in ones), "".join(letters[1 - k] for k in ones)


@pytest.mark.parametrize("size", [512, 1024, 2048])
def test_patterned_words_have_hashes_of_their_own(size):
    data, at = units.text_bytes(pa.array([*twins("ab", size), *twins("xy", size), "a", "b"]))
    assert len(np.unique(units.hashes(data, at[:-1], at[1:]))) == 6


def test_patterned_words_have_ids_of_their_own():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words = [f"so {w} it is" for w in twins("ab", 1024)]
    for name, separator in (("byte_bpe_50k.json", "\n"), ("word_bpe_49k.json", " \x01")):
        ids, at = tokens.word_tokenizer(f"{folder}/{name}", separator)(*units.text_bytes(pa.array(words)))
        want = Tokenizer.from_file(f"{folder}/{name}").encode_batch(words, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [w.ids for w in want]
    path = f"{folder}/piece_bpe_32k.model"
    ids, at = pieces.encode_pieces(path, pa.array(words))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == SentencePieceProcessor(model_file=path).encode(words)


def test_a_full_cache_keeps_the_words_that_come_again(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 50)
    encoded = []

    def encode(words):
        encoded.extend(words)
        return [[len(w), *w.encode()] for w in words]

    cache = tokens.WordCache(encode, tokens.single_spaces)
    for i in range(20):
        text = "common" + "".join(f" rare{i}x{k}" for k in range(10)) + " words"
        ids, at = cache(*units.text_bytes(pa.array([text, None, "common"])))
        expected = [x for w in re.findall(" ?[^ ]+", text) for x in (len(w), *w.encode())]
        assert ids.tolist() == [*expected, 6, *b"common"]
        assert at.tolist() == [0, len(expected), len(expected), len(expected) + 7]
        assert len(cache.keys) <= 50
    assert encoded.count("common") == encoded.count(" words") == 1
