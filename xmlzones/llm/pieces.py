"""SentencePiece encoding and decoding for BPE models, exactly, by backtracking.

An encoding is right if every two neighbouring tokens are compatible: merging their joint
text gives the same two tokens again.  So a word is covered from the left with the longest
piece that fits the token before it, and where none fits, the last token is given up for
a shorter one.  A bit for each position remembers where no cover exists.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of
from xmlzones.llm.tokens import WordCache, take_ranges

SPACE = "▁"  # stands for a space in pieces
REMEMBERED_PAIRS = 1 << 19  # pairs of tokens whose compatibility a task keeps at a time


class PieceEncoder:
    """Encodes words (spaces as SPACE) with the pieces of a model.

    ``pieces`` maps each piece to its id, and ``order`` to its place among the merges.
    ``byte_ids`` has the ids of the 256 bytes, for characters without a piece."""

    def __init__(self, pieces: dict[str, int], order: dict[str, int], byte_ids: list[int]) -> None:
        import ahocorasick

        self.pieces, self.order, self.byte_ids = pieces, order, byte_ids
        self.texts = {i: p for p, i in pieces.items()}
        self.sizes = {i: len(p) for p, i in pieces.items()}
        self.longest = max(self.sizes.values(), default=0)
        self.characters = frozenset(p for p in pieces if len(p) == 1)
        # The next shorter piece that starts a piece, and -1 after the shortest.
        self.shorter = {
            i: next((pieces[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in pieces), -1) for p, i in pieces.items()
        }
        self.matches = ahocorasick.Automaton()
        for piece, i in pieces.items():
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The text's characters after all merges, made in the pieces' order."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.order.get(a + b, len(self.order)) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == len(self.order):
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their joint text is merged; ``before`` is -1
        at the start, where the token only has to be reachable."""
        parts = [self.texts[i] for i in (before, token) if i >= 0]
        if len(self.compatible) >= REMEMBERED_PAIRS:
            self.compatible.clear()
        self.compatible[before, token] = self.merged("".join(parts)) == parts
        return self.compatible[before, token]

    def cover(self, text: str) -> list[int]:
        """The ids of a text all of whose characters are pieces."""
        matches, sizes, shorter, compatible, reach = self.matches.iter_long, self.sizes, self.shorter, self.compatible, self.longest
        tokens: list[int] = []
        at, end, before = 0, len(text), -1
        failed = bytearray((end >> 3) + 1)  # a bit for each position
        token = next(matches(text[:reach]))[1]
        while at < end:
            while token >= 0:
                fits, after = compatible.get((before, token)), at + sizes[token]
                if (self.fits(before, token) if fits is None else fits) and not failed[after >> 3] >> (after & 7) & 1:
                    break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at += sizes[token]
                before = token
                if at < end:
                    # No piece is longer than this part of the text.
                    token = next(matches(text[at : at + reach]))[1]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = tokens.pop()
                at -= sizes[last]
                before = tokens[-1] if tokens else -1
                token = shorter[last]
        return tokens

    def encode(self, word: str) -> list[int]:
        word = word.replace(" ", SPACE)
        if self.characters.issuperset(word):
            return self.cover(word)
        ids: list[int] = []
        for known, run in groupby(word, self.characters.__contains__):
            # Characters without a piece merge with nothing.
            ids += self.cover("".join(run)) if known else [self.byte_ids[b] for b in "".join(run).encode()]
        return ids


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Spaces that follow neither a space nor a character that may be SPACE itself; no
    piece has a space after another character."""
    mark = data == 0x20
    mark[1:] &= (data[:-1] != 0x20) & (data[:-1] != 0x81)
    return mark


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[WordCache, np.ndarray, np.ndarray, np.ndarray]:
    """The encoder of a model file, and the bytes that each id decodes to: all of them in
    one buffer, their starts and their lengths.  Control ids decode to nothing."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    own = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    by_score = sorted(own, key=lambda i: (-model.get_score(i), i))
    encoder = PieceEncoder(
        {model.id_to_piece(i): i for i in own}, {model.id_to_piece(i): k for k, i in enumerate(by_score)}, byte_ids
    )
    texts = [b""] * n
    for i in own:
        texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    sizes = np.array([len(t) for t in texts])
    return (
        WordCache(lambda words: [encoder.encode(w) for w in words], _word_starts),
        np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum(sizes) - sizes,
        sizes,
    )


def encode_pieces(path: str, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text, and the texts' n+1 offsets.  A text that isn't empty gets a
    space before it, as the models expect."""
    data, offsets = units.text_bytes(text)
    full = np.diff(offsets) > 0
    return piece_model(path)[0](np.insert(data, offsets[:-1][full], 0x20), offsets + np.append(0, np.cumsum(full)))


def decode_pieces(path: str, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The texts of the ids between the offsets, without the space put before them."""
    _, flat, starts, sizes = piece_model(path)
    data = take_ranges(flat, starts[ids], sizes[ids]).tobytes()
    at = np.append(0, np.cumsum(sizes[ids]))[offsets].tolist()
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at, at[1:])]


def piece_round_trip(docs: DataFrame, model_path: str, end_id: int = 2) -> DataFrame:
    """Encodes documents (doc_id, text; other columns are ignored) and decodes them again.

    ``model_path`` names a BPE model with identity normalisation, at the same place on all
    machines.  Returns per row: doc_id, n_tokens (with the end id), ids_sha256 (of the
    decimal ids joined by one space) and decoded_sha256.  A null text counts as empty and
    has the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = [f"{i} ".encode() for i in range(len(piece_model(model_path)[2]))]
        sizes = np.array([len(x) for x in numbers])
        flat, starts = np.frombuffer(b"".join(numbers), np.uint8), np.cumsum(sizes) - sizes
        for batch in units.slices(batches):
            ids, offsets = encode_pieces(model_path, batch.column("text"))
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            written = take_ranges(flat, starts[ids], sizes[ids]).tobytes()
            at = np.append(0, np.cumsum(sizes[ids]))[offsets].tolist()
            decoded = decode_pieces(model_path, ids, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([hashlib.sha256(written[a : b - 1]).hexdigest() for a, b in zip(at, at[1:])], pa.string()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 32k-piece model in TOKENIZER_DIR and decoded."""
    return piece_round_trip(documents_of(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
