"""Best-fit packing of documents into training sequences of fixed length.

How documents pack depends only on their lengths, of which there are at most as many as a
sequence has tokens.  So the lengths are counted in Spark, the counts are packed by bin
completion, and every document finds its place from its length and its rank among the
documents of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of, ranked, saved, with_ranges
from xmlzones.llm.tokens import encode_texts, word_tokenizer

# A filling: how many pieces of each length share a sequence.
Filling = list[tuple[int, int]]


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, Filling]]:
    """Best-fit decreasing over counted lengths: how many sequences get each filling."""
    room: dict[int, list[tuple[int, Filling]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = min((r for r in room if r >= length), default=size)
            bins, filling = room[free].pop() if free in room else (left, [])
            if free in room and not room[free]:
                del room[free]
            each = min(free // length, left)
            used = min(bins, left // each)
            if used < bins and filling:
                room.setdefault(free, []).append((bins - used, filling))
            room.setdefault(free - each * length, []).append((used, [*filling, (length, each)]))
            left -= used * each
    return [group for groups in room.values() for group in groups]


def _large_fillings(counts: np.ndarray, room: int) -> Iterator[list[int]]:
    """A few ways to fill the room beside the longest piece with at most three large pieces,
    the least waste first.  They keep short pieces for later, and lead quickly to good packings
    from which the search of all fillings starts."""
    there = counts[: room + 1] > 0
    there[0] = False
    lengths = np.flatnonzero(there)
    if len(lengths) == 0:
        yield []
        return
    if lengths[-1] == room:
        yield [room]
        return
    best: list[tuple[int, list[int]]] = []
    for first in lengths[::-1][:40].tolist():
        rest = lengths[lengths <= room - first]
        if len(rest) == 0:
            best.append((room - first, [first]))
            continue
        second = int(rest[-1])
        if second != first or counts[first] > 1:
            best.append((room - first - second, [first, second]))
        for second in rest[::-1][:20].tolist():
            third = room - first - second
            if third > 0 and there[third] and len({first, second, third}) == 3:
                best.append((0, [first, second, third]))
                break
    best = best or [(room - int(lengths[-1]), [int(lengths[-1])])]
    best.sort(key=lambda x: (x[0], len(x[1])))
    yield from (filling for _, filling in best[:8])


def _sums(lengths: np.ndarray, most: np.ndarray, room: int) -> list[int]:
    """Element k has bit t set if some of the k shortest lengths, each used at most as often
    as ``most`` says, add up to t."""
    mask, out = (1 << room + 1) - 1, [1]
    for length, n in zip(lengths.tolist(), most.tolist()):
        sums, step = out[-1], 1
        while n:
            step = min(step, n)
            sums |= sums << length * step & mask
            n -= step
            step *= 2
        out.append(sums)
    return out


def _dominated(filling: Filling, spare: int, waste: int) -> bool:
    """Whether one more piece of a length in ``spare`` (a bit set) would fit in place of
    none, of a shorter one, or of several pieces that are together no longer."""
    one, more = 0, 0
    for length, n in filling:
        for _ in range(n):
            more |= (one | more) << length
            one |= 1 << length
    longer = _spread((one | 1) << 1, waste) if waste else 0
    return bool((longer | _spread(more, waste + 1)) & spare)


def _spread(bits: int, width: int) -> int:
    """Every set bit followed by set bits, ``width`` in all."""
    done = 1
    while done < width:
        step = min(done, width - done)
        bits |= bits << step
        done += step
    return bits


def _fillings(counts: np.ndarray, room: int) -> Iterator[tuple[Filling, bool]]:
    """All ways to fill the room beside the longest piece, the least waste first, and longer
    pieces first among those of equal waste; and whether another filling dominates each.

    A depth-first search over the lengths, which takes only steps that the possible sums
    allow.  The sums are made anew after each undominated filling, so that a search which is many levels
    deep holds only one set of them."""
    lengths = np.flatnonzero(counts[: room + 1])
    most = np.minimum(counts[lengths], room // np.maximum(lengths, 1))
    there = sum(1 << x for x in lengths.tolist())
    sums: list[int] = []

    def fill(goal: int, k: int) -> Iterator[Filling]:
        if goal == 0:
            yield []
            return
        k = min(k, int(np.searchsorted(lengths, goal, side="right")))
        while k and sums[k] >> goal & 1:
            length = int(lengths[k - 1])
            for n in range(min(int(most[k - 1]), goal // length), 0, -1):
                if sums[k - 1] >> goal - n * length & 1:
                    for rest in fill(goal - n * length, k - 1):
                        yield [(length, n), *rest]
            k -= 1

    for waste in range(room + 1):
        sums = sums or _sums(lengths, most, room)
        for filling in fill(room - waste, len(lengths)):
            spare = there
            for length, n in filling:
                if n == counts[length]:
                    spare ^= 1 << length
            if _dominated(filling, spare, waste):
                yield filling, True
                continue
            sums = []
            yield filling, False
            sums = _sums(lengths, most, room)


def bin_completion(counts: dict[int, int], size: int, steps: int = 20_000) -> list[tuple[int, Filling]]:
    """Packs counted lengths into as few sequences as it finds.

    Branch and bound: the longest piece left gets each undominated filling in turn, as many
    times as the counts allow, then half as many times, and so on down to once.  A branch ends
    when its waste rules out a better packing than the incumbent.  Best fit and a search of
    a few fillings with large pieces provide the first incumbents.  Each search stops at
    the lower bound, or after looking at ``steps`` fillings, with the best packing so far."""
    packing = best_fit(counts, size)
    for branch in (_large_branch, _branch):
        packing = _search(counts, size, steps, packing, branch)
    return packing


def _search(counts: dict[int, int], size: int, steps: int, incumbent: list[tuple[int, Filling]], branch) -> list[tuple[int, Filling]]:
    total = sum(n * x for x, n in counts.items())
    fewest = -(-total // size)
    found = sum(n for n, _ in incumbent)
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    path: list[tuple[int, Filling, int]] = []
    waste = 0
    branches = [branch(left, size)] if counts else []
    while branches and found > fewest and steps:
        steps -= 1
        times, filling = next(branches[-1], (0, None))
        each = size - sum(x * n for x, n in filling or [])
        if filling is None or total + waste + each > (found - 1) * size:  # the rest waste no less
            branches.pop()
            if path:
                times, undone, lost = path.pop()
                for x, n in undone:
                    left[x] += times * n
                waste -= lost
            continue
        if times == 0 or total + waste + times * each > (found - 1) * size:
            continue
        for x, n in filling:
            left[x] -= times * n
        path.append((times, filling, times * each))
        waste += times * each
        if left.any():
            branches.append(branch(left, size))
            continue
        incumbent = [(n, f) for n, f, _ in path]
        found = sum(n for n, _ in incumbent)
        branches.append(iter(()))
    return incumbent


def _large_branch(left: np.ndarray, size: int) -> Iterator[tuple[int, Filling]]:
    longest = int(np.flatnonzero(left)[-1])
    left[longest] -= 1
    fillings = list(_large_fillings(left, size - longest))
    left[longest] += 1
    for rest in fillings:
        pieces = [longest, *rest]
        filling = [(x, pieces.count(x)) for x in dict.fromkeys(pieces)]
        yield min(int(left[x]) // n for x, n in filling), filling


def _branch(left: np.ndarray, size: int) -> Iterator[tuple[int, Filling]]:
    """Fillings with the longest piece left, and how many times to use each (0: dominated)."""
    longest = int(np.flatnonzero(left)[-1])
    counts = left[: size - longest + 1].copy()
    if longest < len(counts):
        counts[longest] -= 1
    for rest, dominated in _fillings(counts, size - longest):
        filling = [(longest, 1), *rest]
        if rest and rest[0][0] == longest:
            filling = [(longest, rest[0][1] + 1), *rest[1:]]
        times = 0 if dominated else min(int(left[x]) // n for x, n in filling)
        yield times, filling
        while times > 1:
            times //= 2
            yield times, filling


def _places(plan: list[tuple[int, Filling]]) -> np.ndarray:
    """One row per run of pieces of one length: the length, the rank of its first piece,
    its first sequence, the pieces of this length in a sequence and their first offset."""
    rows, next_rank, sequence = [], {}, 0
    for n, filling in plan:
        offset = 0
        for length, each in filling:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, sequence, each, offset))
            next_rank[length] = rank + n * each
            offset += each * length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs documents (doc_id, text; other columns are ignored) into sequences.

    ``tokenizer`` names a tokenizers file, at the same place on all machines.  A document is
    its ids and ``end_id``.  Only one longer than ``size`` is cut, into pieces of ``size``
    after a first piece with the rest.  Returns per piece: doc_id, piece (from 0), start (the
    document's ids before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), sequence_id and offset (its place in the sequence, without gaps).
    A null text counts as empty, so its document is ``end_id`` alone.  Rows that repeat a
    doc_id are packed one by one; an empty table gives no sequences.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, "\n")
        for batch in units.slices(batches):
            ids, offsets = encode_texts(words, batch.column("text"), end_id)
            data = memoryview(ids.astype("<u4").tobytes())
            lengths = np.diff(offsets)
            pieces = -(-lengths // size)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]
            first = lengths - (pieces - 1) * size
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
            length = np.where(piece == 0, first[doc], size)
            at = ((offsets[:-1][doc] + start) * 4).tolist()
            sums = [zlib.crc32(data[a : a + 4 * n]) for a, n in zip(at, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(docs.select("doc_id", "text").mapInArrow(cut, columns), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places = _places(bin_completion(counts, size))
    numbered = ranked(
        with_ranges(pieces, "doc_id", "_range"), ["length"], ["doc_id", "piece", "ids_crc32", "start"], "_rank", "_range"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 40 | places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            run = places[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
            since = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")],
                    pa.array(run[:, 2] + since // run[:, 3], pa.int64()),
                    pa.array(run[:, 4] + since % run[:, 3] * length, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, columns + ", sequence_id long, offset long")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of the 50k byte-level vocabulary."""
    return pack_documents(documents_of(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
