"""Finds phrases whose words occur together more often than chance, per language.

Texts are cut into shards of bounded size.  A shard is a sequence of word numbers with an
FM-index: its Burrows-Wheeler transform gives, for all occurrences of a phrase at once, the
words before them, and so every longer phrase with its count.  A second index over the
reversed sequence moves along and gives the words after them.  Counts are summed over shards.

Most phrases are too rare to be worth a row of their own.  So shards first count all phrases
in bins by hash, in proportion to the corpus.  The sums over all shards tell each shard which of
its own phrases may be frequent, and only these are looked up in its index.  Phrases that
share a bin cost some work but change no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of, saved

# Bytes of text in a shard, of which each takes a task about 60 bytes of memory.
SHARD_BYTES = 12_000_000
# Places of a sequence whose phrases are hashed at a time.
BLOCK = 1 << 16
# No phrase goes across these characters.
STOP = r"[.,;:!?\n-\r]"
# Bins are summed in at least so many ranges, and in one more for each so many bytes of text.
RANGES, RANGE_BYTES = 64, 1 << 26
# Parts in which a language's phrases are ranked before the last ranking.
RANKED_APART = 64


def word_numbers(*texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The lower-cased texts as one sequence of word numbers from 1, with 0 between pieces,
    and the words by number less 1.  Each array of texts is cut into words on its own."""

    def coded(part: pa.Array) -> pa.Array:
        marked = pc.replace_substring_regex(pc.ascii_lower(part.cast(pa.large_string())), STOP + "|$", " \n ")
        return pc.dictionary_encode(pc.list_flatten(pc.split_pattern(pc.replace_substring(marked, "\t", " "), " ")))

    parts = pa.chunked_array([coded(part) for part in texts]).unify_dictionaries().chunks
    words = parts[0].dictionary
    gap, stop = np.array(pc.equal(words, "")), np.array(pc.equal(words, "\n"))
    number = np.where(gap, -1, np.where(stop, 0, np.cumsum(~gap & ~stop))).astype(np.int32)
    numbered = (number[part.indices.to_numpy()] for part in parts)
    return np.concatenate([part[part >= 0] for part in numbered]), words.filter(pa.array(~gap & ~stop))


class WordIndex:
    """The FM-index of a sequence, exact for phrases of up to ``depth`` words."""

    def __init__(self, sequence: np.ndarray, depth: int) -> None:
        key, known = sequence.astype(np.int64), 1
        while True:  # ``key`` orders places by their next ``known`` words
            rank, width, joined = key, int(key.max(initial=0)) + 1, 1
            while known * joined < depth and width ** (joined + 1) < 1 << 63:
                key = key * width + np.roll(rank, -known * joined)
                joined += 1
            known *= joined
            order = np.argsort(key)
            if known >= depth:
                break
            key = key[order]
            key[1:] = np.cumsum(key[1:] != key[:-1])
            key[:1] = 0
            key[order] = key.copy()
        del key, rank
        self.order = order = order.astype(np.int32)
        self.before = sequence[order - 1]  # the transform: the word before each place in order
        by_word = self.before * np.int64(len(order)) + np.arange(len(order))
        by_word.sort()
        self.step = np.empty(len(order), np.int32)  # where the place one word earlier stands
        self.step[by_word % len(order)] = np.arange(len(order), dtype=np.int32)

    def only_word(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The word before all places of each range, or 0 if there are several or none."""
        padded = np.append(self.before, np.int32(0))
        order = np.argsort(start)  # in order, the gaps between ranges are read once
        ends = np.ravel(np.column_stack([start, start + size])[order])
        least, most = np.minimum.reduceat(padded, ends)[::2], np.maximum.reduceat(padded, ends)[::2]
        only = np.empty(len(start), np.int64)
        only[order] = np.where(least == most, least, 0)
        return only


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 byte by byte: first all lowest bytes, so that small ones compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def phrase_bins(sequence: np.ndarray, words: pa.Array, bins: int, depth: int) -> np.ndarray:
    """For phrases of 2 to ``depth`` words, a row for each length: the bin of the one that starts
    at each place of the sequence, or -1 where its piece is too short."""
    data, at = units.text_bytes(words)
    hashed = np.append(np.uint64(0), units.hashes(data, at[:-1], at[1:]))
    found = np.full((depth - 1, len(sequence)), -1, np.int64)
    for begin in range(0, len(sequence), BLOCK):
        block = sequence[begin : begin + BLOCK + depth - 1]
        later, whole = hashed[block], block > 0
        own = later
        for length, row in enumerate(found[:, begin : begin + BLOCK], 1):
            own = units.mix(own[:-1] * np.uint64(3) + later[length:])
            whole = whole[:-1] & (block[length:] > 0)
            row[: len(own)] = np.where(whole, (own % np.uint64(bins)).astype(np.int64), -1)[: len(row)]
    return found


def bins_by_range(sequence: np.ndarray, words: pa.Array, bins: int, width: int, depth: int) -> Iterator[tuple]:
    """The ranges of ``width`` bins that the sequence's phrases fall in, ascending: the range's
    number, its distinct bins, ascending, and how many phrases fall in each."""
    found = phrase_bins(sequence, words, bins, depth).ravel()
    found.sort()
    at = int(np.searchsorted(found, 0))
    while at < len(found):
        number = int(found[at]) // width
        end = int(np.searchsorted(found, (number + 1) * width))
        first = np.flatnonzero(np.diff(found[at:end], prepend=-1))
        yield number, found[at:end][first], np.diff(first, append=end - at)
        at = end


def count_phrases(sequence: np.ndarray, words: pa.Array, depth: int, reach: np.ndarray) -> Iterator[tuple]:
    """The phrases of 2 to ``depth`` words of a sequence, length by length: their texts, counts,
    and the numbers of the only word before and after them (0 if none).  ``reach`` has the
    length of the longest phrase to count from each place on."""
    if not sequence.any():
        return
    sequence, reach = (np.concatenate([[0], x, [0]]).astype(np.int32) for x in (sequence, reach))
    front, back = WordIndex(sequence, depth), WordIndex(sequence[::-1], depth)
    counts = np.bincount(sequence, minlength=len(words) + 1)
    start = np.cumsum(counts) - counts
    size, start, mirrored, texts = counts[1:], start[1:], start[1:], words
    width = len(words) + 1
    for length in range(2, depth + 1):
        # All occurrences of each phrase, by the word before them.
        places = np.repeat(start - np.cumsum(size) + size, size)
        places += np.arange(len(places))
        longer = np.repeat(np.arange(len(size)) * width, size)
        longer += front.before[places]
        order = np.argsort(longer)
        longer = longer[order]
        begin = np.flatnonzero(np.diff(longer, prepend=-1))
        n = np.diff(begin, append=len(longer))
        phrase, word = np.divmod(longer[begin], width)
        first = places[np.minimum.reduceat(order, begin)]
        del places, longer, order
        # In the mirrored index the longer phrases share the range of the shorter, by that word.
        earlier = np.cumsum(n) - n
        begins = earlier[np.searchsorted(phrase, phrase)]
        mirrored = mirrored[phrase] + earlier - begins
        start = front.step[first].astype(np.int64)
        starts_at = (front.order[first] - 1) % len(sequence)
        real = np.flatnonzero((word > 0) & (reach[starts_at] >= length))
        size, start, mirrored, word, rest = n[real], start[real], mirrored[real], word[real], phrase[real]
        if not len(real):
            return
        texts = pc.binary_join_element_wise(words.take(pa.array(word - 1)), texts.take(pa.array(rest)), " ")
        yield texts, size, front.only_word(start, size), back.only_word(mirrored, size)


SHARDS = (
    "shard long, lang string, numbers binary, words array<string>,"  # the shard itself
    " word string, n long,"  # its words
    " range int, bins binary, counts binary"  # its phrases by range of bins
)


def _shards(docs: DataFrame, bins: int, width: int, depth: int) -> DataFrame:
    """Texts (lang, text) as shards, with three kinds of rows: see SHARDS."""

    def portions(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
        """The batch's texts by language; a text beyond a quarter of SHARD_BYTES comes in
        several parts."""
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            if texts.nbytes <= SHARD_BYTES // 4:
                yield lang.as_py(), texts
                continue
            for text in texts.to_pylist():
                at = 0
                while at < len(text):
                    stop = re.compile(STOP).search(text, at + SHARD_BYTES // 4)
                    end = stop.start() if stop else len(text)
                    yield lang.as_py(), pa.array([text[at:end]])
                    at = end

    def rows(number: int, lang: str, texts: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        sequence, words = word_numbers(*texts)
        words = words.cast(pa.string())
        texts.clear()
        pa.default_memory_pool().release_unused()  # or it keeps what cutting the texts took

        def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
            columns |= {"shard": pa.array(np.full(size, number)), "lang": pa.array([lang] * size, pa.string())}
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

        yield batch(1, numbers=pa.array([packed(sequence)], pa.binary()), words=pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words))
        yield batch(len(words), word=words, n=pa.array(np.bincount(sequence, minlength=len(words) + 1)[1:]))
        for of, found, n in bins_by_range(sequence, words, bins, width, depth):
            steps = packed(np.diff(found, prepend=of * width))
            yield batch(1, range=pa.array([of], pa.int32()), bins=pa.array([steps], pa.binary()), counts=pa.array([packed(n)], pa.binary()))

    schema = to_arrow_schema(StructType.fromDDL(SHARDS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        gathered: dict[str, list[pa.Array]] = {}
        bytes_of: dict[str, int] = {}
        for lang, texts in (portion for batch in units.slices(batches) for portion in portions(batch)):
            gathered.setdefault(lang, []).append(texts)
            bytes_of[lang] = bytes_of.get(lang, 0) + texts.nbytes
            if sum(bytes_of.values()) > SHARD_BYTES:
                largest = max(bytes_of, key=bytes_of.__getitem__)
                yield from rows(number, largest, gathered.pop(largest))
                del bytes_of[largest]
                number += 1
        for lang, texts in gathered.items():
            yield from rows(number, lang, texts)
            number += 1

    return saved(docs.mapInArrow(build, SHARDS), "shards")


def _full_bins(width: int, least: int):
    """A function that sums a range's bins over all shards, and tells each shard, for each
    bin that it has there, whether the sum is at least ``least``."""

    def full(counted: pa.Table) -> pa.Table:
        shards = counted.sort_by("shard")
        total = np.zeros(width, np.uint32)
        for steps, counts in zip(shards.column("bins"), shards.column("counts")):
            total[np.cumsum(unpacked(steps.as_py()))] += np.minimum(unpacked(counts.as_py()), least).astype(np.uint32)
        often = total >= least
        flags = [np.packbits(often[np.cumsum(unpacked(steps.as_py()))]).tobytes() for steps in shards.column("bins")]
        return pa.table({"shard": shards.column("shard"), "range": shards.column("range"), "flags": pa.array(flags, pa.binary())})

    return full


def _phrases(bins: int, width: int, depth: int):
    """A function that counts a shard's phrases that may be frequent, given which of its bins are."""
    text, number = pa.string(), pa.int64()
    schema = pa.schema([("lang", text), ("phrase", text), ("n", number), ("before", text), ("after", text)])

    def count(shard: pa.Table, full: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        if full.num_rows:
            sequence, words = unpacked(shard.column("numbers")[0].as_py()), shard.column("words").combine_chunks().flatten()
            full = full.sort_by("range")
            often = []
            for (_, distinct, _), flags in zip(bins_by_range(sequence, words, bins, width, depth), full.column("flags")):
                often.append(distinct[np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=len(distinct)).astype(bool)])
            often = np.concatenate([*often, [bins]])
            reach = np.ones(len(sequence), np.int32)
            for length, of in enumerate(phrase_bins(sequence, words, bins, depth), 2):
                # A frequent phrase has a frequent phrase at its start and another at its end.
                places = np.flatnonzero((reach == length - 1) & (np.append(reach[1:], 0) >= length - 1))
                of = of[places]
                reach[places[often[np.searchsorted(often, of)] == of]] = length
            # Only words in frequent pairs, with a 0 wherever two neighbours are no such pair.
            left = reach > 1
            right = np.append(False, left[:-1])
            kept = np.column_stack([left | right, right & ~left])
            nothing = np.zeros(len(sequence), np.int32)
            short, reach = np.column_stack([sequence, nothing])[kept], np.column_stack([reach, nothing])[kept]
            used, short = np.unique(np.append(0, short), return_inverse=True)
            words = words.take(pa.array(used[1:] - 1))
            for texts, n, before, after in count_phrases(short[1:], words, depth, reach):
                near = [words.take(pa.array(x - 1, mask=x == 0)) for x in (before, after)]
                lang = pa.array([shard.column("lang")[0].as_py()] * len(n), text)
                found.append(pa.Table.from_arrays([lang, texts.cast(text), pa.array(n, number), *near], schema=schema))
        return pa.concat_tables(found)

    return count


def frequent_phrases(docs: DataFrame, depth: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of at most ``depth`` words that occur at least ``least`` times in the
    texts (lang, text; other columns are ignored) of a language.

    Returns two tables.  The first has lang, phrase (words joined by a space), size (its number of
    words), n (its occurrences, overlapping ones too) and ``part``: whether all occurrences lie
    in those of one phrase of one more word, within ``depth``.  The second has lang and n, the number of all words.

    A-Z are lower-cased; pieces end at ``. , ; : ! ?`` and line ends, and spaces and tabs part words.
    A null or empty text has none; a null language is ``und``.  Repeated rows count each time."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bins, ranges = 1 + size // 4, RANGES + size // RANGE_BYTES
    width = 1 + bins // ranges
    shards = _shards(docs, bins, width, depth)
    words = shards.where("word is not null")
    frequent = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    binned = shards.where("bins is not null").select("shard", "range", "bins", "counts").groupBy("range")
    full = binned.applyInArrow(_full_bins(width, least), "shard long, range int, flags binary")
    index = shards.where("numbers is not null").select(F.col("shard").alias("shard"), "lang", "numbers", "words")
    longer = index.groupBy("shard").cogroup(full.groupBy("shard")).applyInArrow(
        _phrases(bins, width, depth), "lang string, phrase string, n long, before string, after string"
    )

    def always(word: str):
        return (F.count(word) == F.count(F.lit(1))) & (F.min(word) == F.max(word))

    phrases = (
        longer.groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"), (always("before") | always("after")).alias("part"))
        .where(F.col("n") >= least)
        .withColumn("size", F.size(F.split("phrase", " ")))
        .select("lang", "phrase", "size", "n", (F.coalesce("part", F.lit(False)) & (F.col("size") < depth)).alias("part"))
    )
    single = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n", F.lit(False).alias("part"))
    return saved(phrases.union(single), "phrases"), totals


def cut_score() -> Column:
    """floor(1000 * a * n / (l * r)) without rounding, of products of up to 38 digits."""
    a, left, right, n = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n"))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def collocations(docs: DataFrame, depth: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts
    would together by chance.

    A phrase of 2 to ``depth`` words with at least ``least`` occurrences is cut in two at the place
    where that ratio is lowest (ties: the first).  With a, l and r occurrences of the phrase and
    of the two parts among n words, its score is floor(1000 * a * n / (l * r)), computed
    exactly.  Phrases that only occur within one longer phrase are left out.  Returns lang, rank
    (from 1: by score, then a, both descending, then phrase), phrase, a, l, r, n and score.
    Texts are read as in :func:`frequent_phrases`."""
    phrases, totals = frequent_phrases(docs, depth, least)
    words = F.split("phrase", " ")
    cuts = (
        phrases.where("size > 1 and not part")
        .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
        .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " "))
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = (
        cuts.join(totals, "lang")
        .withColumn("score", cut_score())
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    apart = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_APART))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(documents_of(spark, folder))
