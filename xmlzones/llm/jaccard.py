"""N-gram Jaccard join: links every two documents whose sets of word shingles are
similar enough, exactly, by pivots and the triangle inequality of Jaccard distance.

1. Documents with equal sets form a class.  One member stands for it.
2. A class goes to the regions of its rarest shingles.  By the size of the overlap that
   a link needs, two linked sets share one of them, so these are all the regions that
   the two can meet in.
3. Each region has a pivot: its most typical member, with the fewest rare shingles.
   Every member's distance from the pivot is taken.  Those within reach are linked.
4. Regions whose members are all connected are done.  In the others, the members that
   the pivot didn't connect are compared with members of other components, if their
   distances from the pivot differ by no more than a link's distance (the triangle
   inequality), the places of the shared shingle allow enough overlap, and their marks
   (two to four bits a shingle, each flipped by the shingles that fall on it) differ in no
   more bits than linked sets can differ in shingles.  Only then do their sets travel.

No step makes all pairs of a group: a group of near copies meets in its pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import components, documents_of, saved

# Shingles are counted in this many bins (a power of two); the counts only order them, rare ones first.
BINS = 1 << 22
# Places of the order for bins about as full as usual; fuller ones hold common shingles.
_USUAL_PLACES = 64
# Bits of the map that marks the documents to compare.
SLOTS = 1 << 26
_PARTS = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the n+1 offsets of the
    texts' sets.  A text with fewer than ``n`` words has its whole sequence as its one
    shingle; a text without words has none."""
    data, offsets = units.text_bytes(text)
    data = units.LOWER[data]
    begin, end, firsts = units.words(data, offsets)
    words = units.hashes(data, begin, end)
    counts = np.diff(firsts)
    out = np.full(len(words), _SEED, np.uint64)
    doc = units.runs(firsts)
    left = firsts[1:][doc] - np.arange(len(words))  # words from here to the text's end
    for i in range(n):
        there = left > i
        step = units.mix(out[there] * _MULTIPLIER + words[np.flatnonzero(there) + i])
        out[there] = step
    first = np.arange(len(words)) == firsts[:-1][doc]
    whole = (left >= n) | (first & (counts[doc] < n))
    out, doc = out[whole], doc[whole]
    order = np.lexsort((out, doc))
    out, doc = out[order], doc[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (doc[1:] != doc[:-1])
    return out[new], np.searchsorted(doc[new], np.arange(len(text) + 1))


def _set_keys(sets: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 128-bit key of each set."""
    sums = np.zeros((2, len(sets) + 1), np.uint64)
    np.cumsum(units.mix(sets), out=sums[0, 1:])
    np.cumsum(units.mix(sets ^ _SEED), out=sums[1, 1:])
    keys = np.ascontiguousarray((sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(keys)]).cast(pa.binary())


def _marks(sets: np.ndarray, doc: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each set's marks: bits that tell whether an odd number of its shingles fall on them.
    Their number is a power of two, in 64-bit words, that grows with the set."""
    width = 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(width)])
    bit = sets >> np.uint64(10)
    word = (bit >> np.uint64(6)).astype(np.int64) & (width - 1)[doc]
    words = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(words, starts[doc] + word, np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words.view(np.int64)))


def _marks_allow(percent: int) -> Column:
    """Whether two sets can link: their marks differ in no more bits than the sets do in
    shingles.  The longer marks are folded to the length of the shorter ones."""
    width = "least(size(a_marks), size(b_marks))"
    a, b = (f"aggregate(sequence(i, size({m}) - 1, {width}), 0L, (w, j) -> w ^ {m}[j])" for m in ("a_marks", "b_marks"))
    differ = f"aggregate(sequence(0, {width} - 1), 0L, (n, i) -> n + bit_count({a} ^ {b}))"
    return F.expr(f"{100 + percent} * {differ} <= {100 - percent} * (a_n + b_n)")


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - BINS.bit_length())).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts as compressed bytes, all lowest bytes first, since most others are zero."""
    return pa.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _order_of_bins(counts: np.ndarray) -> np.ndarray:
    """A byte for each bin, by which shingles are ordered: the emptier a bin, the less likely
    are its shingles to be shared.  From _USUAL_PLACES on, a bin is fuller than chance explains."""
    usual = counts.sum() / BINS
    spread = max(usual, 1.0) ** 0.5
    over = counts - usual - 4 * spread
    chance = np.clip((over / spread + 8) * _USUAL_PLACES / 8, 0, _USUAL_PLACES - 1)
    common = _USUAL_PLACES + 2 * np.log2(1 + np.maximum(over, 0))
    return np.where(over > 0, np.minimum(common, 255), chance).astype(np.uint8)


def _shingle_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many texts hold a shingle of each bin (a fixed-size table, whatever the input)."""
    width = BINS // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in units.slices(batches):
            np.add.at(total, _bins(shingle_sets(batch.column("text"), n)[0]), 1)
        spread = TaskContext.get().partitionId() % 256
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array(range(_PARTS), pa.int32()),
                "spread": pa.array([spread] * _PARTS, pa.int32()),
                "counts": pa.array([_packed(total[i * width : (i + 1) * width]) for i in range(_PARTS)], pa.binary()),
            }
        )

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for x in batch.column("counts"):
                total += _unpacked(x.as_py(), width)
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([key[0].as_py()], pa.int32()),
                "spread": pa.array([0], pa.int32()),
                "counts": pa.array([_packed(total)], pa.binary()),
            }
        )

    kind = "part int, spread int, counts binary"
    sums = texts.mapInArrow(count, kind)
    for by in (["part", "spread"], ["part"]):
        sums = sums.groupBy(*by).applyInArrow(add, kind)
    out = np.zeros(BINS, np.int64)
    for row in sums.toLocalIterator():
        out[row.part * width : (row.part + 1) * width] += _unpacked(row.counts, width)
    return out


def _may_link(n: str, place: str, other_n: str, other_place: str, percent: int) -> Column:
    """Whether two sets of these sizes can link if the shingle at these places, in the
    common order of shingles, is the first that they share."""
    overlap = F.expr(f"({percent} * ({n} + {other_n}) + {99 + percent}) div {100 + percent}")
    return (F.col(n) - F.col(place) >= overlap) & (F.col(other_n) - F.col(other_place) >= overlap)


def _least_overlap(a: int | np.ndarray, percent: int) -> np.ndarray:
    """The least overlap that a set of this size has with a linked set."""
    return -(-percent * a // 100)


def _features(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: the size of its set, a 128-bit key of the set, how many of its
    shingles are rare, its marks, and those of its shingles that a linked set may meet it in."""
    levels = texts.sparkSession.sparkContext.broadcast(_order_of_bins(_shingle_counts(texts, n)))  # BINS bytes

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in units.slices(batches):
            sets, offsets = shingle_sets(batch.column("text"), n)
            sizes = np.diff(offsets)
            doc = units.runs(offsets)
            common = levels.value[_bins(sets)]
            order = np.lexsort((sets, common, doc))
            place = np.arange(len(sets)) - offsets[:-1][doc]
            met = place < (sizes - _least_overlap(sizes, percent) + 1)[doc]
            rare = np.concatenate([[0], np.cumsum(common < _USUAL_PLACES)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    _set_keys(sets, offsets),
                    pa.array(1000 * (rare[offsets[1:]] - rare[offsets[:-1]]) // np.maximum(sizes, 1), pa.int32()),
                    _marks(sets, doc, sizes),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(met)])[offsets], pa.int32()),
                        pa.array(sets[order][met].view(np.int64)),
                    ),
                ],
                names=["doc_id", "n", "key", "rare", "marks", "meets"],
            )

    kind = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n long, key binary, rare int, marks array<long>, meets array<long>"
    return texts.mapInArrow(describe, kind)


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def _similar(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Adds ``distance`` and ``linked`` to pairs of classes (a, b) with the slots of the
    documents that stand for them (a_slot, b_slot) and their set sizes (a_n, b_n)."""
    # A bitmap of fixed size marks the documents whose sets are needed.  It spares most of
    # the others the work; those that share a slot with a needed one find no pair.
    slots = pairs.select(F.col("a_slot").alias("slot")).union(pairs.select("b_slot"))
    marked = slots.groupBy(F.floor(F.col("slot") / 32768).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    bitmap = np.zeros(SLOTS // 8, np.uint8)
    for row in marked.toLocalIterator():
        bitmap[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    needed = texts.sparkSession.sparkContext.broadcast(bitmap)

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            for part in units.slices([batch.filter(pa.array(needed.value[slot >> 3] >> (slot & 7) & 1 == 1))]):
                sets, offsets = shingle_sets(part.column("text"), n)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([_set_keys(sets, offsets), lists], names=["key", "shingles"])

    # Both joins read one shuffle of the sets.
    sets = texts.select("text", _slot("doc_id").alias("slot")).mapInArrow(to_sets, "key binary, shingles array<long>")
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    both = F.col("a_n") + F.col("b_n") - F.col("shared")
    return (
        pairs.drop("a_slot", "b_slot")
        .join(left, "a")
        .join(right, "b")
        .withColumn("shared", shared)
        .select("a", "b", (1 - F.col("shared") / both).alias("distance"), (100 * F.col("shared") >= percent * both).alias("linked"))
        .distinct()
    )


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by similar sets of ``n``-word shingles.

    ``docs`` has doc_id and text; other columns are ignored.  Words are split at ASCII
    white space and A-Z lower-cased.  Two documents link when their sets' intersection
    is at least ``percent`` hundredths of their union.  Returns per row of ``docs``:
    doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that
    links reach from it.

    A document without words (or with a null text) has no shingles, links with nothing
    and is its own component.  Rows that repeat a doc_id count as documents of their own.
    Null doc_ids take part; a component of such rows alone has a null component_id.
    """
    texts = docs.select("doc_id", "text")
    rows = saved(_features(texts, n, percent), "shingle-sets")
    classes = (
        rows.where("n > 0")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc"), F.first("n").alias("n"), *[F.first(c).alias(c) for c in ("rare", "marks", "meets")])
    )
    # With these filters spelled out, both uses of the entries read one shuffle.
    entries = classes.where("key is not null").select(
        "key", _slot("doc").alias("slot"), "n", "rare", F.posexplode("meets").alias("place", "shingle")
    )
    entries = entries.where("shingle is not null").repartition("shingle")
    pivots = (
        entries.groupBy("shingle")
        .agg(F.min(F.struct("rare", "key", "slot", "n", "place")).alias("pivot"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
    )
    met = entries.join(pivots, "shingle").select(
        "shingle", "members", "key", "slot", "n", "rare", "place",
        *[F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in ("key", "slot", "n", "place")],
    )
    met = saved(met, "regions")

    # The pivot reaches most of its region.
    near = _similar(
        met.where("key != pivot_key")
        .where(_may_link("n", "place", "pivot_n", "pivot_place", percent))
        .select(
            F.col("key").alias("a"), F.col("slot").alias("a_slot"), F.col("n").alias("a_n"),
            F.col("pivot_key").alias("b"), F.col("pivot_slot").alias("b_slot"), F.col("pivot_n").alias("b_n"),
        )
        .distinct(),
        texts, n, percent,
    )
    near = saved(near, "pivot-distances")
    reached = components(near.where("linked"))

    # What is left: members of one region in different components.  A region of two is done,
    # since one of them is its pivot.
    labelled = (
        met.where("members > 2")
        .join(reached.withColumnRenamed("node", "key"), "key", "left")
        .join(near.select(F.col("a").alias("key"), F.col("b").alias("pivot_key"), "distance"), ["key", "pivot_key"], "left")
        .withColumn("component", F.coalesce("component", "key"))
        .withColumn("distance", F.when(F.col("key") == F.col("pivot_key"), 0.0).otherwise(F.col("distance")))
    )
    home = reached.select(F.col("node").alias("pivot_key"), F.col("component").alias("home"))
    labelled = labelled.join(home, "pivot_key", "left").withColumn("outside", F.col("component") != F.coalesce("home", "pivot_key"))
    labelled = saved(labelled.select("shingle", "key", "slot", "n", "place", "component", "distance", "outside", "pivot_key"), "reached")
    columns = ["shingle", "key", "slot", "n", "place", "component", "distance", "outside"]
    x = labelled.where("outside").select(*[F.col(c).alias(f"x_{c}") for c in columns])
    y = labelled.where("key != pivot_key").select(*[F.col(c).alias(f"y_{c}") for c in columns])
    window = 1 - percent / 100 + 1e-9
    rest = (
        x.join(
            y,
            (F.col("x_shingle") == F.col("y_shingle"))
            & (F.col("x_component") != F.col("y_component"))
            & (~F.col("y_outside") | (F.col("x_key") < F.col("y_key")))
            & _may_link("x_n", "x_place", "y_n", "y_place", percent)
            & F.coalesce(F.abs(F.col("x_distance") - F.col("y_distance")) <= window, F.lit(True)),
        )
        .select(
            F.col("x_key").alias("a"), F.col("x_slot").alias("a_slot"), F.col("x_n").alias("a_n"),
            F.col("y_key").alias("b"), F.col("y_slot").alias("b_slot"), F.col("y_n").alias("b_n"),
        )
        .distinct()
    )
    marks = classes.select("key", "marks")
    rest = rest.join(marks.toDF("a", "a_marks"), "a").join(marks.toDF("b", "b_marks"), "b").where(_marks_allow(percent)).drop("a_marks", "b_marks")
    # Written, since both the choice of documents and the comparison read it.
    rest = saved(rest, "pairs")
    links = near.where("linked").select("a", "b").union(_similar(rest, texts, n, percent).where("linked").select("a", "b"))

    found = components(links)
    of_class = classes.select("key", "doc").join(found.withColumnRenamed("node", "key"), "key")
    smallest = of_class.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = (
        classes.select("key", "doc")
        .join(of_class.select("key", "component"), "key", "left")
        .join(smallest, "component", "left")
        .select("key", F.coalesce("smallest", "doc").alias("component_id"))
    )
    return rows.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, similarity 0.9 or more."""
    return jaccard_groups(documents_of(spark, folder), n=3, percent=90)
