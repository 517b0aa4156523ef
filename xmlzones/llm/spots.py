"""Document fingerprints by spot signatures.

Very common words ("anchors") appear all over running text.  The content words that
follow an anchor make a signature, so a document's signatures come from its prose and
not from menus or tables.  The set of its signatures is its fingerprint.  Near copies are
found by comparing sets whose sizes allow the wanted likeness, within partitions by size.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of, saved, with_ranges

# Common words of English, German, French and Spanish prose.
ANCHORS = "the a an is of to and der die das ist von und le la les est de et el los es en y".split()
CHAIN = 3  # content words in a signature
# One word in this many is an anchor by its hash, so that text without common words has signatures too.
OTHER_ANCHORS = 16
# Documents that one task compares with their neighbours, on average.
ROWS_PER_RANGE = 20_000

_BETWEEN_WORDS = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _anchor_hashes() -> np.ndarray:
    data, offsets = units.text_bytes(pa.array(ANCHORS))
    return np.sort(units.hashes(data, offsets[:-1], offsets[1:]))


_ANCHOR_HASHES = _anchor_hashes()


def spot_signatures(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signatures (32-bit) of each text, ascending, and the texts' n+1 offsets.

    Words are runs of letters and digits, A-Z lower-cased.  A signature is a hash of the
    next CHAIN content words after an anchor, or of as many as the text still has.  The
    start of a text is an anchor, so a text with a content word has a signature."""
    data, offsets = units.text_bytes(text)
    begin, end, firsts = units.words(data, offsets, _BETWEEN_WORDS)
    words = units.hashes(units.LOWER[data], begin, end)
    common = np.isin(words, _ANCHOR_HASHES)
    content = np.flatnonzero(~common)
    doc = units.runs(firsts)
    after = np.flatnonzero(common | (words % np.uint64(OTHER_ANCHORS) == 0)) + 1
    starts = np.concatenate([firsts[:-1][np.diff(firsts) > 0], after])
    owner = np.concatenate([np.flatnonzero(np.diff(firsts) > 0), doc[after - 1]])
    place = np.searchsorted(content, starts)
    chain = np.zeros(len(starts), np.uint64)
    for i in range(CHAIN):
        at = np.minimum(place + i, max(len(content) - 1, 0))
        there = place + i < len(content)
        there[there] = doc[content[at[there]]] == owner[there]
        chain[there] = units.mix(chain[there] * _MULTIPLIER + words[content[at[there]]])
    owner, chain = owner[chain != 0], (chain[chain != 0] >> np.uint64(32))
    both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | chain)
    return both.astype(np.uint32), np.searchsorted(both >> np.uint64(32), np.arange(len(text) + 1))


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard likeness of two sorted sets; two empty sets are alike."""
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (doc_id, other_id, likeness) of documents whose signature sets are alike by
    at least ``percent`` hundredths; for documents with equal sets, only the one with the
    smallest doc_id is paired.

    Sets are partitioned by length so that alike sets lie in one partition or in the next.
    Within a partition, only sets that share one of their few smallest signatures meet,
    which alike sets must."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in units.slices(batches):
            found, offsets = spot_signatures(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "spots"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, spots array<long>").where(F.size("spots") > 0)
    found = saved(found.groupBy("spots").agg(F.min("doc_id").alias("doc_id")).withColumn("n", F.size("spots")), "spots")
    length = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent)) + 1e-9)
    smallest = F.slice("spots", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    entries = found.select("doc_id", "n", length.alias("length"), F.explode(smallest).alias("spot"))
    x, y = entries.alias("x"), entries.withColumn("length", F.explode(F.array("length", F.col("length") + 1))).alias("y")
    pairs = (
        x.join(y, ["length", "spot"])
        .where("y.n * 100 >= x.n * " + str(percent))
        .where("y.n < x.n or (y.n = x.n and y.doc_id < x.doc_id)")
        .select(F.col("x.doc_id").alias("doc_id"), F.col("y.doc_id").alias("other_id"))
        .distinct()
    )
    shared = F.size(F.array_intersect("spots", "others"))
    return (
        pairs.join(found.select("doc_id", "spots"), "doc_id")
        .join(found.select(F.col("doc_id").alias("other_id"), F.col("spots").alias("others")), "other_id")
        .withColumn("likeness", shared / (F.size("spots") + F.size("others") - shared))
        .where(F.col("likeness") >= percent / 100)
        .select("doc_id", "other_id", "likeness")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every document (doc_id, text; other columns are ignored) and an edited
    text of it, and compares both with each other and with the next document.

    The next document is the one with the next smaller doc_id; after the last comes the
    first.  The edited text has the last floor(n_chars / 2) code points replaced by the
    next document's first as many, or all.  Returns per row: doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (base64 of the signatures, ascending),
    near_edited and near_next (Jaccard likeness).  A null text counts as empty; an empty
    text has an empty fingerprint.  Rows with equal doc_ids follow each other in the order
    of their texts, and rows without one come last.  A lone document follows itself.
    """
    rows = with_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "part", ROWS_PER_RANGE)
    # Each range also gets the document that follows its last: the first of the range below.
    firsts = {r.part: r.first for r in rows.groupBy("part").agg(F.max("doc_id").alias("first")).collect()}
    parts = sorted(firsts)
    if not parts:
        parts, firsts = [0], {0: None}
    above = F.create_map(*[F.lit(x) for p, q in zip(parts, [*parts[1:], parts[0]]) for x in (p, q)])
    first = F.create_map(*[F.lit(x) for p in parts for x in (p, firsts[p])])
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("lent"))
    lent = F.struct(above[F.col("part")].alias("part"), F.lit(True).alias("lent"))
    rows = (
        rows.withColumn("to", F.explode(F.when(F.col("doc_id").eqNullSafe(first[F.col("part")]), F.array(own, lent)).otherwise(F.array(own))))
        .select("doc_id", "text", "to.part", "to.lent")
        .repartition(len(parts), "part")
        .sortWithinPartitions("part", "lent", F.col("doc_id").desc_nulls_last(), "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in units.slices(batches):
            if last is not None:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            texts = batch.column("text").to_pylist()
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
            sets, at = spot_signatures(batch.column("text"))
            others, there = spot_signatures(pa.array(edited, pa.string()))
            of = [sets[a:b] for a, b in zip(at, at[1:])]
            of_edited = [others[a:b] for a, b in zip(there, there[1:])]
            kept = [i for i, lent in enumerate(batch.column("lent").to_pylist()[:-1]) if not lent]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(kept, pa.int64())),
                    pa.array([len(texts[i]) for i in kept], pa.int64()),
                    pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in kept], pa.string()),
                    pa.array([base64.b64encode(of[i].tobytes()) for i in kept], pa.binary()).cast(pa.string()),
                    pa.array([base64.b64encode(of_edited[i].tobytes()) for i in kept], pa.binary()).cast(pa.string()),
                    pa.array([_likeness(of[i], of_edited[i]) for i in kept], pa.float64()),
                    pa.array([_likeness(of[i], of[i + 1]) for i in kept], pa.float64()),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(documents_of(spark, folder))
