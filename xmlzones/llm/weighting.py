"""Language-model scores by context-tree weighting over bytes.

Every byte is eight binary decisions.  For each decision, the model has one estimate for
each number of preceding bytes that it can look at (Krichevsky-Trofimov, from the counts of
the training texts) and mixes them all.  The mixing weights follow from how well each
context explained the training texts, so nothing is tuned.  The sum of the decisions' log
probabilities is a text's score, and by its length the code length per byte.

The counts grow with the corpus, so no task holds them all.  Documents are dealt into chunks.
A chunk asks for the contexts and words that occur in it, and gets those back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of, saved
from xmlzones.llm.tokens import take_ranges

DEPTH = 5  # bytes of context at most
ROWS_PER_CHUNK = 3_000
END = 0x0A  # ends a text, and stands before it
_LOG2 = np.log(2.0)


def byte_stream(data: np.ndarray, begin: np.ndarray, end: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the model reads of each text: its words, A-Z lower-cased, each with a space
    after it but the last, and END.  Also the texts' n+1 offsets."""
    sizes = end - begin + 1
    stream = take_ranges(np.append(units.LOWER[data], np.uint8(0)), begin, sizes)
    stops = np.cumsum(sizes)
    stream[stops - 1] = 0x20
    some = np.diff(firsts) > 0
    stream[stops[firsts[1:][some] - 1] - 1] = END
    offsets = np.append(0, stops)[firsts]
    return np.insert(stream, offsets[:-1][~some], END), offsets + np.append(0, np.cumsum(~some))


def contexts(stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with its DEPTH preceding bytes as one number, the byte itself lowest."""
    place = np.arange(len(stream)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = stream.astype(np.int64)
    for back in range(1, DEPTH + 1):
        before = np.full(len(stream), END, np.int64)
        before[back:] = stream[:-back]
        before[place < back] = END
        out |= before << 8 * back
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _weighted(evidence: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log probability, and the weight of its own estimate."""
    total = np.logaddexp(evidence, below) - _LOG2
    return total, np.exp(evidence - _LOG2 - total)


def _subtree(keys: np.ndarray, counts: np.ndarray, top: np.ndarray | None) -> tuple:
    """The context tree below one pair of nearest bytes.

    Without ``top``: per decision the node, its counts and its weighted log probability.
    With the estimates and weights of the two levels above: each key's log10 probability."""
    symbols, context = keys & 0xFF, keys >> 8
    found, total = [], np.zeros(len(keys))
    for bit in range(8):
        node = (1 << bit) | symbols >> (8 - bit)
        one = symbols >> (7 - bit) & 1
        level, inner = np.unique(context << 8 | node, return_inverse=True)
        zeros = np.bincount(inner, counts * (1 - one), len(level))
        ones = np.bincount(inner, counts * one, len(level))
        levels, ups = [(zeros, ones)], []
        for depth in range(DEPTH - 1, 1, -1):
            level, up = np.unique((level >> 8 & (1 << 8 * depth) - 1) << 8 | level & 0xFF, return_inverse=True)
            zeros, ones = np.bincount(up, zeros, len(level)), np.bincount(up, ones, len(level))
            levels.append((zeros, ones))
            ups.append(up)
        logs = _evidence(*levels[0])
        weights = []
        for up, (zeros, ones) in zip(ups, levels[1:]):
            logs, weight = _weighted(_evidence(zeros, ones), np.bincount(up, logs, len(zeros)))
            weights.append(weight)
        if top is None:
            found.append((level & 0xFF, zeros, ones, logs))
            continue
        # Estimates from the top down; a context without counts passes on the one above it.
        above = top[level & 0xFF]  # estimate and weight of the root, then of the nearest byte
        seen = zeros + ones > 0
        estimates = [np.where(seen, (ones + 0.5) / (zeros + ones + 1), above[:, 2])]
        for up, (zeros, ones) in zip(reversed(ups), reversed(levels[:-1])):
            estimates.append(np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), estimates[-1][up]))
        chance = estimates[-1]
        path = np.arange(len(chance))
        for up, weight, estimate in zip(ups, weights, reversed(estimates[:-1])):
            path = up[path]
            chance = weight[path] * estimate[path] + (1 - weight[path]) * chance
        chance = above[path, 3] * above[path, 2] + (1 - above[path, 3]) * chance
        chance = above[path, 1] * above[path, 0] + (1 - above[path, 1]) * chance
        total += np.log10(np.where(one == 1, chance[inner], 1 - chance[inner]))
    return total if top is not None else tuple(np.concatenate(x) for x in zip(*found))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 7 == 2, F.lit(False))


def _tally(values: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places, distinct = pd.factorize(values)
    return distinct, np.bincount(places[training], minlength=len(distinct))


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, its distinct contexts and words with their counts in training texts."""

    def asked(chunk: int, parts: list) -> Iterator[pa.RecordBatch]:
        for word in (False, True):
            sums = pd.concat([pd.Series(n, index=k) for k, n in parts[word]]).groupby(level=0, sort=True).sum()
            columns = [np.full(len(sums), chunk, np.int32), np.full(len(sums), word), sums.index.to_numpy(), sums.to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["chunk", "word", "key", "n"])

    last, parts = None, ([], [])
    for batch in units.slices(batches):
        data, offsets = units.text_bytes(batch.column("text"))
        begin, end, firsts = units.words(data, offsets)
        words = units.hashes(units.LOWER[data], begin, end).view(np.int64)
        stream, at = byte_stream(data, begin, end, firsts)
        grams = contexts(stream, at)
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        chunks = batch.column("chunk").to_numpy()
        for chunk in dict.fromkeys(chunks.tolist()):
            if last is not None and chunk != last:
                yield from asked(last, parts)
                parts = ([], [])
            last = chunk
            rows = np.flatnonzero(chunks == chunk)  # rows of a chunk are neighbours
            a, z = rows[0], rows[-1] + 1
            for kind, values, places in ((0, grams, at), (1, words, firsts)):
                own = np.repeat(training[a:z], np.diff(places[a : z + 1]))
                parts[kind].append(_tally(values[places[a] : places[z]], own))
    if last is not None:
        yield from asked(last, parts)
    pa.default_memory_pool().release_unused()


def _top_levels(contexts_seen: DataFrame) -> np.ndarray:
    """Estimate and weight of the root and of each nearest byte, for each decision: a table
    of fixed size, by nearest byte and node."""

    def pair(table: pa.Table) -> pa.Table:
        node, zeros, ones, logs = _subtree(table.column("key").to_numpy(), table.column("n").to_numpy(), None)
        nearest = np.full(len(node), int(table.column("key")[0].as_py() >> 8 & 0xFF))
        return pa.table({"nearest": nearest, "node": node, "zeros": zeros, "ones": ones, "logs": logs})

    nodes = contexts_seen.groupBy("pair").applyInArrow(pair, "nearest long, node long, zeros double, ones double, logs double")
    sums = np.zeros((3, 256, 256))
    for r in nodes.groupBy("nearest", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "logs")]).collect():
        sums[:, r.nearest, r.node] = r.zeros, r.ones, r.logs
    zeros, ones, logs = sums
    total, weight = _weighted(_evidence(zeros, ones), logs)
    root = zeros.sum(0), ones.sum(0)
    _, root_weight = _weighted(_evidence(*root), total.sum(0))
    estimate = (root[1] + 0.5) / (root[0] + root[1] + 1)
    own = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), estimate)
    return np.stack([np.broadcast_to(estimate, own.shape), np.broadcast_to(root_weight, own.shape), own, weight], axis=2)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores documents (doc_id, text; other columns are ignored) by a model of those whose
    crc32(doc_id as text) mod 7 isn't 2; the others are held out.

    A text counts as its words (split at ASCII white space, A-Z lower-cased) and an end.
    Returns per row: doc_id, held_out, n_tokens (words and the end), n_known (tokens that
    training texts hold), train_tokens, base_score (log10 probability by counts of words
    alone, with one added to each), score (log10 probability by the model) and
    bits_per_byte.  A null or empty text is an end alone.  Rows without a doc_id are
    training texts.
    """
    chunks = max(1, -(-docs.count() // ROWS_PER_CHUNK))
    dealt = docs.select("doc_id", "text", _held_out(F.col("doc_id")).alias("held_out")).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")
    )
    asked = dealt.repartition(chunks, "chunk").sortWithinPartitions("chunk").mapInArrow(_ask, "chunk int, word boolean, key long, n long")
    sums = saved(asked.groupBy("word", "key").agg(F.sum("n").alias("n"), F.collect_list("chunk").alias("chunks")), "counts")

    seen = sums.where("not word").select("key", "n", "chunks", F.shiftright("key", 8).bitwiseAND(0xFFFF).alias("pair"))
    top = docs.sparkSession.sparkContext.broadcast(_top_levels(seen.drop("chunks")))  # 2 MB

    def predict(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        logs = _subtree(keys, table.column("n").to_numpy(), top.value[keys[0] >> 8 & 0xFF])
        return pa.table({"word": pa.array(np.zeros(len(keys), bool)), "key": keys, "value": logs, "chunks": table.column("chunks")})

    answers = (
        seen.groupBy("pair")
        .applyInArrow(predict, "word boolean, key long, value double, chunks array<int>")
        .union(sums.where("word").select("word", "key", F.col("n").cast("double"), "chunks"))
        .select("word", "key", "value", F.explode("chunks").alias("chunk"))
    )
    documents = docs.count()
    ends = documents - dealt.where("held_out").count()
    words = sums.where("word and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = words[0] + ends, words[1] + (ends > 0)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        tables = []
        for word in (False, True):
            rows = known.filter(pc.equal(known.column("word"), word))
            keys, values = rows.column("key").to_numpy(), rows.column("value").to_numpy()
            order = np.argsort(keys)
            tables.append((keys[order], values[order]))
        out = []
        for batch in units.slices(texts.combine_chunks().to_batches()):
            data, offsets = units.text_bytes(batch.column("text"))
            begin, end, firsts = units.words(data, offsets)
            stream, at = byte_stream(data, begin, end, firsts)
            found = []
            for (keys, values), own in zip(tables, (contexts(stream, at), units.hashes(units.LOWER[data], begin, end).view(np.int64))):
                places, distinct = pd.factorize(own)
                found.append(values[np.searchsorted(keys, distinct)][places] if len(own) else np.zeros(0))
            total = lambda x, places: np.diff(np.append(0, np.cumsum(x))[places])
            base = total(np.log10((found[1] + 1) / (tokens + kinds + 1)), firsts) + np.log10((ends + 1) / (tokens + kinds + 1))
            scores = total(found[0], at)
            out.append(
                pa.table(
                    {
                        "doc_id": batch.column("doc_id"),
                        "held_out": batch.column("held_out"),
                        "n_tokens": np.diff(firsts) + 1,
                        "n_known": total(found[1] > 0, firsts).astype(np.int64) + int(ends > 0),
                        "train_tokens": np.full(len(scores), tokens, np.int64),
                        "base_score": base,
                        "score": scores,
                        "bits_per_byte": -scores / np.log10(2) / np.diff(at),
                    }
                )
            )
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            score,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double, bits_per_byte double",
        )
    )


def weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents."""
    return score_texts(documents_of(spark, folder))
