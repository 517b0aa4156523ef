"""Finds and removes passages of test items in training texts, with a suffix automaton.

The automaton of all items knows every run of words that occurs in any of them.  A text's
words are fed to it one by one, and it tracks how long a run up to the current word it has
met before.  A run that reaches the length limit is a leaked passage.

Items are gathered in blocks of bounded size, one automaton each, so that the automata
that tasks hold don't grow with the test set.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of, saved

# Letters, digits and everything outside ASCII, after A-Z became a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
# Words of items in one automaton, of which each takes about 400 bytes.
BLOCK_WORDS = 200_000
# Automata that a task searches with at a time.
BLOCKS_PER_PASS = 4
# Bytes of a text that are cut into words at a time.
PART_BYTES = 1 << 20


class SuffixAutomaton:
    """All runs of words of a set of items.

    A state stands for the runs that end at the same places of the items; ``longest`` is the
    length of its longest run, ``link`` the state of the longest shorter run that ends at more
    places, ``after`` the state that each next word leads to.  ``targets`` gives, for the states
    that have any, the searched runs among them: (length, numbers of the items)."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.longest, self.link, self.after = [0], [0], [{}]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.names = [name for name, _ in items]
        self.targets: dict[int, dict[int, set[int]]] = {}
        for number, (_, words) in enumerate(items):
            size = min(window, len(words))
            for _, state, length in self.runs(words, size):
                if length == size:
                    self.targets.setdefault(state, {}).setdefault(size, set()).add(number)
        # The nearest state with targets on the way from each state to ever shorter runs.
        self.nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.nearest[state] = state if state in self.targets else self.nearest[self.link[state]]

    def _state(self, longest: int, link: int, after: dict) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.after.append(after)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs that end in ``state`` followed by ``word``."""
        target = self.after[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._state(self.longest[state] + 1, self.link[target], dict(self.after[target]))
        self.link[target] = part
        while self.after[state].get(word) == target:
            self.after[state][word] = part
            if not state:
                break
            state = self.link[state]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.after[state]:
            return self._split(state, word)
        new = self._state(self.longest[state] + 1, 0, {})
        while word not in self.after[state]:
            self.after[state][word] = new
            if not state:
                return new
            state = self.link[state]
        self.link[new] = self._split(state, word)
        return new

    def runs(self, words: list[bytes], limit: int | None = None, state: int = 0, length: int = 0) -> Iterator[tuple[int, int, int]]:
        """For each word that ends a run of the items: its place, and the state and length of
        the longest such run (of at most ``limit`` words)."""
        after, link, longest = self.after, self.link, self.longest
        for place, word in enumerate(words):
            target = after[state].get(word)
            while target is None and state:
                state = link[state]
                length = longest[state]
                target = after[state].get(word)
            if target is None:
                continue
            state, length = target, length + 1
            if limit and length >= limit:
                length = limit
                while longest[link[state]] >= limit:
                    state = link[state]
            yield place, state, length

    def search(self, text: bytes) -> tuple[int, list[list[int]], set[int]]:
        """The number of words of a lower-cased text, the spans of words that lie in searched
        runs (start and end, apart and in order), and the numbers of the items they come from."""
        n, state, length, spans, found, seen = 0, 0, 0, [], set(), set()
        targets, nearest, link = self.targets, self.nearest, self.link
        for part in parts(text):
            words = WORD.findall(part)
            last = -1
            for last, state, length in self.runs(words, None, state, length):
                at = nearest[state]
                while at:
                    for size, items in targets[at].items():
                        if size <= length:
                            add_span(spans, n + last + 1 - size, n + last + 1)
                            if (at, size) not in seen:
                                seen.add((at, size))
                                found |= items
                    at = nearest[link[at]]
            if words and last < len(words) - 1:
                state, length = 0, 0
            n += len(words)
        return n, spans, found


def parts(text: bytes) -> Iterator[bytes]:
    """The text in parts of about PART_BYTES that end between words."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + PART_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def add_span(spans: list[list[int]], start: int, end: int) -> None:
    """Adds a span that ends last to spans in order, joining those that touch it."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _automata(items: DataFrame, window: int) -> DataFrame:
    """The pickled automata of all items (item_id, text), one row each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(of: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(SuffixAutomaton(of, window))], pa.binary())], names=["block"])

        gathered, size, made = [], 0, 0
        for batch in batches:
            for name, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = WORD.findall((text or "").encode().lower())
                # A long item is cut into runs that share all but one word of a window.
                for at in range(0, max(len(words) - window + 1, min(len(words), 1)), BLOCK_WORDS):
                    run = words[at : at + BLOCK_WORDS + window - 1]
                    if gathered and size + len(run) > BLOCK_WORDS:
                        yield block(gathered)
                        gathered, size, made = [], 0, made + 1
                    gathered.append((name, run))
                    size += len(run)
        if gathered or not made:
            yield block(gathered)

    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return saved(items.repartition(1 + letters // (8 * BLOCK_WORDS)).mapInArrow(build, "block binary"), "automata")


FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, name: str = "leaks") -> DataFrame:
    """Adds to each document (text; all other columns stay) what it shares with test items
    (item_id, text), as a struct column ``name``, which replaces one of that name:

    - n_words: the text's number of words (runs of letters, digits and non-ASCII characters);
    - spans: where words lie in an occurrence of ``window`` consecutive words of an item, or of
      a whole shorter item: start (from 0) and end in words, in order and apart;
    - items: the ids of those items as text, distinct and ascending.

    Only A-Z and a-z count as equal.  A null or empty text has no words and finds nothing, and so
    does such an item.  An item without an id has spans but isn't listed; items that share an id
    count as one.  Repeated rows stay as they are, each with its own result."""
    spark = docs.sparkSession
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    for number, row in enumerate(_automata(items, window).toLocalIterator()):
        if number and number % BLOCKS_PER_PASS == 0:
            docs = saved(docs, "searched")
        docs = _search(docs, spark.sparkContext.broadcast(pickle.loads(row.block)), name)
    return docs


def _search(docs: DataFrame, automaton, name: str) -> DataFrame:
    """``docs`` with what one automaton finds added to the struct column ``name``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = automaton.value
        for batch in units.slices(batches):
            out = []
            for text, before in zip(batch.column("text").to_pylist(), batch.column(name).to_pylist()):
                n, spans, found = block.search((text or "").encode().lower())
                ids = {block.names[i] for i in found} - {None}
                if before:
                    ids |= set(before["items"])
                    both, spans = sorted([*spans, *([s["start"], s["end"]] for s in before["spans"])], key=lambda s: s[1]), []
                    for start, end in both:
                        add_span(spans, start, end)
                out.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(ids)})
            at = batch.schema.get_field_index(name)
            yield batch.set_column(at, name, pa.array(out, batch.schema.field(name).type))

    return docs.mapInArrow(search, docs.schema)


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """The documents without passages of test items, in the columns of ``docs``.

    Spans found by :func:`find_items` are cut out of the text, and documents of which more
    than the share ``most`` of all words is found are left out.  Texts without
    finds, null ones too, stay as they are."""
    name, columns = "_leaks", docs.columns
    found = find_items(docs, items, window, name)
    hit = F.aggregate(f"{name}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_words(text, [(s["start"], s["end"]) for s in leaks["spans"]]) if leaks["spans"] else text
                for text, leaks in zip(batch.column("text").to_pylist(), batch.column(name).to_pylist())
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field("text").type)).select(columns)

    return found.where(hit <= F.col(f"{name}.n_words") * most).mapInArrow(cut, docs.schema)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words; what stands between other words stays."""
    data = text.encode()
    kept, at, number = [], 0, -1
    words = WORD.finditer(data.lower())
    for start, end in spans:
        while number < start:
            word, number = next(words), number + 1
        kept.append(data[at : word.start()])
        while number < end - 1:
            word, number = next(words), number + 1
        at = word.end()
    return b"".join([*kept, data[at:]]).decode()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark's items, and in how
    many of its items; ``items_sha256`` is a digest of their ids joined by commas."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_items(documents_of(spark, folder).select("doc_id", "text"), items)
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "leaks.n_words",
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
