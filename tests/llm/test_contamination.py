"""Leaked test items against a plain search for their windows.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from xmlzones.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    """Number of words, places of leaked words, and ids of the items, window by window."""
    own, hit, ids = words(text), set(), set()
    for name, item in items:
        of = words(item)
        size = min(window, len(of))
        for run in {tuple(of[i : i + size]) for i in range(len(of) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == run:
                    hit |= set(range(at, at + size))
                    ids |= {name} - {None}
    return len(own), hit, sorted(ids)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choice(["a", "b", "C", "é", "7", "x-y"]) for _ in range(n))
    items = [(f"i{k}", some(rng.randint(3, 30))) for k in range(25)]
    items += [("i1", "an item of the same id"), (None, "item without an id b b a"), ("empty", " ,; "), ("none", None), ("short", "Seven")]
    texts = [None, "", "...", "seven", "SEVEN, eight", "an ITEM of\nthe same id!", "has item without an id b b a in it", items[3][1] + "x"]
    texts += [some(rng.randint(1, 60)) for _ in range(60)] + [some(4000)] * 2
    docs = [(k if k % 5 else None, text, "n") for k, text in enumerate(texts)]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string, leaks string"), spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("window, block", [(6, 200_000), (6, 40), (3, 7)])
def test_finds_equal_a_plain_search(tables, monkeypatch, window, block):
    docs, items, doc_table, item_table = tables
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
    monkeypatch.setattr(contamination, "BLOCKS_PER_PASS", 7)
    found = contamination.find_items(doc_table.coalesce(1), item_table.coalesce(1), window).collect()
    assert len(found) == len(docs)
    for (doc_id, text, _), row in zip(docs, found):
        n, hit, ids = plain(text, items, window)
        spans = [(s.start, s.end) for s in row.leaks.spans]
        assert row.doc_id == doc_id and row.text == text
        assert (row.leaks.n_words, {i for a, b in spans for i in range(a, b)}, row.leaks["items"]) == (n, hit, ids)
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_long_texts_are_searched_across_parts(monkeypatch):
    monkeypatch.setattr(contamination, "PART_BYTES", 5)
    block = contamination.SuffixAutomaton([("i", b"one two three four five".split())], 3)
    assert block.search(b"zero one two three four, and four five; two three four") == (11, [[1, 5], [8, 11]], {0})


def test_passages_are_cut_and_leaked_documents_left_out(spark):
    items = spark.createDataFrame([("i", "who wrote the old book")], "item_id string, text string")
    texts = [None, "", "Ask: who wrote the old book? Nobody knows who did, or why they would.", "Who wrote the old book?", "Quite clean."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, _n int")
    kept = contamination.remove_items(docs, items, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: None, 1: "", 2: "Ask: ? Nobody knows who did, or why they would.", 4: "Quite clean."}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert contamination.find_items(docs, none).first().leaks.asDict() == {"n_words": 2, "spans": [], "items": []}
    assert contamination.find_items(docs.limit(0), none).count() == 0
