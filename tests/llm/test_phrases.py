"""Collocations against plain counting of all phrases.  All texts are made up."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from xmlzones.llm import phrases


def plain(rows, depth, least, top):
    n, count = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            count.update((lang, *words[i : i + k]) for k in range(1, depth + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *part) for p, a in found.items() for part in (p[1:-1], p[2:]) if count[p[0], *part] == a}
    rows = collections.defaultdict(list)
    for (lang, *words), a in found.items():
        if (lang, *words) not in inner:
            parts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            rows[lang].append((-score, -a, " ".join(words), left, right))
    return {
        (lang, i + 1, p, -a, x, y, n[lang], -s) for lang, of in rows.items() for i, (s, a, p, x, y) in enumerate(sorted(of)[:top])
    }


@pytest.mark.parametrize("depth, least, top, shard", [(5, 4, 2000, 12_000_000), (5, 4, 2000, 300), (2, 2, 7, 700), (4, 1, 50, 2000)])
def test_collocations_equal_plain_counts(spark, monkeypatch, depth, least, top, shard):
    rng = random.Random(depth)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    parts = ["New", "york", "new", "city", "é", "É", "a\tb", "  ", ".", ", ", "\r\n", "in spite of", " ", "of the", "\x00", "x" * 50]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("en", "one two three four five six. " * 9), ("en", "same"), ("en", "same"), ("fr", "b b b b b b b b b b b b b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert {tuple(r) for r in phrases.collocations(docs, depth, least, top).collect()} == plain(rows, depth, least, top)


def test_large_counts_are_exact(spark):
    a, n, left, right = 3 * 10**12 + 7, 9 * 10**13 + 1, 3 * 10**12 + 11, 7 * 10**12 + 3
    row = spark.createDataFrame([(a, left, right, n)], "a long, l long, r long, n long")
    assert row.select(phrases.cut_score()).first()[0] == 1000 * a * n // (left * right)


def test_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_shard_takes_few_bytes_a_word():
    rng = np.random.default_rng(5)
    text = " ".join(f"w{x}" for x in rng.zipf(1.3, 300_000) % 20_000)
    sequence, words = phrases.word_numbers(pa.array([text]))
    words = words.cast(pa.string())
    tracemalloc.start()
    try:
        counted = sum(len(texts) for texts, *_ in phrases.count_phrases(sequence, words, 5, np.full(len(sequence), 3)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted > 100_000
    assert peak < 175 * len(sequence)


def test_binning_a_shard_takes_few_bytes_a_word():
    rng = np.random.default_rng(6)
    text = " ".join(f"w{x}" for x in rng.zipf(1.3, 500_000) % 20_000)
    sequence, words = phrases.word_numbers(pa.array([text]))
    tracemalloc.start()
    try:
        counted = sum(int(n.sum()) for _, _, n in phrases.bins_by_range(sequence, words, 1_000_000, 20_000, 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == sum(len(sequence) - 1 - k for k in range(1, 5))  # the last place ends the text
    assert peak < 50 * len(sequence)


def test_texts_in_several_arrays_are_numbered_as_in_one():
    texts = ["New york, new\tcity", "", "of the new", "York. of", "\n", "zest"]
    sequence, words = phrases.word_numbers(pa.array(texts))
    parted, same_words = phrases.word_numbers(*(pa.array(texts[at : at + 2]) for at in (0, 2, 4)))
    assert parted.tolist() == sequence.tolist()
    assert same_words.to_pylist() == words.to_pylist() == ["new", "york", "city", "of", "the", "zest"]
