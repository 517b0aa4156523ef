"""Spelling groups against a comparison of all pairs of words.  All words are made up."""

from __future__ import annotations

import random

import pytest

from xmlzones.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, ratio", [("ab", 2), ("aé😀$", 3), ("abcde", 5)])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters, ratio):
    rng = random.Random(13)
    n = {"".join(rng.choices(letters, k=rng.randint(1, 6))): rng.choice([1, 1, 2, 5, 5, 30, 200, 9000]) for _ in range(300)}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    table = spark.createDataFrame(list(n.items()), "word string, n int")
    got = {tuple(r) for r in variants.spelling_groups(table, ratio).collect()}
    assert got == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Lettre LETTRE,lettre2lettre\nÉcoles écoles short longer_lettre", "lettre" * 3, "lettre"]
    docs = spark.createDataFrame([(1, t, "w") for t in texts], "doc_id long, text string, word string")
    got = {r.word: r.n for r in variants.count_words(variants.word_runs(docs), occurrences=1).collect()}
    assert got == {"lettre": 6, "Écoles": 1, "écoles": 1, "longer": 1, "lettre" * 3: 1}


def test_an_empty_table_and_a_low_ratio(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert variants.spelling_groups(none).count() == 0
    with pytest.raises(ValueError):
        variants.spelling_groups(none, 1)
