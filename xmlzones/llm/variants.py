"""Groups spelling variants of words by permuterm rotations.

A word is marked with a terminator and turned round to every place: "cart" gives cart$,
art$c, rt$ca, t$car and $cart.  (The terminator is U+0000, which no word may hold.)  Turned
so that the edited character stands last, a word and its neighbours share the rest: "cart"
and "cast" are t$ca + r and t$ca + s, and "cat" turned alike is t$ca itself.  So all neighbours by one replaced, inserted or deleted character
follow each other in the order of rotations, under a common prefix.

A prefix leaves one character open, so its group has at most one word for each character
of the alphabet, and one more, however large the corpus is.  Groups are scanned for counts
and for their most frequent members; no pairs are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlzones.llm.tables import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """Every run of at least ``least`` Latin letters (A-Z, a-z, U+00C0 to U+00FF) in the
    texts: one row (doc_id, word) per occurrence, with only A-Z lower-cased.  A null or
    empty text has none; other columns are ignored."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(f"([a-zÀ-ÿ]{{{least},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(runs: DataFrame, least: int = 6, occurrences: int = 5) -> DataFrame:
    """Distinct words of at least ``least`` characters and ``occurrences`` rows: (word, n)."""
    counts = runs.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= occurrences)


def neighbours(words: DataFrame) -> DataFrame:
    """Words one edit apart: for each distinct word of (word, n) that has any, the number of
    its neighbours and the most frequent one (ties: the smallest in code-point order), as
    (word, n_near, near, near_n)."""
    # A word with its i-th character left open; of equal characters in a row only the first
    # counts as deleted, so that two words meet once.
    opened = (
        "transform(sequence(1, length(word)), i -> named_struct('prefix', concat(substring(word, i + 1), '\\0', substring(word, 1, i - 1)),"
        " 'open', true, 'drops', i = 1 or substring(word, i, 1) != substring(word, i - 1, 1)))"
    )
    whole = (
        "transform(sequence(0, length(word)), i -> named_struct('prefix', concat(substring(word, i + 1), '\\0', substring(word, 1, i)),"
        " 'open', false, 'drops', false))"
    )
    turned = words.where(F.length("word") > 0).select("word", "n", F.expr(f"inline(concat({opened}, {whole}))"))

    rank = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))  # the least is the most frequent
    group = Window.partitionBy("prefix")
    scan = group.orderBy(F.col("open").desc(), F.col("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opens, drops = F.col("open"), F.col("drops")
    rows = turned.select(
        "word",
        "open",
        "drops",
        F.count(F.when(opens, 1)).over(scan).alias("n_open"),
        F.count(F.when(drops, 1)).over(scan).alias("n_drops"),
        F.nth_value(F.when(opens, rank), 1).over(scan).alias("top"),
        F.nth_value(F.when(opens, rank), 2).over(scan).alias("second"),
        F.min(F.when(drops, rank)).over(scan).alias("longer"),
        F.min(F.when(~opens, rank)).over(scan).alias("shorter"),
    )
    replaced = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    met = rows.select(
        "word",
        F.when(opens, F.col("n_open") - 1 + F.when(drops & F.col("shorter").isNotNull(), 1).otherwise(0))
        .otherwise(F.col("n_drops"))
        .alias("met"),
        F.when(opens, F.least(replaced, F.when(drops, F.col("shorter")))).otherwise(F.col("longer")).alias("best"),
    )
    return (
        met.where("met > 0")
        .groupBy("word")
        .agg(F.sum("met").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))
    )


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Assigns words to the spelling that they are variants of.

    ``words`` has distinct, non-null words and how often each occurs (word, n).  A word's
    form is its most frequent neighbour, one edit away, if that occurs at least ``ratio``
    times as often; its root is the last of the forms that follow from it.  Returns for every
    word: word, form (null if none), root (the word itself if it has no form), n, n_near (its
    number of neighbours) and form_n.  An empty table gives an empty result."""
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = saved(words.select("word", F.col("n").cast("long").alias("n")), "words")
    near = F.col("near_n") >= ratio * F.col("n")
    groups = saved(
        words.join(neighbours(words), "word", "left").select(
            "word",
            F.when(near, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(near, F.col("near_n")).cast("long").alias("form_n"),
        ),
        "forms",
    )
    # Counts grow ``ratio``-fold with each form, which bounds the chains; each step below
    # doubles how far a root reaches.
    most, reach = words.agg(F.max("n")).first()[0] or 0, 1
    roots = groups.where("form is not null").select("word", F.col("form").alias("root"))
    while ratio**reach < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return groups.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
