"""Quality rules under weak supervision.

Simple rules look at each document and vote good or bad, or abstain.  No rule decides
alone: expectation-maximisation estimates, without labels, how often each rule votes
each way on good and on bad documents, and the posterior probability of being good
decides.  All of it is DataFrame functions; only the counts of the vote patterns, at
most three to the power of the number of rules, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm.tables import documents_of, saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

GOOD, BAD, ABSTAIN = 1, -1, 0
# How often a rule is expected to cast each vote, on good and on bad documents, before any data.
EXPECTED_RATES = {GOOD: (0.6, 0.2), BAD: (0.05, 0.5)}
EXPECTED_WEIGHT = 10  # documents that this expectation counts for
# No vote, nor the prior, moves the odds by more than this factor: rules err together more often
# than the estimates assume, and none may decide alone.
MOST_ODDS = 20

# Frequent words of English, German, French and Spanish prose.
COMMON_WORDS = "the of and to in is that for it as with on der die das und ist von zu mit le la les et est des que en el los se por".split()
PLAIN_WORD = r"^[('\"]*[\p{L}\p{M}'-]+[.,;:!?)'\"]*$"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(hashes: Column) -> Column:
    """A hash of every run of WINDOW word hashes: of two words, then of four, then of eight."""

    def joined(parts: Column, step: int) -> Column:
        return _let(parts, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    return F.slice(joined(joined(joined(hashes, 1), 2), 4), 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _let(
        pairs,
        lambda s: F.sort_array(
            F.transform(
                F.filter(
                    F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), _same(s, x, k).alias("same"))),
                    lambda x: x["same"],
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = _let(
        twice,
        lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), x - F.get(p, k - 1)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def _same(s: Column, x: Column, k: Column) -> Column:
    """Whether the element at ``k`` of a sorted array has its neighbour's hash."""
    return F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document, over its whole text (null: none), beside its doc_id."""
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stats = (
        docs.select("doc_id", "text", F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"), lines.alias("lines"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", _window_hashes(F.col("hashes")))
    )
    return stats.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(COMMON_WORDS))).cast("long").alias("n_common_words"),
        F.size(F.filter("words", lambda w: w.rlike(PLAIN_WORD))).cast("long").alias("n_plain_words"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"),
        without(r"\p{Lu}+").cast("long").alias("n_upper"),
        without(r"[!?]+").cast("long").alias("n_shouts"),
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """The votes, by rule name.  Between the two limits of a rule it abstains."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    symbols, repeated = share("n_symbols", "n_words"), share("n_repeat_words", "n_words")
    lines, distinct = share("n_dup_lines", "n_lines"), share("n_distinct_words", "n_words")
    upper, shouts = share("n_upper", "word_chars"), share("n_shouts", "n_words")
    common, plain = share("n_common_words", "n_words"), share("n_plain_words", "n_words")
    size = share("word_chars", "n_words")
    long = F.col("n_words") >= 500  # the longer a text, the more of its words return
    return {
        "length": _vote(F.col("n_words") < 20, F.col("n_words") >= 50),
        "symbols": _vote(symbols > 0.1, symbols < 0.02),
        "plain_words": _vote(plain < 0.7, plain > 0.9),
        "common_words": _vote(common < 0.02, common > 0.1),
        "repeated_words": _vote(repeated > 0.3, repeated < 0.05),
        "repeated_lines": _vote((F.col("n_dup_lines") >= 2) & (lines > 0.3), (F.col("n_lines") >= 3) & (lines < 0.1)),
        "distinct_words": _vote(distinct < F.when(long, 0.1).otherwise(0.3), distinct > F.when(long, 0.2).otherwise(0.5)),
        "upper_case": _vote(upper > 0.3, upper < 0.1),
        "shouting": _vote(shouts > 0.2, F.lit(False)),
        "word_length": _vote(~size.between(2.5, 12), size.between(3.5, 7)),
    }


def estimate_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.  Returns the prior
    log odds of a good document, and for each rule the log odds that each vote adds.

    A vote adds the log ratio of how often the rule casts it on good and on bad documents, so
    a rule that often votes bad on documents which the others find good counts for little.
    A vote for good never counts against a document, nor the other way round, and abstaining
    says nothing."""
    if not patterns:
        return 0.0, []
    most = math.log(MOST_ODDS)
    belief = [0.1 if p.count(BAD) > 1 else 0.9 for p, _ in patterns]  # to begin with
    total = sum(n for _, n in patterns)
    prior, weights = 0.0, [{} for _ in patterns[0][0]]
    for _ in range(rounds):
        good = sum(n * b for (_, n), b in zip(patterns, belief))
        prior = min(max(math.log((good + 1) / (total - good + 1)), -most), most)
        for j, weight in enumerate(weights):
            for v, (on_good, on_bad) in EXPECTED_RATES.items():
                cast = sum(n for p, n in patterns if p[j] == v)
                right = sum(n * b for (p, n), b in zip(patterns, belief) if p[j] == v)
                on_good = (right + EXPECTED_WEIGHT * on_good) / (good + EXPECTED_WEIGHT)
                on_bad = (cast - right + EXPECTED_WEIGHT * on_bad) / (total - good + EXPECTED_WEIGHT)
                odds = math.log(on_good / on_bad)
                weight[v] = min(max(odds, 0.0), most) if v == GOOD else max(min(odds, 0.0), -most)
        now = [1 / (1 + math.exp(-prior - sum(w.get(v, 0.0) for w, v in zip(weights, p)))) for p, _ in patterns]
        moved = max(abs(a - b) for a, b in zip(now, belief))
        belief = now
        if moved < 1e-6:
            break
    return prior, weights


def score_quality(docs: DataFrame) -> DataFrame:
    """Scores documents (doc_id, text; other columns are ignored) by the rules' votes.

    Returns per row: doc_id, the counts of `text_statistics`, base_failed (fewer than 20
    words, or over 30% of them in repeated eight-word windows), quality (posterior
    probability of a good document) and kept (not base_failed, and quality of at least a
    half).  Words split at ASCII white space.  A null or empty text has no words and is
    not kept.  Rows with equal texts get equal results; null and repeated doc_ids pass
    through.  An empty table gives an empty result.
    """
    votes = rules()
    stats = saved(text_statistics(docs).select("*", F.struct(*[v.alias(k) for k, v in votes.items()]).alias("votes")), "quality")
    counted = stats.groupBy("votes").count().collect()  # at most 3 ** len(votes) rows
    prior, weights = estimate_votes(sorted((tuple(r.votes), r["count"]) for r in counted))
    odds = F.lit(prior)
    for name, weight in zip(votes, weights):
        vote = F.col(f"votes.{name}")
        odds += F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        stats.withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop("votes")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and the rules' joint verdict."""
    return score_quality(documents_of(spark, folder))
