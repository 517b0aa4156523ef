"""The text operators against plain versions of what they promise, on small rows with
nulls, empty texts, repeated rows and odd characters.  All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import io
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from xmlzones.llm import jaccard, packing, pieces, quality, records, secrets, sharding, spots, tables, tokens, units, warc, weighting

SCHEMA = "doc_id long, text string, key string, part int, n long"  # the last three clash with names in use
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARIES = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "of", "stone", "river", "Über", "naïve", "cloud", "x,", "日本", "end."] + [f"word{i}" for i in range(60)]
    long = " ".join(rng.choice(words) for _ in range(3000))
    base = [rng.choice(words) for _ in range(80)]
    near = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 80, 9)]
    texts = [None, "", " \n\t ", "one", "one", "a  b\n\n c", "same line\n" * 40, long, long, " ".join(base), *near]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(40)]
    return [(i * 3, t, "k", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, n):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_jaccard_groups_equal_brute_force(docs, rows, n, percent):
    sets = {r[0]: shingles(r[1], n) for r in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(docs, n, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_quality_counts_and_verdicts(docs, rows):
    got = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {p for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for p in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("share", [0.002, 0.3])
def test_one_bad_vote_is_outvoted_and_several_are_not(spark, share):
    """The texts are made up: prose, prose with one fault each, and text with several."""
    rng = random.Random(8)
    words = ["the", "of", "and", "to"] * 8 + ["".join(rng.choices("aeioustrnl", k=5)) for _ in range(150)]
    prose = lambda n=90: [rng.choice(words) for _ in range(n)]
    marked = lambda: " ".join([*prose(), *"##########", *prose(5)])
    shouted = lambda: " ".join(prose()).upper()
    foreign = lambda: " ".join(w * 2 for w in prose() if len(w) == 5)
    ruined = lambda: " ".join(w + "$$$" for w in prose())
    n = 500
    makers = [marked, shouted, foreign, ruined]
    texts = [(" ".join(prose()), True) for _ in range(n)]
    texts += [(make(), make is not ruined) for make in makers for _ in range(max(1, int(n * share / len(makers))))]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in quality.score_quality(docs).collect()}
    assert got == {i: good for i, (_, good) in enumerate(texts)}


def test_packing_is_whole_and_gapless(docs, rows):
    got = packing.pack_documents(docs, f"{VOCABULARIES}/byte_bpe_50k.json", size=256).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    bins = collections.defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256


def test_bin_completion_beats_best_fit_where_it_can():
    counts = {6: 1, 5: 1, 4: 2, 3: 3, 2: 1}  # 30 in all: three bins of ten
    assert sum(n for n, _ in packing.bin_completion(counts, 10)) == 3
    packed = collections.Counter()
    for n, filling in packing.bin_completion(counts, 10):
        for length, each in filling:
            packed[length] += n * each
    assert packed == counts
    assert packing.bin_completion({}, 10) == []


@pytest.mark.parametrize(
    "counts, size, fewest",
    [
        ({1026: 6000, 516: 6000, 514: 6000, 508: 12000}, 2048, 9000),  # needs 516 and 508 twice each
        ({9: 3, 7: 6, 5: 3, 4: 3}, 32, 3),  # 9 + 7 + 7 + 5 + 4
        ({n: 7 for n in range(30, 103)}, 512, 66 * 73 * 7 // 512 + 1),  # many short pieces in each
    ],
)
def test_fillings_take_any_number_of_pieces(counts, size, fewest):
    plan = packing.bin_completion(counts, size)
    packed = collections.Counter()
    for n, filling in plan:
        assert sum(length * each for length, each in filling) <= size
        packed.update({length: n * each for length, each in filling})
    assert packed == counts and sum(n for n, _ in plan) == fewest


def test_fillings_are_the_undominated_ones():
    counts = np.array([0, 0, 0, 2, 1, 1, 0, 0, 0, 0, 0])  # 3, 3, 4 and 5
    undominated = lambda room: [f for f, dominated in packing._fillings(counts, room) if not dominated]
    assert undominated(10) == [[(4, 1), (3, 2)], [(5, 1), (4, 1)]]
    assert undominated(9) == [[(5, 1), (4, 1)]]
    assert undominated(2) == [[]]


def test_words_encode_as_whole_texts_do():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = ["a", "the", "The", " ", "  ", "\n", "\t", "é", "é", " ", "日本", "▁", "<|endoftext|>", "'s", ",", "12", "\x00", "\x01", "😀", "aaa"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for name, separator in (("byte_bpe_50k.json", "\n"), ("word_bpe_49k.json", " \x01")):
        ids, at = tokens.word_tokenizer(f"{VOCABULARIES}/{name}", separator)(*units.text_bytes(pa.array(odd)))
        want = Tokenizer.from_file(f"{VOCABULARIES}/{name}").encode_batch(odd, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [w.ids for w in want]
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    ids, at = pieces.encode_pieces(path, pa.array(odd))
    model = SentencePieceProcessor(model_file=path)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == model.encode(odd)
    assert pieces.decode_pieces(path, ids, at) == model.decode(model.encode(odd))


def test_long_runs_without_spaces_take_time_in_proportion(spark):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(2)
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    runs = ["".join(rng.choices(letters, k=n)) for letters, n in (("etaoinshrdlu", 400_000), ("日本語の国人", 100_000), ("a", 50_001), ("ab", 30_000))]
    started = time.process_time()
    ids, at = pieces.encode_pieces(path, pa.array(runs))
    assert time.process_time() - started < 20
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == model.encode(runs)
    docs = spark.createDataFrame([(1, "A river, a stone."), (1, "A river, a stone."), (None, None), (3, runs[0])], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = collections.Counter()
    for i, text in [(1, "A river, a stone.")] * 2 + [(None, ""), (3, runs[0])]:
        ids = [*model.encode(text), 2]
        want[i, len(ids), digest(" ".join(map(str, ids))), digest(model.decode(ids))] += 1
    assert collections.Counter(map(tuple, pieces.piece_round_trip(docs, path).collect())) == want
    assert pieces.piece_round_trip(docs.limit(0), path).count() == 0


def test_records_round_trip_and_find_damage():
    record = records.frame(7, np.array([1, 70000, 3]))
    assert records.unframe(record)[1].tolist() == [1, 70000, 3]
    for i in range(len(record)):
        with pytest.raises(ValueError):
            records.unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
    (only,) = records.records_of(io.BytesIO(record))
    assert only[0] == 7


def test_records_are_read_in_order_and_shuffled(spark, docs, rows, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(records, "ROWS_PER_FILE", 20)
    path, vocabulary = str(tmp_path / "some"), f"{VOCABULARIES}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = [(None, "without an id"), *[(i, t) for i, t, *_ in rows]]
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in texts]
    records.write_records(spark.createDataFrame(texts, "doc_id long, text string"), path, vocabulary)
    starts = np.cumsum([0] + [len(ids) for _, ids in want]).tolist()
    expected = {(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for (i, ids), start in zip(want, starts)}
    assert set(map(tuple, records.read_records(spark, path).collect())) == expected
    orders = [[(r.doc_id, r.ids) for r in records.read_shuffled(spark, path, seed).collect()] for seed in (1, 1, 2)]
    by_id = lambda found: sorted(found, key=lambda r: (r[0] is not None, r[0]))
    assert orders[0] == orders[1] != orders[2] and by_id(orders[0]) == by_id(orders[2]) == want
    records.write_records(docs.limit(0), str(tmp_path / "none"), vocabulary)
    assert records.read_records(spark, str(tmp_path / "none")).count() == 0


def test_archives_with_records_inside_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    # Made to look like a record inside a page.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    htmls = [None, "", fake * 9, "é" * 600, "é" * 600, "x" * 999, "x" * 999, fake, "<p>" + fake * 30]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a.example/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    warc.write_pages(pages.coalesce(1), str(tmp_path / "archive"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_pages(spark, str(tmp_path / "archive")).collect()}
    want = {}
    for i, h in enumerate(htmls):
        data = (h or "").encode()
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 4) if i == 3 else ("response", None)))
    assert got == want


def test_archives_with_long_addresses_and_repeated_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 50_000)
    address = "http://a.example/" + "a" * 100_000
    copied = "<p>" + "copy " * 300
    rows = [(1, address, copied), (2, None, copied), (2, None, copied), (None, address, copied), (3, address, "short"), (4, "", "WARC/1.1\r\n" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name, table, want in (("some", pages, rows), ("none", pages.limit(0), [])):
        warc.write_pages(table, str(tmp_path / name))
        got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_pages(spark, str(tmp_path / name)).collect()]
        again = lambda i: ("revisit", 2) if i == 1 else ("response", None)
        assert collections.Counter(got) == collections.Counter((i, len(h), *again(i)) for i, _, h in want)


def test_shards_grow_only_into_the_new_one(docs, rows):
    got = sharding.shard_documents(docs, 4).collect()
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(got) == len(rows)


def test_fingerprints_follow_the_next_document(docs, rows):
    got = {r.doc_id: r for r in spots.compare_with_edits(docs).collect()}
    ordered = sorted(rows, reverse=True)
    for (i, text, *_), (j, after, *_) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        if text == after:
            assert got[i].near_next == 1.0 and got[i].fingerprint == got[j].fingerprint


def test_scores_of_held_out_texts_are_probabilities(docs, rows):
    got = weighting.score_texts(docs).collect()
    assert len(got) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in got)


def test_secrets_are_replaced(spark):
    key = "9f8b" * 10  # made up
    docs = spark.createDataFrame([(1, f'set token = "{key}" now'), (2, "internationalization matters"), (3, None)], "doc_id long, text string")
    found = secrets.find_secrets(docs).where("is_secret")
    texts = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert texts == {1: 'set token = "[secret]" now', 2: "internationalization matters", 3: None}


@pytest.mark.parametrize("before", ["API_KEY=", "export TOKEN=", "https://a.example/x?token=", "LONG_SERVICE_ACCOUNT_TOKEN=", "key: ", 'key="'])
def test_values_after_equals_signs_are_candidates(before):
    for key in ("9f8bQx27" * 5, "9f8bQx27" * 5 + "=="):  # made up
        found = [m.group() for m in secrets.CANDIDATE.finditer(f"{before}{key} and more")]
        assert found[-1] == key and all("=" not in name for name in found[:-1])


def test_secrets_need_no_quotes_or_names(spark):
    # All keys are made up.
    keys = ["q7Zt0LmX4vBn2KsR8yWd5HcJ", "3fa94c07be51d28690ab7c1e5d3f8420", "kQzXvTrBwNjGhPfLdMsCyRtVbXqZkWnJ"]
    forms = ["Send {} to them.", "Authorization: Bearer {}", "-----\n{}\n-----", "export TOKEN={}", "https://a.example/x?token={}&p=1"]
    texts = [form.format(key) for form in forms for key in keys]
    harmless = ["the internationalization_of_software", "see docs/reference/configuration", 'key = "default_application_name"']
    docs = spark.createDataFrame(list(enumerate(texts + harmless)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end) for r in secrets.find_secrets(docs).where("is_secret").collect()}
    places = [(key, text.index(key)) for text, key in zip(texts, keys * len(forms))]
    assert found == {(i, at, at + len(key)) for i, (key, at) in enumerate(places)}


def test_stages_judge_rows_whose_ids_repeat_or_are_null(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("aeioustrnl", k=5)) for _ in range(60))
    key = "9f8b27c4" * 5  # made up
    copied, other, last = prose(), prose(), prose()
    rows = [(1, copied), (2, copied), (2, other), (None, last), (None, last), (None, f'{other[:9]} token = "{key}"'), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda stage: collections.Counter((r.doc_id, r.text) for r in stage(spark, docs, "").collect())
    assert texts(corpus_pipeline.keep_good) == collections.Counter(rows[:5])
    assert texts(corpus_pipeline.keep_one_of_each_group) == collections.Counter([rows[0], *rows[2:4], *rows[5:]])
    assert texts(corpus_pipeline.remove_secrets) == collections.Counter([*rows[:5], (None, rows[5][1].replace(key, "[secret]")), rows[6]])


def test_rows_are_dropped_without_a_shuffle_of_the_texts(spark):
    docs = spark.range(70_000).selectExpr("id % 9 AS doc_id", "concat('text ', id) AS text").repartition(3)
    rows = tables.saved(corpus_pipeline.with_row_keys(docs), "rows")
    dropped = rows.where("hash(text) % 3 = 0").select("doc_id")
    kept = corpus_pipeline.without(rows, dropped)
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in rows.where("hash(text) % 3 != 0").collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if many rows were dropped
    try:
        for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each_group):
            plan = stage(spark, docs.limit(50), "")._jdf.queryExecution().executedPlan().toString()
            texts = [line for line in plan.splitlines() if "text#" in line]
            assert texts and not any("Exchange" in line or "SortMergeJoin" in line for line in texts)
            assert plan.index("BroadcastHashJoin") < (plan + "SortMergeJoin").index("SortMergeJoin")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.jaccard_groups(none).count() == 0
    assert quality.score_quality(none).count() == 0
    assert spots.compare_with_edits(none).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert weighting.score_texts(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert packing.pack_documents(none, f"{VOCABULARIES}/byte_bpe_50k.json").count() == 0
