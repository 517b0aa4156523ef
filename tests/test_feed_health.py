"""Book histories, schema drift, faults by producer, rows that lack required values, and
documents stored as elements, each against a plain version."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import brute_force as bf
import pandas as pd
from pyspark.sql import functions as F

from xmlzones import jobs
from xmlzones.functions import xmltree
from xmlzones.operators import books, documents
from xmlzones.operators.schemas import DeclaredField
from xmlzones.plans import promote
from xmlzones.sources import topics, zones
from xmlzones.streaming import ingest

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def least_first(record):
    """Orders records by code point, nulls first."""
    return [(v is not None, v or "") for v in record]


def test_book_history(spark, table_dir):
    at: dict = defaultdict(dict)
    for r in bf.load(table_dir, "raw_book_records").itertuples(index=False):
        book, *record = [bf.strip_spaces(bf.norm(getattr(r, c))) for c in jobs.RAW_RECORD_KEYS]
        if book:
            time = bf.norm(r.processing_time)
            at[book][time] = max(at[book].get(time, record), record, key=least_first)
    want = []
    for book, states in at.items():
        versions = []
        for time in sorted(states, key=pd.Timestamp):
            if not versions or versions[-1][0] != states[time]:
                versions.append((states[time], time))
        ends = [time for _, time in versions[1:]] + [None]
        want += [(book, *record, start, end) for (record, start), end in zip(versions, ends)]
    got = jobs.book_history(spark, table_dir)
    assert got.columns == [*jobs.RAW_RECORD_KEYS, "valid_from", "valid_to"]
    assert bf.spark_rows(got, got.columns) == sorted(want, key=repr)


def test_a_record_that_returns_is_a_new_version(spark):
    titles = ["a", "a ", None, None, "a", "b", "b"]
    rows = [("1", t, DAY + dt.timedelta(minutes=40 * i)) for i, t in enumerate(titles)]
    rows += [("1", "a", DAY + dt.timedelta(minutes=200)), (" ", "x", DAY), (None, "x", DAY)]
    raw = spark.createDataFrame(rows * 2, "id string, title string, processing_time timestamp")
    got = books.record_history(raw, ["title"]).orderBy("valid_from").collect()
    minutes = lambda t: None if t is None else int((t.astimezone(dt.timezone.utc) - DAY).total_seconds() // 60)
    assert [(r.title, minutes(r.valid_from), minutes(r.valid_to)) for r in got] == [
        ("a", 0, 80), (None, 80, 160), ("a", 160, 200), ("b", 200, None)
    ]


def test_schema_drift(spark, table_dir):
    declared = {(r.schema_name, r.field_path.replace("/", "_")) for r in bf.load(table_dir, "declared_schemas").itertuples()}
    times = defaultdict(list)
    for r in bf.load(table_dir, "topic_messages").drop_duplicates(["topic", "partition", "offset"]).itertuples():
        text = bf.decode(r.value)
        if (root := bf.parse(text)) is not None:
            for column in bf.discover([text]):
                times[root.tag, column].append(r.timestamp)
    want = [(*k, "undeclared", len(t), bf.norm(min(t)), bf.norm(max(t))) for k, t in times.items() if k not in declared]
    want += [(*k, "unused", 0, None, None) for k in declared if k not in times]
    got = jobs.feed_schema_drift(spark, table_dir)
    assert bf.spark_rows(got, got.columns) == sorted(want, key=repr)
    assert want


def test_faults_by_producer(spark, table_dir):
    repeats = {r[:3] for r in bf.redelivered(table_dir)}
    want = defaultdict(Counter)
    feed = bf.load(table_dir, "topic_messages").drop_duplicates(["topic", "partition", "offset"])
    for r in feed[feed.topic == "catalog-books"].itertuples():
        counts = want[bf.norm(r.key)]
        if r.value is None:
            kind = "missing"
        elif bf.parse(bf.decode(r.value)) is None:
            kind = "malformed"
        else:
            kind = "repeated" if (r.topic, r.partition, r.offset) in repeats else "fresh"
        invalid = r.value is not None and bf.decode(r.value).encode() != bytes(r.value)
        counts.update({"messages": 1, kind: 1, "invalid_utf8": int(invalid)})
    columns = ["messages", "missing", "malformed", "repeated", "fresh", "invalid_utf8"]
    got = jobs.producer_faults(spark, table_dir)
    assert got.columns == ["key", *columns]
    assert bf.spark_rows(got, got.columns) == sorted(((k, *[c[n] for n in columns]) for k, c in want.items()), key=repr)


def test_rows_without_required_values_are_set_aside(spark, table_dir, scratch):
    path = f"{table_dir}/raw_book_records.parquet"
    fields = jobs.declared_version(spark, table_dir, "book", 5)
    run = lambda: promote.promote_complete(spark, path, f"{scratch}/processed", f"{scratch}/rejects", fields)
    want = defaultdict(lambda: [0, 0])
    for r in bf.load(table_dir, "raw_book_records").itertuples():
        want[dt.date(r.year, r.month, r.day)][bf.norm(r.id) is None] += 1
    for _ in range(2):
        assert {r.run_date: [r.rows_written, r.rows_rejected] for r in run().collect()} == dict(want)
    rejects = zones.read_zone(spark, f"{scratch}/rejects")
    columns = spark.read.parquet(path).columns
    assert {tuple(r.lacking) for r in rejects.collect()} == {("id",)}
    assert bf.spark_rows(rejects, columns) == bf.spark_rows(spark.read.parquet(path).where("id is null"), columns)
    files = zones.files_per_partition(spark, f"{scratch}/processed").agg(F.max("files")).first()[0]
    assert files <= promote.MAX_FILES_PER_DATE


def test_all_rows_may_lack_a_value_or_none(spark, scratch):
    schema = "id string, processing_time timestamp, year int, month int, day int, hour int"
    for name, value, counts in (("none", None, (0, 2)), ("all", "", (2, 0))):
        spark.createDataFrame([(value, DAY, 2026, 3, 1, 0)] * 2, schema).write.parquet(f"{scratch}/{name}")
        fields = [DeclaredField(1, "id", "string", nullable=False)]
        report = promote.promote_complete(spark, f"{scratch}/{name}", f"{scratch}/{name}-p", f"{scratch}/{name}-r", fields)
        assert [tuple(r)[1:] for r in report.collect()] == [counts]


def test_days_that_may_be_deleted(spark, table_dir):
    raw, requests = bf.load(table_dir, "raw_book_records"), bf.load(table_dir, "promote_requests")
    latest = {pd.Timestamp(d).date(): g.requested_at.max() for d, g in requests.groupby("run_date")}
    want = []
    for parts, g in raw.groupby(["year", "month", "day"]):
        date = dt.date(*map(int, parts))
        promoted = date in latest and g.processing_time.max() <= latest[date]
        past = (dt.date(2026, 3, 15) - date).days > 7
        want.append((bf.norm(date), len(g), "kept" if not past else "expired" if promoted else "unpromoted"))
    got = jobs.expirable_raw_days(spark, table_dir)
    assert bf.spark_rows(got, got.columns) == sorted(want, key=repr)


def test_documents_are_rebuilt_from_their_elements(spark, table_dir):
    elements = jobs.shred_documents(spark, table_dir)
    texts = {r.doc_id: r.xml_content for r in bf.load(table_dir, "outbound_xml").itertuples()}
    assert {r.doc_id for r in elements.select("doc_id").distinct().collect()} == {k for k, t in texts.items() if bf.parse(t) is not None}
    distinct = elements.dropDuplicates(["doc_id", "element"])
    for r in documents.rebuild(distinct, "doc_id").collect():
        assert r.xml == xmltree.normal_form(bf.parse(texts[r.doc_id]))


def test_elements_keep_what_flattening_drops(spark):
    text = '<a xmlns:n="u" n:k="1" b="&lt;">x<!--c-->y<b/>\n<b>1</b>t<![CDATA[<]]></a>'
    deep = "<d>" * 3000 + "</d>" * 3000
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "<a>"), (5, deep)], "k long, doc string")
    rows = documents.shred(docs, "k", "doc").orderBy("k", "element").collect()
    assert [tuple(r) for r in rows if r.k == 1] == [
        (1, 1, None, "a", {"{u}k": "1", "b": "<"}, "xy", None), (1, 2, 1, "b", {}, None, "\n"), (1, 3, 1, "b", {}, "1", "t<")
    ]
    assert [r.parent for r in rows if r.k == 5] == [None, *range(1, 3000)]


def test_a_zones_schema_may_grow(spark, scratch):
    """Messages are made up for the test."""

    def run(offset, bodies, names):
        values = [(None, f"<book>{b}</book>".encode(), "t", 0, offset + i, DAY, 0) for i, b in enumerate(bodies)]
        spark.createDataFrame(values, topics.MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/topic")
        ingest.run_ingest(
            lambda: topics.read_topic(spark, f"{scratch}/topic", "t", streaming=True),
            f"{scratch}/zone", f"{scratch}/checkpoint", [DeclaredField(i, n, "string") for i, n in enumerate(names)],
            dedup="forever", clock=F.col("timestamp"), schema_may_grow=True,
        )

    run(0, ["<title>a</title>", "<title>b</title><id>1</id>"], ["title"])
    run(2, ["<title>a</title>", "<title>b</title><id>1</id>", "<title>b</title>"], ["id", "title"])
    zone = zones.read_zone(spark, f"{scratch}/zone", merge_schema=True)
    assert bf.spark_rows(zone, ["id", "title"]) == sorted([(None, "a"), (None, "b"), ("1", "b")], key=repr)
