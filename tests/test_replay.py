"""Replay of quarantined messages, and documents of several types on one topic."""

from __future__ import annotations

import datetime as dt

import brute_force as bf
import pandas as pd
import pytest
from pyspark.sql import functions as F

from xmlzones import jobs
from xmlzones.operators.schemas import DeclaredField
from xmlzones.plans.replay import replay_corrections
from xmlzones.sources import topics
from xmlzones.streaming import ingest

KEYS = ["title", "author_fname", "author_lname"]
TITLE = [DeclaredField(1, "title", "string")]


def test_replay_adds_only_new_records(spark, table_dir):
    messages = bf.load(table_dir, "topic_messages")
    messages = messages[messages.topic == "catalog-books"]
    maps = {(r.partition, r.offset): bf.path_map(bf.decode(r.value)) for r in messages.itertuples()}
    held = {tuple(m.get(k) for k in KEYS) for m in maps.values() if m is not None}
    want: dict[tuple, set] = {}
    for r in bf.load(table_dir, "corrected_messages").itertuples():
        fields = bf.path_map(bf.decode(r.value))
        if r.topic == "catalog-books" and maps.get((r.partition, r.offset), held) is None and fields is not None:
            record = tuple(fields.get(k) for k in KEYS)
            if record not in held:
                want.setdefault(record, set()).add(bf.norm(r.corrected_at))
    got = jobs.quarantine_replay(spark, table_dir).collect()
    assert len(got) == len(want) > 0
    for r in got:
        time = bf.norm(r.processing_time)
        assert time in want[tuple(r[k] for k in KEYS)]
        assert (r.year, r.month, r.day, r.hour) == bf.utc_parts(pd.Timestamp(time))


def _send(spark, folder, rows):
    """Made-up messages, appended to a topic folder."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(None, None if v is None else v.encode(), "t", 0, n, start + dt.timedelta(hours=h), 0) for n, v, h in rows]
    spark.createDataFrame(data, topics.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_zone_takes_in_each_correction_once(spark, scratch):
    feed, zone, quarantine, additions, bad = (f"{scratch}/{x}" for x in ("feed", "zone", "quarantine", "additions", "bad"))

    def run():
        ingest.run_ingest(
            lambda: topics.read_topic(spark, feed, "t", streaming=True),
            zone, f"{scratch}/checkpoint", TITLE, quarantine=quarantine, clock=F.col("timestamp"), additions=additions,
        )
        return sorted((r.title for r in spark.read.parquet(zone).collect()), key=str)

    def replay(rows):
        time = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)  # long before the watermark
        table = spark.createDataFrame([("t", 0, n, None if v is None else v.encode(), time) for n, v in rows],
                                      "topic string, partition int, offset long, value binary, corrected_at timestamp")
        return sorted((r.title for r in replay_corrections(spark, table, quarantine, zone, additions, bad, TITLE).collect()), key=str)

    _send(spark, feed, [(0, "<b><title>old</title></b>", 0), (1, None, 1), (2, "<b>", 2), (3, "<b", 3), (4, "<b/>", 90), (5, "", 90)])
    assert run() == [None, "old"]
    corrections = [(0, "<b><title>not asked for</title></b>"), (1, "<b><title>new</title></b>"), (2, "<b><title>new</title></b>"),
                   (3, "<b><title>old</title></b>"), (5, "<b/>"), (1, "<b><"), (1, "<b><"), (2, None)]
    assert replay(corrections) == ["new"]
    assert replay(corrections) == []  # it waits in the additions
    assert run() == [None, "new", "old"]
    assert replay(corrections) == [] and run() == [None, "new", "old"]
    assert spark.read.parquet(bad).count() == 2
    _send(spark, feed, [(6, "<b><title>later</title></b>", 91)])
    assert run() == [None, "later", "new", "old"]


def test_each_media_type_follows_its_own_schema(spark, table_dir):
    declared = bf.load(table_dir, "declared_schemas")
    own = {
        name: [p.replace("/", "_") for p in declared[(declared.schema_name == name) & (declared.version == 1)].sort_values("ordinal").field_path]
        for name in ("magazine", "audiobook")
    }
    columns = ["id", "name", "issue_number", "issue_month", "publisher", "title", "narrator_fname", "narrator_lname", "duration"]
    messages = bf.load(table_dir, "topic_messages")
    want: dict[tuple, set] = {}
    for r in messages[messages.topic == "catalog-media"].itertuples():
        root = bf.parse(bf.decode(r.value))
        if root is not None and root.tag in own:
            fields = bf.path_map(bf.decode(r.value))
            record = (root.tag, *(fields.get(c) if c in own[root.tag] else None for c in columns))
            want.setdefault(record, set()).add(bf.norm(r.timestamp))
    got = jobs.ingest_media_quarantine(spark, table_dir)
    assert got.columns == ["media_type", *columns, "processing_time", "year", "month", "day", "hour"]
    rows = got.collect()
    assert len(rows) == len(want) > 0
    assert all(bf.norm(r.processing_time) in want[tuple(r)[:10]] for r in rows)


def test_other_roots_are_quarantined(spark, scratch):
    _send(spark, f"{scratch}/feed", [(0, "<a><x>1</x><y>2</y></a>", 0), (1, "<b><x>1</x><y>2</y></b>", 0), (2, "<A><x>1</x></A>", 0), (3, None, 0)])
    ingest.run_ingest(
        lambda: topics.read_topic(spark, f"{scratch}/feed", "t", streaming=True),
        f"{scratch}/zone", f"{scratch}/checkpoint",
        {"a": [DeclaredField(1, "x", "string")], "b": [DeclaredField(1, "y", "string")]},
        quarantine=f"{scratch}/quarantine", clock=F.col("timestamp"),
    )
    rows = {tuple(r)[:3] for r in spark.read.parquet(f"{scratch}/zone").collect()}
    assert rows == {("a", "1", None), ("b", None, "2")}
    errors = {r.offset: r.error for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert set(errors) == {2, 3} and errors[2].endswith("root element A")


def test_schemas_must_agree_on_a_columns_type(spark):
    with pytest.raises(ValueError, match="declares x"):
        ingest.record_fields({"a": [DeclaredField(1, "x", "string")], "b": [DeclaredField(1, "x", "int")]})


@pytest.mark.parametrize("declared", [TITLE, {"b": TITLE, "c": [DeclaredField(1, "value", "string")]}, None])
def test_documents_parsed_once_land_once_after_restarts(spark, scratch, declared):
    feed = f"{scratch}/feed"

    def run():
        done = ingest.run_ingest(
            lambda: topics.read_topic(spark, feed, "t", streaming=True),
            f"{scratch}/zone", f"{scratch}/checkpoint", declared,
            quarantine=f"{scratch}/quarantine", clock=F.col("timestamp"), parse_once=True,
        )
        return done.rows_read(), spark.read.parquet(f"{scratch}/zone").count(), spark.read.parquet(f"{scratch}/quarantine").count()

    _send(spark, feed, [(0, "<b><title>one</title><more>x</more></b>", 0), (1, None, 1), (2, "<b>", 2), (3, "<b><title>one</title><more>x</more></b>", 0)])
    assert run()[1:] == (1, 2)
    assert run() == (0, 1, 2)
    _send(spark, feed, [(4, "<b><title>two</title></b>", 3), (2, "<b>", 2), (5, "<c", 3)])
    assert run()[1:] == (2, 3)
    if declared is None:
        assert {r.fields["title"] for r in spark.read.parquet(f"{scratch}/zone").collect()} == {"one", "two"}
    else:
        assert {r.title for r in spark.read.parquet(f"{scratch}/zone").collect()} == {"one", "two"}
