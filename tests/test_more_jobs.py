"""More jobs against brute-force versions, laws and hand-worked outcomes."""

from __future__ import annotations

import datetime as dt
import logging
import xml.etree.ElementTree as ET

import brute_force as bf
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlzones import jobs
from xmlzones.operators import records, schemas

BASE = "title string, author_fname string, author_lname string"


def test_validation_outcomes(spark, caplog):
    table = T._parse_datatype_string("title string, author_lname string, author_fname string, isbn string")
    assert schemas.validate_schema(table, BASE) == ["isbn"]
    with caplog.at_level(logging.WARNING):
        schemas.validate_schema(table, BASE)
    assert "isbn" in caplog.text
    with pytest.raises(ValueError, match="author_lname"):
        schemas.validate_schema(T._parse_datatype_string("title string, author_fname string"), BASE)
    with pytest.raises(ValueError, match="Title"):
        schemas.validate_schema(table, "Title string")
    with pytest.raises(TypeError):
        schemas.validate_schema(T._parse_datatype_string("title int, author_fname string, author_lname string"), BASE)
    with pytest.raises(TypeError):
        schemas.validate_schema(table, {"book": {"title": "string"}})
    assert schemas.validate_schema(table, None) == []


def test_schema_gate_outcomes(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/raw_book_records.parquet")
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    decl = bf.load(table_dir, "declared_schemas")
    day = raw.where("year = 2026 AND month = 3 AND day = 5").count()
    expected = []
    for v, fields in decl[decl.schema_name == "book"].groupby("version"):
        names = [p.replace("/", "_") for p in fields.field_path]
        if any(n not in types for n in names):
            outcome = "missing_columns"
        elif any(types[n] != t for n, t in zip(names, fields.data_type)):
            outcome = "type_mismatch"
        else:
            outcome = "ok"
        expected.append(("book", int(v), outcome, day if outcome == "ok" else 0))
    got = [tuple(r) for r in jobs.promote_schema_gate(spark, table_dir).orderBy("version").collect()]
    assert got == sorted(expected)


def test_stamp_keeps_an_existing_processing_time(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, processing_time timestamp")
    out = records.stamp_processing_time(df, clock=F.lit(dt.datetime(2030, 1, 1)))
    assert out.columns == df.columns
    assert out.collect() == df.collect()


def test_normalize_payloads(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    msgs = msgs[msgs.topic == "catalog-books"]
    expected = []
    for r in msgs.itertuples(index=False):
        root = bf.parse(bf.decode(r.value))
        xml = None if root is None else ET.tostring(root, encoding="unicode")
        expected.append((r.topic, r.partition, r.offset, xml, root is not None))
    got = jobs.normalize_payloads(spark, table_dir)
    assert bf.spark_rows(got, got.columns) == sorted(expected, key=repr)


def test_late_messages(spark, table_dir):
    recs = bf.book_records(table_dir).drop_duplicates(["topic", "partition", "offset"])
    expected = []
    for _, part in recs.sort_values("offset").groupby(["topic", "partition"]):
        seen = None
        for r in part.itertuples(index=False):
            if seen is not None and r.timestamp < seen - pd.Timedelta(hours=1):
                expected.append((r.topic, r.partition, r.offset, bf.norm(r.timestamp)))
            seen = r.timestamp if seen is None else max(seen, r.timestamp)
    got = jobs.late_messages(spark, table_dir)
    assert bf.spark_rows(got, ["topic", "partition", "offset", "processing_time"]) == sorted(expected, key=repr)


def test_batch_inferred_ingest(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    msgs = msgs[msgs.topic == "catalog-media"]
    texts = [bf.decode(v) for v in msgs.value]
    names = bf.discover(texts)
    first: dict[tuple, pd.Timestamp] = {}
    for text, ts in zip(texts, msgs.timestamp):
        m = bf.path_map(text)
        if m is None:
            continue
        k = tuple(m.get("" if n == "_root_text" else n) for n in names)
        first[k] = min(first.get(k, ts), ts)
    expected = sorted(((*k, bf.norm(ts), *bf.utc_parts(ts)) for k, ts in first.items()), key=repr)
    got = jobs.ingest_batch_inferred(spark, table_dir)
    assert got.columns == [*names, "processing_time", "year", "month", "day", "hour"]
    assert bf.spark_rows(got, got.columns) == expected


def test_path_map_ingest(spark, table_dir):
    recs = bf.book_records(table_dir)
    times: dict[tuple, set] = {}
    for m, ts in zip(recs.fields, recs.timestamp):
        times.setdefault(bf.norm(m), set()).add(bf.norm(ts))
    got = jobs.ingest_path_maps(spark, table_dir).collect()
    maps = [bf.norm(r.fields) for r in got]
    assert len(maps) == len(set(maps))
    assert set(maps) == set(times)
    for r in got:
        assert bf.norm(r.processing_time) in times[bf.norm(r.fields)]


def test_zones_end_to_end(spark, table_dir):
    cat = bf.load(table_dir, "book_catalog")
    cat = cat.astype(object).where(cat.notna(), None)
    times: dict[tuple, set] = {}
    for r in cat.itertuples(index=False):
        if bf.encode_catalog_row(r) is None:
            continue
        a = r.author or {}
        times.setdefault((r.title, a.get("fname"), a.get("lname")), set()).add(bf.norm(r.updated_at))
    got = jobs.zones_end_to_end(spark, table_dir).collect()
    assert len(got) == len(times)
    by_trimmed: dict[tuple, set] = {}
    for k, v in times.items():
        by_trimmed.setdefault(tuple(bf.strip_spaces(x) for x in k), set()).update(v)
    for r in got:
        ts = bf.norm(r.processing_time)
        assert ts in by_trimmed[(r.title, r.author_fname, r.author_lname)]
        assert r.hour == pd.Timestamp(ts).hour and r.date_partition == pd.Timestamp(ts).date()


def test_raw_records_encode_law(spark, table_dir):
    raw = spark.read.parquet(f"{table_dir}/raw_book_records.parquet")
    keys = ["id", "title", "author_fname", "author_lname", "isbn"]
    enc = jobs.encode_raw_records(spark, table_dir)
    assert enc.count() == raw.count()
    from xmlzones.operators import encode

    fields = jobs.declared_version(spark, table_dir, "book", 2)
    both = raw.select(*keys, encode.encode_declared(raw, "book", fields).alias("xml")).collect()
    checked = 0
    for r in both:
        if r.xml is None:
            assert any(bf.forbidden(r[k] or "") for k in keys)
            continue
        m = bf.path_map(r.xml)
        for k in keys:
            if r[k]:
                assert m[k] == r[k].replace("\r\n", "\n").replace("\r", "\n")
                checked += 1
    assert checked > 0


def test_topic_load_report(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    msgs["k"] = [None if k is None else bytes(k).decode() for k in msgs.key]
    expected = {}
    for (topic, part), g in msgs.groupby(["topic", "partition"]):
        counts = g.k.fillna("\0null").value_counts()
        top = counts.max()
        expected[(topic, part)] = (len(g), len(counts), top)
    got = {(r.topic, r.partition): (r.messages, r.keys, r.top_key_messages) for r in jobs.topic_load_report(spark, table_dir).collect()}
    assert got == expected


def test_raw_zone_file_report(spark, sf001):
    report = jobs.raw_zone_file_report(spark, sf001).collect()
    assert all(r.files >= 1 and r.rows >= 1 for r in report)
    hours = {(r.year, r.month, r.day, r.hour) for r in report}
    recs = bf.book_records(sf001)
    triples = {(t, f, l) for t, f, l in zip(recs.title, recs.author_fname, recs.author_lname)}
    assert sum(r.rows for r in report) == len(triples)
    assert len(hours) == len(report)


def test_media_declared_flatten(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    msgs = msgs[msgs.topic == "catalog-media"]
    cols = ["id", "name", "issue_number", "issue_month", "publisher"]
    expected = []
    for v, ts in zip(msgs.value, msgs.timestamp):
        m = bf.path_map(bf.decode(v)) or {}
        expected.append((*[m.get(c) for c in cols], bf.norm(ts)))
    got = jobs.flatten_media_declared(spark, table_dir)
    assert got.columns == [*cols, "processing_time"]
    assert bf.spark_rows(got, got.columns) == sorted(expected, key=repr)


def test_raw_zone_sink_keeps_every_good_row(spark, table_dir):
    recs = bf.book_records(table_dir)
    expected = sorted(
        ((t, f, l, bf.norm(ts), *bf.utc_parts(ts)) for t, f, l, ts in zip(recs.title, recs.author_fname, recs.author_lname, recs.timestamp)),
        key=repr,
    )
    got = jobs.raw_zone_sink(spark, table_dir)
    cols = ["title", "author_fname", "author_lname", "processing_time", "year", "month", "day", "hour"]
    assert bf.spark_rows(got, cols) == expected


def test_all_time_dedup_job_keeps_one_row_per_triple(spark, table_dir):
    recs = bf.book_records(table_dir)
    triples = {(t, f, l) for t, f, l in zip(recs.title, recs.author_fname, recs.author_lname)}
    got = [(r.title, r.author_fname, r.author_lname) for r in jobs.ingest_raw_zone_forever(spark, table_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == triples


def test_published_catalog_and_records_match_their_encoders(spark, table_dir):
    catalog_docs = sorted(bf.norm(d.encode()) for _, d in bf.encode_catalog(table_dir) if d is not None)
    published = jobs.publish_catalog(spark, table_dir).collect()
    assert all(r.key is None and r.topic == "catalog-books-out" for r in published)
    assert sorted(bf.norm(r.value) for r in published) == catalog_docs
    docs = sorted(bf.norm(r.xml.encode()) for r in jobs.encode_raw_records(spark, table_dir).collect() if r.xml is not None)
    replayed = jobs.publish_raw_records(spark, table_dir).collect()
    assert all(r.topic == "catalog-books-replay" for r in replayed)
    assert sorted(bf.norm(r.value) for r in replayed) == docs


def test_bookkeeping_columns_are_not_extra():
    table = T._parse_datatype_string(f"{BASE}, processing_time timestamp, year int, hour int, edition string")
    assert schemas.validate_schema(table, BASE) == ["edition"]


def test_dedup_all_time_is_idempotent_and_unique(spark, table_dir):
    from xmlzones.operators import dedup

    keys = ["id", "title", "author_fname", "author_lname", "isbn", "edition"]
    once = jobs.dedup_all_time(spark, table_dir)
    twice = dedup.first_arrivals(once.drop("year", "month", "day", "hour"), keys).select(*once.columns)
    assert bf.spark_rows(twice, twice.columns) == bf.spark_rows(once, once.columns)
    assert once.count() == once.select(*keys).distinct().count()
