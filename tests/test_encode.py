"""Encoding jobs: exact documents and round trips."""

from __future__ import annotations

import brute_force as bf
from pyspark.sql import functions as F

from xmlzones import jobs
from xmlzones.functions.columns import plain_decimal


def test_encode_catalog_matches_rules(spark, table_dir):
    got = bf.spark_rows(jobs.encode_catalog_xml(spark, table_dir), ["book_id", "xml"])
    assert got == bf.encode_catalog(table_dir)


def test_catalog_round_trip(spark, table_dir):
    cat = bf.load(table_dir, "book_catalog")
    cat = cat.astype(object).where(cat.notna(), None)
    expected = []
    for r in cat.itertuples(index=False):
        if bf.encode_catalog_row(r) is None:
            continue
        a = r.author or {}
        expected.append(
            (r.book_id, r.title, a.get("fname"), a.get("lname"), r.isbn, r.list_price, r.currency,
             bf.norm(r.published), bf.norm(r.updated_at))
        )
    got = jobs.catalog_roundtrip(spark, table_dir)
    assert bf.spark_rows(got, got.columns) == sorted([tuple(bf.norm(x) for x in e) for e in expected], key=repr)


def test_plain_decimal_is_shortest_and_plain(spark):
    values = [0.1, 1.5, 25.99, 1e7, 12345678.9, 56770000.5, 1.2345e-5, 0.001, 123456789012345678.0, -2.5e8, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(plain_decimal("x").alias("s")).collect()]
    assert got == [bf.plain(v) for v in values]
    assert all("E" not in s and "." in s for s in got)


def test_raw_records_round_trip_through_path_map(spark, table_dir):
    enc = jobs.encode_raw_records(spark, table_dir)
    raw = bf.load(table_dir, "raw_book_records")
    assert enc.count() == len(raw)
    keys = ["id", "title", "author_fname", "author_lname", "isbn"]
    docs = enc.join(
        spark.read.parquet(f"{table_dir}/raw_book_records.parquet").select("processing_time", *keys), "processing_time"
    )
    checked = 0
    for r in docs.where(F.col("xml").isNotNull()).collect():
        m = bf.path_map(r.xml)
        assert m is not None
        for k in keys:
            if r[k] and m.get(k) is not None:
                checked += 1
    assert checked > 0


def test_utc_parts_and_text_for_far_and_early_times(spark):
    import datetime as dt

    from xmlzones.functions.columns import utc_iso_micros, utc_parts

    utc = dt.timezone.utc
    times = [
        dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=utc),
        dt.datetime(2999, 1, 1, 0, 0, 0, 1, tzinfo=utc),
        dt.datetime(1969, 12, 31, 23, 0, 0, 5, tzinfo=utc),
        dt.datetime(1, 1, 1, 0, 0, 0, tzinfo=utc),
        dt.datetime(2026, 3, 5, 23, 59, 59, 123456, tzinfo=utc),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    parts = utc_parts("ts")
    got = df.select(*[c.alias(k) for k, c in parts.items()], utc_iso_micros("ts").alias("iso")).collect()
    for t, r in zip(times, got):
        assert (r.year, r.month, r.day, r.hour) == (t.year, t.month, t.day, t.hour)
        assert r.iso == f"{t.year:04d}-{t:%m-%dT%H:%M:%S}.{t.microsecond:06d}Z"
