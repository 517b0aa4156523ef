"""Message jobs checked against brute-force versions on whole tables."""

from __future__ import annotations

import brute_force as bf

from xmlzones import jobs


def test_clean_records_by_hour(spark, table_dir):
    got = jobs.clean_records_by_hour(spark, table_dir)
    assert got.columns == [
        "title", "author_fname", "author_lname", "processing_time", "year", "month", "day", "hour", "date_partition",
    ]
    assert bf.spark_rows(got, got.columns) == bf.clean_records_by_hour(table_dir)


def test_redelivered_messages(spark, table_dir):
    got = jobs.redelivered_messages(spark, table_dir)
    assert bf.spark_rows(got, got.columns) == bf.redelivered(table_dir)


def test_state_estimate_is_within_bounds(spark, table_dir):
    exact = bf.distinct_per_hour(table_dir)
    got = {(r.year, r.month, r.day, r.hour): r.distinct_records for r in jobs.dedup_state_estimate(spark, table_dir).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.15 * n + 1
    close = sum(1 for h, n in exact.items() if abs(got[h] - n) <= max(1, 0.05 * n))
    assert close >= 0.95 * len(exact)


def test_decode_and_invalid_payloads(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    expected, invalid = [], set()
    for r in msgs.itertuples(index=False):
        value = None if r.value is None else bytes(r.value)
        valid = None
        if value is not None:
            try:
                value.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
        expected.append((r.topic, r.partition, r.offset, bf.decode(value), valid))
        if value is None or not valid:
            invalid.add((r.topic, r.partition, r.offset, bf.norm(r.timestamp), "null" if value is None else "invalid_utf8"))
    got = jobs.decode_payload(spark, table_dir)
    assert bf.spark_rows(got, got.columns) == sorted(expected, key=repr)
    listed = jobs.invalid_payloads(spark, table_dir)
    assert bf.spark_rows(listed, listed.columns) == sorted(invalid, key=repr)


def test_malformed_messages(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    msgs = msgs[msgs.topic == "catalog-books"].drop_duplicates(["topic", "partition", "offset"])
    expected = sorted(
        (
            (r.topic, r.partition, r.offset, bf.norm(r.timestamp), bf.norm(r.value))
            for r in msgs.itertuples(index=False)
            if bf.path_map(bf.decode(r.value)) is None
        ),
        key=repr,
    )
    got = jobs.malformed_messages(spark, table_dir)
    assert bf.spark_rows(got, ["topic", "partition", "offset", "timestamp", "value"]) == expected
    assert got.where("error is null").count() == 0


def test_offsets_and_partitions(spark, table_dir):
    msgs = bf.load(table_dir, "topic_messages")
    books = msgs[(msgs.topic == "catalog-books") & (msgs.offset >= 20)]
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert bf.spark_rows(jobs.read_topic_from_offsets(spark, table_dir), cols) == bf.rows(books, cols)
    parts = jobs.hour_partitions(spark, table_dir)
    expected = [
        (r.topic, r.partition, r.offset, bf.norm(r.timestamp), *bf.utc_parts(r.timestamp))
        for r in msgs.itertuples(index=False)
    ]
    assert bf.spark_rows(parts, parts.columns) == sorted(expected, key=repr)
