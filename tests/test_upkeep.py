"""Upkeep of the zones: stale days, compaction, current books, publishing of any table."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from test_cli import run_cli
from xmlzones import jobs
from xmlzones.plans import promote
from xmlzones.sources import zones

HOUR = ["year", "month", "day", "hour"]


def test_only_stale_dates_are_promoted_again(spark, sf001, scratch):
    raw, zone = f"{sf001}/raw_book_records.parquet", f"{scratch}/processed"
    promote.promote_as_requested(spark, raw, zone, spark.read.parquet(f"{sf001}/promote_requests.parquet"), None)

    def by_date():
        files: dict = {}
        for r in zones.read_zone(spark, zone).select("date_partition", F.col("_metadata.file_path").alias("file")).distinct().collect():
            files.setdefault(r.date_partition, set()).add(r.file)
        return files

    before = by_date()
    stale = {r.run_date for r in promote.promote_stale(spark, raw, zone, None).collect()}
    after = by_date()
    assert stale and set(after) == set(before) | stale
    assert {d for d in after if after[d] != before.get(d)} == stale
    assert all(len(files) <= 8 for files in after.values())
    assert zones.read_zone(spark, zone).count() == spark.read.parquet(raw).count()
    assert promote.promote_stale(spark, raw, zone, None).count() == 0
    assert by_date() == after


@pytest.mark.parametrize("max_files", [1, 3])
def test_compaction_keeps_every_row(spark, table_dir, scratch, max_files):
    zone = f"{scratch}/zone"
    raw = spark.read.parquet(f"{table_dir}/raw_book_records.parquet").where("day < 4")
    raw.repartition(5).write.partitionBy(*HOUR).parquet(zone)
    columns = raw.columns
    before = bf.spark_rows(zones.read_zone(spark, zone), columns)
    files = {tuple(r)[:4]: r.files for r in zones.files_per_partition(spark, zone, HOUR).collect()}
    report = zones.compact_hours(spark, zone, max_files=max_files).collect()
    assert bf.spark_rows(zones.read_zone(spark, zone), columns) == before
    assert {tuple(r)[:4]: r.files_before for r in report} == files
    assert sum(r.rows for r in report) == len(before)
    assert all(1 <= r.files_after <= min(max_files, r.files_before) for r in report)
    paths = lambda: {r[0] for r in zones.read_zone(spark, zone).select("_metadata.file_path").distinct().collect()}
    compacted = paths()
    again = zones.compact_hours(spark, zone, max_files=max_files).collect()
    assert paths() == compacted and all(r.files_before == r.files_after for r in again)


def test_a_streams_zone_is_compacted_into_another(spark, scratch):
    start = dt.datetime(2026, 3, 1)
    zone, target = f"{scratch}/zone", f"{scratch}/target"

    def arrive(names):
        rows = [(n, start + dt.timedelta(hours=i % 3), 2026, 3, 1, i % 3) for i, n in enumerate(names)]
        source = f"{scratch}/source"
        schema = "title string, processing_time timestamp, year int, month int, day int, hour int"
        spark.createDataFrame(rows, schema).repartition(4).write.mode("append").parquet(source)
        zones.start_raw_zone_sink(spark.readStream.schema(schema).parquet(source), zone, f"{scratch}/checkpoint").awaitTermination()

    titles = lambda path: sorted(r.title for r in zones.read_zone(spark, path).collect())
    arrive("abcdefghi")
    with pytest.raises(ValueError, match="stream"):
        zones.compact_hours(spark, zone)
    assert {r.files_after for r in zones.compact_hours(spark, zone, target).collect()} == {1}
    assert titles(target) == titles(zone) == list("abcdefghi")
    arrive("j")
    zones.compact_hours(spark, zone, target)
    assert titles(target) == titles(zone) == list("abcdefghij")


def test_current_books(spark, table_dir):
    rows = bf.load(table_dir, "raw_book_records")
    best: dict[str, list] = {}
    for r in rows.itertuples(index=False):
        record = tuple(bf.strip_spaces(bf.norm(getattr(r, c))) for c in jobs.RAW_RECORD_KEYS)
        if record[0]:
            best.setdefault(record[0], []).append((bf.norm(r.processing_time), record))
    got = jobs.current_books(spark, table_dir)
    assert got.columns == [*jobs.RAW_RECORD_KEYS, "processing_time"]
    found = got.collect()
    assert len(found) == len(best)
    for r in found:
        latest = max(t for t, _ in best[r.id])
        assert bf.norm(r.processing_time) == latest and (latest, tuple(r)[:-1]) in best[r.id]


def test_any_table_is_published(spark, table_dir):
    want = []
    for row in pq.read_table(f"{table_dir}/documents.parquet").to_pylist():
        escaped = {c: str(v).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") for c, v in row.items() if v is not None}
        xml = "<document>" + "".join(f"<{c}>{v}</{c}>" for c, v in escaped.items()) + "</document>"
        if bf.parse(xml) is not None:
            want.append((None, xml.encode(), "documents-out"))
    got = [(r.key, bytes(r.value), r.topic) for r in jobs.publish_table_job(spark, table_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_publish_command_encodes_a_table(spark, sf001, scratch):
    spark.createDataFrame([(1, "a & b"), (2, "\x01")], "n int, text string").write.parquet(f"{scratch}/table")
    done = run_cli(
        "publish", "--table", f"{scratch}/table", "--encode", "row", "--rejects", f"{scratch}/rejects",
        "--topic", "t", "--topic-location", f"{scratch}/topic",
    )
    assert done.returncode == 0, done.stderr[-2000:]
    (message,) = spark.read.parquet(f"{scratch}/topic").collect()
    assert ET.fromstring(bytes(message.value)).find("text").text == "a & b"
    assert [r.n for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [2]
