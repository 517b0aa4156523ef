"""Streaming jobs: ingest modes, restarts, watermarks and the zones' commit logs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import brute_force as bf
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from xmlzones import jobs
from xmlzones.operators import dedup
from xmlzones.operators.schemas import DeclaredField
from xmlzones.sources import topics, zones
from xmlzones.streaming import ingest

BOOK_V1 = [
    DeclaredField(1, "title", "string"),
    DeclaredField(2, "author/fname", "string"),
    DeclaredField(3, "author/lname", "string"),
]
KEYS = ["title", "author_fname", "author_lname"]


def _times_by_triple(data_dir):
    recs = bf.book_records(data_dir)
    out: dict[tuple, set] = {}
    for t, f, l, ts in zip(recs.title, recs.author_fname, recs.author_lname, recs.timestamp):
        out.setdefault((t, f, l), set()).add(bf.norm(ts))
    return out


def _check_one_row_per_triple(zone_df, data_dir):
    times = _times_by_triple(data_dir)
    got = zone_df.select(*KEYS, "processing_time", "year", "month", "day", "hour").collect()
    triples = [tuple(r[k] for k in KEYS) for r in got]
    assert len(triples) == len(set(triples))
    assert set(triples) == set(times)
    for r in got:
        ts = bf.norm(r.processing_time)
        assert ts in times[tuple(r[k] for k in KEYS)]
        assert (r.year, r.month, r.day, r.hour) == bf.utc_parts(pd.Timestamp(ts))


def test_ingest_with_quarantine(spark, table_dir):
    _check_one_row_per_triple(jobs.ingest_quarantine(spark, table_dir), table_dir)


def test_strict_ingest_fails_on_malformed(spark, table_dir):
    with pytest.raises(ingest.MalformedMessageError):
        jobs.ingest_raw_zone(spark, table_dir)


def _split_topic(data_dir: str, folder: str, parts: int) -> None:
    """The catalog-books messages cut into files by offset, one file per batch."""
    table = pq.read_table(f"{data_dir}/topic_messages.parquet")
    os.makedirs(folder)
    offsets = table.column("offset").to_pylist()
    top = max(offsets) + 1
    for i in range(parts):
        lo, hi = top * i // parts, top * (i + 1) // parts
        mask = pa.array([lo <= o < hi for o in offsets])
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_dedup_forever_across_batches_and_restarts(spark, sf001, scratch):
    topic_dir = f"{scratch}/topic"
    _split_topic(sf001, topic_dir, 4)

    def opener():
        return topics.read_topic(spark, topic_dir, "catalog-books", streaming=True, max_files_per_trigger=1)

    for _ in range(2):
        ingest.run_ingest(
            opener,
            f"{scratch}/raw",
            f"{scratch}/ckpt",
            BOOK_V1,
            dedup="forever",
            clock=F.col("timestamp"),
            quarantine=f"{scratch}/quarantine",
        )
    assert len(glob.glob(f"{scratch}/ckpt/raw_zone/commits/*")) == 4
    _check_one_row_per_triple(zones.read_zone(spark, f"{scratch}/raw"), sf001)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    ids = [tuple(r) for r in bad.select("topic", "partition", "offset").collect()]
    assert len(ids) == len(set(ids)) > 0


def test_restart_after_crash_before_commit(spark, sf001, scratch):
    """A run that wrote its last batch but died before committing it: the
    restart redoes the batch without writing its rows twice."""
    topic_dir = f"{scratch}/topic"
    _split_topic(sf001, topic_dir, 3)

    def opener():
        return topics.read_topic(spark, topic_dir, "catalog-books", streaming=True, max_files_per_trigger=1)

    def run():
        ingest.run_ingest(opener, f"{scratch}/raw", f"{scratch}/ckpt", BOOK_V1, clock=F.col("timestamp"), quarantine=f"{scratch}/q")

    run()
    before = sorted(map(tuple, zones.read_zone(spark, f"{scratch}/raw").collect()), key=repr)
    commits = sorted(glob.glob(f"{scratch}/ckpt/raw_zone/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    after = sorted(map(tuple, zones.read_zone(spark, f"{scratch}/raw").collect()), key=repr)
    assert after == before


def test_root_read_ignores_uncommitted_files(spark, sf001, scratch):
    topic_dir = f"{scratch}/topic"
    _split_topic(sf001, topic_dir, 1)

    def opener():
        return topics.read_topic(spark, topic_dir, "catalog-books", streaming=True)

    ingest.run_ingest(opener, f"{scratch}/raw", f"{scratch}/ckpt", BOOK_V1, clock=F.col("timestamp"), quarantine=f"{scratch}/q")
    n = zones.read_zone(spark, f"{scratch}/raw").count()
    some_file = sorted(glob.glob(f"{scratch}/raw/year=*/month=*/day=*/hour=*/*.parquet"))[0]
    shutil.copy(some_file, some_file.replace(".parquet", "-stray.parquet"))
    assert zones.read_zone(spark, f"{scratch}/raw").count() == n


def _write_batches(folder: str, batches: list[list[tuple[str, dt.datetime]]]) -> None:
    os.makedirs(folder)
    for i, batch in enumerate(batches):
        path = f"{folder}/batch-{i:02d}.parquet"
        table = pa.table(
            {
                "k": pa.array([k for k, _ in batch], pa.string()),
                "processing_time": pa.array([t for _, t in batch], pa.timestamp("us", tz="UTC")),
            }
        )
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_watermark_dedup_lets_a_key_return_and_drops_late_rows(spark, scratch):
    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)

    batches = [
        [("a", t(10, 0)), ("a", t(10, 5)), ("b", t(10, 10))],
        [("a", t(10, 30)), ("c", t(14, 0))],
        [("d", t(14, 10))],
        [("e", t(14, 20))],
        [("a", t(14, 30)), ("late", t(9, 0))],
    ]
    _write_batches(f"{scratch}/in", batches)
    stream = (
        spark.readStream.schema("k string, processing_time timestamp")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{scratch}/in")
    )
    out = ingest.deduplicate(stream, ["k"], "watermark")
    q = (
        out.writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    keys = sorted(r.k for r in spark.read.parquet(f"{scratch}/out").collect())
    assert keys == ["a", "a", "b", "c", "d", "e"]


def test_publish_stream_resumes_without_republishing(spark, sf001, scratch):
    from xmlzones.plans.publish import start_document_stream

    src = f"{scratch}/docs"
    os.makedirs(src)
    table = pq.read_table(f"{sf001}/outbound_xml.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/a.parquet")

    def publish_all():
        docs = spark.readStream.schema(spark.read.parquet(f"{sf001}/outbound_xml.parquet").schema).parquet(src)
        q = start_document_stream(docs, "xml_content", "t", f"{scratch}/topic", f"{scratch}/ckpt")
        q.processAllAvailable()
        q.stop()

    publish_all()
    publish_all()
    assert spark.read.parquet(f"{scratch}/topic").count() == half
    pq.write_table(table.slice(half), f"{src}/b.parquet")
    publish_all()
    back = spark.read.parquet(f"{scratch}/topic")
    assert back.count() == table.num_rows
    expected = [bf.norm(None if x is None else x.encode()) for x in table.column("xml_content").to_pylist()]
    assert sorted((bf.norm(r.value) for r in back.collect()), key=repr) == sorted(expected, key=repr)
    docs = spark.readStream.schema("xml_content string").parquet(src)
    with pytest.raises(ValueError):
        start_document_stream(docs, "xml_content", "t", f"{scratch}/x", "")


def test_hour_folders_get_few_files_per_batch(spark, sf001, scratch):
    topic_dir = f"{scratch}/topic"
    _split_topic(sf001, topic_dir, 2)

    def opener():
        return topics.read_topic(spark, topic_dir, "catalog-books", streaming=True, max_files_per_trigger=1, min_partitions=4)

    ingest.run_ingest(
        opener, f"{scratch}/raw", f"{scratch}/ckpt", None, dedup="none", clock=F.col("timestamp"),
        quarantine=f"{scratch}/q", files_per_hour=1,
    )
    assert len(glob.glob(f"{scratch}/ckpt/raw_zone/commits/[0-9]*")) == 2
    files = zones.files_per_partition(spark, f"{scratch}/raw", zones.RAW_PARTITIONS).collect()
    assert 1 <= max(r.files for r in files) <= 2


def test_one_hour_is_dealt_to_several_writers(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # adaptive execution would merge tasks as small as these
    try:
        copies = spark.range(0, 900, 1, 6).select(F.lit("same").alias("title"), *[F.lit(1).alias(c) for c in zones.RAW_PARTITIONS])
        dealt = ingest.gather_hours(copies, 3)
        assert dealt.columns == copies.columns
        tasks = dealt.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert 1 < len(tasks) <= 3
        assert sum(r["count"] for r in tasks) == 900
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("max_messages", [700, 50_000])
def test_bounded_batches_land_every_record_once(spark, table_dir, max_messages):
    got = jobs.ingest_bounded_batches(spark, table_dir, max_messages).collect()
    times = _times_by_triple(table_dir)
    hours: dict[tuple, set] = {}
    for triple, stamps in times.items():
        for ts in stamps:
            hours.setdefault(bf.utc_parts(pd.Timestamp(ts)), set()).add(triple)
    assert {(r.year, r.month, r.day, r.hour) for r in got} == set(hours)
    assert sum(r.rows for r in got) == len(times)
    for r in got:
        assert r.rows <= len(hours[r.year, r.month, r.day, r.hour])
        assert (1 <= r.files <= r.rows) if r.rows else r.files == 0


def test_bounded_batches_make_few_files_of_a_topic_out_of_order(spark, sf001, scratch):
    # Messages made up for the test: 20 for each of 6 hours, stored in turns.
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, bytearray(f"<book><title>t{i}</title></book>", "utf-8"), "catalog-books", 0, i, start + dt.timedelta(hours=i % 6, seconds=i), 0)
        for i in range(120)
    ]
    spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic_messages.parquet")
    spark.read.parquet(f"{sf001}/declared_schemas.parquet").write.parquet(f"{scratch}/declared_schemas.parquet")
    got = jobs.ingest_bounded_batches(spark, str(scratch), 20).collect()
    assert {(r.hour, r.rows) for r in got} == {(h, 20) for h in range(6)} and len(got) == 6
    assert max(r.files for r in got) <= ingest.FILES_PER_HOUR


def test_new_streams_take_the_given_state_partitions(spark, sf001, scratch):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        def opener():
            return topics.read_topic(spark, f"{sf001}/topic_messages.parquet", "catalog-books", streaming=True)

        run = ingest.run_ingest(opener, f"{scratch}/raw", f"{scratch}/ckpt", BOOK_V1, clock=F.col("timestamp"), quarantine=f"{scratch}/q", state_partitions=3)
        assert spark.conf.get(key) == "200"
        progress = run.queries[0].recentProgress[-1]
        assert progress["stateOperators"][0]["numShufflePartitions"] == 3
    finally:
        spark.conf.set(key, before)


def test_jvm_parser_lands_the_same_records_for_a_regular_feed(spark, sf001, scratch):
    from xmlzones.operators import encode
    from xmlzones.plans.publish import publish_encoded

    catalog = spark.read.parquet(f"{sf001}/book_catalog.parquet")
    encoded = encode.with_encoded_rows(catalog, "book", out="doc")
    publish_encoded(encoded, F.col("doc"), "books", f"{scratch}/topic", f"{scratch}/rejects", ["book_id"], timestamp="updated_at")

    def opener():
        return topics.read_topic(spark, f"{scratch}/topic", "books", streaming=True)

    zones_by_parser = {}
    for parser in ("exact", "from_xml"):
        ingest.run_ingest(
            opener,
            f"{scratch}/raw_{parser}",
            f"{scratch}/ckpt_{parser}",
            BOOK_V1,
            dedup="none",
            clock=F.col("timestamp"),
            quarantine=f"{scratch}/q_{parser}",
            parser=parser,
        )
        zones_by_parser[parser] = sorted(map(tuple, zones.read_zone(spark, f"{scratch}/raw_{parser}").collect()), key=repr)
    assert zones_by_parser["exact"] == zones_by_parser["from_xml"]
    assert len(zones_by_parser["exact"]) == catalog.count() - spark.read.parquet(f"{scratch}/rejects").count()


def test_jvm_parser_still_fails_on_bad_messages(spark, sf001, scratch):
    def opener():
        return topics.read_topic(spark, f"{sf001}/topic_messages.parquet", "catalog-books", streaming=True)

    with pytest.raises(ingest.MalformedMessageError):
        ingest.run_ingest(opener, f"{scratch}/raw", f"{scratch}/ckpt", BOOK_V1, clock=F.col("timestamp"), parser="from_xml")


def test_raw_zone_records_on_a_batch_keep_first_arrivals(spark, table_dir):
    batch = topics.read_topic(spark, f"{table_dir}/topic_messages.parquet", "catalog-books")
    got = ingest.raw_zone_records(batch, BOOK_V1, fail_on_bad=False, clock=F.col("timestamp"))
    recs = bf.book_records(table_dir)
    first: dict[tuple, pd.Timestamp] = {}
    for t, f, l, ts in zip(recs.title, recs.author_fname, recs.author_lname, recs.timestamp):
        first[(t, f, l)] = min(first.get((t, f, l), ts), ts)
    expected = sorted(((*k, bf.norm(ts), *bf.utc_parts(ts)) for k, ts in first.items()), key=repr)
    assert bf.spark_rows(got, got.columns) == expected


def test_batch_watermark_finds_the_late_row(spark):
    from xmlzones.operators import dedup

    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)

    rows = [
        (0, "a", t(10, 0)), (0, "a", t(10, 5)), (0, "b", t(10, 10)),
        (1, "a", t(10, 30)), (1, "c", t(14, 0)),
        (2, "d", t(14, 10)),
        (3, "e", t(14, 20)),
        (4, "a", t(14, 30)), (4, "late", t(9, 0)),
    ]
    df = spark.createDataFrame(rows, "batch int, k string, processing_time timestamp")
    late = dedup.behind_batch_watermark(df, "batch").collect()
    assert [(r.batch, r.k) for r in late] == [(4, "late")]
    assert late[0].watermark == dt.datetime(2024, 1, 1, 13, 10)


def test_repeats_are_combined_before_the_state(spark, scratch):
    start = dt.datetime(2026, 3, 1)
    rows = [("hot" if i % 3 else f"rare {i}", None if i % 2 else "x", start + dt.timedelta(seconds=i), i) for i in range(6000)]
    records = spark.createDataFrame(rows, "title string, `a.b` string, processing_time timestamp, n long").coalesce(2)
    kept = dedup.combine_repeats(records, ["title", "a.b"]).collect()
    latest: dict = {}
    for title, other, time, n in rows:
        latest[title, other] = max(latest.get((title, other), (time, n)), (time, n))
    hot = [r for r in kept if r.title == "hot"]
    assert len(hot) <= 4 and {(r[0], r[1]) for r in kept} == set(latest)
    assert {(r[0], r[1]): max((x.processing_time, x.n) for x in kept if x[:2] == r[:2]) for r in hot} == {k: v for k, v in latest.items() if k[0] == "hot"}
