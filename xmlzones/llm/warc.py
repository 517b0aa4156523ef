"""Web archives: writing pages as WARC records, and reading archives in parallel.

An archive has no index, and a payload may hold text that looks like the start of a
record.  So tasks read the file's byte ranges on their own, and take every such place for a
candidate that points at the end of its record.  Only the chain of candidates that starts at
the file's first byte is real.  Each task follows chains to the end of its range; pointer
jumping over the ranges then finds where the real chain enters each of them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm.tables import saved
from xmlzones.session import new_work_dir

RANGE_BYTES = 16 << 20
# Equal payloads are stored once from this size on.
LEAST_REVISIT_BYTES = 1000

_START = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*(?=\r\n)", re.IGNORECASE)
_HEADERS_END = re.compile(rb"\r\n\r\n")
_CHUNK_BYTES = 1 << 16

# Words of 64 marks each, at most: a few megabytes, however many pages there are.
MARK_WORDS = 1 << 18


def _with_marks(rows: DataFrame, revisits: DataFrame) -> DataFrame:
    """Adds ``marked``: false only for rows that surely aren't among the revisits.  The marks
    are bits at the keys' hashes, in a table of bounded size that each task gets."""
    slot = F.pmod(F.xxhash64("page_id", "digest"), F.lit(64 * MARK_WORDS))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    marks = revisits.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(bits)
    placed = rows.withColumn("slot", slot).withColumn("word", F.expr("slot div 64"))
    marked = F.coalesce(F.getbit("bits", F.col("slot") % 64) == 1, F.lit(False))
    return placed.join(F.broadcast(marks), "word", "left").withColumn("marked", marked).drop("word", "slot", "bits")


def write_pages(pages: DataFrame, path: str) -> None:
    """Writes a record for each page (page_id, url, html; other columns are ignored) to
    archives in the new folder ``path``.

    Of pages with equal html of LEAST_REVISIT_BYTES or more, the one with the largest page_id
    is a response and the others revisit it, without a payload.  All others are responses.
    A null html is an empty payload; a null url is left out.  Repeated rows each get a
    record, and pages without a page_id are responses.  Only pages that may be revisits are
    shuffled; the others go from the table straight to an archive."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).select(
        "*", F.sha1(F.encode("html", "UTF-8")).alias("digest"), F.octet_length("html").alias("bytes")
    )
    light = rows.select("page_id", "digest", "bytes").where(F.col("bytes") >= LEAST_REVISIT_BYTES)
    latest = light.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    revisits = light.join(latest, "digest").where("page_id < latest").select("page_id", "digest", "latest").distinct()
    revisits = saved(revisits, "revisits")
    rows = _with_marks(rows, revisits)
    unique = rows.where("not marked").withColumn("latest", F.lit(None).cast(revisits.schema["latest"].dataType))
    rows = unique.unionByName(rows.where("marked").join(revisits, ["page_id", "digest"], "left"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    again = F.col("latest").isNotNull()
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")), F.lit("")),
        F.when(again, F.concat(line("WARC-Refers-To", page("latest")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    # A record ends in two line ends, which the text writer puts after each row.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def candidates(data: bytes, start: int, end: int) -> list[tuple[int, int]]:
    """Places in ``data``, which begins at byte ``start`` of a file, where a record may begin
    before byte ``end``, each with the place after that record."""
    stops = [m.start() for m in _HEADERS_END.finditer(data)]
    lengths = [(m.start(), int(m[1])) for m in _LENGTH.finditer(data)]
    out = []
    for found in _START.finditer(data, 0, end - start + 10):
        stop, length = bisect_left(stops, found.start()), bisect_left(lengths, (found.start(), 0))
        if start + found.start() < end and stop < len(stops) and length < len(lengths) and lengths[length][0] < stops[stop]:
            out.append((start + found.start(), start + stops[stop] + 4 + lengths[length][1] + 4))
    return out


def read_range(file: BinaryIO, start: int, end: int) -> bytes:
    """The bytes of a range, and on to the end of the headers of a record that begins in it."""
    file.seek(start)
    data = bytearray(file.read(end - start + 10))
    last = max(data.rfind(b"WARC/1.0\r\n"), data.rfind(b"WARC/1.1\r\n"))
    seen = last
    while last >= 0 and data.find(b"\r\n\r\n", seen) < 0 and (more := file.read(_CHUNK_BYTES)):
        seen = max(last, len(data) - 3)
        data += more
    return bytes(data)


def read_record(file: BinaryIO, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at a place of a file; None at the file's end."""
    file.seek(at)
    head = file.read(4096)
    if not head:
        return None
    if not _START.match(head):
        raise ValueError(f"no record at byte {at}")
    while (stop := head.find(b"\r\n\r\n")) < 0 and (more := file.read(max(_CHUNK_BYTES, len(head)))):
        head += more
    if stop < 0:
        raise ValueError(f"record at byte {at} has no end of its headers")
    lines = head[:stop].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(headers["content-length"])
    block = head[stop + 4 : stop + 4 + length]
    if len(block) < length:
        file.seek(at + stop + 4 + len(block))
        block += file.read(length - len(block))
    if len(block) < length:
        raise ValueError(f"record at byte {at} is cut short")
    return headers, block, at + stop + 4 + length + 4


def _open(path: str) -> BinaryIO:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                data = read_range(file, row["start"], row["end"])
            leaves: dict[int, int] = {}
            for at, after in reversed(candidates(data, row["start"], row["end"])):
                leaves[at] = leaves.get(after, after)
            yield pa.RecordBatch.from_pydict(
                {
                    "path": pa.array([row["path"]] * len(leaves), pa.string()),
                    "at": pa.array(leaves.keys(), pa.int64()),
                    "after": pa.array(leaves.values(), pa.int64()),
                }
            )


def record_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each byte range of the archives in a folder that a record begins in: path, the
    first real record (at) and the range's end."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(RANGE_BYTES))).alias("start"))
    ranges = saved(ranges.select("path", "start", F.least("length", F.col("start") + RANGE_BYTES).alias("end")), "ranges")
    scans = ranges.repartition(max(1, ranges.count()), "path", "start")
    chains = saved(scans.mapInArrow(_chains, "path string, at long, after long"), "chains")
    # Only places where a chain enters a range matter from here on.
    entries = chains.select("path", F.col("after").alias("at")).union(files.select("path", F.lit(0).alias("at"))).distinct()
    jumps = chains.join(entries, ["path", "at"])
    reached, n = files.select("path", F.lit(0).cast("long").alias("at")), -1
    while True:
        # Everything up to 2**k jumps away is known after k steps.
        reached = saved(reached.union(reached.join(jumps, ["path", "at"]).select("path", "after")).distinct(), "reached")
        now = reached.count()
        if now == n:
            break
        n = now
        further = jumps.select("path", F.col("at").alias("after"), F.col("after").alias("then"))
        jumps = saved(
            jumps.join(further, ["path", "after"], "left").select("path", "at", F.coalesce("then", "after").alias("after")), "jumps"
        )
    of_range = F.floor(F.col("at") / RANGE_BYTES) * RANGE_BYTES
    return reached.withColumn("start", of_range).join(ranges, ["path", "start"]).select("path", "at", "end")


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for row in batch.to_pylist():
            rows: list[tuple] = []
            at = row["at"]
            with _open(row["path"]) as file:
                while at < row["end"] and (record := read_record(file, at)):
                    headers, block, at = record
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(_LENGTH.search(http + b"\r\n")[1]), headers["warc-payload-digest"].removeprefix("sha1:")
                    again = headers["warc-type"] == "revisit"
                    if not again and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"{headers['warc-record-id']} has a damaged payload")
                    rows.append((_page(headers["warc-record-id"]), size, digest, headers["warc-type"], _page(headers["warc-refers-to"]) if again else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=names)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Reads the archives that `write_pages` made and checks their payloads.  Returns per
    record: page_id, payload_bytes and payload_digest (SHA-1) of the full payload,
    record_type, and refers_to (the page that a revisit repeats)."""
    starts = saved(record_starts(spark, path), "starts")
    return starts.repartition(max(1, starts.count()), "path", "at").mapInArrow(
        _pages, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives and reads them back."""
    path = new_work_dir(spark, "archives")
    write_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_pages(spark, path)
