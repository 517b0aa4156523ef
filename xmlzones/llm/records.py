"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is framed as
    length of the body (8 bytes) | masked checksum of those bytes (4) | body | masked checksum of the body (4)
in little-endian order.  The body holds the document's id (8 bytes), the width of a token
id in bytes (1) and the ids.  A document without an id has 0 for it, and 128 added to the width.  The checksum is CRC-32, turned and shifted by a constant so
that a checksum of data that holds checksums stays useful.

The index is a Parquet table with the file, place and size of every record.  It names only
files of tasks that finished, so files that a lost task left behind are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of, with_ranges
from xmlzones.llm.tokens import encode_texts, word_tokenizer
from xmlzones.session import new_work_dir

# Documents in a file, on average.
ROWS_PER_FILE = 20_000
# Records that a task of a shuffled read holds at a time.
FETCHED_RECORDS = 1_000
_HEAD = struct.Struct("<QI")
_BODY = struct.Struct("<qB")
_SUM = struct.Struct("<I")
_NO_ID = 128


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """The record of one document; ids are stored in two bytes each if they all fit."""
    width = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
    head = _BODY.pack(0, width | _NO_ID) if doc_id is None else _BODY.pack(doc_id, width)
    body = head + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(body))
    return size + _SUM.pack(masked_checksum(size)) + body + _SUM.pack(masked_checksum(body))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """The document and ids of a record; raises ValueError if it is damaged."""
    if len(record) < _HEAD.size + _BODY.size + _SUM.size:
        raise ValueError("record is cut short")
    length, checksum = _HEAD.unpack_from(record)
    body = record[_HEAD.size : _HEAD.size + length]
    if checksum != masked_checksum(record[:8]) or len(record) != _HEAD.size + length + _SUM.size:
        raise ValueError("record has a damaged length")
    if _SUM.unpack_from(record, len(record) - 4)[0] != masked_checksum(body):
        raise ValueError("record has a damaged body")
    doc_id, width = _BODY.unpack_from(body)
    return None if width & _NO_ID else doc_id, np.frombuffer(body, f"<u{width & ~_NO_ID}", offset=_BODY.size)


def records_of(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents and ids of all records of an open file, in order."""
    while head := file.read(_HEAD.size):
        if len(head) < _HEAD.size or _HEAD.unpack(head)[1] != masked_checksum(head[:8]):
            raise ValueError("record has a damaged length")
        yield unframe(head + file.read(_HEAD.unpack(head)[0] + _SUM.size))


def _records_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{path}/records" if ":" in path else os.path.abspath(f"{path}/records"))


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Writes documents (doc_id, text; other columns are ignored) in ascending order of
    doc_id to files under ``path``/records, and the index to ``path``/index.

    ``path`` is a new folder that all machines share.  A document is its ids by the
    tokenizers file ``tokenizer`` and ``end_id``; a null text counts as empty.  Rows with
    equal doc_ids follow each other in the order of their texts, and rows without a doc_id
    come first.  An empty table gives an empty index."""
    rows = with_ranges(docs.select("doc_id", "text"), "doc_id", "part", ROWS_PER_FILE)
    parts = rows.agg(F.max("part")).first()[0] or 0
    rows = rows.repartition(parts + 1, "part").sortWithinPartitions("part", "doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, " \x01")
        store, folder = _records_folder(path)
        store.create_dir(folder, recursive=True)
        name, part, at, file = "", None, 0, None
        for batch in units.slices(batches):
            ids, offsets = encode_texts(words, batch.column("text"), end_id)
            index = []
            for i, (doc_id, own) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist())):
                if own != part:
                    if file:
                        file.close()
                    name, part, at = f"{own:08d}-{uuid.uuid4().hex}.records", own, 0
                    file = store.open_output_stream(f"{folder}/{name}")
                record = frame(doc_id, ids[offsets[i] : offsets[i + 1]])
                file.write(record)
                index.append((name, part, at, len(record), int(offsets[i + 1] - offsets[i])))
                at += len(record)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c) for c in zip(*index)]],
                schema=pa.schema(
                    [("doc_id", pa.int64()), ("file", pa.string()), ("part", pa.int64()), ("position", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64())]
                ),
            )
        if file:
            file.close()

    rows.mapInArrow(write, "doc_id long, file string, part long, position long, size long, n_tokens long").write.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Reads the records under ``path`` and checks them.  Returns per document: doc_id,
    start (ids of all documents before it), n_tokens and ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers)."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: a few thousand documents each.
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _records_folder(path)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows: list[tuple] = []
                with store.open_input_stream(f"{folder}/{name}", buffer_size=1 << 20) as file:
                    for doc_id, ids in records_of(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_shuffled(spark: SparkSession, path: str, seed: int = 0) -> DataFrame:
    """All documents under ``path`` (doc_id, ids) in a random order that ``seed`` decides.

    Only the index is shuffled; each task then fetches its records from their places."""
    order = F.xxhash64(F.lit(seed), "file", "position")
    index = spark.read.parquet(f"{path}/index").select("file", "position", "size", order.alias("order"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _records_folder(path)
        for batch in (b.slice(at, FETCHED_RECORDS) for b in batches for at in range(0, b.num_rows, FETCHED_RECORDS)):
            places = list(zip(*[batch.column(c).to_pylist() for c in ("file", "position", "size")]))
            found: list = [None] * len(places)
            # Each file is opened once for a batch and read forwards.
            by_place = sorted(range(len(places)), key=places.__getitem__)
            for name, group in groupby(by_place, lambda i: places[i][0]):
                with store.open_input_file(f"{folder}/{name}") as file:
                    for i in group:
                        file.seek(places[i][1])
                        found[i] = unframe(file.read(places[i][2]))
            ids, tokens = zip(*found)
            tokens = pa.array([t.astype(np.int64) for t in tokens], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), tokens], names=["doc_id", "ids"])

    return index.repartitionByRange("order").sortWithinPartitions("order").mapInArrow(fetch, "doc_id long, ids array<long>")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as records of the 49k lower-case vocabulary and reads them."""
    path = new_work_dir(spark, "token-records")
    write_records(documents_of(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_records(spark, path)
