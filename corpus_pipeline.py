"""Cleans a corpus and packs it into training sequences.

Each stage takes the documents that the stage before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xmlzones.llm import jaccard, packing, quality, secrets
from xmlzones.llm.tables import documents_of, saved


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row as doc_id, and the given doc_id as
    _given_id.  So what an operator says of a row reaches only that row, though ids may repeat
    or be null.

    The number is the row's place in its file, after that of the file, so it is the same in
    every read and needs no copy of the table.  Rows that aren't read from files are written
    first."""
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    try:
        placed = docs.withColumns(place)
    except AnalysisException:
        placed = saved(docs, "rows").withColumns(place)
    number = F.row_number().over(Window.orderBy("_file")).cast("long")
    files = saved(placed.select("_file").distinct().withColumn("_number", number), "files")  # one row a file
    key = F.shiftleft("_number", 40) + F.col("_row")
    return placed.join(F.broadcast(files), "_file").withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", key).drop("_file", "_number", "_row")


def with_given_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumn("doc_id", F.col("_given_id")).select(columns)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows``, numbered by :func:`with_row_keys`, but for those whose doc_id is in ``dropped``.

    Each task gets the dropped rows as bitmaps, with one bit for each row of a file.  So texts are
    neither shuffled nor sorted, however many rows are dropped."""
    bits = dropped.groupBy(F.bitmap_bucket_number("doc_id").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("_bits"))
    place = F.bitmap_bit_position("doc_id").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_dropped = F.getbit(byte, place % 8) == 1
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number("doc_id")).join(F.broadcast(bits), "_bucket", "left")
    return marked.where(~F.coalesce(is_dropped, F.lit(False))).drop("_bucket", "_bits")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = with_row_keys(docs)
    return with_given_ids(without(rows, quality.score_quality(rows).where("not kept")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    rows = with_row_keys(docs)
    groups = jaccard.jaccard_groups(rows, n=5, percent=80)
    linked = saved(groups.where("doc_id != component_id").select("doc_id", "component_id"), "linked")
    members = linked.union(linked.select(F.col("component_id").alias("doc_id"), "component_id").distinct())
    members = members.join(rows.select("doc_id", "_given_id"), "doc_id")
    first = members.groupBy("component_id").agg(F.min(F.struct("_given_id", "doc_id")).alias("first")).select("first.doc_id")
    others = members.select("doc_id").join(first, "doc_id", "left_anti")
    return with_given_ids(without(rows, others), docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced."""
    rows = with_row_keys(docs)
    return with_given_ids(secrets.redact(rows, secrets.find_secrets(rows).where("is_secret")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", remove_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next stage."""
    docs = documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
