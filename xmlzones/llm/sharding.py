"""Sharding by jump consistent hashing, in DataFrame functions.

A stable key and the number of shards decide a row's shard; there is no ring or table
of shards.  When a shard is added, only the rows that move into it change place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm.tables import documents_of, ranked, with_ranges


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key.

    The key seeds a sequence of random numbers.  Each says at which number of shards the
    key next moves; the last move within ``shards`` gives its place.  The fold below makes
    at most one move a step, and every move goes up, so ``shards`` steps reach the end.
    A null key is a key like any other."""
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def move(state: Column, step: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1  # 1 to 2**31
        jump = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / chance)).cast("long")
        moved = F.struct(state["next"].alias("at"), jump.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, move, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Puts documents (doc_id, text; other columns are ignored) into shards by doc_id.

    Returns per row: doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law
    (always ``key``), shard, slot (the row's place in its shard, gapless from 0, in
    about ascending order of doc_id) and grown_shard (its shard if there were one more).
    A null text counts as empty.  Rows with one doc_id, null included, share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_hash(F.col("doc_id"), shards).alias("shard"),
        jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    cut = with_ranges(rows, "doc_id", "_range")
    return ranked(cut, ["shard"], ["doc_id", "text_crc32", "size"], "slot", "_range").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Writes all columns of ``docs`` as Parquet under ``path``/shard=N, replacing nothing."""
    docs.withColumn("shard", jump_hash(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)


def jump_hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards."""
    return shard_documents(documents_of(spark, folder), 16)
