"""What is wrong with a feed: documents that have left their declared schemas, and the
producers that send faulty or repeated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlzones.operators.documents import ERROR, FIELDS, is_blank, path_column_name
from xmlzones.operators.schemas import column_expr

MESSAGE_ID = ["topic", "partition", "offset"]


def schema_drift(parsed: DataFrame, declared: DataFrame, root: str = "root") -> DataFrame:
    """Where documents have left the schemas declared for their root element.

    ``parsed`` has messages (topic, partition, offset, timestamp) with their root tag, path
    map and error.  Returns one row per (schema_name, column) that documents carry but no
    version declares (status ``undeclared``), or that is declared but never carried
    (``unused``), with the number of messages that carry it and their first and last time.
    A column is carried where its text isn't blank.  Bad messages are left out, and a message
    that is stored twice counts once.

    Only the names of the columns that a message carries are shuffled, never its texts."""
    texts = F.filter(F.map_entries(FIELDS), lambda e: ~is_blank(e["value"]))
    names = F.array_distinct(F.transform(texts, lambda e: path_column_name(e["key"])))
    carried = (
        parsed.where(F.col(ERROR).isNull())
        .select(*MESSAGE_ID, "timestamp", F.col(root).alias("schema_name"), names.alias("columns"))
        .dropDuplicates(MESSAGE_ID)
        .select("schema_name", F.explode("columns").alias("column"), "timestamp")
        .groupBy("schema_name", "column")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
    known = declared.select("schema_name", column_expr(F.col("field_path")).alias("column")).distinct()
    known = known.withColumn("declared", F.lit(True))
    status = F.when(F.col("declared").isNull(), "undeclared").otherwise("unused")
    return (
        carried.join(known, ["schema_name", "column"], "full")
        .where("declared is null or messages is null")
        .select(
            "schema_name", "column", status.alias("status"), F.coalesce("messages", F.lit(0)).alias("messages"), "first_seen", "last_seen"
        )
    )


def faults_by_producer(messages: DataFrame, keys: list[str]) -> DataFrame:
    """How many of each producer's messages are faulty or repeat an earlier record.

    ``messages`` has topic, partition, offset, timestamp, key, ``missing`` (whether it has no
    value), ``valid_utf8``, the document's error and, for good ones, the record columns ``keys``.  Returns per message key (null for messages without one):
    messages, which is the sum of missing (no value), malformed, repeated (its record came
    before, from any producer) and fresh; and invalid_utf8.  A message that is stored twice counts
    once.

    A record's first message is found by a minimum that each task takes before the shuffle,
    so neither a busy producer nor a record sent very often gathers in one task."""
    distinct = messages.dropDuplicates(MESSAGE_ID)
    missing, good = F.col("missing"), F.col(ERROR).isNull()
    firsts = (
        distinct.where(~missing & good)
        .groupBy(*keys)
        .agg(F.min(F.struct("timestamp", "partition", "offset", "key")).alias("first"))
        .select("first.key", F.lit(1).alias("fresh"))
    )
    marks = {"messages": F.lit(True), "missing": missing, "malformed": ~missing & ~good, "invalid_utf8": ~missing & ~F.col("valid_utf8")}
    marked = distinct.select("key", *[F.when(mark, 1).otherwise(0).alias(name) for name, mark in marks.items()])
    sums = marked.unionByName(firsts, allowMissingColumns=True).groupBy("key").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (*marks, "fresh")]
    )
    repeated = F.col("messages") - F.col("missing") - F.col("malformed") - F.col("fresh")
    return sums.select("key", "messages", "missing", "malformed", repeated.alias("repeated"), "fresh", "invalid_utf8")
