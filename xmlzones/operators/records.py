"""Row-wise record steps: decode, stamp, partition, trim.

Each is one projection of built-in expressions, works on batch and streaming
DataFrames alike, and keeps every other column as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlzones.functions.columns import trim_spaces, utc_parts, utf8_text, utf8_valid

PROCESSING_TIME = "processing_time"


def decode_payload(df: DataFrame, value: str = "value", text: str = "text", valid: str | None = "valid_utf8") -> DataFrame:
    """Add ``text``, the payload decoded as UTF-8 (U+FFFD for each ill-formed
    byte run, null for a null payload), and optionally ``valid``, whether the
    payload was valid UTF-8.  Decoding never fails."""
    cols = {text: utf8_text(value)}
    if valid:
        cols[valid] = utf8_valid(value)
    return df.withColumns(cols)


def stamp_processing_time(df: DataFrame, clock: Column | None = None, column: str = PROCESSING_TIME) -> DataFrame:
    """Add ``processing_time`` from ``clock`` only when the column is absent.

    The clock defaults to the query's current time; pass a column (such as the
    message timestamp) to make runs reproducible."""
    if column in df.columns:
        return df
    return df.withColumn(column, (clock if clock is not None else F.current_timestamp()).cast("timestamp"))


def with_hour_partitions(df: DataFrame, time_column: str = PROCESSING_TIME) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``hour``: the UTC calendar parts of
    ``time_column``, the raw zone's partition values."""
    return df.withColumns(utc_parts(time_column))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from every top-level string
    column, in one projection.  Names, order, other types and nested strings are
    unchanged."""
    return df.select(
        *[
            trim_spaces(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def stamp_run_date(df: DataFrame, run_date: dt.date | str, column: str = "date_partition") -> DataFrame:
    """Add the run's date as ``date_partition``.  The date is resolved once, by
    the caller, so reruns of one run date agree."""
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return df.withColumn(column, F.lit(day))


def topic_load(messages: DataFrame) -> DataFrame:
    """Messages per topic partition, with the partition's busiest producer key
    and its share.

    Counts are taken per (topic, partition, key) first, with a partial aggregate
    in each task, so a hot key adds one row per task to the shuffle; the busiest
    key per partition then comes from ``max_by`` over those counts."""
    per_key = messages.groupBy("topic", "partition", F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return (
        per_key.groupBy("topic", "partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.count(F.lit(1)).alias("keys"),
            F.max_by("key", F.struct("messages", F.coalesce("key", F.lit("")))).alias("top_key"),
            F.max("messages").alias("top_key_messages"),
        )
        .withColumn("top_key_share", F.col("top_key_messages") / F.col("messages"))
    )
