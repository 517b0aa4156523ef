"""Publishing: table rows -> XML documents -> keyless messages on a topic.

Documents that hold a character XML 1.0 forbids are never published; they go to
a reject table instead.  Encoding is built-in string work, so checking for rejects
costs no second parse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlzones.operators.encode import with_encoded_rows
from xmlzones.sources.topics import start_message_stream, to_messages, write_messages

DEFAULT_TOPIC = "catalog-books-out"


def publish_documents(
    docs: DataFrame,
    text: str,
    topic: str,
    location: str,
    *,
    transport: str = "files",
    timestamp: str | Column | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> None:
    """Publish one keyless message per row, the UTF-8 bytes of ``text`` exactly as
    stored (null stays null).  Documents are not checked.  Raises if the write
    fails."""
    write_messages(
        to_messages(docs, topic, value=text, timestamp=timestamp),
        location,
        transport=transport,
        kafka_options=kafka_options,
    )


def publish_encoded(
    rows: DataFrame,
    xml: Column,
    topic: str,
    location: str,
    reject_location: str,
    reject_columns: list[str],
    *,
    transport: str = "files",
    timestamp: str | Column | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> None:
    """Publish encoded documents; rows whose document is null (a forbidden
    character) are written to ``reject_location`` instead."""
    encoded = rows.withColumn("__xml", xml)
    (
        encoded.where(F.col("__xml").isNull())
        .select(*[f"`{c}`" for c in reject_columns], F.lit("character not allowed in XML 1.0").alias("reason"))
        .write.mode("append")
        .parquet(reject_location)
    )
    good = encoded.where(F.col("__xml").isNotNull())
    publish_documents(good, "__xml", topic, location, transport=transport, timestamp=timestamp, kafka_options=kafka_options)


def publish_table(
    rows: DataFrame, root: str, topic: str, location: str, reject_location: str, *, transport: str = "files"
) -> None:
    """Publish any table: one message per row, a ``<root>`` document with an element for
    each non-null column.  Rows that hold a character XML 1.0 forbids are written to
    ``reject_location`` instead."""
    encoded = with_encoded_rows(rows, root, out="__document")
    publish_encoded(encoded, F.col("__document"), topic, location, reject_location, rows.columns, transport=transport)


def start_document_stream(
    docs: DataFrame,
    text: str,
    topic: str,
    location: str,
    checkpoint_location: str,
    *,
    transport: str = "files",
    trigger_seconds: int = 10,
    kafka_options: Mapping[str, str] | None = None,
):
    """Publish a stream of documents on a processing-time trigger (10 s by
    default).  The checkpoint records what was published; a restart resumes
    after the last committed micro-batch."""
    return start_message_stream(
        to_messages(docs, topic, value=text),
        location,
        checkpoint_location,
        transport=transport,
        trigger_seconds=trigger_seconds,
        kafka_options=kafka_options,
    )
