"""Ready-made jobs over the catalog feed's tables.

Each job takes a session and the folder that holds the feed's Parquet tables
(``topic_messages``, ``book_catalog``, ``outbound_xml``, ``raw_book_records``,
``declared_schemas``, ``promote_requests``) and returns a DataFrame.  Jobs that
write (topics, zones, checkpoints, quarantine tables) do so in a new folder under
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlzones.functions.columns import utc_date, utf8_text, utf8_valid
from xmlzones.operators import books, dedup, documents, encode, faults, records, schemas
from xmlzones.plans import promote as promotion
from xmlzones.plans.publish import DEFAULT_TOPIC, publish_documents, publish_encoded, publish_table, start_document_stream
from xmlzones.plans.replay import replay_corrections
from xmlzones.session import new_work_dir
from xmlzones.sources import topics, zones
from xmlzones.streaming import ingest

BOOKS_TOPIC = "catalog-books"
MEDIA_TOPIC = "catalog-media"
REPLAY_TOPIC = "catalog-books-replay"
DEFAULT_RUN_DATE = dt.date(2026, 3, 5)
BOOK_KEYS = ["title", "author_fname", "author_lname"]
RAW_RECORD_KEYS = ["id", "title", "author_fname", "author_lname", "isbn", "edition"]
HOUR_COLUMNS = ["year", "month", "day", "hour"]


def table_path(data_dir: str, name: str) -> str:
    """Where the feed keeps a table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the feed's tables."""
    return spark.read.parquet(table_path(data_dir, name))


def parallelism(spark: SparkSession) -> int:
    """The cores the session can run tasks on."""
    return spark.sparkContext.defaultParallelism


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """outbound_xml spread over every core before the per-document parse."""
    return topics.spread_rows(read_table(spark, data_dir, "outbound_xml"), parallelism(spark))


def declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared record schemas."""
    return read_table(spark, data_dir, "declared_schemas")


def declared_version(spark: SparkSession, data_dir: str, name: str, version: int) -> list[schemas.DeclaredField]:
    """The fields of one declared schema version, in ordinal order."""
    return schemas.declared_fields(declared(spark, data_dir), name, version)


def messages(
    spark: SparkSession, data_dir: str, topic: str | None = None, streaming: bool = False, parse: bool = True
) -> DataFrame:
    """The feed's topic records; when they will be parsed, read on every core."""
    return topics.read_topic(
        spark,
        table_path(data_dir, "topic_messages"),
        topic,
        streaming=streaming,
        min_partitions=parallelism(spark) if parse else None,
    )


def _book_records(spark: SparkSession, data_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """Well-formed catalog-books messages (or those of ``feed``) flattened to book v1,
    with the message columns kept (batch)."""
    fields = declared_version(spark, data_dir, "book", 1)
    feed = messages(spark, data_dir, BOOKS_TOPIC) if feed is None else feed
    parsed = ingest.parse_messages(feed, clock=F.col("timestamp"))
    return documents.project_declared(
        parsed.where(F.col(documents.ERROR).isNull()),
        fields,
        keep=["topic", "partition", "offset", "timestamp", "processing_time"],
    )


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table under the checkpoint folder and read it back.

    Used where a plan would otherwise reach the same parse from two branches (a
    join of records with their own aggregate): the documents are parsed once and
    the lineage is cut, so a lost executor does not re-parse them."""
    path = f"{new_work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Schemas and validation


def schema_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns the raw zone lacks, per schema version."""
    raw = read_table(spark, data_dir, "raw_book_records")
    return schemas.missing_columns(spark, raw.schema, declared(spark, data_dir))


def schema_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone columns a schema version does not declare (warned about, kept)."""
    raw = read_table(spark, data_dir, "raw_book_records")
    return schemas.extra_columns(spark, raw.schema, declared(spark, data_dir))


def schema_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns present in the raw zone with another type."""
    raw = read_table(spark, data_dir, "raw_book_records")
    return schemas.type_mismatches(spark, raw.schema, declared(spark, data_dir))


def schema_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column comparison of the raw zone with every schema version."""
    raw = read_table(spark, data_dir, "raw_book_records")
    return schemas.validation_report(spark, raw.schema, declared(spark, data_dir))


def declared_schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared nested schemas flattened to the stored column names and types."""
    return schemas.declared_columns(declared(spark, data_dir))


def declared_schema_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared fields that collide, use reserved names or need quoting."""
    return schemas.declared_schema_problems(declared(spark, data_dir))


# ---------------------------------------------------------------------------
# Messages: decode, stamp, partition


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's payload as UTF-8 text, flagging invalid UTF-8."""
    return records.decode_payload(messages(spark, data_dir, parse=False)).select(
        "topic", "partition", "offset", "text", "valid_utf8"
    )


def invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload is missing or not valid UTF-8, once per message."""
    msgs = records.decode_payload(messages(spark, data_dir, parse=False))
    problem = F.when(F.col("value").isNull(), F.lit("null")).when(~F.col("valid_utf8"), F.lit("invalid_utf8"))
    return (
        msgs.select("topic", "partition", "offset", "timestamp", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .dropDuplicates(["topic", "partition", "offset"])
    )


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """catalog-books messages an ingest would quarantine: null or not well-formed."""
    parsed = documents.with_document_error(messages(spark, data_dir, BOOKS_TOPIC), utf8_text("value"))
    return (
        parsed.where(F.col(documents.ERROR).isNotNull())
        .select("topic", "partition", "offset", "timestamp", "value", F.col(documents.ERROR).alias("error"))
        .dropDuplicates(["topic", "partition", "offset"])
    )


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with processing_time added, the clock being each message's timestamp."""
    return records.stamp_processing_time(messages(spark, data_dir, parse=False), clock=F.col("timestamp"))


def hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month, day and hour of each message's processing time."""
    stamped = records.stamp_processing_time(messages(spark, data_dir, parse=False), clock=F.col("timestamp"))
    return records.with_hour_partitions(stamped).select(
        "topic", "partition", "offset", "processing_time", *HOUR_COLUMNS
    )


def topic_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic partition and the share of its busiest producer key
    (null keys count as one key), to spot hot partitions before sizing a stream."""
    return records.topic_load(messages(spark, data_dir, parse=False))


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to catalog-books from the earliest offset, as a stream; the
    records land in a Parquet sink and are read back."""
    work = new_work_dir(spark, "read-topic")
    stream = messages(spark, data_dir, BOOKS_TOPIC, streaming=True, parse=False)
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(topics.MESSAGE_SCHEMA).parquet(f"{work}/records")


def read_topic_from_offsets(spark: SparkSession, data_dir: str, start_offset: int = 20) -> DataFrame:
    """catalog-books read from offset ``start_offset`` (inclusive) in every partition."""
    return topics.read_topic(
        spark, table_path(data_dir, "topic_messages"), BOOKS_TOPIC, starting_offsets=start_offset
    )


# ---------------------------------------------------------------------------
# Documents: parse, flatten, normalise, quarantine


def xml_path_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outbound document as a map from element path to element text."""
    docs = read_documents(spark, data_dir)
    return documents.with_path_map(docs, "xml_content").select("doc_id", documents.FIELDS)


def xml_path_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outbound document's paths and texts in long form."""
    docs = read_documents(spark, data_dir)
    return documents.path_pairs(documents.with_path_map(docs.select("doc_id", "xml_content"), "xml_content"), ["doc_id"])


def discover_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element paths with non-blank text somewhere in outbound_xml."""
    docs = read_documents(spark, data_dir).select("xml_content")
    return documents.discover_paths(documents.with_path_map(docs, "xml_content"))


def flatten_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """outbound_xml as one string column per discovered path."""
    docs = read_documents(spark, data_dir)
    return documents.flatten_inferred(
        spark, docs, "xml_content", ["doc_id", "created_at"], new_work_dir(spark, "flatten-inferred")
    )


def flatten_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """outbound_xml flattened to the columns of book v2."""
    fields = declared_version(spark, data_dir, "book", 2)
    docs = documents.with_path_map(read_documents(spark, data_dir), "xml_content")
    return documents.project_declared(docs, fields, keep=["doc_id", "created_at"])


def normalize_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outbound document re-serialised in normal form, when well-formed."""
    docs = read_documents(spark, data_dir).select("doc_id", "xml_content")
    return documents.with_normal_form(docs, "xml_content").select("doc_id", "xml", "well_formed")


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """catalog-books messages decoded and normalised as a stream."""
    work = new_work_dir(spark, "normalize-payloads")
    stream = messages(spark, data_dir, BOOKS_TOPIC, streaming=True)
    out = documents.with_normal_form(stream, utf8_text("value")).select(
        "topic", "partition", "offset", "xml", "well_formed"
    )
    q = (
        out.writeStream.format("parquet")
        .option("path", f"{work}/normalized")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/normalized")


def quarantine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """outbound_xml rows that are null or not well-formed, set aside in a
    quarantine table; good rows are written on unchanged."""
    work = new_work_dir(spark, "quarantine-documents")
    docs = read_documents(spark, data_dir)
    checked_path = f"{work}/checked"
    documents.with_document_error(docs, "xml_content").write.parquet(checked_path)
    good, bad = documents.split_documents(spark.read.parquet(checked_path))
    good.write.parquet(f"{work}/good")
    bad.select("doc_id", "xml_content", "error").write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of each outbound document with its attributes and texts, from which
    the document can be rebuilt."""
    return documents.shred(read_documents(spark, data_dir), "doc_id", "xml_content")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the feed's documents that no schema version declares, and declared fields
    that no document carries."""
    parsed = documents.with_path_map(messages(spark, data_dir), utf8_text("value"), root="root")
    return faults.schema_drift(parsed, declared(spark, data_dir))


def producer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, malformed, repeated and fresh catalog-books messages of each producer."""
    parsed = documents.with_path_map(messages(spark, data_dir, BOOKS_TOPIC), utf8_text("value"))
    kept = [*faults.MESSAGE_ID, "timestamp", "key", F.isnull("value").alias("missing"), utf8_valid("value").alias("valid_utf8")]
    fields = declared_version(spark, data_dir, "book", 1)
    flat = documents.project_declared(parsed, fields, keep=[*kept, documents.ERROR])
    return faults.faults_by_producer(_written(spark, flat, "producer-faults"), BOOK_KEYS)


def encode_catalog_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact XML book document per book_catalog row."""
    catalog = read_table(spark, data_dir, "book_catalog")
    return encode.with_encoded_rows(catalog, "book").select("book_id", "xml")


def encode_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone rows as nested XML book documents following book v2."""
    raw = read_table(spark, data_dir, "raw_book_records")
    fields = declared_version(spark, data_dir, "book", 2)
    return raw.select("processing_time", encode.encode_declared(raw, "book", fields).alias("xml"))


def catalog_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """book_catalog encoded as XML and flattened back into typed columns."""
    catalog = topics.spread_rows(read_table(spark, data_dir, "book_catalog"), parallelism(spark))
    encoded = encode.with_encoded_rows(catalog, "book").select("xml").where(F.col("xml").isNotNull())
    m = F.col(documents.FIELDS)
    flat = documents.with_path_map(encoded, "xml")
    return flat.select(
        m["book_id"].cast("bigint").alias("book_id"),
        m["title"].alias("title"),
        m["author_fname"].alias("author_fname"),
        m["author_lname"].alias("author_lname"),
        m["isbn"].alias("isbn"),
        m["list_price"].cast("double").alias("list_price"),
        m["currency"].alias("currency"),
        m["published"].cast("date").alias("published"),
        F.to_timestamp(m["updated_at"], "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX").alias("updated_at"),
    )


# ---------------------------------------------------------------------------
# De-duplication


def dedup_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone rows equal in every record field collapsed to the first arrival."""
    raw = read_table(spark, data_dir, "raw_book_records")
    return dedup.first_arrivals(raw, RAW_RECORD_KEYS).select(*RAW_RECORD_KEYS, "processing_time", *HOUR_COLUMNS)


def clean_records_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean book records per hour: first arrivals of each untrimmed record,
    then trimmed, with their partition values."""
    first = dedup.first_arrivals(_book_records(spark, data_dir), BOOK_KEYS)
    return records.trim_strings(first.withColumn("date_partition", utc_date("processing_time"))).select(
        *BOOK_KEYS, "processing_time", *HOUR_COLUMNS, "date_partition"
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """catalog-books messages that repeat the record of an earlier message."""
    recs = _book_records(spark, data_dir).select("topic", "partition", "offset", "timestamp", *BOOK_KEYS)
    return dedup.redeliveries(_written(spark, recs, "redelivered"), BOOK_KEYS)


def dedup_state_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct book records per UTC hour of message time."""
    return dedup.distinct_per_hour_estimate(_book_records(spark, data_dir), BOOK_KEYS, "timestamp")


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book records a one-hour watermark on processing time drops as late,
    taking each partition's offset order as arrival order."""
    recs = _book_records(spark, data_dir).select("topic", "partition", "offset", "processing_time", *BOOK_KEYS)
    recs = _written(spark, recs, "late-messages").dropDuplicates(["topic", "partition", "offset"])
    return dedup.behind_watermark(recs).select(
        "topic", "partition", "offset", "processing_time", "watermark", *BOOK_KEYS
    )


# ---------------------------------------------------------------------------
# Streaming ingest


def _stream_opener(spark: SparkSession, location: str, topic: str):
    """A function that opens the topic as a new stream, read on every core."""
    return lambda: topics.read_topic(spark, location, topic, streaming=True, min_partitions=parallelism(spark))


def _ingest(
    spark: SparkSession,
    data_dir: str,
    purpose: str,
    *,
    schema_version: int | None = 1,
    quarantine: bool = True,
    work: str | None = None,
    **options,
):
    work = work or new_work_dir(spark, purpose)
    fields = None if schema_version is None else declared_version(spark, data_dir, "book", schema_version)
    run = ingest.run_ingest(
        _stream_opener(spark, table_path(data_dir, "topic_messages"), BOOKS_TOPIC),
        f"{work}/raw_zone",
        f"{work}/checkpoint",
        fields,
        clock=F.col("timestamp"),
        quarantine=f"{work}/quarantine" if quarantine else None,
        state_partitions=parallelism(spark),
        combine=True,
        **options,
    )
    return work, run


def ingest_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict streaming ingest of catalog-books: a null or malformed message fails
    the run with :class:`MalformedMessageError`."""
    work, _ = _ingest(spark, data_dir, "ingest-strict", quarantine=False)
    return zones.read_zone(spark, f"{work}/raw_zone")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of catalog-books with bad messages quarantined."""
    work, _ = _ingest(spark, data_dir, "ingest")
    return zones.read_zone(spark, f"{work}/raw_zone")


def ingest_raw_zone_forever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest that drops repeated records for all time."""
    work, _ = _ingest(spark, data_dir, "ingest-forever", dedup="forever")
    return zones.read_zone(spark, f"{work}/raw_zone")


def dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming de-duplication of book records within a one-hour watermark."""
    work, _ = _ingest(spark, data_dir, "ingest-watermark", dedup="watermark")
    return zones.read_zone(spark, f"{work}/raw_zone")


def raw_zone_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good book records appended to the hourly raw zone, no de-duplication."""
    work, _ = _ingest(spark, data_dir, "raw-zone-sink", dedup="none")
    return zones.read_zone(spark, f"{work}/raw_zone")


def ingest_path_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemaless streaming ingest: each document stored as its path map."""
    work, _ = _ingest(spark, data_dir, "ingest-maps", schema_version=None)
    return zones.read_zone(spark, f"{work}/raw_zone")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that join the raw zone when quarantined messages are replayed from their
    corrected documents: only those that the zone did not hold yet."""
    work = new_work_dir(spark, "quarantine-replay")
    additions = f"{work}/additions"
    _ingest(spark, data_dir, "", work=work, additions=additions)
    new = replay_corrections(
        spark,
        read_table(spark, data_dir, "corrected_messages"),
        f"{work}/quarantine",
        f"{work}/raw_zone",
        additions,
        f"{work}/still_bad",
        declared_version(spark, data_dir, "book", 1),
    )
    _ingest(spark, data_dir, "", work=work, additions=additions)
    zone = zones.read_zone(spark, f"{work}/raw_zone")
    return zone.alias("z").join(new.alias("n"), dedup.same_record("z", "n", BOOK_KEYS), "left_semi")


def ingest_media_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of catalog-media into a zone of its own: magazines and audiobooks
    each by their declared schema, all other messages quarantined."""
    work = new_work_dir(spark, "ingest-media")
    ingest.run_ingest(
        _stream_opener(spark, table_path(data_dir, "topic_messages"), MEDIA_TOPIC),
        f"{work}/raw_zone",
        f"{work}/checkpoint",
        {name: declared_version(spark, data_dir, name, 1) for name in ("magazine", "audiobook")},
        type_column="media_type",
        clock=F.col("timestamp"),
        quarantine=f"{work}/quarantine",
        state_partitions=parallelism(spark),
    )
    return zones.read_zone(spark, f"{work}/raw_zone")


def raw_zone_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows per hour folder of the raw zone after a streaming ingest of
    catalog-books: where a large batch left many small files to compact."""
    work, _ = _ingest(spark, data_dir, "raw-zone-files")
    return zones.files_per_partition(spark, f"{work}/raw_zone", HOUR_COLUMNS)


def ingest_bounded_batches(spark: SparkSession, data_dir: str, max_messages: int = 50_000) -> DataFrame:
    """Files and rows per hour folder after an ingest of catalog-books whose
    micro-batches take at most ``max_messages`` messages, to choose a batch size.
    Hours with good messages whose records all landed elsewhere have none.

    The topic is laid out by time in files of at most that many messages, and each
    micro-batch takes one.  So a batch writes to few hour folders, as it does when a live
    feed is read."""
    work = new_work_dir(spark, "bounded-batches")
    feed = messages(spark, data_dir, BOOKS_TOPIC, parse=False)
    topics.write_by_time(feed, f"{work}/topic", max_messages)
    ingest.run_ingest(
        lambda: topics.read_topic(
            spark, f"{work}/topic", BOOKS_TOPIC, streaming=True, max_files_per_trigger=1, min_partitions=parallelism(spark)
        ),
        f"{work}/raw_zone",
        f"{work}/checkpoint",
        declared_version(spark, data_dir, "book", 1),
        dedup="forever",
        clock=F.col("timestamp"),
        quarantine=f"{work}/quarantine",
        state_partitions=parallelism(spark),
    )
    landed = zones.files_per_partition(spark, f"{work}/raw_zone", HOUR_COLUMNS)
    landed = _written(spark, landed.select(*HOUR_COLUMNS, F.col("files").cast("long"), "rows"), "landed")
    # An hour with records has good messages, so only messages of other hours are parsed again.
    timed = records.with_hour_partitions(feed, "timestamp").alias("m")
    others = timed.join(F.broadcast(landed.alias("h")), dedup.same_record("m", "h", HOUR_COLUMNS), "left_anti")
    others = _book_records(spark, data_dir, others.select(*topics.MESSAGE_COLUMNS))
    empty = records.with_hour_partitions(others).select(*HOUR_COLUMNS).distinct()
    return landed.unionByName(empty.withColumns({"files": F.lit(0).cast("long"), "rows": F.lit(0).cast("long")}))


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stopped and restarted on the same checkpoint and zone.  The
    restart must read nothing again; the job raises if it does."""
    work = new_work_dir(spark, "ingest-restart")
    fields = declared_version(spark, data_dir, "book", 1)
    opener = _stream_opener(spark, table_path(data_dir, "topic_messages"), BOOKS_TOPIC)
    runs = [
        ingest.run_ingest(
            opener,
            f"{work}/raw_zone",
            f"{work}/checkpoint",
            fields,
            clock=F.col("timestamp"),
            quarantine=f"{work}/quarantine",
            state_partitions=parallelism(spark),
        )
        for _ in range(2)
    ]
    if runs[1].rows_read():
        raise RuntimeError(f"the restarted ingest read {runs[1].rows_read()} rows again")
    return zones.read_zone(spark, f"{work}/raw_zone")


def flatten_media_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog-media stream flattened to the declared magazine schema."""
    work = new_work_dir(spark, "media-declared")
    fields = declared_version(spark, data_dir, "magazine", 1)
    stream = messages(spark, data_dir, MEDIA_TOPIC, streaming=True)
    parsed = ingest.parse_messages(stream, clock=F.col("timestamp"))
    out = documents.project_declared(parsed, fields, keep=["processing_time"]).select(
        *[f.column for f in fields], "processing_time"
    )
    q = (
        out.writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/records")


def ingest_batch_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest of catalog-media with one column per discovered path, first
    arrivals only, written to an hourly raw zone."""
    work = new_work_dir(spark, "ingest-inferred")
    msgs = records.stamp_processing_time(messages(spark, data_dir, MEDIA_TOPIC), clock=F.col("timestamp"))
    decoded = msgs.select("processing_time", utf8_text("value").alias("text"))
    wide = documents.flatten_inferred(
        spark, decoded, "text", ["processing_time"], work, well_formed_only=True, storable=True, reserved=HOUR_COLUMNS
    )
    columns = [c for c in wide.columns if c != "processing_time"]
    first = dedup.first_arrivals(wide, columns)
    first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR_COLUMNS).parquet(
        f"{work}/raw_zone"
    )
    return zones.read_zone(spark, f"{work}/raw_zone").select(*columns, "processing_time", *HOUR_COLUMNS)


# ---------------------------------------------------------------------------
# Publishing


def _read_back(spark: SparkSession, location: str) -> DataFrame:
    """A topic folder's messages as the producer sent them: key, value, topic."""
    return spark.read.schema(topics.MESSAGE_SCHEMA).parquet(location).select("key", "value", "topic")


def publish_documents_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every outbound_xml document published as one keyless message."""
    location = f"{new_work_dir(spark, 'publish-documents')}/topic"
    publish_documents(read_table(spark, data_dir, "outbound_xml"), "xml_content", topic, location)
    return _read_back(spark, location)


def publish_documents_stream(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """outbound_xml published as a stream on a 10-second trigger, then restarted
    on its checkpoint, which must publish nothing new (the job raises if it does)."""
    work = new_work_dir(spark, "publish-stream")
    source = table_path(data_dir, "outbound_xml")
    schema = read_table(spark, data_dir, "outbound_xml").schema
    published = []
    for _ in range(2):
        docs = spark.readStream.schema(schema).parquet(topics._file_glob(source))
        q = start_document_stream(docs, "xml_content", topic, f"{work}/topic", f"{work}/checkpoint")
        try:
            q.processAllAvailable()
        finally:
            q.stop()
        published.append(sum(int(p.get("numInputRows", 0)) for p in q.recentProgress))
    if published[1]:
        raise RuntimeError(f"the restarted publisher sent {published[1]} documents again")
    return _read_back(spark, f"{work}/topic")


def publish_catalog(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """book_catalog encoded and published; rows XML cannot hold are rejected."""
    work = new_work_dir(spark, "publish-catalog")
    catalog = read_table(spark, data_dir, "book_catalog")
    encoded = encode.with_encoded_rows(catalog, "book", out="__document")
    publish_encoded(encoded, F.col("__document"), topic, f"{work}/topic", f"{work}/rejects", ["book_id"])
    return _read_back(spark, f"{work}/topic")


def publish_table_job(
    spark: SparkSession, data_dir: str, table: str = "documents", root: str = "document", topic: str = "documents-out"
) -> DataFrame:
    """Any table's rows encoded and published in one run; rejects set aside."""
    work = new_work_dir(spark, "publish-table")
    publish_table(read_table(spark, data_dir, table), root, topic, f"{work}/topic", f"{work}/rejects")
    return _read_back(spark, f"{work}/topic")


def publish_raw_records(spark: SparkSession, data_dir: str, topic: str = REPLAY_TOPIC) -> DataFrame:
    """Raw-zone rows published back as book v2 documents; rejects set aside."""
    work = new_work_dir(spark, "publish-raw")
    raw = read_table(spark, data_dir, "raw_book_records")
    fields = declared_version(spark, data_dir, "book", 2)
    publish_encoded(
        raw,
        encode.encode_declared(raw, "book", fields),
        topic,
        f"{work}/topic",
        f"{work}/rejects",
        RAW_RECORD_KEYS + ["processing_time"],
    )
    return _read_back(spark, f"{work}/topic")


def message_roundtrip(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """outbound_xml published, read back as a stream and decoded."""
    work = new_work_dir(spark, "message-roundtrip")
    publish_documents(read_table(spark, data_dir, "outbound_xml"), "xml_content", topic, f"{work}/topic")
    stream = topics.read_topic(spark, f"{work}/topic", topic, streaming=True)
    q = (
        records.decode_payload(stream, valid=None)
        .select("text")
        .writeStream.format("parquet")
        .option("path", f"{work}/decoded")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/decoded")


# ---------------------------------------------------------------------------
# Promotion


def _book_v1(spark: SparkSession, data_dir: str):
    """The flat struct of book version 1, the schema promotions check against."""
    return schemas.flat_struct(declared_version(spark, data_dir, "book", 1))


def scan_raw_day(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """All hours of one day of the raw zone, read from its root."""
    return zones.scan_day(spark, table_path(data_dir, "raw_book_records"), run_date)


def stamp_run_date(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One day of raw rows with the run date as date_partition."""
    return records.stamp_run_date(scan_raw_day(spark, data_dir, run_date), run_date)


def trim_record_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone with spaces trimmed from every string column."""
    return records.trim_strings(read_table(spark, data_dir, "raw_book_records"))


def _promoted(spark: SparkSession, data_dir: str, zone: str, run_date: dt.date, expected: T.StructType | None) -> DataFrame:
    """One day promoted into a new zone; no rows if the day has none."""
    raw = table_path(data_dir, "raw_book_records")
    if promotion.promote_day(spark, raw, zone, run_date, expected).rows:
        return promotion.read_processed_date(spark, zone, run_date)
    return promotion.prepare_promotion(zones.read_zone(spark, raw), [run_date], expected)


def promote_day(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One day validated against book v1, trimmed and written to the processed zone."""
    zone = f"{new_work_dir(spark, 'promote-day')}/processed"
    return _promoted(spark, data_dir, zone, run_date, _book_v1(spark, data_dir))


def promote_untyped(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One day promoted with no declared schema: trimming and the date stamp only."""
    zone = f"{new_work_dir(spark, 'promote-untyped')}/processed"
    return _promoted(spark, data_dir, zone, run_date, None)


def promote_rerun(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One day promoted twice into a zone holding other dates; the day's rows are
    those of a single run."""
    zone = f"{new_work_dir(spark, 'promote-rerun')}/processed"
    raw = table_path(data_dir, "raw_book_records")
    schema = _book_v1(spark, data_dir)
    neighbours = [run_date - dt.timedelta(days=1), run_date + dt.timedelta(days=1)]
    promotion.promote(spark, raw, zone, neighbours, schema)
    first = promotion.promote_day(spark, raw, zone, run_date, schema)
    second = promotion.promote_day(spark, raw, zone, run_date, schema)
    if first.rows != second.rows:
        raise RuntimeError(f"rerun wrote {second.rows} rows, first run {first.rows}")
    return promotion.read_processed_date(spark, zone, run_date)


def promote_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every promotion request replayed in order; the processed zone afterwards.
    The per-request reports are stored beside the zone."""
    work = new_work_dir(spark, "promote-backfill")
    reports = promotion.replay_requests(
        spark,
        table_path(data_dir, "raw_book_records"),
        f"{work}/processed",
        read_table(spark, data_dir, "promote_requests"),
        _book_v1(spark, data_dir),
    )
    promotion.reports_frame(spark, reports).write.parquet(f"{work}/reports")
    return zones.read_zone(spark, f"{work}/processed")


def promote_schema_gate(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Each declared book version tried as the promotion's schema."""
    decl = declared(spark, data_dir)
    versions = [r.version for r in decl.where("schema_name = 'book'").select("version").distinct().orderBy("version").collect()]
    candidates = [("book", v, schemas.flat_struct(schemas.declared_fields(decl, "book", v))) for v in versions]
    results = promotion.schema_gate(
        spark, table_path(data_dir, "raw_book_records"), new_work_dir(spark, "schema-gate"), run_date, candidates
    )
    return spark.createDataFrame(results, "schema_name string, version int, outcome string, rows_written bigint")


def compact_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of 2026-03-01..14 promoted with at most eight files per date;
    files and rows per date."""
    zone = f"{new_work_dir(spark, 'compact')}/processed"
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(14)]
    promotion.promote(spark, table_path(data_dir, "raw_book_records"), zone, days, _book_v1(spark, data_dir))
    return zones.files_per_partition(spark, zone)


def unpromoted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone dates no promotion request covers, with their row counts."""
    return promotion.unpromoted_days(
        read_table(spark, data_dir, "raw_book_records"), read_table(spark, data_dir, "promote_requests")
    )


def expirable_raw_days(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 15), keep_days: int = 7
) -> DataFrame:
    """Each day of the raw zone: past its retention and safe to delete, past it but not
    fully promoted, or to be kept.  Nothing is deleted."""
    return promotion.expirable_days(
        read_table(spark, data_dir, "raw_book_records"), read_table(spark, data_dir, "promote_requests"), as_of, keep_days
    )


def missed_by_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that arrived after the last promotion of their day."""
    return promotion.missed_by_promotion(
        read_table(spark, data_dir, "raw_book_records"), read_table(spark, data_dir, "promote_requests")
    )


def promote_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days promoted again because they had none or too few rows in the processed zone
    that the promotion requests left, with their rows before and after."""
    zone = f"{new_work_dir(spark, 'promote-stale')}/processed"
    raw, schema = table_path(data_dir, "raw_book_records"), _book_v1(spark, data_dir)
    promotion.promote_as_requested(spark, raw, zone, read_table(spark, data_dir, "promote_requests"), schema)
    return promotion.promote_stale(spark, raw, zone, schema)


def current_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest record of each book in the raw zone."""
    return books.current_records(read_table(spark, data_dir, "raw_book_records"), RAW_RECORD_KEYS)


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each book's record, with the time span in which it was current."""
    return books.record_history(read_table(spark, data_dir, "raw_book_records"), RAW_RECORD_KEYS[1:])


def promote_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day promoted with book v5, rows without a required value set aside; rows
    written and rejected for each date."""
    work = new_work_dir(spark, "promote-required")
    fields = declared_version(spark, data_dir, "book", 5)
    raw = table_path(data_dir, "raw_book_records")
    return promotion.promote_complete(spark, raw, f"{work}/processed", f"{work}/rejects", fields)


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog books that the feed failed to deliver."""
    return books.undelivered_books(read_table(spark, data_dir, "book_catalog"), read_table(spark, data_dir, "raw_book_records"))


def zones_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog published as XML, ingested into the raw zone, every day promoted."""
    work = new_work_dir(spark, "end-to-end")
    catalog = read_table(spark, data_dir, "book_catalog")
    publish_encoded(
        encode.with_encoded_rows(catalog, "book", out="__document"),
        F.col("__document"),
        BOOKS_TOPIC,
        f"{work}/topic",
        f"{work}/rejects",
        ["book_id"],
        timestamp="updated_at",
    )
    fields = declared_version(spark, data_dir, "book", 1)
    ingest.run_ingest(
        _stream_opener(spark, f"{work}/topic", BOOKS_TOPIC),
        f"{work}/raw_zone",
        f"{work}/checkpoint",
        fields,
        clock=F.col("timestamp"),
        quarantine=f"{work}/quarantine",
        state_partitions=parallelism(spark),
    )
    promotion.promote(spark, f"{work}/raw_zone", f"{work}/processed", None, schemas.flat_struct(fields))
    return zones.read_zone(spark, f"{work}/processed").select(
        *BOOK_KEYS, "processing_time", "hour", "date_partition"
    )
