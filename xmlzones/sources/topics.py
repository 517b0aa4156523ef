"""Message topics: read and write records with a message broker's columns.

Two transports share one column layout, ``key binary, value binary, topic string,
partition int, offset long, timestamp timestamp, timestampType int``:

* ``kafka`` uses Spark's Kafka source and sink (the
  ``spark-sql-kafka-0-10`` package must be on the classpath);
* ``files`` keeps a topic as Parquet message files in a folder, so the same jobs
  run where no broker is reachable.  Streaming reads use Spark's file source;
  streaming writes append one set of files per micro-batch.

Reads always declare the message schema up front and never add columns.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

log = logging.getLogger(__name__)

# Kafka's timestamp types: set by the producer, or by the broker on append.
CREATE_TIME = 0
LOG_APPEND_TIME = 1

StartingOffsets = str | int | Mapping[int, int]


def _file_glob(path: str) -> str:
    """A path the file source accepts: a folder stays as is, a single file becomes
    a one-file glob (the streaming file source needs a folder or a glob)."""
    if path.endswith(".parquet"):
        head, _, tail = path.rpartition("/")
        stem = tail[: -len(".parquet")]
        return f"{head}/{stem}[.]parquet"
    return path


def _offset_filter(starting_offsets: StartingOffsets) -> Column | None:
    if starting_offsets in (None, "earliest"):
        return None
    if isinstance(starting_offsets, int):
        return F.col("offset") >= F.lit(starting_offsets)
    if isinstance(starting_offsets, Mapping):
        cond = None
        for partition, start in starting_offsets.items():
            clause = (F.col("partition") == F.lit(int(partition))) & (F.col("offset") >= F.lit(int(start)))
            cond = clause if cond is None else cond | clause
        return cond if cond is not None else F.lit(False)
    raise ValueError(f"unsupported starting offsets for the file transport: {starting_offsets!r}")


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | None,
    *,
    transport: str = "files",
    streaming: bool = False,
    starting_offsets: StartingOffsets = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` and return its records with the message columns.

    ``location`` is the bootstrap servers for Kafka or the topic folder (or file)
    for the file transport.  ``starting_offsets`` is ``"earliest"``, one offset for
    every partition, or a map from partition to offset; offsets are inclusive.
    ``topic=None`` reads every topic in the location.  ``min_partitions`` asks for
    at least that many read tasks (Kafka splits offset ranges; the file transport
    spreads rows when its files give fewer splits), so the parse that usually
    follows runs on every core.  ``max_offsets_per_trigger`` (Kafka) and
    ``max_files_per_trigger`` (files) bound the size of one micro-batch, which
    also bounds how many hour folders one batch writes to.
    """
    if transport == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", location)
        if topic is None:
            raise ValueError("the Kafka transport needs a topic")
        reader = reader.option("subscribe", topic)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        if max_offsets_per_trigger and streaming:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if isinstance(starting_offsets, Mapping):
            spec = {topic: {str(p): int(o) for p, o in starting_offsets.items()}}
            reader = reader.option("startingOffsets", json.dumps(spec))
        elif isinstance(starting_offsets, int):
            raise ValueError("with Kafka, give starting offsets per partition")
        else:
            reader = reader.option("startingOffsets", starting_offsets)
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*MESSAGE_COLUMNS)
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")

    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(_file_glob(location))
    else:
        df = spark.read.schema(MESSAGE_SCHEMA).parquet(location)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    cond = _offset_filter(starting_offsets)
    if cond is not None:
        df = df.where(cond)
    df = df.select(*MESSAGE_COLUMNS)
    if min_partitions:
        df = df.repartition(min_partitions) if streaming else spread_rows(df, min_partitions)
    return df


def spread_rows(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin the rows of a batch DataFrame over ``min_partitions`` tasks when
    its scan yields fewer splits (a few large files or row groups); otherwise leave
    the plan without a shuffle."""
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def to_messages(
    df: DataFrame,
    topic: str,
    *,
    value: str | Column = "value",
    key: str | Column | None = None,
    timestamp: str | Column | None = None,
) -> DataFrame:
    """Project rows to the producer's view of a message: ``key``, ``value``,
    ``topic`` and, when given, the message ``timestamp``.  Strings are encoded as
    UTF-8; a null value stays null (a tombstone)."""

    def as_binary(c: str | Column | None) -> Column:
        if c is None:
            return F.lit(None).cast("binary")
        c = F.col(c) if isinstance(c, str) else c
        return c.cast("binary")

    cols = [as_binary(key).alias("key"), as_binary(value).alias("value"), F.lit(topic).alias("topic")]
    if timestamp is not None:
        ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
        cols.append(ts.cast("timestamp").alias("timestamp"))
    return df.select(*cols)


def _file_messages(messages: DataFrame, base_offset: int) -> DataFrame:
    """Fill in the broker's columns for the file transport.

    The writing task is the partition; offsets start at ``base_offset`` and rise
    with the row's place in its task, so ``(partition, offset)`` names one
    message."""
    has_ts = "timestamp" in messages.columns
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return messages.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.lit(base_offset).cast("long") + row_in_task).alias("offset"),
        (F.col("timestamp") if has_ts else F.current_timestamp()).alias("timestamp"),
        F.lit(CREATE_TIME if has_ts else LOG_APPEND_TIME).alias("timestampType"),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _kafka_columns(messages: DataFrame) -> DataFrame:
    """The columns Spark's Kafka sink writes.  It takes no record timestamp, so a
    requested message time is dropped and the producer's send time is used."""
    if "timestamp" in messages.columns:
        log.warning("the Kafka sink sets record times itself; the given timestamp column is not sent")
    return messages.select("key", "value", "topic")


def next_offset(spark: SparkSession, location: str) -> int:
    """One past the highest offset stored in a topic folder (0 for a new topic).
    Offsets of a new publish start here, as a broker appends after the log end;
    a folder takes one publisher at a time."""
    if not path_exists(spark, location):
        return 0
    top = spark.read.schema(MESSAGE_SCHEMA).parquet(location).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def write_messages(
    messages: DataFrame,
    location: str,
    *,
    transport: str = "files",
    kafka_options: Mapping[str, str] | None = None,
) -> None:
    """Publish a batch of messages (see :func:`to_messages`).  Errors propagate.

    Each call publishes the rows once more; the file transport appends a new set of
    files to the topic folder.
    """
    if transport == "kafka":
        writer = _kafka_columns(messages).write.format("kafka").option("kafka.bootstrap.servers", location)
        for k, v in (kafka_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    base = next_offset(messages.sparkSession, location)
    _file_messages(messages, base).write.mode("append").parquet(location)


# Messages that one task of write_by_time sorts, on average.
SORTED_MESSAGES = 1_000_000


def write_by_time(messages: DataFrame, location: str, max_messages: int) -> None:
    """Lay out stored messages, all columns as they are, as a new topic folder with files of
    at most ``max_messages`` that each cover a short time.

    Each task writes one range of times, and only its last file may have fewer messages; so
    tasks get many files each, unless these are large."""
    tasks = -(-messages.count() // max(1, min(16 * max_messages, SORTED_MESSAGES)))
    order = ["timestamp", "partition", "offset"]
    ranges = messages.repartitionByRange(max(1, tasks), *order).sortWithinPartitions(*order)
    ranges.write.option("maxRecordsPerFile", max_messages).parquet(location)


def start_message_stream(
    messages: DataFrame,
    location: str,
    checkpoint_location: str,
    *,
    transport: str = "files",
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    query_name: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
):
    """Publish a streaming DataFrame of messages; returns the running query.

    A checkpoint is required: it records which input was published, so a restart
    resumes after the last committed micro-batch.  Delivery is at least once with
    either transport: only a batch that failed before its commit is sent again.
    """
    if not checkpoint_location:
        raise ValueError("a checkpoint location is required to publish a stream")
    if transport == "kafka":
        writer = (
            _kafka_columns(messages)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", location)
        )
        for k, v in (kafka_options or {}).items():
            writer = writer.option(k, v)
    elif transport == "files":
        # Offsets continue after the topic's end at start-up; each micro-batch
        # gets its own range of 2^33 offsets per partition.
        base = next_offset(messages.sparkSession, location)

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            _file_messages(batch, base + (batch_id << 33)).write.mode("append").parquet(location)

        writer = messages.writeStream.foreachBatch(append_batch)
    else:
        raise ValueError(f"unknown transport {transport!r}")
    writer = writer.option("checkpointLocation", checkpoint_location).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds is not None:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
