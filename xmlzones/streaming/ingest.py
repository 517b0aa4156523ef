"""Streaming ingest: messages -> decode -> parse -> flatten -> de-duplicate -> raw zone.

One Structured Streaming query lands good records in the hourly raw zone through
the exactly-once file sink.  Malformed or null messages either fail the run (the
strict mode) or are written, once per ``(topic, partition, offset)``, to a
quarantine table by a second query over the same source.  Each query keeps its
offsets and state in its own folder under the ingest checkpoint, so a restart on
the same checkpoint resumes where the last committed micro-batch ended.

Documents of several types on one topic can each follow the schema declared for
their root element.  Only the ingest's own query may write to its zone, since readers go by
that query's commit log; records from elsewhere reach the zone through a folder of
additions, which the same query reads.

Documents are parsed by the exact XML rules (an Arrow-batched UDF) or, for
regular feeds, by Spark's ``from_xml`` with no Python.  The same transformation
runs on a batch, where de-duplication keeps each record's first arrival.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from xmlzones.functions.columns import utf8_text
from xmlzones.operators.dedup import (
    WATERMARK_DELAY,
    combine_repeats,
    drop_repeats_forever,
    drop_repeats_within_watermark,
    map_digest,
    record_digest,
)
from xmlzones.operators.documents import (
    ERROR,
    FIELDS,
    flatten_declared_in_jvm,
    merged_fields,
    project_by_type,
    project_declared,
    with_path_map,
)
from xmlzones.operators.records import PROCESSING_TIME, stamp_processing_time, with_hour_partitions
from xmlzones.operators.schemas import BOOKKEEPING_COLUMNS, DeclaredField, type_from_name
from xmlzones.sources.zones import RAW_PARTITIONS, start_raw_zone_sink

ID_COLUMNS = ["topic", "partition", "offset"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "error"]
PARSERS = ("exact", "from_xml")
# The fields of one declared schema, those of one schema for each root element, or
# none, which stores path maps.
Declared = list[DeclaredField] | Mapping[str, list[DeclaredField]] | None
# Holds a document's root element where each has its own schema.
TYPE_COLUMN = "document_type"
# Files that one micro-batch adds to an hour folder at most.
FILES_PER_HOUR = 2


class MalformedMessageError(RuntimeError):
    """Raised when the strict ingest meets a null or malformed message."""


def parse_messages(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp ``processing_time`` (when absent), decode each payload as UTF-8 and
    parse it once into ``fields`` (path map) and ``error``."""
    stamped = stamp_processing_time(messages, clock)
    return with_path_map(stamped, utf8_text("value"))


def parse_messages_by_type(
    messages: DataFrame, types: list[str], clock: Column | None = None, type_column: str = TYPE_COLUMN
) -> DataFrame:
    """Like :func:`parse_messages`, with the root element's tag in ``type_column``.  A
    document with a root that is none of ``types`` is an error too."""
    parsed = with_path_map(stamp_processing_time(messages, clock), utf8_text("value"), root=type_column)
    unknown = F.when(
        ~F.col(type_column).isin(types), F.concat(F.lit("no schema is declared for root element "), F.col(type_column))
    )
    return parsed.withColumn(ERROR, F.coalesce(ERROR, unknown))


def parse_messages_in_jvm(messages: DataFrame, declared: list[DeclaredField], clock: Column | None = None) -> DataFrame:
    """Like :func:`parse_messages`, but through Spark's ``from_xml`` with no
    Python: the declared columns come straight out, and ``error`` marks null
    payloads and documents the parser could not read.  For regular feeds only:
    ``from_xml`` matches tags ignoring case and accepts trailing junk and
    undeclared prefixes, which the exact rules reject."""
    stamped = stamp_processing_time(messages, clock)
    keep = list(stamped.columns)
    flat = flatten_declared_in_jvm(
        stamped.withColumn("__text", utf8_text("value")), "__text", declared, keep, corrupt_column="__corrupt"
    )
    error = F.when(F.col("value").isNull(), F.lit("null document")).when(
        F.col("__corrupt").isNotNull(), F.lit("not well-formed")
    )
    return flat.withColumn(ERROR, error).drop("__corrupt")


def _parse(messages: DataFrame, declared: Declared, clock: Column | None, parser: str, type_column: str) -> DataFrame:
    if isinstance(declared, Mapping):
        if parser != "exact":
            raise ValueError("schemas by root element need the exact parser")
        return parse_messages_by_type(messages, list(declared), clock, type_column)
    if parser == "exact":
        return parse_messages(messages, clock)
    if parser == "from_xml":
        if declared is None:
            raise ValueError("the from_xml parser needs a declared schema")
        return parse_messages_in_jvm(messages, declared, clock)
    raise ValueError(f"unknown parser {parser!r}; use one of {PARSERS}")


def record_fields(declared: Declared, type_column: str = TYPE_COLUMN) -> list[DeclaredField]:
    """The columns of stored records, apart from those that the zone adds."""
    if isinstance(declared, Mapping):
        return [DeclaredField(0, type_column, "string"), *merged_fields(declared)]
    return list(declared or [])


def check_declared(declared: list[DeclaredField]) -> None:
    """Reject declared columns that would collide with each other or with the
    zone's own columns when stored."""
    names = [f.column for f in declared]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"declared columns collide when stored: {names}")
    reserved = [n for n in names if n.lower() in BOOKKEEPING_COLUMNS]
    if reserved:
        raise ValueError(f"declared columns use reserved names: {reserved}")


def good_records(
    parsed: DataFrame, declared: Declared, *, fail_on_bad: bool, type_column: str = TYPE_COLUMN
) -> DataFrame:
    """Records of well-formed messages: the declared columns (or the whole
    ``fields`` map when no schema is declared) plus ``processing_time``.

    ``parsed`` carries either the path map (``fields``) or the declared columns
    already (the ``from_xml`` parser).  With ``fail_on_bad`` a null or malformed
    message raises in the task, which fails the query; otherwise such messages
    are filtered out here."""
    flat = FIELDS not in parsed.columns
    guarded = declared[0].column if flat else FIELDS
    if fail_on_bad:
        reason = F.concat(
            F.lit("malformed message "),
            F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")),
            F.lit(": "),
            F.col(ERROR),
        )
        checked = parsed.withColumn(
            guarded, F.when(F.col(ERROR).isNotNull(), F.raise_error(reason)).otherwise(F.col(f"`{guarded}`"))
        )
    else:
        checked = parsed.where(F.col(ERROR).isNull())
    if declared is None:
        return checked.select(FIELDS, PROCESSING_TIME)
    if isinstance(declared, Mapping):
        return project_by_type(checked, declared, type_column, keep=[PROCESSING_TIME])
    if not flat:
        checked = project_declared(checked, declared, keep=[PROCESSING_TIME])
    return checked.select(*[f"`{f.column}`" for f in declared], PROCESSING_TIME)


def bad_messages(parsed: DataFrame) -> DataFrame:
    """Null or malformed messages with the reason, in the quarantine's columns."""
    return parsed.where(F.col(ERROR).isNotNull()).select(*QUARANTINE_COLUMNS)


def deduplicate(records: DataFrame, keys: list[str], mode: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``watermark``: drop repeats within the watermark delay (bounded state);
    ``forever``: drop repeats for all time; ``none``: keep every record.

    On a batch both de-duplicating modes keep each record's first arrival, with
    a partial aggregate in each task before the shuffle."""
    if mode in ("watermark", "forever") and not records.isStreaming:
        others = [c for c in records.columns if c not in keys and c != PROCESSING_TIME]
        first = records.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
            *[F.first(f"`{c}`").alias(c) for c in others], F.min(PROCESSING_TIME).alias(PROCESSING_TIME)
        )
        return first.select(*[f"`{c}`" for c in records.columns])
    if mode == "watermark":
        return drop_repeats_within_watermark(records, keys, PROCESSING_TIME, delay)
    if mode == "forever":
        return drop_repeats_forever(records, keys)
    if mode == "none":
        return records
    raise ValueError(f"unknown de-duplication mode {mode!r}")


def raw_zone_records(
    messages: DataFrame,
    declared: Declared,
    *,
    dedup: str = "watermark",
    fail_on_bad: bool = True,
    clock: Column | None = None,
    watermark_delay: str = WATERMARK_DELAY,
    parser: str = "exact",
    type_column: str = TYPE_COLUMN,
) -> DataFrame:
    """The transformation from messages to raw-zone rows, for batch or stream."""
    fields = record_fields(declared, type_column)
    check_declared(fields)
    parsed = _parse(messages, declared, clock, parser, type_column)
    records = good_records(parsed, declared, fail_on_bad=fail_on_bad, type_column=type_column)
    return distinct_records(records, declared, dedup, watermark_delay, type_column)


def distinct_records(
    records: DataFrame,
    declared: Declared,
    dedup: str,
    watermark_delay: str,
    type_column: str,
    combine: bool = False,
    schema_may_grow: bool = False,
) -> DataFrame:
    """Good records without repeats, with their hour partitions.  ``combine`` drops most
    repeats of a stream before they reach its state; ``schema_may_grow`` keys the state by a
    digest instead of the declared columns."""
    fields = record_fields(declared, type_column)
    if declared is None:
        # State holds a digest for each record, not its whole map.
        key = "__fields_key"
        records, keys = records.withColumn(key, map_digest(F.col(FIELDS))), [key]
    elif schema_may_grow:
        key = "__record_key"
        records, keys = records.withColumn(key, record_digest([f.column for f in fields])), [key]
    else:
        key, keys = "", [f.column for f in fields]
    if combine and records.isStreaming and dedup != "none":
        records = combine_repeats(records, keys)
    records = deduplicate(records, keys, dedup, watermark_delay).drop(key)
    return with_hour_partitions(records, PROCESSING_TIME)


@contextmanager
def _state_partitions(spark, partitions: int | None):
    """Start queries with ``partitions`` shuffle (and state) partitions.

    A stream copies the session's settings when it starts, and its first
    checkpoint fixes the number of state partitions for good; the session's own
    value is restored right after the queries start."""
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def gather_hours(records: DataFrame, files_per_hour: int) -> DataFrame:
    """Deal the records of each hour to at most ``files_per_hour`` writer tasks.

    Each writer task makes one file per hour folder it meets, so this bounds the
    files that a micro-batch adds to a folder.  The slot comes from the task that
    a record leaves, not from its values: copies of one record spread, and a batch
    that lies in a single hour is still written by several tasks."""
    slot = "__slot"
    dealt = records.withColumn(slot, F.spark_partition_id() % files_per_hour)
    return dealt.repartition(*RAW_PARTITIONS, slot).drop(slot)


@dataclass
class IngestRun:
    """The queries of one ingest run and where they write."""

    raw_zone: str
    checkpoint: str
    quarantine: str | None
    queries: list[StreamingQuery] = field(default_factory=list)

    def rows_read(self) -> int:
        """Input rows the queries of this run read, summed over their batches."""
        return sum(int(p.get("numInputRows", 0)) for q in self.queries for p in q.recentProgress)

    def await_all(self) -> None:
        """Wait for every query; stop the others and raise if one fails."""
        try:
            running = list(self.queries)
            while running:  # each in turn, so that a failure of any is seen at once
                running = [q for q in running if not q.awaitTermination(1)]
        except Exception as exc:
            for q in self.queries:
                if q.isActive:
                    q.stop()
            message = str(exc)
            if "malformed message" in message:
                raise MalformedMessageError(message) from exc
            raise


def parsed_for_storage(parsed: DataFrame, declared: Declared) -> DataFrame:
    """Parsed messages without what no later step reads: the payloads of good ones, and
    elements that are not declared."""
    slim = {"value": F.when(F.col(ERROR).isNotNull(), F.col("value"))}
    if declared is not None:
        fields = merged_fields(declared) if isinstance(declared, Mapping) else declared
        names = [f.column for f in fields]
        slim[FIELDS] = F.map_filter(FIELDS, lambda path, _: path.isin(names))
    return parsed.withColumns(slim).drop("key")


def additions_schema(declared: Declared, type_column: str = TYPE_COLUMN) -> T.StructType:
    """The columns of records in a folder of additions."""
    if declared is None:
        raise ValueError("additions need a declared schema")
    stored = [T.StructField(f.column, type_from_name(f.data_type)) for f in record_fields(declared, type_column)]
    return T.StructType([*stored, T.StructField(PROCESSING_TIME, T.TimestampType())])


def make_table(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """An empty Parquet table at ``folder``, unless there is one already."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)


def start_ingest(
    open_stream,
    raw_zone: str,
    checkpoint: str,
    declared: Declared,
    *,
    dedup: str = "watermark",
    quarantine: str | None = None,
    clock: Column | None = None,
    watermark_delay: str = WATERMARK_DELAY,
    available_now: bool = True,
    trigger_seconds: int | None = None,
    state_partitions: int | None = None,
    files_per_hour: int = FILES_PER_HOUR,
    parser: str = "exact",
    type_column: str = TYPE_COLUMN,
    additions: str | None = None,
    parse_once: bool = False,
    combine: bool = False,
    schema_may_grow: bool = False,
) -> IngestRun:
    """Start the ingest queries.

    ``open_stream()`` returns a fresh streaming DataFrame of messages (one per
    query).  Without ``quarantine`` a bad message fails the run; with it, bad
    messages go to that table and the raw zone gets only good records.
    ``state_partitions`` sets the de-duplication state partitions of a new
    checkpoint (default: the session's shuffle partitions); a restart keeps the
    number its checkpoint recorded.  ``files_per_hour`` bounds the files, and so
    the writer tasks, that one micro-batch gives an hour folder: raise it where an
    hour's data is too much for two tasks.  ``parser="from_xml"`` reads declared
    columns in the JVM with no Python, for regular feeds.

    ``declared`` may map root elements to the schemas of their documents; a record then
    starts with its root element in ``type_column``, and other documents are bad messages.

    ``additions`` is a folder of finished records (see :func:`additions_schema`) that the
    zone takes in as they are, each file once; it is made if it doesn't exist.  A
    checkpoint that began with such a folder always needs it, and one that began without
    can't get one later.

    With a quarantine, two queries read the topic and each parses every document.
    ``parse_once`` has a query of its own parse them and write the parsed messages to
    ``<checkpoint>/parsed``, which the other two read.  That saves half of the parsing and
    costs a copy of all records, which stays until you delete it with the checkpoint.

    ``combine`` is for feeds in which single records make up much of a micro-batch: repeats
    are dropped in each task, in Python, before they go to the state (see
    :func:`xmlzones.operators.dedup.combine_repeats`).

    ``schema_may_grow`` lets a later run on the same checkpoint declare more columns.  Repeats
    are then told by a digest that doesn't change with columns that are null, so a record that
    arrived under the older schema is still known.  A checkpoint keeps the choice that it began
    with.  Read such a zone with ``read_zone(..., merge_schema=True)``."""
    run = IngestRun(raw_zone=raw_zone, checkpoint=checkpoint, quarantine=quarantine)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds or 0} seconds"}
    check_declared(record_fields(declared, type_column))
    spark = open_stream().sparkSession

    def open_parsed() -> DataFrame:
        return _parse(open_stream(), declared, clock, parser, type_column)

    if parse_once:
        if quarantine is None or parser != "exact":
            raise ValueError("parse_once is for the exact parser with a quarantine")
        parsed, folder = parsed_for_storage(open_parsed(), declared), f"{checkpoint}/parsed"
        writer = parsed.writeStream.format("parquet").option("path", folder)
        run.queries.append(writer.option("checkpointLocation", f"{checkpoint}/parsing").trigger(**trigger).start())
        if available_now:  # the others take what is there when they start
            run.queries[0].awaitTermination()

        def open_parsed() -> DataFrame:
            return spark.readStream.schema(parsed.schema).parquet(folder)

    with _state_partitions(spark, state_partitions):
        good = good_records(open_parsed(), declared, fail_on_bad=quarantine is None, type_column=type_column)
        records = distinct_records(good, declared, dedup, watermark_delay, type_column, combine, schema_may_grow)
        if additions is not None:
            schema = additions_schema(declared, type_column)
            make_table(spark, additions, schema)
            added = spark.readStream.schema(schema).parquet(additions)
            records = records.unionByName(with_hour_partitions(added, PROCESSING_TIME))
        run.queries.append(
            start_raw_zone_sink(
                gather_hours(records, files_per_hour),
                raw_zone,
                f"{checkpoint}/raw_zone",
                available_now=available_now,
                trigger_seconds=trigger_seconds,
            )
        )
        if quarantine is not None:
            bad = drop_repeats_forever(bad_messages(open_parsed()), ID_COLUMNS)
            writer = bad.writeStream.format("parquet").outputMode("append").option("path", quarantine)
            run.queries.append(writer.option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    return run


def run_ingest(open_stream, raw_zone: str, checkpoint: str, declared: Declared, **options) -> IngestRun:
    """Run the ingest over all available input and wait for it to finish."""
    run = start_ingest(open_stream, raw_zone, checkpoint, declared, available_now=True, **options)
    run.await_all()
    return run
