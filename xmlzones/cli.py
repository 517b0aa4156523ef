"""Command-line entry points: publish, ingest and promote.

Every setting is an argument.  A failed job raises, so the process exits with a
non-zero status instead of logging the error and exiting normally.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys

from pyspark.sql import functions as F

from xmlzones.operators import schemas
from xmlzones.plans import promote as promotion
from xmlzones.plans.publish import publish_documents, publish_table, start_document_stream
from xmlzones.session import ROCKSDB_STATE_STORE, build_session
from xmlzones.sources import topics
from xmlzones.streaming import ingest

log = logging.getLogger("xmlzones")


def _conf(args) -> dict[str, str]:
    return dict(item.split("=", 1) for item in args.conf)


def _schema(spark, declared_path: str | None, spec: str | None) -> list[schemas.DeclaredField] | None:
    if not declared_path or not spec:
        return None
    name, _, version = spec.partition(":")
    return schemas.declared_fields(spark.read.parquet(declared_path), name, int(version or 1))


def _publish(args) -> None:
    spark = build_session("xmlzones-publish", args.master, _conf(args))
    if args.stream:
        schema = spark.read.parquet(args.table).schema
        docs = spark.readStream.schema(schema).parquet(topics._file_glob(args.table))
        query = start_document_stream(
            docs,
            args.column,
            args.topic,
            args.topic_location,
            args.checkpoint,
            transport=args.transport,
            trigger_seconds=args.trigger_seconds,
        )
        query.awaitTermination()
        return
    if args.encode:
        if not args.rejects:
            raise ValueError("--encode needs --rejects, a table for rows that XML cannot hold")
        publish_table(spark.read.parquet(args.table), args.encode, args.topic, args.topic_location, args.rejects, transport=args.transport)
        log.info("encoded and published %s to %s", args.table, args.topic)
        return
    publish_documents(spark.read.parquet(args.table), args.column, args.topic, args.topic_location, transport=args.transport)
    log.info("published %s to %s", args.table, args.topic)


def _ingest(args) -> None:
    spark = build_session("xmlzones-ingest", args.master, {**(ROCKSDB_STATE_STORE if args.rocksdb else {}), **_conf(args)})
    fields = _schema(spark, args.declared, args.schema)

    def open_stream():
        return topics.read_topic(
            spark,
            args.topic_location,
            args.topic,
            transport=args.transport,
            streaming=True,
            starting_offsets=args.starting_offsets,
            min_partitions=args.min_partitions,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
            max_files_per_trigger=args.max_files_per_trigger,
        )

    run = ingest.start_ingest(
        open_stream,
        args.raw_zone,
        args.checkpoint,
        fields,
        dedup=args.dedup,
        quarantine=args.quarantine,
        clock=F.col("timestamp") if args.message_time else None,
        available_now=args.available_now,
        trigger_seconds=args.trigger_seconds,
        state_partitions=args.state_partitions,
        files_per_hour=args.files_per_hour,
        parser=args.parser,
        parse_once=args.parse_once,
        combine=args.combine_repeats,
    )
    run.await_all()


def _promote(args) -> None:
    spark = build_session("xmlzones-promote", args.master, _conf(args))
    fields = _schema(spark, args.declared, args.schema)
    expected = schemas.flat_struct(fields) if fields else None
    run_date = dt.date.fromisoformat(args.run_date) if args.run_date else dt.datetime.now(dt.timezone.utc).date()
    report = promotion.promote_day(
        spark, args.raw_zone, args.processed_zone, run_date, expected, max_files_per_date=args.max_files
    )
    print(json.dumps({"run_date": run_date.isoformat(), "rows": report.rows, "seconds": round(report.seconds, 3)}))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="xmlzones")
    parser.add_argument("--master", default=None)
    parser.add_argument("--transport", choices=["files", "kafka"], default="files")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="extra Spark setting; size spark.sql.shuffle.partitions before a stream's first checkpoint",
    )
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("publish", help="publish a table's XML column, or its encoded rows, as keyless messages")
    p.add_argument("--table", required=True)
    p.add_argument("--column", default="xml_content")
    p.add_argument("--encode", metavar="ROOT", help="encode each row as a <ROOT> document instead of sending a column")
    p.add_argument("--rejects", help="with --encode: table for rows that XML cannot hold")
    p.add_argument("--topic", required=True)
    p.add_argument("--topic-location", required=True, help="topic folder, or Kafka bootstrap servers")
    p.add_argument("--stream", action="store_true", help="publish as a stream on a trigger")
    p.add_argument("--checkpoint", help="checkpoint folder (required with --stream)")
    p.add_argument("--trigger-seconds", type=int, default=10)
    p.set_defaults(run=_publish)

    i = sub.add_parser("ingest", help="stream a topic into the hourly raw zone")
    i.add_argument("--topic", required=True)
    i.add_argument("--topic-location", required=True)
    i.add_argument("--starting-offsets", default="earliest")
    i.add_argument("--min-partitions", type=int, default=None)
    i.add_argument("--max-offsets-per-trigger", type=int, default=None, help="Kafka: most records per micro-batch")
    i.add_argument("--max-files-per-trigger", type=int, default=None, help="files: most files per micro-batch")
    i.add_argument("--declared", help="declared_schemas table")
    i.add_argument("--schema", help="NAME:VERSION of the declared schema; omit to store path maps")
    i.add_argument("--raw-zone", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--quarantine", help="quarantine table; without it a bad message fails the run")
    i.add_argument("--dedup", choices=["watermark", "forever", "none"], default="watermark")
    i.add_argument("--message-time", action="store_true", help="use each message's timestamp as processing time")
    i.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    i.add_argument("--trigger-seconds", type=int, default=None)
    i.add_argument("--rocksdb", action="store_true", help="keep de-duplication state in RocksDB")
    i.add_argument("--state-partitions", type=int, default=None, help="state partitions of a new checkpoint; default: Spark's shuffle partitions")
    i.add_argument("--files-per-hour", type=int, default=ingest.FILES_PER_HOUR, help="most files a micro-batch adds to an hour folder")
    i.add_argument(
        "--parser",
        choices=ingest.PARSERS,
        default="exact",
        help="exact XML rules (default), or Spark's from_xml for regular feeds (no Python)",
    )
    i.add_argument("--combine-repeats", action="store_true", help="drop repeats in each task before they reach the state, for feeds with very frequent records")
    i.add_argument("--parse-once", action="store_true", help="with a quarantine: keep a copy of all parsed messages instead of parsing twice")
    i.set_defaults(run=_ingest)

    b = sub.add_parser("promote", help="promote one day of the raw zone")
    b.add_argument("--raw-zone", required=True)
    b.add_argument("--processed-zone", required=True)
    b.add_argument("--declared")
    b.add_argument("--schema")
    b.add_argument("--run-date", help="yyyy-mm-dd; default today")
    b.add_argument("--max-files", type=int, default=promotion.MAX_FILES_PER_DATE)
    b.set_defaults(run=_promote)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
