"""Replay of quarantined messages from their corrected documents.

A correction names the message that it replaces.  It is judged like any message: if it is
still bad, the message stays in quarantine and the correction is set aside with its error.
The records of good corrections join the raw zone unless it holds them already, however
long ago they arrived, so a replay can be repeated at any time.

The zone belongs to the ingest's query.  A replay puts its records into that ingest's
folder of additions, and the next micro-batch takes them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.operators.dedup import not_held
from xmlzones.operators.documents import ERROR
from xmlzones.operators.records import PROCESSING_TIME
from xmlzones.operators.schemas import DeclaredField
from xmlzones.session import new_work_dir
from xmlzones.sources.zones import read_zone
from xmlzones.streaming import ingest

CORRECTION_COLUMNS = [*ingest.ID_COLUMNS, "corrected_at", "value"]


def replay_corrections(
    spark: SparkSession,
    corrections: DataFrame,
    quarantine: str,
    raw_zone: str,
    additions: str,
    still_bad: str,
    declared: list[DeclaredField],
) -> DataFrame:
    """Put the new records of corrected messages into the ``additions`` of an ingest,
    and return them (declared columns and ``processing_time``).

    ``corrections`` has topic, partition, offset, value and corrected_at; rows that name no
    message in ``quarantine`` are ignored.  A record's time is that of its first
    correction.  Corrections that are null or not well-formed are added to the table
    ``still_bad`` with their error, each once.  Records that wait in ``additions`` count as
    held.  Run one replay at a time for a zone."""
    schema = ingest.additions_schema(declared)
    ingest.make_table(spark, additions, schema)
    keys = [f.column for f in declared]
    waiting = read_zone(spark, quarantine).select(*ingest.ID_COLUMNS)
    named = corrections.select(*CORRECTION_COLUMNS).join(waiting, ingest.ID_COLUMNS, "left_semi")

    # Parsed once, for the good ones and the bad.
    work = new_work_dir(spark, "replay")
    ingest.parse_messages(named, clock=F.col("corrected_at")).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")

    bad = parsed.where(F.col(ERROR).isNotNull()).select(*CORRECTION_COLUMNS, ERROR).dropDuplicates(CORRECTION_COLUMNS)
    ingest.make_table(spark, still_bad, bad.schema)
    known = spark.read.parquet(still_bad)
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"k.{c}")) for c in CORRECTION_COLUMNS]
    bad.alias("b").join(known.alias("k"), same, "left_anti").write.mode("append").parquet(still_bad)

    good = ingest.good_records(parsed, declared, fail_on_bad=False)
    held = read_zone(spark, raw_zone).select(*[f"`{k}`" for k in keys])
    held = held.unionByName(spark.read.schema(schema).parquet(additions).select(*held.columns))
    not_held(good, held, keys, PROCESSING_TIME).write.parquet(f"{work}/new")
    new = spark.read.schema(schema).parquet(f"{work}/new")
    new.write.mode("append").parquet(additions)
    return new
