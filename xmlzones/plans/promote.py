"""Promotion: raw zone -> validate -> trim -> processed zone, one date at a time.

A promotion reads the raw zone from its root with a filter on the partition
columns (only committed files count, other days are pruned), checks the table's
schema against the declared one before anything is written, trims strings, stamps
the run date and replaces only that date in the processed zone.  Rerunning a date
replaces it again, so reruns and backfills are idempotent.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlzones.functions.columns import utc_date
from xmlzones.operators.records import trim_strings
from xmlzones.operators.schemas import DeclaredField, flat_struct, schema_outcome, validate_schema
from xmlzones.sources.zones import PROCESSED_PARTITION, overwrite_date_partitions, read_zone

log = logging.getLogger(__name__)

# Most files written per date: the processed zone keeps each date in at most eight files.
MAX_FILES_PER_DATE = 8
DATE_PARTS = ["year", "month", "day"]


@dataclass(frozen=True)
class PromoteReport:
    run_date: dt.date | None
    rows: int
    seconds: float


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def prepare_promotion(raw: DataFrame, run_dates: list[dt.date] | None, expected: T.StructType | str | None) -> DataFrame:
    """The rows a promotion writes, validated before any job runs.

    ``run_dates=None`` promotes every date present.  The schema check raises on
    missing columns or a type mismatch and warns about extra columns."""
    validate_schema(raw.schema, expected)
    if run_dates is not None:
        cond = F.lit(False)
        for d in run_dates:
            cond = cond | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
        raw = raw.where(cond)
    stamped = raw.withColumn(PROCESSED_PARTITION, F.make_date("year", "month", "day"))
    return trim_strings(stamped.drop(*DATE_PARTS))


def spread_for_write(df: DataFrame, max_files_per_date: int = MAX_FILES_PER_DATE) -> DataFrame:
    """Spread each date of a table read from files over at most ``max_files_per_date``
    writer tasks.

    Rows are hash-partitioned by (date, slot), where the slot comes from the row's place
    in its file.  A date never gets more files than slots, the scan keeps its full
    parallelism, and a large date or a row repeated many times is still written by several
    tasks.  The slot is deterministic, so a map task re-run after a lost executor sends
    every row to the same place again."""
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    slot = F.pmod(place, F.lit(max_files_per_date))
    return df.repartition(F.col(PROCESSED_PARTITION), slot)


def promote(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    run_dates: list[dt.date | str] | None,
    expected: T.StructType | str | None,
    *,
    max_files_per_date: int = MAX_FILES_PER_DATE,
) -> PromoteReport:
    """Promote the given dates (or every date present) in one job.

    Fails before writing if the raw zone is missing or validation fails.  Dates
    with no rows change nothing.  Reports the rows written and elapsed time."""
    started = time.monotonic()
    dates = None if run_dates is None else [_as_date(d) for d in run_dates]
    rows = prepare_promotion(read_zone(spark, raw_zone), dates, expected)
    observation = Observation("promotion")
    observed = spread_for_write(rows, max_files_per_date).observe(observation, F.count(F.lit(1)).alias("rows"))
    overwrite_date_partitions(observed, processed_zone)
    written = int(observation.get.get("rows", 0) or 0)
    report = PromoteReport(dates[0] if dates and len(dates) == 1 else None, written, time.monotonic() - started)
    log.info("promoted %d rows for %s in %.2f s", report.rows, dates if dates is not None else "all dates", report.seconds)
    return report


def promote_day(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    run_date: dt.date | str,
    expected: T.StructType | str | None,
    *,
    max_files_per_date: int = MAX_FILES_PER_DATE,
) -> PromoteReport:
    """Promote one day of the raw zone into the processed zone."""
    return promote(spark, raw_zone, processed_zone, [run_date], expected, max_files_per_date=max_files_per_date)


def read_processed_date(spark: SparkSession, processed_zone: str, run_date: dt.date | str) -> DataFrame:
    """The processed zone's rows for one date."""
    return read_zone(spark, processed_zone).where(F.col(PROCESSED_PARTITION) == F.lit(_as_date(run_date)))


@dataclass(frozen=True)
class RequestReport:
    run_id: int
    run_date: dt.date
    rows: int


def replay_requests(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    requests: DataFrame,
    expected: T.StructType | str | None,
) -> list[RequestReport]:
    """Run one promotion per request, in ``requested_at`` order (ties by
    ``run_id``).  The request log is a small control table read on the driver;
    each promotion is a distributed job over the raw zone."""
    ordered = requests.select("run_id", "run_date").orderBy("requested_at", "run_id").toLocalIterator()
    reports = []
    for r in ordered:
        report = promote_day(spark, raw_zone, processed_zone, r.run_date, expected)
        reports.append(RequestReport(r.run_id, r.run_date, report.rows))
        log.info("request %s promoted %s: %d rows", r.run_id, r.run_date, report.rows)
    return reports


def reports_frame(spark: SparkSession, reports: list[RequestReport]) -> DataFrame:
    """Request reports as a DataFrame (``run_id, run_date, rows``), to store."""
    return spark.createDataFrame(
        [(r.run_id, r.run_date, r.rows) for r in reports], "run_id bigint, run_date date, rows bigint"
    )


def promote_complete(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    rejects: str,
    declared: list[DeclaredField],
) -> DataFrame:
    """Promote every date of the raw zone, but only rows with all the values that the
    declared schema requires (its fields that aren't nullable).

    The other rows go to the table ``rejects`` as they are, with ``lacking``, the names of the
    required columns that are null, and the date as partition.  Both tables replace the dates that they
    write, so another run changes nothing.  An empty text is a value.  Returns run_date,
    rows_written and rows_rejected, one row for each date in the raw zone."""
    expected = flat_struct(declared)
    raw = read_zone(spark, raw_zone)
    validate_schema(raw.schema, expected)
    nulls = [F.when(F.col(f"`{f.column}`").isNull(), F.lit(f.column)) for f in declared if not f.nullable]
    lacking = F.array_compact(F.array(*nulls).cast("array<string>"))
    marked = raw.withColumn("lacking", lacking)
    bad = marked.where(F.size("lacking") > 0).withColumn(PROCESSED_PARTITION, F.make_date(*DATE_PARTS))
    good = prepare_promotion(marked.where(F.size("lacking") == 0).drop("lacking"), None, expected)
    counts = raw.select(F.make_date(*DATE_PARTS).alias("run_date")).distinct()
    for rows, path, name in ((bad, rejects, "rows_rejected"), (good, processed_zone, "rows_written")):
        overwrite_date_partitions(spread_for_write(rows), path)
        held = spark.read.schema(rows.schema).parquet(path).groupBy(F.col(PROCESSED_PARTITION).alias("run_date"))
        counts = counts.join(held.agg(F.count(F.lit(1)).alias(name)), "run_date", "left")
    return counts.select("run_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_written", "rows_rejected")])


def schema_gate(
    spark: SparkSession,
    raw_zone: str,
    processed_root: str,
    run_date: dt.date | str,
    candidates: list[tuple[str, int, T.StructType]],
) -> list[tuple[str, int, str, int]]:
    """Try a promotion against each candidate schema, each into its own zone.
    Returns (schema_name, version, outcome, rows_written); a failing version
    writes nothing."""
    raw = read_zone(spark, raw_zone)
    results = []
    for name, version, struct in candidates:
        outcome = schema_outcome(raw.schema, struct)
        rows = 0
        if outcome == "ok":
            zone = f"{processed_root}/{name}_v{version}"
            rows = promote_day(spark, raw_zone, zone, run_date, struct).rows
        results.append((name, version, outcome, rows))
    return results


def promote_as_requested(
    spark: SparkSession, raw_zone: str, processed_zone: str, requests: DataFrame, expected: T.StructType | str | None
) -> None:
    """Rebuild the processed zone as the promotion requests left it, in one job: each
    requested date with the raw rows that had arrived by its latest request."""
    raw = read_zone(spark, raw_zone)
    latest = requests.groupBy(F.col("run_date").alias("__date")).agg(F.max("requested_at").alias("__latest"))
    arrived = raw.join(latest, F.make_date("year", "month", "day") == F.col("__date")).where(
        F.col("processing_time") <= F.col("__latest")
    )
    rows = prepare_promotion(arrived.drop("__date", "__latest"), None, expected)
    overwrite_date_partitions(spread_for_write(rows), processed_zone)


def stale_days(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Dates of which the raw zone holds more rows than the processed zone: never
    promoted, or with rows that arrived after their last promotion.  Returns run_date,
    rows_before (in the processed zone) and raw_rows.  Rows are only ever added to the raw
    zone, so their number tells whether any is lacking."""
    in_raw = raw.groupBy(F.make_date("year", "month", "day").alias("run_date")).agg(F.count(F.lit(1)).alias("raw_rows"))
    promoted = processed.groupBy(F.col(PROCESSED_PARTITION).alias("run_date")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce("rows", F.lit(0)).cast("long")
    return in_raw.join(promoted, "run_date", "left").select("run_date", before.alias("rows_before"), "raw_rows").where(
        "raw_rows > rows_before"
    )


def promote_stale(
    spark: SparkSession, raw_zone: str, processed_zone: str, expected: T.StructType | str | None
) -> DataFrame:
    """Promote again exactly the dates that :func:`stale_days` finds, in one job, and
    leave all others untouched.  The processed zone must exist.

    Returns run_date, rows_before and rows_after, the processed zone's rows of each such
    date.  Only this list, a row per calendar date, reaches Spark's driver."""
    found = stale_days(read_zone(spark, raw_zone), read_zone(spark, processed_zone)).collect()
    before = spark.createDataFrame([(r.run_date, r.rows_before) for r in found], "run_date date, rows_before long")
    if found:
        promote(spark, raw_zone, processed_zone, [r.run_date for r in found], expected)
    after = read_zone(spark, processed_zone).groupBy(F.col(PROCESSED_PARTITION).alias("run_date")).agg(
        F.count(F.lit(1)).alias("rows_after")
    )
    return before.join(after, "run_date")


def unpromoted_days(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw-zone dates that no request covers, with their row counts.  Rows are
    counted per date first, so the anti-join sees one row per date."""
    per_date = raw.groupBy(F.make_date("year", "month", "day").alias("run_date")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return per_date.join(requests.select("run_date"), "run_date", "left_anti")


def expirable_days(raw: DataFrame, requests: DataFrame, as_of: dt.date, keep_days: int) -> DataFrame:
    """Which dates of the raw zone may be deleted: run_date, records and outcome.

    A date is past its retention if it lies more than ``keep_days`` days before ``as_of``.  Its
    outcome is then ``expired``, or ``unpromoted`` if it was never promoted or has rows that came
    after its last promotion; all others are ``kept``."""
    date = F.make_date(*DATE_PARTS).alias("run_date")
    days = raw.groupBy(date).agg(F.count(F.lit(1)).alias("records"), F.max("processing_time").alias("newest"))
    latest = requests.groupBy("run_date").agg(F.max("requested_at").alias("latest"))
    promoted = F.coalesce(F.col("newest") <= F.col("latest"), F.lit(False))
    past = F.date_diff(F.lit(as_of), "run_date") > keep_days
    outcome = F.when(~past, "kept").when(promoted, "expired").otherwise("unpromoted")
    return days.join(latest, "run_date", "left").select("run_date", "records", outcome.alias("outcome"))


def missed_by_promotion(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw rows a scheduled promotion never saw: their UTC date has no request, or
    they arrived after the latest request for that date.

    The latest request per date has one row per calendar date, so Spark will
    normally broadcast it to the raw rows."""
    latest = requests.groupBy(F.col("run_date").alias("__date")).agg(F.max("requested_at").alias("__latest"))
    joined = raw.join(latest, utc_date("processing_time") == F.col("__date"), "left")
    missed = F.col("__latest").isNull() | (F.col("processing_time") > F.col("__latest"))
    return joined.where(missed).select(*raw.columns)
