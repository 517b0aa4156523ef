"""Storage zones.

* The **raw zone** holds flattened records as Parquet under
  ``year=/month=/day=/hour=`` folders.  Streams append to it through Spark's file
  sink, whose ``_spark_metadata`` commit log lists the committed files; readers
  must read the zone's root so that files of unfinished batches are never seen.
* The **processed zone** holds promoted records as Parquet under
  ``date_partition=`` folders.  A promotion replaces only the dates it writes
  (dynamic partition overwrite), so reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.session import new_work_dir

RAW_PARTITIONS = ["year", "month", "day", "hour"]
PROCESSED_PARTITION = "date_partition"


def start_raw_zone_sink(
    records: DataFrame,
    zone_path: str,
    checkpoint_location: str,
    *,
    available_now: bool = True,
    trigger_seconds: int | None = None,
    query_name: str | None = None,
    max_records_per_file: int | None = None,
):
    """Append a stream of records (with ``year, month, day, hour``) to the raw
    zone and return the running query.  Append mode with a checkpoint: offsets,
    de-duplication state and the sink's commit log make it exactly-once."""
    if not checkpoint_location:
        raise ValueError("a checkpoint location is required for the raw zone sink")
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", zone_path)
        .option("checkpointLocation", checkpoint_location)
        .partitionBy(*RAW_PARTITIONS)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds is not None:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_zone(spark: SparkSession, zone_path: str, *, merge_schema: bool = False) -> DataFrame:
    """Read a zone from its root.  A missing zone raises ``PATH_NOT_FOUND``.

    With ``merge_schema`` the columns are those of all files, for a zone whose schema has
    grown; older rows have nulls in newer columns.

    Reading the root honours a streaming sink's commit log, so only committed
    files count; partition folders become columns."""
    return spark.read.option("mergeSchema", merge_schema).parquet(zone_path)


def _as_date(run_date: dt.date | str) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))


def scan_day(spark: SparkSession, zone_path: str, run_date: dt.date | str) -> DataFrame:
    """All hours of one day of the raw zone: a read of the root with a filter on
    ``year``, ``month`` and ``day``, which prunes partition folders (or, for a flat
    table, becomes a pushed-down Parquet filter)."""
    day = _as_date(run_date)
    return read_zone(spark, zone_path).where(
        (F.col("year") == F.lit(day.year)) & (F.col("month") == F.lit(day.month)) & (F.col("day") == F.lit(day.day))
    )


def overwrite_date_partitions(df: DataFrame, zone_path: str, partition_column: str = PROCESSED_PARTITION) -> None:
    """Write ``df`` partitioned by date, replacing only the dates present in it.

    Dynamic partition overwrite leaves every other date as it is; the zone is
    created on first write.  With no rows nothing changes."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(zone_path)
    )


def files_per_partition(
    spark: SparkSession, zone_path: str, partition_column: str | list[str] = PROCESSED_PARTITION
) -> DataFrame:
    """Data files and rows per partition value, from the file metadata column.

    Rows are counted per file first, so the second aggregation sees one row per
    file whatever the size of a partition."""
    keys = [partition_column] if isinstance(partition_column, str) else list(partition_column)
    per_file = (
        read_zone(spark, zone_path)
        .select(*keys, F.col("_metadata.file_path").alias("file"))
        .groupBy(*keys, "file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("files"), F.sum("rows").cast("long").alias("rows")
    )


def _readable(spark: SparkSession, path: str, form: str = "parquet") -> bool:
    """Whether there is anything to read at ``path``."""
    try:
        spark.read.format(form).load(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def _contents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Number and digest of the rows of each hour, which tell whether two copies differ."""
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in columns]).cast("decimal(38,0)")
    return rows.groupBy(*RAW_PARTITIONS).agg(F.count(F.lit(1)).alias("n"), F.sum(digest).alias("digest"))


def compact_hours(spark: SparkSession, zone_path: str, target_path: str | None = None, max_files: int = 1) -> DataFrame:
    """Merge the files of each hour folder into at most ``max_files``, in place or in
    another zone.

    Hours that need no change are left alone: those with few enough files and, in another
    zone, with all rows.  The others are first written to a work table, which must hold the
    same rows before any folder is replaced.  If a run breaks off while it replaces folders,
    that table still has their rows.

    A zone that a stream writes to can't be compacted in place, since its readers follow the
    stream's log of files.  Compact it into ``target_path``, and promote from there; later
    runs bring only the hours there that have changed.  No other job may write to the target
    meanwhile.  Returns year, month, day, hour, rows, files_before and files_after."""
    target = target_path or zone_path
    if _readable(spark, f"{target}/_spark_metadata", "text"):
        raise ValueError(f"{target} belongs to a stream; compact it into another zone")
    rows = read_zone(spark, zone_path)
    work = new_work_dir(spark, "compact")
    files_per_partition(spark, zone_path, RAW_PARTITIONS).write.parquet(f"{work}/before")
    before = spark.read.parquet(f"{work}/before").withColumnRenamed("files", "files_before")
    pending = before
    if _readable(spark, target):
        done = files_per_partition(spark, target, RAW_PARTITIONS).withColumnRenamed("rows", "held")
        fine = done.where(F.col("files") <= max_files)
        pending = before.join(fine, RAW_PARTITIONS, "left").where("held is null or held != rows")

    def dealt(df: DataFrame) -> DataFrame:
        place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return df.repartition(*RAW_PARTITIONS, F.pmod(place, F.lit(max_files)))

    moved = rows.join(pending.select(*RAW_PARTITIONS), RAW_PARTITIONS, "left_semi")
    moved.write.partitionBy(*RAW_PARTITIONS).parquet(f"{work}/rows")
    if _readable(spark, f"{work}/rows"):
        copy = spark.read.schema(rows.schema).parquet(f"{work}/rows")
        lost = _contents(moved, rows.columns).exceptAll(_contents(copy, rows.columns)).count()
        if lost:
            raise RuntimeError(f"{lost} hours of {zone_path} changed while they were copied; nothing was replaced")
        writer = dealt(copy).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*RAW_PARTITIONS).parquet(target)
        spark.catalog.refreshByPath(target)
    after = files_per_partition(spark, target, RAW_PARTITIONS).select(*RAW_PARTITIONS, F.col("files").alias("files_after"))
    counts = [F.col(c).cast("long").alias(c) for c in ("rows", "files_before", "files_after")]
    return before.join(after, RAW_PARTITIONS).select(*RAW_PARTITIONS, *counts)
