"""Physical plans: pushdown, pruning, a single parse, shuffles where intended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from xmlzones import jobs
from xmlzones.plans import promote as promotion
from xmlzones.sources import zones


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def operators(plan: str, name: str) -> int:
    """How many operators of one kind the formatted plan's details list."""
    return sum(1 for line in plan.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].startswith(name))


def test_message_parse_pushes_topic_filter_and_prunes_columns(spark, sf001):
    plan = plan_of(jobs.clean_records_by_hour(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,catalog-books)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan
    assert operators(plan, "ArrowEvalPython") == 1
    # One shuffle spreads the parse; one more groups records, after a partial aggregate.
    assert "partial_min" in plan


def test_no_python_in_encoding_or_promotion(spark, sf001, scratch):
    assert "Python" not in plan_of(jobs.encode_catalog_xml(spark, sf001))
    rows = promotion.prepare_promotion(
        zones.read_zone(spark, f"{sf001}/raw_book_records.parquet"), [dt.date(2026, 3, 5)], None
    )
    plan = plan_of(rows)
    assert "Python" not in plan
    assert "Exchange" not in plan
    assert "PushedFilters" in plan and "EqualTo(day,5)" in plan


def test_day_scan_prunes_partition_folders(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/raw_book_records.parquet")
    raw.write.partitionBy("year", "month", "day", "hour").parquet(f"{scratch}/raw")
    plan = plan_of(zones.scan_day(spark, f"{scratch}/raw", dt.date(2026, 3, 5)))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "(day#" in plan and "= 5)" in plan
    assert zones.scan_day(spark, f"{scratch}/raw", "2026-03-05").count() == raw.where(
        "year = 2026 AND month = 3 AND day = 5"
    ).count()


def test_promotion_writes_at_most_eight_files_per_date(spark, sf001):
    per_date = jobs.compact_day_files(spark, sf001).collect()
    assert per_date and all(1 <= r.files <= 8 for r in per_date)
    raw = spark.read.parquet(f"{sf001}/raw_book_records.parquet")
    expected = {
        r.d: r.n for r in raw.groupBy(F.make_date("year", "month", "day").alias("d")).agg(F.count("*").alias("n")).collect()
        if dt.date(2026, 3, 1) <= r.d <= dt.date(2026, 3, 14)
    }
    assert {r.date_partition: r.rows for r in per_date} == expected


def test_redelivery_join_uses_an_aggregate_not_a_window(spark, sf001):
    plan = plan_of(jobs.redelivered_messages(spark, sf001))
    assert operators(plan, "Window") == 0
    assert operators(plan, "ArrowEvalPython") == 0
    assert "partial_min" in plan


def test_every_day_is_spread_by_one_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_book_records.parquet")
    plan = plan_of(promotion.spread_for_write(promotion.prepare_promotion(raw, None, None)))
    assert operators(plan, "Exchange") == 1
    assert "hashpartitioning(date_partition" in plan


def test_a_repeated_row_of_a_path_map_zone_goes_to_several_files(spark, tmp_path):
    when = ["timestamp '2026-03-05 01:00:00' AS processing_time", "2026 AS year", "3 AS month", "5 AS day", "1 AS hour"]
    spark.range(0, 1200, 1, 12).selectExpr("map('title', 'x') AS fields", *when).write.parquet(str(tmp_path / "raw"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join such small files
    spark.conf.set(merging, "false")
    try:
        report = promotion.promote_day(spark, str(tmp_path / "raw"), str(tmp_path / "processed"), "2026-03-05", None)
    finally:
        spark.conf.unset(merging)
    files = list((tmp_path / "processed" / "date_partition=2026-03-05").glob("*.parquet"))
    assert report.rows == 1200
    assert 1 < len(files) <= promotion.MAX_FILES_PER_DATE
