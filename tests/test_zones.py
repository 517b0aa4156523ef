"""Zone writes: dynamic date overwrite, empty promotions, missing zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from xmlzones.plans import promote as promotion
from xmlzones.sources import zones


def test_dynamic_overwrite_replaces_only_written_dates(spark, scratch):
    zone = f"{scratch}/processed"
    first = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v int, date_partition date")
    zones.overwrite_date_partitions(first, zone)
    zones.overwrite_date_partitions(spark.createDataFrame([(9, dt.date(2024, 1, 2))], "v int, date_partition date"), zone)
    assert sorted(r.v for r in zones.read_zone(spark, zone).collect()) == [1, 9]


def test_promoting_an_empty_day_changes_nothing(spark, sf001, scratch):
    raw = f"{sf001}/raw_book_records.parquet"
    zone = f"{scratch}/processed"
    before = promotion.promote_day(spark, raw, zone, "2026-03-05", None)
    assert before.rows > 0
    empty = promotion.promote_day(spark, raw, zone, "2026-03-20", None)
    assert empty.rows == 0
    assert zones.read_zone(spark, zone).count() == before.rows


def test_missing_raw_zone_fails_before_writing(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        promotion.promote_day(spark, f"{scratch}/no-such-zone", f"{scratch}/processed", "2026-03-05", None)
    with pytest.raises(AnalysisException):
        zones.read_zone(spark, f"{scratch}/processed")


def test_failed_validation_writes_nothing(spark, sf001, scratch):
    raw = f"{sf001}/raw_book_records.parquet"
    with pytest.raises(TypeError):
        promotion.promote_day(spark, raw, f"{scratch}/processed", "2026-03-05", "title int")
    with pytest.raises(ValueError):
        promotion.promote_day(spark, raw, f"{scratch}/processed", "2026-03-05", "Title string")
    with pytest.raises(AnalysisException):
        zones.read_zone(spark, f"{scratch}/processed")


def test_replayed_requests_report_rows_per_request(spark, sf001, scratch):
    raw = f"{sf001}/raw_book_records.parquet"
    requests = spark.read.parquet(f"{sf001}/promote_requests.parquet")
    reports = promotion.replay_requests(spark, raw, f"{scratch}/processed", requests, None)
    assert [r.run_id for r in reports] == [
        r.run_id for r in requests.orderBy("requested_at", "run_id").collect()
    ]
    per_date = {
        r.d: r.n
        for r in spark.read.parquet(raw).groupBy(F.make_date("year", "month", "day").alias("d")).agg(F.count("*").alias("n")).collect()
    }
    assert all(r.rows == per_date.get(r.run_date, 0) for r in reports)
    frame = promotion.reports_frame(spark, reports)
    assert frame.columns == ["run_id", "run_date", "rows"] and frame.count() == len(reports)
