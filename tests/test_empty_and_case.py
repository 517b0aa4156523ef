"""Dates without rows, and element names that differ only in case."""

from __future__ import annotations

import datetime as dt

from xmlzones import jobs


def test_a_date_without_rows_promotes_nothing(spark, sf001):
    for job in (jobs.promote_day, jobs.promote_untyped):
        empty = job(spark, sf001, dt.date(1999, 1, 1))
        assert empty.count() == 0
        assert empty.columns == job(spark, sf001).columns


def test_inferred_columns_can_be_written(spark, sf001, tmp_path):
    wide = jobs.flatten_inferred(spark, sf001)
    assert {"title", "Title"} <= set(wide.columns)
    wide.write.parquet(str(tmp_path / "wide"))
    assert wide.sparkSession.read.parquet(str(tmp_path / "wide")).columns == wide.columns
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
