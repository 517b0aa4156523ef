"""Results do not depend on the session time zone."""

from __future__ import annotations

import brute_force as bf
import pytest

from xmlzones import jobs

JOBS = [
    jobs.hour_partitions,
    jobs.encode_catalog_xml,
    jobs.clean_records_by_hour,
    jobs.missed_by_promotion,
    jobs.catalog_roundtrip,
    jobs.stamp_run_date,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_time_zone(spark, sf001, job):
    utc = bf.spark_rows(job(spark, sf001), job(spark, sf001).columns)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, sf001)
        other = bf.spark_rows(df, df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
