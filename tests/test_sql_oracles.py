"""Jobs that SQL can state, compared with their DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import brute_force as bf
import duckdb
import pytest

from xmlzones import job_sql, jobs

CASES = [
    (jobs.dedup_all_time, job_sql.FIRST_ARRIVAL_RAW_RECORDS_SQL),
    (jobs.trim_record_strings, job_sql.TRIMMED_RAW_RECORDS_SQL),
    (jobs.scan_raw_day, job_sql.RAW_DAY_SQL),
    (jobs.stamp_run_date, job_sql.RAW_DAY_WITH_RUN_DATE_SQL),
    (jobs.promote_day, job_sql.PROMOTED_DAY_SQL),
    (jobs.promote_untyped, job_sql.PROMOTED_DAY_SQL),
    (jobs.promote_rerun, job_sql.PROMOTED_DAY_SQL),
    (jobs.promote_backfill, job_sql.BACKFILLED_ZONE_SQL),
    (jobs.promote_stale_days, job_sql.STALE_DAYS_SQL),
    (jobs.reconcile_catalog, job_sql.UNDELIVERED_BOOKS_SQL),
    (jobs.unpromoted_days, job_sql.UNREQUESTED_DATES_SQL),
    (jobs.missed_by_promotion, job_sql.ROWS_AFTER_LAST_REQUEST_SQL),
    (jobs.hour_partitions, job_sql.MESSAGE_HOURS_SQL),
    (jobs.stamp_processing_time, job_sql.STAMPED_MESSAGES_SQL),
    (jobs.read_topic_stream, job_sql.BOOK_TOPIC_SQL),
    (jobs.read_topic_from_offsets, job_sql.BOOK_TOPIC_FROM_OFFSET_20_SQL),
    (jobs.publish_documents_job, job_sql.PUBLISHED_DOCUMENTS_SQL),
    (jobs.message_roundtrip, job_sql.ROUND_TRIP_TEXT_SQL),
    (jobs.declared_schema_columns, job_sql.DECLARED_COLUMNS_SQL),
    (jobs.declared_schema_problems, job_sql.DECLARED_PROBLEMS_SQL),
    (jobs.schema_validation_report, job_sql.SCHEMA_REPORT_SQL),
    (jobs.schema_missing_columns, job_sql.MISSING_COLUMNS_SQL),
    (jobs.schema_extra_columns, job_sql.EXTRA_COLUMNS_SQL),
    (jobs.schema_type_check, job_sql.TYPE_MISMATCHES_SQL),
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(bf.norm(x) for x in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, table_dir, job, sql):
    cols, expected = duck_rows(table_dir, sql)
    got = job(spark, table_dir)
    assert got.columns == cols
    assert bf.spark_rows(got, cols) == expected
