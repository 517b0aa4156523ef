"""DuckDB SQL stating the expected result of the jobs that SQL can express.

Each constant reads the feed's tables registered as views under their own names
and is compared with the job of the same subject in the tests.  Jobs that parse
XML have no SQL here; they are checked against brute-force versions instead.
"""

# Raw-zone rows collapsed to their first arrival (dedup_all_time).
FIRST_ARRIVAL_RAW_RECORDS_SQL = """
SELECT id, title, author_fname, author_lname, isbn, edition, first_time AS processing_time,
       CAST(year(first_time AT TIME ZONE 'UTC') AS INT) AS year,
       CAST(month(first_time AT TIME ZONE 'UTC') AS INT) AS month,
       CAST(day(first_time AT TIME ZONE 'UTC') AS INT) AS day,
       CAST(hour(first_time AT TIME ZONE 'UTC') AS INT) AS hour
FROM (
  SELECT id, title, author_fname, author_lname, isbn, edition, min(processing_time) AS first_time
  FROM raw_book_records
  GROUP BY id, title, author_fname, author_lname, isbn, edition
)
"""

# Every raw-zone string column with surrounding spaces removed (trim_record_strings).
TRIMMED_RAW_RECORDS_SQL = """
SELECT trim(id, ' ') AS id, trim(title, ' ') AS title, trim(author_fname, ' ') AS author_fname,
       trim(author_lname, ' ') AS author_lname, trim(isbn, ' ') AS isbn, trim(edition, ' ') AS edition,
       processing_time, year, month, day, hour
FROM raw_book_records
"""

# All hours of 2026-03-05 in the raw zone (scan_raw_day).
RAW_DAY_SQL = """
SELECT * FROM raw_book_records WHERE year = 2026 AND month = 3 AND day = 5
"""

# The raw rows of 2026-03-05 stamped with that date (stamp_run_date).
RAW_DAY_WITH_RUN_DATE_SQL = """
SELECT *, DATE '2026-03-05' AS date_partition
FROM raw_book_records WHERE year = 2026 AND month = 3 AND day = 5
"""

# The promoted rows of 2026-03-05: trimmed, without year/month/day, with the
# run date (promote_day, promote_untyped, promote_rerun).
PROMOTED_DAY_SQL = """
SELECT trim(id, ' ') AS id, trim(title, ' ') AS title, trim(author_fname, ' ') AS author_fname,
       trim(author_lname, ' ') AS author_lname, trim(isbn, ' ') AS isbn, trim(edition, ' ') AS edition,
       processing_time, hour, DATE '2026-03-05' AS date_partition
FROM raw_book_records WHERE year = 2026 AND month = 3 AND day = 5
"""

# The processed zone after replaying every request: each requested date with
# raw rows, promoted once (promote_backfill).
BACKFILLED_ZONE_SQL = """
SELECT trim(id, ' ') AS id, trim(title, ' ') AS title, trim(author_fname, ' ') AS author_fname,
       trim(author_lname, ' ') AS author_lname, trim(isbn, ' ') AS isbn, trim(edition, ' ') AS edition,
       processing_time, hour, make_date(year, month, day) AS date_partition
FROM raw_book_records
WHERE make_date(year, month, day) IN (SELECT run_date FROM promote_requests)
"""

# Raw-zone dates no request covers, with row counts (unpromoted_days).
UNREQUESTED_DATES_SQL = """
SELECT make_date(year, month, day) AS run_date, count(*) AS records
FROM raw_book_records
WHERE make_date(year, month, day) NOT IN (SELECT run_date FROM promote_requests)
GROUP BY 1
"""

# Raw rows later than the last request for their UTC date (missed_by_promotion).
ROWS_AFTER_LAST_REQUEST_SQL = """
SELECT r.*
FROM raw_book_records r
LEFT JOIN (SELECT run_date, max(requested_at) AS latest FROM promote_requests GROUP BY run_date) q
  ON CAST(r.processing_time AT TIME ZONE 'UTC' AS DATE) = q.run_date
WHERE q.latest IS NULL OR r.processing_time > q.latest
"""

# Message rows with their UTC partition values (hour_partitions).
MESSAGE_HOURS_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS processing_time,
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INT) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INT) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INT) AS day,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INT) AS hour
FROM topic_messages
"""

# Message rows stamped with their own timestamp (stamp_processing_time).
STAMPED_MESSAGES_SQL = """
SELECT *, "timestamp" AS processing_time FROM topic_messages
"""

# The catalog-books records of the topic (read_topic_stream).
BOOK_TOPIC_SQL = """
SELECT * FROM topic_messages WHERE topic = 'catalog-books'
"""

# catalog-books records from offset 20 on, in every partition (read_topic_from_offsets).
BOOK_TOPIC_FROM_OFFSET_20_SQL = """
SELECT * FROM topic_messages WHERE topic = 'catalog-books' AND "offset" >= 20
"""

# One keyless message per outbound document (publish_documents).
PUBLISHED_DOCUMENTS_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(xml_content) AS value, 'catalog-books-out' AS topic
FROM outbound_xml
"""

# Outbound documents read back from the topic as text (message_roundtrip).
ROUND_TRIP_TEXT_SQL = """
SELECT xml_content AS text FROM outbound_xml
"""

# Declared fields with their stored column names (declared_schema_columns).
DECLARED_COLUMNS_SQL = """
SELECT schema_name, version, ordinal, replace(field_path, '/', '_') AS "column", data_type, nullable
FROM declared_schemas
"""

# Declared fields that cannot be stored safely (declared_schema_problems).
DECLARED_PROBLEMS_SQL = """
WITH c AS (
  SELECT schema_name, version, field_path, replace(field_path, '/', '_') AS col FROM declared_schemas
)
SELECT DISTINCT schema_name, version, field_path, problem FROM (
  SELECT a.schema_name, a.version, a.field_path, 'path_collision' AS problem
  FROM c a JOIN c b ON a.schema_name = b.schema_name AND a.version = b.version
   AND a.col = b.col AND a.field_path <> b.field_path
  UNION ALL
  SELECT a.schema_name, a.version, a.field_path, 'case_collision'
  FROM c a JOIN c b ON a.schema_name = b.schema_name AND a.version = b.version
   AND lower(a.col) = lower(b.col) AND a.col <> b.col
  UNION ALL
  SELECT schema_name, version, field_path, 'reserved_name' FROM c
  WHERE lower(col) IN ('processing_time', 'year', 'month', 'day', 'hour', 'date_partition')
  UNION ALL
  SELECT schema_name, version, field_path, 'needs_quoting' FROM c WHERE contains(col, '.')
)
"""

# How raw_book_records compares with every declared version
# (schema_validation_report); the other reports filter it by status.
_TABLE_COLUMNS = """
  SELECT column_name AS col,
         CASE data_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date'
           WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'raw_book_records'
"""

SCHEMA_REPORT_SQL = f"""
WITH t AS ({_TABLE_COLUMNS}),
d AS (
  SELECT schema_name, version, replace(field_path, '/', '_') AS col, arg_min(data_type, ordinal) AS expected_type
  FROM declared_schemas GROUP BY 1, 2, 3
),
v AS (SELECT DISTINCT schema_name, version FROM declared_schemas),
rep AS (
  SELECT d.schema_name, d.version, d.col, d.expected_type, t.actual_type
  FROM d LEFT JOIN t ON d.col = t.col
  UNION ALL
  SELECT v.schema_name, v.version, t.col, NULL, t.actual_type
  FROM v, t
  WHERE t.col NOT IN ('processing_time', 'year', 'month', 'day', 'hour', 'date_partition')
    AND NOT EXISTS (SELECT 1 FROM d WHERE d.schema_name = v.schema_name AND d.version = v.version AND d.col = t.col)
)
SELECT schema_name, version, col AS "column",
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN lower(expected_type) <> actual_type THEN 'type_mismatch' ELSE 'ok' END AS status,
       expected_type, actual_type
FROM rep
"""

MISSING_COLUMNS_SQL = f"""
SELECT schema_name, version, "column" FROM ({SCHEMA_REPORT_SQL}) WHERE status = 'missing'
"""

EXTRA_COLUMNS_SQL = f"""
SELECT schema_name, version, "column" FROM ({SCHEMA_REPORT_SQL}) WHERE status = 'extra'
"""

TYPE_MISMATCHES_SQL = f"""
SELECT schema_name, version, "column", expected_type, actual_type FROM ({SCHEMA_REPORT_SQL})
WHERE status = 'type_mismatch'
"""

# Catalog books without a raw record that agrees in title and author.
UNDELIVERED_BOOKS_SQL = """
WITH agreement AS (
    SELECT c.book_id, r.id IS NOT NULL AS found,
           coalesce(trim(r.title, ' '), '') = coalesce(trim(c.title, ' '), '')
           AND coalesce(trim(r.author_fname, ' '), '') = coalesce(trim(c.author.fname, ' '), '')
           AND coalesce(trim(r.author_lname, ' '), '') = coalesce(trim(c.author.lname, ' '), '') AS agrees
    FROM book_catalog c LEFT JOIN raw_book_records r ON trim(r.id, ' ') = CAST(c.book_id AS VARCHAR)
)
SELECT book_id, CASE WHEN bool_or(found) THEN 'differs' ELSE 'missing' END AS status,
       count(*) FILTER (WHERE found) AS records
FROM agreement GROUP BY book_id HAVING NOT bool_or(found AND agrees)
"""

# Dates of which the raw zone holds rows that arrived after their last promotion, or all
# rows if they had none.
STALE_DAYS_SQL = """
WITH latest AS (SELECT run_date, max(requested_at) AS at FROM promote_requests GROUP BY run_date)
SELECT make_date(r.year, r.month, r.day) AS run_date,
       count(*) FILTER (WHERE r.processing_time <= l.at) AS rows_before, count(*) AS rows_after
FROM raw_book_records r LEFT JOIN latest l ON l.run_date = make_date(r.year, r.month, r.day)
GROUP BY 1 HAVING rows_before < rows_after
"""
