"""Incremental jobs run to completion over the tables present: each starts its stream
with an ``availableNow`` trigger, waits for it, and returns the resulting table.

State, logs and checkpoints live in a fresh folder under the session's
checkpoint root, so every run is independent; pointing the library functions
in :mod:`tidemark.streaming.ingest` at a fixed folder resumes from it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_path
from tidemark.streaming.ingest import district_upsert, employee_ingest, vehicle_daily_routes


def district_reports_upsert(spark: SparkSession, base: str) -> DataFrame:
    """District reports merged into one row per district and day, the latest load winning."""
    return district_upsert(spark, base, "district_reports.parquet", scratch_path(spark, "district-upsert"))


def employee_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Posted employee records appended once per request, bad bodies quarantined."""
    return employee_ingest(spark, base, "employee_posts.parquet", scratch_path(spark, "employee-ingest"))


def vehicle_daily_routes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle and day, stop count and time range maintained from the stop log stream."""
    return vehicle_daily_routes(spark, base, "vehicle_stops.parquet", scratch_path(spark, "vehicle-routes"))


DISTRICT_REPORTS_UPSERT_SQL = """
SELECT district, state, report_date, deceased, positive, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY district, report_date
                               ORDER BY loaded_at DESC, deceased DESC, positive DESC NULLS LAST) AS rk
  FROM district_reports WHERE deceased IS NOT NULL) WHERE rk = 1
"""
VEHICLE_DAILY_ROUTES_SQL = """
SELECT vehicleid, start::DATE AS day, count(*) AS stop_count, min(start) AS first_start, max(start) AS last_start
FROM (SELECT DISTINCT * FROM vehicle_stops WHERE stops IS NOT NULL) GROUP BY vehicleid, start::DATE
"""
EMPLOYEE_INGEST_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM employee_posts),
j AS (SELECT *, CASE WHEN json_type(b) = 'OBJECT' THEN b::JSON END AS doc FROM p),
t AS (SELECT *, json_type(doc, '$.first') AS tf, json_type(doc, '$.last') AS tl, json_type(doc, '$.pay') AS tp,
             doc->>'$.pay' AS ptext FROM j),
v AS (SELECT request_id, received_at, doc->>'$.first' AS first, doc->>'$.last' AS last,
             CASE WHEN tp IN ('UBIGINT', 'BIGINT') THEN try_cast(ptext AS BIGINT)
                  WHEN tp = 'VARCHAR' AND regexp_full_match(ptext, '[0-9]+') THEN try_cast(ptext AS BIGINT) END AS pay,
             tp
      FROM t WHERE doc IS NOT NULL AND tf IN ('VARCHAR', 'NULL') AND tl IN ('VARCHAR', 'NULL')
        AND (tp = 'NULL' OR (tp IN ('UBIGINT', 'BIGINT', 'VARCHAR')
             AND (CASE WHEN tp IN ('UBIGINT', 'BIGINT') THEN try_cast(ptext AS BIGINT)
                       WHEN regexp_full_match(ptext, '[0-9]+') THEN try_cast(ptext AS BIGINT) END) IS NOT NULL)))
SELECT request_id, first, last, pay, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, first NULLS FIRST, last NULLS FIRST,
                                                                pay NULLS FIRST) AS rk FROM v) WHERE rk = 1
"""
