"""Incremental jobs: results do not depend on batch boundaries, and a restart from the
checkpoint after more input arrives adds no duplicates and loses nothing."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from tests.compare import assert_same
from tidemark.plans.streams import DISTRICT_REPORTS_UPSERT_SQL, EMPLOYEE_INGEST_SQL, VEHICLE_DAILY_ROUTES_SQL
from tidemark.streaming.ingest import district_upsert, employee_ingest, vehicle_daily_routes


def _split(src, folder, name, parts, sort_by=None):
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _restart_case(spark, odd, table, job, sql, sort_by=None):
    stage = tempfile.mkdtemp(prefix="stream-src-")
    later = tempfile.mkdtemp(prefix="stream-later-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    paths = _split(f"{odd}/{table}.parquet", later, table, 4, sort_by)
    for p in paths[:2]:
        shutil.copy(p, stage)
    job(spark, stage, f"{table}-*.parquet", work, files_per_trigger=1)
    for p in paths[2:]:
        shutil.copy(p, stage)
    result = job(spark, stage, f"{table}-*.parquet", work, files_per_trigger=1)
    assert_same(result, odd, sql)


def test_district_upsert_restart(spark, odd):
    _restart_case(spark, odd, "district_reports", district_upsert, DISTRICT_REPORTS_UPSERT_SQL)


def test_employee_ingest_restart(spark, odd):
    _restart_case(spark, odd, "employee_posts", employee_ingest, EMPLOYEE_INGEST_SQL)


def test_vehicle_routes_restart_in_log_order(spark, odd):
    _restart_case(spark, odd, "vehicle_stops", vehicle_daily_routes, VEHICLE_DAILY_ROUTES_SQL,
                  sort_by=[("logged_at", "ascending")])


def test_compacted_update_log_reads_the_same(spark, odd):
    from tidemark.streaming.ingest import DISTRICT_TABLE_COLUMNS, compact_update_log, read_update_log

    stage = tempfile.mkdtemp(prefix="stream-src-")
    later = tempfile.mkdtemp(prefix="stream-later-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    paths = _split(f"{odd}/district_reports.parquet", later, "district_reports", 4)
    for p in paths[:2]:
        shutil.copy(p, stage)
    district_upsert(spark, stage, "district_reports-*.parquet", work, files_per_trigger=1)
    keys = ["district", "report_date"]
    assert compact_update_log(spark, f"{work}/table", keys, DISTRICT_TABLE_COLUMNS) >= 0
    for p in paths[2:]:
        shutil.copy(p, stage)
    district_upsert(spark, stage, "district_reports-*.parquet", work, files_per_trigger=1)
    assert_same(read_update_log(spark, f"{work}/table", keys, DISTRICT_TABLE_COLUMNS), odd,
                DISTRICT_REPORTS_UPSERT_SQL)


def test_late_stops_and_tables_in_folders(spark, tmp_path):
    # made up for the test: the second batch holds a stop logged 60 days late, and copies of the first
    rows = [(1, "S1", "2026-03-08 01:30:00", "2026-03-08 02:00:00"), (1, "S2", "2026-05-30 23:59:59", "2026-05-31 00:10:00"),
            (1, "S3", "2026-03-08 23:00:00", "2026-06-30 00:00:00")]
    table = tmp_path / "vehicle_stops.parquet"
    for name, part in (("a", rows[:2]), ("b", rows[:1] + rows[2:])):
        df = spark.createDataFrame(part, "vehicleid long, stops string, start string, logged_at string")
        df.selectExpr("vehicleid", "stops", "CAST(start AS timestamp_ntz) start", "CAST(logged_at AS timestamp_ntz) logged_at"
                      ).coalesce(1).write.mode("append").parquet(str(table))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = vehicle_daily_routes(spark, str(tmp_path), "vehicle_stops.parquet", str(tmp_path / "work"), files_per_trigger=1)
        assert sorted((str(r.day), r.stop_count) for r in found.collect()) == [("2026-03-08", 2), ("2026-05-30", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
