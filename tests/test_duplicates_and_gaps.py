"""Re-sent file grouping and gap-filled series against plain-Python versions, on rows
built here with the awkward cases: missing names, bodies and receive times, empty
bodies, a hot group and repeated rows."""

import datetime
import hashlib

from tidemark.plans import forecast
from tidemark.plans.rules import duplicate_files

T0 = datetime.datetime(2026, 3, 1, 8, 0, 0)
# made-up rule file rows: (doc_id, file_name, received_at, body)
FILES = [
    (1, "edge.json", T0, '{"A": []}'),
    (2, "edge.json", T0 + datetime.timedelta(days=3), '{"A": []}'),      # copy of 1
    (3, "edge.json", T0 + datetime.timedelta(days=1), '{"A": [{}]}'),    # same name, other body
    (4, "core.json", T0, '{"A": []}'),                                    # same body, other name
    (5, "empty.json", None, ""),                                          # empty bodies compare too
    (6, "empty.json", T0, ""),
    (7, None, T0, '{"A": []}'),                                           # no name: not compared
    (8, "nobody.json", T0, None),                                         # no body: not compared
    (9, "nobody.json", T0, None),
    (10, "late.json", None, "{}"),                                        # unknown receive times go last
    (11, "late.json", None, "{}"),
    (12, "late.json", T0, "{}"),
    (2, "edge.json", T0 + datetime.timedelta(days=3), '{"A": []}'),      # an exact repeat of a row
] + [(100 + i, "hot.json", T0 + datetime.timedelta(minutes=i), "{}") for i in range(60)]
SCHEMA = "doc_id long, file_name string, received_at timestamp, body string"


def _expected(rows):
    groups = {}
    for doc_id, name, received, body in rows:
        if name is None or body is None:
            continue
        digest = hashlib.sha256(body.encode("utf-8")).hexdigest()
        groups.setdefault((name, digest), []).append((doc_id, received))
    out = set()
    for (name, digest), members in groups.items():
        if len(members) < 2:
            continue
        first = min(members, key=lambda m: (m[1] is None, m[1] or T0, m[0]))
        for doc_id, received in members:
            out.add((name, digest, doc_id, received, len(members), first[0], (doc_id, received) != first))
    return out


def test_duplicate_files_match_plain_python(spark):
    docs = spark.createDataFrame(FILES, SCHEMA)
    got = {tuple(r) for r in duplicate_files(docs.repartition(4)).collect()}
    assert got == _expected(FILES)
    by_name = {r[0]: r for r in got}
    assert by_name["late.json"][5] == 12
    assert "core.json" not in by_name and "nobody.json" not in by_name


def test_duplicate_files_shuffle_digests_not_bodies(spark):
    docs = spark.createDataFrame(FILES, SCHEMA)
    plan = duplicate_files(docs)._jdf.queryExecution().executedPlan().toString()
    for exchange in [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]:
        assert "body_sha256" in exchange and "body#" not in exchange


def test_series_job_reports_conflicting_days(spark, tmp_path):
    # made up for the test: the first day is corrected upwards, the second sent twice alike
    day = datetime.date(2026, 3, 1)
    reports = [("North", day, 4, T0), ("North", day, 6, T0 + datetime.timedelta(hours=1)), ("North", day + datetime.timedelta(days=1), 9, T0),
               ("North", day + datetime.timedelta(days=1), 9, T0), ("South", day, None, T0), ("South", day, 1, T0)]
    schema = "district string, report_date date, deceased long, loaded_at timestamp_ntz"
    spark.createDataFrame(reports, schema).write.parquet(str(tmp_path / "district_reports.parquet"))
    series = forecast.district_daily_deaths(spark, str(tmp_path), str(tmp_path / "conflicts"))
    assert sorted((r.district, r.position, r.cumulative, r.daily) for r in series.collect()) == [("North", 1, 6, 0), ("North", 2, 9, 3), ("South", 1, 1, 0)]
    found = spark.read.parquet(str(tmp_path / "conflicts")).collect()
    assert [tuple(r) for r in found] == [("North", day, 4, 6)]
