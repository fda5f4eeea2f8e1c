"""Medians by counts, runs with what follows them, levels between reports and compared versions, each against plain Python."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tidemark.functions.arrays import first_difference, same_elements
from tidemark.operators.aggregates import distribution_stats
from tidemark.plans.vehicles import route_revisions, stop_legs


@pytest.mark.parametrize("step", [1, 10, 1000])
def test_distribution_stats(spark, step):
    draw = random.Random(5)
    groups = {"odd": [draw.randrange(300) for _ in range(401)], "even": [draw.randrange(-50, 90) for _ in range(200)], "same": [7] * 300,
              "two": [1, 1000], "one": [-4], "wide gap": [5] * 50 + [900] * 50, None: [3, 4, 4]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("odd", None), ("nothing", None)]
    found = distribution_stats(spark.createDataFrame(rows, "k string, v long").repartition(5), ["k"], "v", step).collect()
    assert {r.k: (r.rows, r.total, r.largest, r.median) for r in found} == {k: (len(v), sum(v), max(v), statistics.median(v)) for k, v in groups.items()}


def test_arrays_are_compared_by_position_and_as_sets(spark):
    cases = {((1, 2, 3), (1, 2, 3)): (None, True), ((1, 2), (2, 1)): (1, True), ((1, 2), (1, 2, 2)): (3, True), ((), (5,)): (1, False), ((), ()): (None, True),
             ((4, 4, 1), (4, 1)): (2, True), ((9, 8), (9, 7)): (2, False)}
    rows = [(list(a), list(b)) for a, b in cases]
    found = spark.createDataFrame(rows, "a array<long>, b array<long>").select("a", "b", first_difference(F.col("a"), F.col("b")), same_elements(F.col("a"), F.col("b")))
    assert {(tuple(r[0]), tuple(r[1])): (r[2], r[3]) for r in found.collect()} == cases


def _stops(spark, rows):
    at = lambda hour, day=1: datetime.datetime(2026, 3, day, hour)
    return spark.createDataFrame([(v, s, at(h), at(*logged)) for v, s, h, logged in rows], "vehicleid long, stops string, start timestamp_ntz, logged_at timestamp_ntz")


def test_late_rows_are_inserted_or_added(spark):
    late, soon = (1, 2), (23, 1)
    rows = [(1, "A", 8, soon), (1, "X", 9, late), (1, "B", 10, soon), (1, "Y", 11, late), (1, "Z", 12, late), (2, "Q", 7, late), (2, "R", 8, late), (3, "S", 7, soon),
            (4, "A", 8, late), (4, "B", 8, soon)]
    found = route_revisions(_stops(spark, rows), ["vehicleid"], F.to_date("logged_at") > F.to_date("start")).collect()
    assert {r.vehicleid: tuple(r)[1:] for r in found} == {1: (["A", "B"], ["A", "X", "B", "Y", "Z"], 1, 2), 2: ([], ["Q", "R"], 0, 2), 3: (["S"], ["S"], 0, 0),
                                                          4: (["B"], ["A", "B"], 1, 0)}


def test_legs_lead_from_the_last_row_of_a_visit(spark):
    on = (23, 1)
    rows = [(1, "A", 6, on), (1, " a ", 7, on), (1, None, 7, on), (1, "A", 7, on), (1, "B", 9, on), (1, "B", 12, on), (1, "A", 13, on), (2, "C", 5, on)]
    hour = 3_600_000_000
    assert sorted(tuple(r) for r in stop_legs(_stops(spark, rows)).collect()) == [("A", "B", 2 * hour), ("B", "A", hour)]


def test_longer_stop_logs_take_more_tasks(spark):
    at = lambda minute: datetime.datetime(2026, 1, 5, 8, minute)
    rows = [(vehicle, code, at(minute), at(minute)) for vehicle in range(30) for minute, code in ((0, "A"), (5, "B"))]
    legs = stop_legs(spark.createDataFrame(rows, "vehicleid long, stops string, start timestamp_ntz, logged_at timestamp_ntz"), rows_per_task=3)
    assert legs.rdd.getNumPartitions() == 21
    assert [tuple(r) for r in legs.collect()] == [("A", "B", 300_000_000)] * 30
