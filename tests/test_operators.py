"""Operators against brute-force Python versions on small rows built here, odd ones included."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.aggregates import attach_group_counts
from tidemark.operators.ordering import global_position, keyed_position


def _rand_rows(seed, n=300, keys=4, days=3):
    rnd = random.Random(seed)
    return [(rnd.randrange(keys), rnd.randrange(days), rnd.randrange(20), rnd.choice(["a", "b", "u", None]), i)
            for i in range(n)]


SCHEMA = "k int, day int, t int, sym string, id int"


def test_positions(spark):
    rows = _rand_rows(9, n=500)
    df = spark.createDataFrame(rows, SCHEMA)
    glob = global_position(df, [F.col("t"), F.col("id")], partitions=5).collect()
    assert sorted((r.t, r.id) for r in glob) == [(r.t, r.id) for r in sorted(glob, key=lambda r: r.position)]
    assert sorted(r.position for r in glob) == list(range(1, len(rows) + 1))
    keyed = keyed_position(df, ["k"], [F.col("day"), F.col("t"), F.col("id")], [F.col("day")]).collect()
    for k in {r[0] for r in rows}:
        mine = sorted([r for r in keyed if r.k == k], key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.day, r.t, r.id) for r in mine] == sorted((r.day, r.t, r.id) for r in mine)


def test_group_counts_with_ties_and_a_hot_value(spark):
    # one value holds half of the rows, 3000 groups tie, and nulls form a group of their own
    values = ["hot"] * 6000 + [f"v{i % 3000}" for i in range(6000)] + [None] * 3
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i int").repartition(7)
    rows = attach_group_counts(df, ["v"], "n").collect()
    assert sorted(r.i for r in rows) == list(range(len(values)))
    assert {(r.v, r.n) for r in rows} == {("hot", 6000), (None, 3), *((f"v{i}", 2) for i in range(3000))}
