"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as hn


def _brute(rows: list[tuple], chosen, positives: int = 5, negatives: int = 3) -> list[tuple]:
    rows = [(k, i, v, label) for k, (i, v, label) in enumerate(rows) if None not in (i, v, label) and None not in v]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for k, i, v, label in rows:
        if not chosen(i):
            continue
        near = sorted((-score(v, w), j) for m, j, w, other in rows if m != k and other == label)[:positives]
        for s, p in near:
            missed = sorted((-n, j) for _, j, w, other in rows if other != label for n in [score(v, w)] if 50 * -s <= 100 * n <= 95 * -s)
            found += [(i, p, r, j, -s, -n) for r, (n, j) in enumerate(missed[:negatives], 1)]
    return sorted(found)


def _vectors() -> list[tuple]:
    draw = random.Random(3)
    centres = [[draw.gauss(0, 40) for _ in range(10)] for _ in range(6)]
    near = lambda c: [math.floor(x + draw.gauss(0, 25)) for x in c]
    rows = [(i, near(draw.choice(centres)), draw.choice([1, 1, 1, 2, 3, 4])) for i in range(600)]
    rows += [(700 + i, [30] * 10, i % 3) for i in range(60)]  # many equal vectors
    rows += [(800, None, 1), (810, [1] * 10, None), (None, [50] * 10, 1), (820, [5, None] * 5, 2), (830, [60, 60], 2), (840, [], 2), (850, [9] * 10, 99), (860, [0] * 10, 1)]
    return rows + [rows[10], rows[11]]


@pytest.mark.parametrize("block", [100, 4096])
def test_hard_negatives_match_all_pairs(spark, block):
    rows = _vectors()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<long>, label int, id string, score int").repartition(5)
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, block=block)
    want = _brute(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want
    assert hn.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(df, F.lit(False)).count() == 0


def test_summaries_bound_every_score():
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(40, 30)) * 100, draw.normal(size=(50, 30)) * 100
    widths = []
    for segments in (1, 4, 7, 30):
        (means, spreads), (others, more) = hn.summaries(a, segments), hn.summaries(b, segments)
        middle, around = means @ others.T, spreads @ more.T
        assert (np.abs(a @ b.T - middle) <= around + 1e-6).all()
        widths.append(around.mean())
    assert widths == sorted(widths, reverse=True) and widths[-1] < 1e-6


def test_whole_numbers(spark):
    row = spark.sql("SELECT array(0.5f, -0.001f, float('nan'), float('inf'), null) AS v").select(hn.whole(F.col("v"), 256).alias("v")).first()
    assert row.v == [128, -1, None, None, None]
