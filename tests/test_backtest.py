"""The backtest against separate forecasts, each made from the rows up to one cutoff, and against NumPy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tests.test_text_and_forecast import _numpy_forecast
from tidemark.operators import forecast as fc
from tidemark.operators.backtest import backtest
from tidemark.plans.forecast import district_series_of, forecast_backtest


def _outcome(predicted, spread, actual) -> tuple:
    inside = lambda k: sum(p - k * spread <= y <= p + k * spread for p, y in zip(predicted, actual))
    return sum(predicted), sum(actual), sum(abs(p - y) for p, y in zip(predicted, actual)), inside(1), inside(2)


def test_cutoffs_equal_separate_forecasts(spark, medium):
    series = district_series_of(spark.read.parquet(f"{medium}/district_reports.parquet")).cache()
    daily: dict = {}
    for r in series.orderBy("district", "position").collect():
        daily.setdefault(r.district, []).append(r.daily)
    want = {}
    lengths = spark.createDataFrame([(d, len(y)) for d, y in daily.items()], "district string, length int")
    for back in (14, 42, 182):
        cut = series.join(lengths, "district").where(F.col("position") <= F.col("length") - back).select(series["*"])
        model, _, future = fc.forecast_frames(cut, "district")
        ahead: dict = {}
        for r in future.orderBy("position").collect():
            ahead.setdefault(r.district, []).append(r.predicted)
        for r in model.collect():
            want[r.district, r.n] = (r.degree, *_outcome(ahead[r.district], r.s, daily[r.district][r.n:r.n + 14]))
    found = {(r[0], r[1]): tuple(r)[2:] for r in forecast_backtest(spark, medium).collect()}
    assert len(want) > 20 and {k: found.get(k) for k in want} == want
    assert set(found) == {(d, m) for d, y in daily.items() for m in range(len(y) - 14, 12, -14)}


def test_long_series_and_numpy(spark):
    draw = random.Random(1)
    shapes = {"waves": [round(500 + 400 * np.sin(i / 90) + draw.gauss(0, 30)) for i in range(1, 1200)], "few": [draw.randrange(9) for _ in range(26)],
              "least": [draw.randrange(50) for _ in range(27)], "zeros": [0] * 41, "falls": [draw.randrange(-90, 40) for _ in range(60)]}
    rows = [(k, i, y) for k, ys in shapes.items() for i, y in enumerate(ys, 1)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in backtest(spark.createDataFrame(rows, "name string, position long, daily long"), "name").collect()}
    want = {}
    for name, ys in shapes.items():
        for m in range(len(ys) - 14, 12, -14):
            if name != "waves" or m % 5 == 0:
                degree, ahead, spread = _numpy_forecast(np.array(ys[:m], float))
                want[name, m] = (degree, *map(int, _outcome(ahead.tolist(), spread, ys[m:m + 14])))
    assert {k: found[k] for k in want} == want and not any(name == "few" for name, _ in found)
