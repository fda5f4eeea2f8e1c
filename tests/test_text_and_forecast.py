"""Text functions and the forecast against plain Python and NumPy written from their definitions."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import find_all, ngrams, replace_simultaneously, tokens
from tidemark.operators import forecast as fc
from tidemark.plans import words


def _redact(text, mapping):
    out, i, n = [], 0, 0
    terms = sorted(mapping, key=len, reverse=True)
    while i < len(text):
        for t in terms:
            if text.startswith(t, i):
                out.append(mapping[t])
                i += len(t)
                n += 1
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out), n


def test_redaction_is_simultaneous(spark):
    texts = ["2020 2021", "x20202021y", "", None, "20212020", "no years", "2020\n2021 ünï 2020"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    mapping = {"2020": "2021", "2021": "2022"}
    new, count = replace_simultaneously(F.col("text"), mapping)
    got = df.select(new.alias("t"), count.alias("n")).collect()
    for t, row in zip(texts, got):
        if t is None:
            assert row.t is None and row.n == 0
        else:
            assert (row.t, row.n) == _redact(t, mapping)


def test_tokens_bigrams_and_matches(spark):
    texts = ["  a\tb c  d ", "one", None, "Pan Pn PxxnP Paan", " x y"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", tokens(F.col("text")).alias("tk"))
    m, c, off = find_all(F.col("text"), "P[a-z]*n")
    rows = df.select("text", ngrams(F.col("tk"), 2).alias("g"), m.alias("m"), c.alias("c"), off.alias("o")).collect()
    import re
    for r in rows:
        toks = re.findall(r"[^ \t\n\r\f\v]+", r.text or "")
        assert r.g == [f"{a} {b}" for a, b in zip(toks, toks[1:])] or (r.text is None and r.g is None)
        found = [x.group(0) for x in re.finditer(r"P[a-z]*n", r.text or "")]
        assert r.m == found and r.c == len(found)
        first = next(re.finditer(r"P[a-z]*n", r.text or ""), None)
        assert r.o == (first.start() + 1 if first else 0)


def test_word_hashes_match_hashlib(spark, small):
    got = words.word_hashes(spark, small).join(words.map_columns(spark, small).withColumnRenamed("sha512", "py"),
                                               "line_no")
    lines = {r.line_no: r.value for r in spark.read.parquet(f"{small}/word_lines.parquet").collect()}
    for r in got.collect():
        assert r.sha512 == r.py == hashlib.sha512(lines[r.line_no].encode("utf-8")).hexdigest()


def _numpy_forecast(y):
    """Degree choice, refit and 14-day forecast of one series, from the written rules."""
    n = len(y)
    x = np.arange(1, n + 1, dtype=float)
    scores = {}
    for d in (2, 3, 4, 5):
        co = np.polyfit(x[: n - 7], y[: n - 7], d)
        p = np.round(np.round(np.polyval(co, x[n - 7:]), 6))
        e = [0 if yt == 0 else float(np.round(100 * (pt - yt) / yt)) for pt, yt in zip(p, y[n - 7:])]
        scores[d] = sum(abs(v) for v in e[:4]) + 2 * sum(abs(v) for v in e[4:])
    deg = min(scores, key=lambda d: (scores[d], d))
    co = np.polyfit(x, y, deg)
    r = np.round(np.round(np.polyval(co, np.arange(1, n + 15, dtype=float)), 6))
    s = np.floor(np.sqrt(np.sum((y[n - 7:] - r[n - 7:n]) ** 2) / 6))
    return deg, r[n:], s


@pytest.mark.parametrize("shape", ["square", "zeros", "hump", "noisy"])
def test_forecast_matches_numpy(spark, shape):
    n = 30
    x = np.arange(1, n + 1)
    rng = np.random.default_rng(3)
    y = {"square": (x - 1) ** 2, "zeros": 0 * x, "hump": (x - 1) * (31 - x),
         "noisy": rng.integers(0, 40, n)}[shape].astype(float)
    rows = [("k", int(i), int(v)) for i, v in zip(x, np.cumsum(y))]
    df = spark.createDataFrame(rows, "key string, pos int, c long").select(
        "key", F.date_add(F.lit("2026-01-01").cast("date"), F.col("pos")).alias("report_date"), "c")
    series = fc.daily_from_cumulative(df, "key", "report_date", "c")
    # the first daily value is 0 by definition; use the series as the job sees it
    ys = np.array([r.daily for r in series.orderBy("position").collect()], dtype=float)
    deg, future, s = _numpy_forecast(ys)
    model, _, fut = fc.forecast_frames(series, "key")
    m = model.collect()[0]
    got = [r.predicted for r in fut.orderBy("position").collect()]
    assert m.degree == deg and m.s == s
    assert got == [int(v) for v in future]


def test_short_series_give_no_forecast(spark):
    rows = [("k", i, i * 2) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "key string, pos int, c long").select(
        "key", F.date_add(F.lit("2026-01-01").cast("date"), F.col("pos")).alias("report_date"), "c")
    series = fc.daily_from_cumulative(df, "key", "report_date", "c")
    model, history, future = fc.forecast_frames(series, "key")
    assert model.count() == 0 and history.count() == 0 and future.count() == 0
