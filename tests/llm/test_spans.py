"""Places of many matches in one text, and runs apart from known spans, against plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidemark.llm import secret_scan


def test_spans_of_many_matches(spark):
    draw = random.Random(3)
    texts = ["", "none", "7", *["".join(draw.choice(["x", "é", "12", "3", " ", "😀"]) for _ in range(n)) for n in (5, 300, 2000)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: [tuple(s) for s in r.s] for r in df.select("i", secret_scan.spans(F.col("t"), "[0-9]+").alias("s")).collect()}
    assert found == {i: [(*m.span(), m.group()) for m in re.finditer("[0-9]+", t)] for i, t in enumerate(texts)}


def test_runs_apart_from_known_spans(spark):
    draw, rows = random.Random(4), [(0, [], []), (1, [(3, 9)], []), (2, [], [(3, 9)])]
    for i in range(3, 60):
        cuts = sorted(draw.sample(range(900), 2 * draw.randrange(1, 200)))
        runs = list(zip(cuts[::2], cuts[1::2]))
        known = [(a, a + draw.randrange(1, 30)) for a in draw.choices(range(900), k=draw.randrange(0, 40))]
        rows.append((i, draw.sample(runs, len(runs)), known))
    kind = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame(rows, f"i int, runs {kind}, known {kind}")
    found = {r.i: {(s["start"], s["end"]) for s in r.a} for r in df.select("i", secret_scan.apart(F.col("runs"), F.col("known")).alias("a")).collect()}
    assert found == {i: {(a, b) for a, b in runs if not any(s < b and a < e for s, e in known)} for i, runs, known in rows}


def test_a_text_with_thousands_of_keys_and_clashing_columns(spark):
    # made up for the test: keys that stand for nothing
    draw = random.Random(5)
    text = "\n".join(f"{draw.getrandbits(128):032x}" for _ in range(3000))
    df = spark.createDataFrame([(1, text, "a", "b"), (2, None, "c", "d")], "doc_id long, text string, known string, runs string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(df).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1].secrets] == [("hex", 33 * k, 33 * k + 32) for k in range(3000)]
    assert (found[1].known, found[2].runs, found[2].secrets, found[1].text == text) == ("a", "d", [], True)
    assert secret_scan.find_secrets(df.limit(0)).count() == 0
