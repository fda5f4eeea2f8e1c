"""The quality classifier: accuracy on held-out texts, tables that add up, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import quality_model as qm
from tidemark.llm.queries import quality_scores


def _texts(draw: random.Random, n: int) -> list[tuple[str, int]]:
    # made up for the test: prose is good, while shouting, symbols and repetition are not
    words = ["harbour", "lights", "of", "the", "old", "town", "rain", "slowly", "a", "keeper"]
    prose = lambda: draw.choices(words, k=draw.randrange(15, 200))
    junk = [lambda w: [x.upper() + "!!" for x in w], lambda w: [x + "###" for x in w], lambda w: [x for x in w for _ in range(9)]]
    return [(" ".join(prose()), 1) if draw.random() < 0.7 else (" ".join(draw.choice(junk)(prose())), 0) for _ in range(n)]


def test_held_out_texts_are_judged_right(spark):
    draw = random.Random(2)
    texts = _texts(draw, 900)
    rows = [(i, t, "x", 2.0) for i, (t, _) in enumerate(texts)] + [(None, None, "x", 1.0), (9001, "", "y", 0.0), (9002, "word " * 200_000, None, None), (5, texts[5][0], "x", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _good string, score double").repartition(3)
    labels = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(texts) if i < 600] + [(601, None), (602, 7), (None, 1)], "doc_id long, quality int")
    model = qm.learn_quality(docs, labels)
    found = {r.doc_id: r.new for r in docs.select("doc_id", qm.quality_score(F.col("text"), model).alias("new")).collect()}
    assert np.mean([(found[i] >= 0.5) == texts[i][1] for i in range(600, 900)]) > 0.97
    assert all(0 <= s <= 1 for s in found.values()) and found[9002] < 0.5 and found[None] == found[9001]
    few = qm.learn_quality(docs, labels, rows=50)
    assert few.base != model.base and docs.limit(0).select(qm.quality_score(F.col("text"), few)).count() == 0


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = qm.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.s for r in docs.select(qm.quality_score(F.col("text"), model).alias("s")).collect()] == [0.5, 0.5]


def test_a_score_is_a_sum_of_table_entries_and_pairs_count():
    draw = np.random.default_rng(4)
    values = draw.random((4000, len(qm.MEASURES)))
    good = ((values[:, 2] > 0.5) ^ (values[:, 7] > 0.5)).astype(float)  # neither measure says anything alone
    model = qm.learnt(values, good)
    assert (2, 7) in model.surfaces and ((model.score(values) >= 0.5) == good).mean() > 0.95
    fine, coarse = model.bins(values[:9], model.edges), model.bins(values[:9], model.coarse)
    total = [model.base + sum(model.curves[k][fine[k][i]] for k in range(len(fine))) + sum(s[coarse[a][i], coarse[b][i]] for (a, b), s in model.surfaces.items())
             for i in range(9)]
    assert np.allclose(model.score(values[:9]), 1 / (1 + np.exp(-np.array(total))))


def test_measures_see_the_whole_text():
    seen = dict(zip(qm.MEASURES, qm._measured("One two two\nONE 12 #\n\nOne two two\n".encode())))
    assert seen["log_words"] == np.log(10) and seen["repeated_neighbours"] == 2 / 9 and seen["repeated_lines"] == 1 - 2 / 3
    assert (seen["capitals"], seen["digits"], seen["symbols"], seen["line_words"]) == (5 / 24, 2 / 24, 1 / 24, 3)


def test_labelled_documents_of_the_corpus(spark, medium):
    found = quality_scores(spark, medium).where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    assert found.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
