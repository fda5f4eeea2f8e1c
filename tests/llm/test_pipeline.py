"""The corpus pipeline on small tables with odd rows: every stage's decisions, and the run from end to end."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash int, row string"


def _prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(3, 8))) for _ in range(n))


def _rows() -> list[tuple]:
    # made up for the test: repeated rows, ids and texts, near copies, rows without an id, and columns that clash with the stages' own
    draw = random.Random(3)
    base, other, lost = _prose(draw, 400), _prose(draw, 60), _prose(draw, 50)
    texts = [(1, base), (2, base), (2, base), (3, base.replace(" ", "  ", 5)), (3, base.replace(" ", "  ", 5)), (4, base + " end"),
             (5, other), (5, _prose(draw, 60)), (None, other), (None, lost), (None, lost), (6, None), (6, ""), (7, " \n")]
    texts += [(i, _prose(draw, draw.randrange(20, 300))) for i in range(10, 60)] + [(60, _prose(draw, 20_000))]
    return [(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 4}" if (i or 0) % 5 else None, None, 1, "x") for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def _solid(text):
    return "".join(plain.words(text))


def test_exact_stage_keeps_one_row_of_each_text(spark, docs):
    kept = corpus_pipeline.exact_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert Counter(_solid(t) for _, t in found) == dict.fromkeys({_solid(r[1]) for r in _rows()}, 1)
    rank = lambda i, t: (-len(t or ""), i is None, i or 0)
    for i, text, *_ in _rows():
        assert min(rank(*f) for f in found if _solid(f[1]) == _solid(text)) <= rank(i, text)


def test_near_stage_keeps_one_row_of_each_component(spark, docs):
    found = [(r.doc_id, r.text) for r in corpus_pipeline.near_dedup(spark, docs, "").collect()]
    prints = {t: plain.simhash(t) for _, t, *_ in _rows()}
    components = plain.near_components(list(enumerate(prints)))
    component = {t: components[k][1] for k, t in enumerate(prints)}
    assert Counter(component[t] for _, t in found) == dict.fromkeys(set(component.values()), 1)
    for i, text, *_ in _rows():
        stays = next(j for j, t in found if component[t] == component[text])
        assert i is None or (stays is not None and stays <= i)


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(r.round_trip and r.n_tokens == len(r.ids) for r in rows)
    assert max(Counter(r.doc_id for r in rows if r.doc_id not in (None, 5)).values()) <= 2


def test_stages_take_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
