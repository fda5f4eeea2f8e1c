"""The ready-made corpus jobs, each against plain Python or the tokenizers library on a small table with odd rows."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tidemark.llm import mixing, quality, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job", [
    queries.bpe_round_trip, queries.token_budget, queries.near_duplicate_components, queries.token_file_manifest, queries.shard_assignment, queries.quality_verdicts,
    queries.exact_duplicate_groups, queries.repeated_passage_removal, queries.curriculum_mix, queries.secret_spans, queries.quality_scores])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_columns_may_clash_with_those_of_the_operators(spark):
    draw = random.Random(3)
    rows = [(i, "word " * draw.randrange(60), f"s{i % 2}", 7, 8, 9, 10) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int, turn int, target int, source_size int")
    plan = mixing.plan_mix(docs.withColumn("size", F.length("text").cast("long")))
    assert plan.columns == ["doc_id", "text", "source", "start", "turn", "size", "source_size", "target", "passes"]
    assert {(r.start, r.turn) for r in plan.collect()} == {(7, 8)} and plan.where("target = 9").count() == 0
    judged = quality.judge(docs.toDF("doc_id", "text", "source", "_words", "_text", "_language", "_n").withColumn("lang", F.lit("en")))
    assert {(r._words, r._text, r._language, r._n) for r in judged.collect()} == {(7, 8, 9, 10)}
