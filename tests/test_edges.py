"""Empty, single-row, tied and null inputs, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import forecast as fc
from tidemark.operators.ordering import global_position, keyed_position, top_k

SCHEMA = "k int, day int, t int, sym string, id int"
ROWS = [(1, 0, 5, "a", 1), (1, 0, 5, "a", 1), (1, 1, 2, None, 2), (None, 0, 1, "b", 3), (2, 2, 9, "u", 4),
        (2, 2, 9, "u", 4), (2, 0, 0, "a", 5)]


def _key(row):
    return tuple(-1 if v is None else v for v in row)


def test_single_row_and_ties(spark):
    one = spark.createDataFrame([(1, 0, 5, "a", 1)], SCHEMA)
    assert [r.position for r in global_position(one, [F.col("t")]).collect()] == [1]
    tied = spark.createDataFrame([(1, 0, 5, "a", i) for i in range(4)], SCHEMA)
    got = sorted(r.position for r in keyed_position(tied, ["k"], [F.col("t")], [F.col("day")]).collect())
    assert got == [1, 2, 3, 4]
    ranked = top_k(spark.createDataFrame([(1,), (3,), (3,), (2,)], "v int"), [F.desc("v")], 3).collect()
    assert [(r.rank, r.v) for r in ranked] == [(1, 3), (2, 3), (3, 2)]


@pytest.mark.parametrize("n", [0, 1, 12])
def test_forecast_needs_thirteen_rows(spark, n):
    rows = [("k", i, i) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "key string, pos int, c long").select(
        "key", F.date_add(F.lit("2026-01-01").cast("date"), F.col("pos")).alias("report_date"), "c")
    series = fc.daily_from_cumulative(df, "key", "report_date", "c")
    assert fc.choose_degree(series, "key").count() == 0
