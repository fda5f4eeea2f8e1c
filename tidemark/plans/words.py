"""Jobs over a word list: one row per line of a large word file.

Values are compared exactly as stored: case, accents, trailing carriage
returns and spaces all make values differ. One word may make up a large share
of all lines, so counts are attached back to lines with the hot words split off
(see :mod:`tidemark.operators.aggregates`).
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.aggregates import attach_group_counts, value_counts
from tidemark.operators.ordering import global_position
from tidemark.operators.udfs import map_columns as map_columns_op
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_lines").select("line_no", "value")


def hash_lines(df: DataFrame, col: str = "value", keep_newline: bool = False) -> DataFrame:
    """SHA-512 (lower-case hex) of each value's UTF-8 bytes, optionally with a line feed appended."""
    text = F.concat(F.col(col), F.lit("\n")) if keep_newline else F.col(col)
    return df.withColumn("sha512", F.sha2(text, 512))


def word_hashes(spark: SparkSession, base: str) -> DataFrame:
    """SHA-512 of every line of the word list."""
    return hash_lines(_lines(spark, base)).select("line_no", "sha512")


def word_hash_distinct_count(spark: SparkSession, base: str, keep_newline: bool = False) -> DataFrame:
    """Lines and the exact number of distinct SHA-512 digests."""
    hashed = hash_lines(_lines(spark, base), keep_newline=keep_newline)
    return hashed.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("sha512").alias("distinct_hashes"))


def distinct_word_estimate(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct values (1% standard error)."""
    return _lines(spark, base).agg(F.count(F.lit(1)).alias("lines"),
                                   F.approx_count_distinct("value", rsd).cast("long").alias("estimate"))


def word_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each line value occurs."""
    return value_counts(_lines(spark, base), ["value"], "occurrences")


def word_frequency_classes(spark: SparkSession, base: str) -> DataFrame:
    """For each occurrence count, the smallest value with that count and how many values have it."""
    counts = value_counts(_lines(spark, base), ["value"], "occurrences")
    return counts.groupBy("occurrences").agg(F.min("value").alias("smallest_value"),
                                             F.count(F.lit(1)).alias("value_count"))


def first_unique_word(spark: SparkSession, base: str) -> DataFrame:
    """The earliest line whose value occurs once, and whether all values are equally frequent."""
    per_value = _lines(spark, base).groupBy("value").agg(F.count(F.lit(1)).alias("cnt"),
                                                         F.min("line_no").alias("first_line"))
    first = F.min(F.when(F.col("cnt") == 1, F.struct("first_line", "value")))
    out = per_value.agg(first.alias("_f"), (F.min("cnt") == F.max("cnt")).alias("all_equal"))
    return out.select(F.col("_f.value").alias("first_unique"), F.col("_f.first_line").alias("first_line"),
                      "all_equal")


def line_multiplicity_split(spark: SparkSession, base: str) -> DataFrame:
    """Each line with the number of lines sharing its value, classed 'once' or 'repeated'."""
    counted = attach_group_counts(_lines(spark, base), ["value"], "multiplicity")
    cls = F.when(F.col("multiplicity") == 1, F.lit("once")).otherwise(F.lit("repeated"))
    return counted.select("line_no", "value", "multiplicity", cls.alias("class"))


def frequency_sorted_words(spark: SparkSession, base: str) -> DataFrame:
    """Every line positioned by its value's frequency (descending), then value, then line number."""
    counted = attach_group_counts(_lines(spark, base), ["value"], "_cnt")
    ordered = global_position(counted, [F.desc("_cnt"), F.asc("value"), F.asc("line_no")])
    return ordered.select("position", "line_no", "value")


def _sha512_hex(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else hashlib.sha512(v.encode("utf-8")).hexdigest())


def map_columns(spark: SparkSession, base: str) -> DataFrame:
    """A caller's per-cell function (here SHA-512 from Python's hashlib) mapped over a column
    in Arrow batches across the executors' Python workers."""
    mapped = map_columns_op(_lines(spark, base), ["value"], _sha512_hex, "string", suffix="_mapped")
    return mapped.select("line_no", F.col("value_mapped").alias("sha512"))


WORD_VALUE_COUNTS_SQL = "SELECT value, count(*) AS occurrences FROM word_lines GROUP BY value"
WORD_HASHES_SQL = "SELECT line_no, sha512(value) AS sha512 FROM word_lines"
WORD_HASH_DISTINCT_COUNT_SQL = ("SELECT count(*) AS lines, count(DISTINCT value) AS distinct_hashes "
                                "FROM word_lines")
WORD_FREQUENCY_CLASSES_SQL = """
SELECT occurrences, min(value) AS smallest_value, count(*) AS value_count
FROM (SELECT value, count(*) AS occurrences FROM word_lines GROUP BY value) GROUP BY occurrences
"""
FIRST_UNIQUE_WORD_SQL = """
WITH v AS (SELECT value, count(*) AS cnt, min(line_no) AS first_line FROM word_lines GROUP BY value)
SELECT (SELECT value FROM v WHERE cnt = 1 ORDER BY first_line LIMIT 1) AS first_unique,
       (SELECT min(first_line) FROM v WHERE cnt = 1) AS first_line,
       (SELECT min(cnt) = max(cnt) FROM v) AS all_equal
"""
LINE_MULTIPLICITY_SQL = """
SELECT line_no, value, count(*) OVER (PARTITION BY value) AS multiplicity,
       CASE WHEN count(*) OVER (PARTITION BY value) = 1 THEN 'once' ELSE 'repeated' END AS class
FROM word_lines
"""
FREQUENCY_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY cnt DESC, value, line_no) AS position, line_no, value
FROM (SELECT line_no, value, count(*) OVER (PARTITION BY value) AS cnt FROM word_lines)
"""
MAP_COLUMNS_SQL = "SELECT line_no, sha512(value) AS sha512 FROM word_lines"
