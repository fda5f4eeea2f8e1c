"""Jobs over a results sheet: one row per service, day, result label and count.

Labels are PASS, FAIL, SKIP and ERROR, with case and space variants that the
jobs keep apart; a few services hold most rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_text, shift_and_spell
from tidemark.operators.aggregates import crosstab, global_stats, value_counts
from tidemark.operators.relational import fill_nulls
from tidemark.operators.sequences import spells
from tidemark.operators.udfs import apply_per_group as apply_per_group_op
from tidemark.operators.udfs import fold_by_key as fold_by_key_op
from tidemark.session import scratch_path
from tidemark.sources.files import csv_scan, csv_sink
from tidemark.sources.tables import read_table

# Result labels and their severities, lowest first.
SEVERITIES = [("PASS", 0), ("SKIP", 1), ("FAIL", 2), ("ERROR", 3)]
CROSSTAB_LABELS = ["PASS", "FAIL", "SKIP", "ERROR"]
DEFAULT_DAY = "15-03-2026"


def _results(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "result_log").select("ser", "result_date", "result", "result_count")


def result_global_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rows, non-null counts and the sum, minimum, maximum and mean of all result counts."""
    return global_stats(_results(spark, base), "result_count")


def result_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each result value occurs, exactly as written (null included)."""
    return value_counts(_results(spark, base), ["result"], "rows")


def result_filter_on_date(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Results of the day given as dd-MM-yyyy text; the comparison reaches the Parquet scan."""
    return _results(spark, base).where(F.col("result_date") == parse_day_text(F.lit(day)))


def result_fill_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Every row with missing result counts flagged and filled with 0."""
    return fill_nulls(_results(spark, base), "result_count", 0).select(
        "ser", "result_date", "result", F.col("result_count").cast("long").alias("result_count"), "was_null")


def result_date_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct result date shifted by two weeks and spelled with weekday and month names."""
    days = _results(spark, base).select("result_date").distinct()
    shifted, label = shift_and_spell(F.col("result_date"), 14)
    return days.select("result_date", shifted.alias("shifted"), label.alias("label"))


def result_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Per service and day, count, sum and mean of result counts for each exact label."""
    return crosstab(_results(spark, base), ["ser", "result_date"], "result", "result_count", CROSSTAB_LABELS)


def result_severity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and total result count per severity of a literal label table; absent severities show 0."""
    spark_labels = spark.createDataFrame([(lbl, sev) for lbl, sev in SEVERITIES], "label string, severity int")
    counts = (_results(spark, base).where(F.col("result").isin([lbl for lbl, _ in SEVERITIES]))
              .groupBy("result").agg(F.count(F.lit(1)).alias("rows"),
                                     F.coalesce(F.sum("result_count"), F.lit(0)).alias("total_count")))
    # the literal table has four rows, so broadcasting it is bounded
    joined = F.broadcast(spark_labels).join(counts, spark_labels["label"] == counts["result"], "left")
    return joined.select("severity", "label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                         F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"))


def result_sheet_to_csv(spark: SparkSession, base: str) -> DataFrame:
    """The results written as fully quoted CSV with a header, read back as strings.

    One status row per written file is left beside the copy, in ``<copy>-status``.
    """
    path = scratch_path(spark, "results-csv")
    result_csv_status(_results(spark, base), path).write.parquet(f"{path}-status")
    return csv_scan(spark, path)


def result_csv_status(results: DataFrame, path: str) -> DataFrame:
    """Write results as fully quoted CSV and return one status row per written file."""
    return csv_sink(results, path, quote_all=True)


def fold_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Per service, a left fold of its result counts in date order (here: their total, nulls as 0).

    Each service-day is folded on its own and the day results are combined in
    date order, so a service holding most rows is spread over its days.
    """
    results = _results(spark, base).withColumn("result_count", F.coalesce("result_count", F.lit(0)))
    return fold_by_key_op(results, ["ser"], ["result_date", "result", "result_count"], "result_count",
                          F.lit(0).cast("long"), _add, name="folded", chunk="result_date", combine=_add)


def _add(acc, value):
    return acc + value


APPLY_SCHEMA = "ser string, result_date date, rows long, labels long, worst string"


def _day_summary(frame: pd.DataFrame) -> pd.DataFrame:
    order = {lbl: sev for lbl, sev in SEVERITIES}
    sev = frame["result"].map(order)
    worst = None if sev.isna().all() else frame["result"][sev.idxmax()]
    return pd.DataFrame({"ser": [frame["ser"].iloc[0]], "result_date": [frame["result_date"].iloc[0]],
                         "rows": [len(frame)], "labels": [int(sev.notna().sum())], "worst": [worst]})


def apply_per_group(spark: SparkSession, base: str) -> DataFrame:
    """A caller's pandas routine run on every (service, day) of results: rows, labelled rows and
    the worst exact label seen. Groups are one service-day, so each is small."""
    return apply_per_group_op(_results(spark, base), ["ser", "result_date"], _day_summary, APPLY_SCHEMA)


def service_failure_spells(spark: SparkSession, base: str) -> DataFrame:
    """Each service's runs of failing days: first and last day, failures, and the day on which it next reported without one.

    A day fails if any of its results is FAIL or ERROR, in any case and with
    spaces around it. Days without results neither end nor lengthen a run.
    """
    result = F.upper(F.trim("result"))
    days = _results(spark, base).where(result.isin(CROSSTAB_LABELS)).groupBy("ser", "result_date").agg(
        F.count_if(result.isin("FAIL", "ERROR")).alias("failures"))
    found = spells(days, ["ser"], "result_date", F.col("failures") > 0, {"failures": "failures"})
    return found.select("ser", F.col("first").alias("first_day"), F.col("last").alias("last_day"), F.col("rows").alias("failing_days"), "failures",
                        F.col("follows").alias("recovered_on"))


SERVICE_FAILURE_SPELLS_SQL = """
WITH d AS (SELECT ser, result_date AS day, count(*) FILTER (upper(trim(result, ' ')) IN ('FAIL', 'ERROR')) AS f FROM result_log
           WHERE upper(trim(result, ' ')) IN ('PASS', 'FAIL', 'SKIP', 'ERROR') GROUP BY 1, 2),
n AS (SELECT *, lead(day) OVER w AS nxt, row_number() OVER w - row_number() OVER (PARTITION BY ser, f > 0 ORDER BY day) AS island FROM d
      WINDOW w AS (PARTITION BY ser ORDER BY day))
SELECT ser, min(day) AS first_day, max(day) AS last_day, count(*) AS failing_days, sum(f)::BIGINT AS failures, arg_max_null(nxt, day) AS recovered_on
FROM n WHERE f > 0 GROUP BY ser, island
"""
RESULT_GLOBAL_STATS_SQL = """
SELECT count(*) AS rows, count(result_count) AS counted, sum(result_count)::BIGINT AS total,
       min(result_count) AS minimum, max(result_count) AS maximum, avg(result_count)::DOUBLE AS mean
FROM result_log
"""
RESULT_VALUE_COUNTS_SQL = "SELECT result, count(*) AS rows FROM result_log GROUP BY result"
RESULT_FILTER_ON_DATE_SQL = "SELECT * FROM result_log WHERE result_date = DATE '2026-03-15'"
RESULT_FILL_NULLS_SQL = ("SELECT ser, result_date, result, coalesce(result_count, 0) AS result_count, "
                         "result_count IS NULL AS was_null FROM result_log")
RESULT_DATE_LABELS_SQL = """
SELECT DISTINCT result_date, (result_date + 14)::DATE AS shifted,
       strftime(result_date + 14, '%A, %d-%B-%y') AS label FROM result_log
"""
RESULT_CROSSTAB_SQL = "SELECT ser, result_date, " + ", ".join(
    f"count(CASE WHEN result = '{lbl}' THEN result_count END) AS {lbl.lower()}_count, "
    f"coalesce(sum(CASE WHEN result = '{lbl}' THEN result_count END), 0)::BIGINT AS {lbl.lower()}_sum, "
    f"coalesce(avg(CASE WHEN result = '{lbl}' THEN result_count END), 0)::DOUBLE AS {lbl.lower()}_mean"
    for lbl in CROSSTAB_LABELS) + " FROM result_log WHERE result IN ('PASS', 'FAIL', 'SKIP', 'ERROR') " \
    "GROUP BY ser, result_date"
RESULT_SEVERITY_COUNTS_SQL = """
WITH s(label, severity) AS (VALUES ('PASS', 0), ('SKIP', 1), ('FAIL', 2), ('ERROR', 3))
SELECT s.severity::INTEGER AS severity, s.label, count(r.result) AS rows,
       coalesce(sum(r.result_count), 0)::BIGINT AS total_count
FROM s LEFT JOIN result_log r ON r.result = s.label GROUP BY s.severity, s.label
"""
RESULT_SHEET_TO_CSV_SQL = """
SELECT ser, strftime(result_date, '%Y-%m-%d') AS result_date, result, result_count::VARCHAR AS result_count
FROM result_log
"""
FOLD_BY_KEY_SQL = "SELECT ser, coalesce(sum(result_count), 0)::BIGINT AS folded FROM result_log GROUP BY ser"
APPLY_PER_GROUP_SQL = """
SELECT ser, result_date, count(*) AS rows,
       count(CASE WHEN result IN ('PASS', 'SKIP', 'FAIL', 'ERROR') THEN 1 END) AS labels,
       CASE max(CASE result WHEN 'PASS' THEN 0 WHEN 'SKIP' THEN 1 WHEN 'FAIL' THEN 2 WHEN 'ERROR' THEN 3 END)
            WHEN 0 THEN 'PASS' WHEN 1 THEN 'SKIP' WHEN 2 THEN 'FAIL' WHEN 3 THEN 'ERROR' END AS worst
FROM result_log GROUP BY ser, result_date
"""
