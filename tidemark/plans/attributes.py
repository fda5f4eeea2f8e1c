"""Jobs over an attribute sheet and per-environment property settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_join, tokens
from tidemark.operators.aggregates import attach_group_aggregates
from tidemark.operators.relational import case_spread
from tidemark.sources.tables import read_table

# Keywords looked up as whole words in attribute names (case-sensitive).
KEYWORDS = ["sc", "pharmacy"]
# Environment labels spread into columns, exact match.
ENVIRONMENTS = {"DEV": "dev", "TEST": "test", "STAGE": "stage", "UAT": "uat", "PROD": "prod"}
EDIT_KEYWORD = "sc"


def _sheet(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "attribute_sheet").select("row_no", "attribute_name", "analytic_call")


def attribute_clean_join(spark: SparkSession, base: str) -> DataFrame:
    """Each snake-case name's non-empty parts rejoined with hyphens."""
    return _sheet(spark, base).select("row_no", "attribute_name",
                                      clean_join(F.col("attribute_name")).alias("clean"))


def attribute_string_edits(spark: SparkSession, base: str, keyword: str = EDIT_KEYWORD) -> DataFrame:
    """Case, reversal, length, slicing and keyword counts of each attribute name."""
    name = F.col("attribute_name")
    count = F.regexp_count(name, F.lit(keyword)).cast("int")
    moved = F.concat(F.repeat(F.lit(f"{keyword} "), count), F.replace(name, F.lit(keyword), F.lit("")))
    return _sheet(spark, base).select(
        "row_no", F.upper(name).alias("upper"), F.lower(name).alias("lower"), F.reverse(name).alias("reversed"),
        F.length(name).cast("int").alias("length"), F.substring(name, 1, 3).alias("first_three"),
        count.alias("sc_count"), F.when(name.isNotNull(), moved).alias("keyword_first"))


def attribute_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every repeat of a name after its first row in sheet order (nulls equal each other)."""
    sheet = _sheet(spark, base).select("row_no", "attribute_name")
    firsts = attach_group_aggregates(sheet, ["attribute_name"],
                                     [F.min("row_no").alias("_first"), F.count(F.lit(1)).alias("_n")])
    return firsts.select("row_no", "attribute_name", (F.col("row_no") > F.col("_first")).alias("is_duplicate"))


def attribute_keyword_groups(spark: SparkSession, base: str, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Rows sharing an analytic call value with a name that has a keyword as a whole word."""
    sheet = _sheet(spark, base)
    words = sorted({w for k in keywords for w in k.split()})
    toks = tokens(F.col("attribute_name"), " \\t")
    hits = sheet.where(F.arrays_overlap(toks, F.array(*[F.lit(w) for w in words])))
    values = hits.where(F.col("analytic_call").isNotNull()).select("analytic_call").distinct()
    return sheet.join(values, "analytic_call", "left_semi").select("row_no", "attribute_name", "analytic_call")


def property_case_spread(spark: SparkSession, base: str) -> DataFrame:
    """Each setting's value spread into one column per environment, rows unmerged."""
    props = read_table(spark, base, "property_settings").select("prop_name", "prop_type", "prop_val", "environment")
    return case_spread(props, "environment", "prop_val", ENVIRONMENTS).select(
        "prop_name", "prop_type", *ENVIRONMENTS.values())


ATTRIBUTE_CLEAN_JOIN_SQL = """
SELECT row_no, attribute_name,
       array_to_string(list_filter(string_split(attribute_name, '_'), lambda x: x <> ''), '-') AS clean
FROM attribute_sheet
"""
ATTRIBUTE_DUPLICATES_SQL = """
SELECT row_no, attribute_name,
       row_number() OVER (PARTITION BY attribute_name ORDER BY row_no) > 1 AS is_duplicate
FROM attribute_sheet
"""
ATTRIBUTE_KEYWORD_GROUPS_SQL = """
WITH hits AS (
  SELECT DISTINCT analytic_call FROM attribute_sheet
  WHERE analytic_call IS NOT NULL
    AND list_has_any(regexp_extract_all(attribute_name, '[^ \t]+'), ['sc', 'pharmacy']))
SELECT row_no, attribute_name, analytic_call FROM attribute_sheet
WHERE analytic_call IN (SELECT analytic_call FROM hits)
"""
PROPERTY_CASE_SPREAD_SQL = "SELECT prop_name, prop_type, " + ", ".join(
    f"CASE WHEN environment = '{env}' THEN prop_val END AS {col}" for env, col in ENVIRONMENTS.items()
) + " FROM property_settings"
ATTRIBUTE_STRING_EDITS_SQL = """
SELECT row_no, upper(attribute_name) AS upper, lower(attribute_name) AS lower, reverse(attribute_name) AS reversed,
       length(attribute_name)::INTEGER AS length, substring(attribute_name, 1, 3) AS first_three,
       ((length(attribute_name) - length(replace(attribute_name, 'sc', ''))) // 2)::INTEGER AS sc_count,
       repeat('sc ', ((length(attribute_name) - length(replace(attribute_name, 'sc', ''))) // 2)::INTEGER)
         || replace(attribute_name, 'sc', '') AS keyword_first
FROM attribute_sheet
"""
