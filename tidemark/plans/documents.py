"""Jobs over a document corpus: redaction, n-grams, pattern matches and character counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import code_points, find_all, ngrams, replace_simultaneously, tokens
from tidemark.sources.tables import read_table

# Year terms to redact: each year is replaced by the following one.
REDACTION_TERMS = {"2020": "2021", "2021": "2022"}
# Pattern whose matches are reported: capital P, ASCII lower-case letters, then n.
MATCH_PATTERN = "P[a-z]*n"


def _docs(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", *cols)


def redact(df: DataFrame, text: str, mapping: dict[str, str]) -> DataFrame:
    new_text, count = replace_simultaneously(F.col(text), mapping)
    return df.withColumns({text: new_text, "replacements": count.cast("long")})


def document_redaction(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its year terms replaced simultaneously, and the number replaced."""
    return redact(_docs(spark, base, "text"), "text", REDACTION_TERMS).select("doc_id", "text", "replacements")


def document_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Word bigrams of each document over ASCII-white-space tokens, with positions."""
    toks = _docs(spark, base, "text").select("doc_id", tokens(F.col("text")).alias("toks"))
    return toks.select("doc_id", F.posexplode(ngrams(F.col("toks"), 2)).alias("pos", "bigram")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("pos"), "bigram")


def document_regex_matches(spark: SparkSession, base: str, pattern: str = MATCH_PATTERN) -> DataFrame:
    """All matches of ``pattern`` in each document, their count and first offset."""
    matches, count, offset = find_all(F.col("text"), pattern)
    return _docs(spark, base, "text").select("doc_id", count.alias("match_count"), matches.alias("matches"),
                                             offset.alias("first_offset"))


def document_char_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every character (code point) per document language.

    Each document's characters are first counted within the task (partial
    aggregation), so only distinct (language, character) pairs are shuffled.
    """
    chars = _docs(spark, base, "lang", "text").select("lang", F.explode(code_points(F.col("text"))).alias("ch"))
    return chars.groupBy("lang", "ch").agg(F.count(F.lit(1)).alias("occurrences"))


DOCUMENT_BIGRAMS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f\x0B]+') AS toks FROM documents)
SELECT doc_id, i::INTEGER AS pos, toks[i] || ' ' || toks[i + 1] AS bigram
FROM t, range(1, len(toks)) r(i)
"""
DOCUMENT_REGEX_MATCHES_SQL = """
SELECT doc_id, coalesce(len(regexp_extract_all(text, 'P[a-z]*n')), 0)::INTEGER AS match_count,
       coalesce(regexp_extract_all(text, 'P[a-z]*n'), []) AS matches,
       coalesce(CASE WHEN len(regexp_extract_all(text, 'P[a-z]*n')) > 0
                THEN instr(text, regexp_extract_all(text, 'P[a-z]*n')[1]) END, 0)::INTEGER AS first_offset
FROM documents
"""
DOCUMENT_CHAR_FREQUENCY_SQL = """
SELECT lang, ch, count(*) AS occurrences
FROM (SELECT lang, unnest(string_split(text, '')) AS ch FROM documents WHERE text IS NOT NULL AND text <> '')
GROUP BY lang, ch
"""
DOCUMENT_REDACTION_SQL = """
SELECT doc_id,
       CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, len(parts) + 1),
           lambda i: parts[i] || coalesce(CASE matches[i] WHEN '2020' THEN '2021' WHEN '2021' THEN '2022' END, '')),
           '') END AS text,
       coalesce(len(matches), 0)::BIGINT AS replacements
FROM (SELECT doc_id, text, string_split_regex(text, '2020|2021') AS parts,
             regexp_extract_all(text, '2020|2021') AS matches FROM documents)
"""
