"""Jobs over link workbooks (column A cells with hyperlinks) and link list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.operators.ordering import global_position
from tidemark.sources.tables import read_table

LINK_SHEET = "Sheet3"
# Separators of link list lines: space, tab, carriage return, line feed.
MANIFEST_SPACE = " \\t\\r\\n"


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Split each line into link and integer priority (null unless all ASCII digits); lines
    without tokens give nothing."""
    toks = tokens(F.col("line"), MANIFEST_SPACE)
    staged = lines.select("file_name", "line_no", toks.alias("_t")).where(F.size("_t") >= 1)
    second = F.get(F.col("_t"), 1)
    priority = F.when(second.rlike("^[0-9]+$"), second.try_cast("long"))
    return staged.select("file_name", "line_no", F.col("_t")[0].alias("link"), priority.alias("priority"))


def _manifest(spark: SparkSession, base: str) -> DataFrame:
    return parse_manifest(read_table(spark, base, "link_manifest").select("file_name", "line_no", "line"))


def link_manifest_parse(spark: SparkSession, base: str) -> DataFrame:
    """Each link list line as link and priority, ranked by priority (nulls last), file and line."""
    order = [F.asc_nulls_last("priority"), F.col("file_name"), F.col("line_no")]
    ranked = global_position(_manifest(spark, base), order, "priority_rank")
    return ranked.select("file_name", "line_no", "link", "priority", "priority_rank")


def link_lists_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Each manifest file's links as one list in line order."""
    per = _manifest(spark, base).groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "link"))).alias("_s"))
    return per.select("file_name", F.transform("_s", lambda s: s["link"]).alias("links"))


def harvest_links(cells: DataFrame, sheet: str = LINK_SHEET) -> DataFrame:
    """Hyperlinks of column A read downwards until the first empty cell of each file."""
    rows = cells.where(F.col("sheet_name") == sheet).distinct()
    empty = F.col("cell_text").isNull() | (F.col("cell_text") == "")
    stops = rows.groupBy("file_name").agg(F.min(F.when(empty, F.col("row_no"))).alias("_stop"))
    kept = rows.join(stops, "file_name").where(F.col("_stop").isNull() | (F.col("row_no") < F.col("_stop")))
    name = F.regexp_extract("cell_text", "^[ \\t\\r\\n\\f\\x0B]*([^ \\t\\r\\n\\f\\x0B]+)", 1)
    return kept.where(F.col("hyperlink").isNotNull()).select("file_name", "row_no", name.alias("link_name"),
                                                             F.col("hyperlink").alias("target"))


def workbook_link_extract(spark: SparkSession, base: str) -> DataFrame:
    """Hyperlinks harvested from column A of each link workbook, stopping at the first empty cell."""
    cells = read_table(spark, base, "link_cells").select("file_name", "sheet_name", "row_no", "cell_text",
                                                         "hyperlink")
    return harvest_links(cells)


def link_set_compare(spark: SparkSession, base: str) -> DataFrame:
    """Links of the workbooks and of the manifests compared as sets (full outer join of distinct links)."""
    a = (read_table(spark, base, "link_cells").where(F.col("hyperlink").isNotNull())
         .select(F.col("hyperlink").alias("link")).distinct().withColumn("in_cells", F.lit(True)))
    b = _manifest(spark, base).select("link").distinct().withColumn("in_manifest", F.lit(True))
    both = a.join(b, "link", "full")
    return both.select("link", F.coalesce("in_cells", F.lit(False)).alias("in_cells"),
                       F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"))


_MANIFEST = r"""
WITH t AS (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS toks FROM link_manifest),
m AS (SELECT file_name, line_no, toks[1] AS link,
             CASE WHEN regexp_full_match(toks[2], '[0-9]+') THEN try_cast(toks[2] AS BIGINT) END AS priority
      FROM t WHERE len(toks) >= 1)"""
LINK_MANIFEST_PARSE_SQL = _MANIFEST + """
SELECT file_name, line_no, link, priority,
       row_number() OVER (ORDER BY priority ASC NULLS LAST, file_name, line_no) AS priority_rank FROM m
"""
LINK_LISTS_BY_FILE_SQL = _MANIFEST + " SELECT file_name, list(link ORDER BY line_no) AS links FROM m GROUP BY file_name"
LINK_SET_COMPARE_SQL = _MANIFEST + """,
a AS (SELECT DISTINCT hyperlink AS link FROM link_cells WHERE hyperlink IS NOT NULL),
b AS (SELECT DISTINCT link FROM m)
SELECT coalesce(a.link, b.link) AS link, a.link IS NOT NULL AS in_cells, b.link IS NOT NULL AS in_manifest
FROM a FULL JOIN b ON a.link = b.link
"""
WORKBOOK_LINK_EXTRACT_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM link_cells WHERE sheet_name = 'Sheet3'),
s AS (SELECT file_name, min(CASE WHEN cell_text IS NULL OR cell_text = '' THEN row_no END) AS stop FROM r GROUP BY 1)
SELECT r.file_name, r.row_no, regexp_extract(cell_text, '^[ \t\r\n\f\x0B]*([^ \t\r\n\f\x0B]+)', 1) AS link_name,
       hyperlink AS target
FROM r JOIN s USING (file_name) WHERE (s.stop IS NULL OR r.row_no < s.stop) AND hyperlink IS NOT NULL
"""
