"""Jobs over exported firewall rule files: one JSON document per file, an object from
rule-group name to an array of rule records.

Bodies are parsed once as ``map<string, array<string>>``: each record stays as
its own JSON text, so fields can be looked up by name, extra fields survive for
the group rows, and nothing depends on key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.functions.json import is_one_object, numbers_as_text
from tidemark.sources.files import csv_sink
from tidemark.sources.tables import read_table

# Rule record fields, in the column order of the flattened export.
RULE_FIELDS = ["acl_name", "always_include", "baselined_by", "comment", "dst_hostname", "dst_network",
               "dst_network_type", "dst_port", "editor", "established", "expiry", "id", "juniper_xml",
               "last_baselined", "last_modified", "owner", "protocol", "request_tt", "rule_type", "src_hostname",
               "src_network", "src_network_type", "src_port", "uri"]
ALLOW = "Allow"


def parse_rule_body(body: Column) -> tuple[Column, Column]:
    """``(groups, valid)``: the body as a map of group name to record texts, and whether it is
    one JSON object whose values are all arrays of JSON objects."""
    groups = F.from_json(body, "map<string, array<string>>")
    typed = F.from_json(body, "map<string, array<variant>>")
    all_objects = F.forall(F.map_values(typed), lambda arr: arr.isNotNull() & F.forall(
        arr, lambda rec: F.coalesce(F.schema_of_variant(rec).startswith("OBJECT"), F.lit(False))))
    valid = F.coalesce(groups.isNotNull() & is_one_object(body) & all_objects, F.lit(False))
    return groups, valid


def invalid_reason(body: Column, valid: Column) -> Column:
    """Why a body was set aside: empty, not parseable as JSON (for example cut off), or wrong shape."""
    parsed = F.from_json(body, "map<string, string>")
    return (F.when(valid, F.lit(None))
            .when(F.coalesce(body, F.lit("")).rlike(r"^\s*$"), F.lit("empty body"))
            .when(parsed.isNull(), F.lit("not a JSON object (cut off or malformed)"))
            .otherwise(F.lit("values are not arrays of objects")))


def _docs(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "rule_documents").select("doc_id", "file_name", "body")
    groups, valid = parse_rule_body(F.col("body"))
    return docs.select("doc_id", "file_name", "body", groups.alias("groups"), valid.alias("valid"))


def rule_document_scan(spark: SparkSession, base: str) -> DataFrame:
    """Per rule file: valid or not, and its numbers of groups, records and empty groups."""
    docs = _docs(spark, base)
    sizes = F.map_values("groups")
    records = F.aggregate(sizes, F.lit(0), lambda acc, a: acc + F.size(a))
    empty = F.size(F.filter(sizes, lambda a: F.size(a) == 0))
    v = F.col("valid")
    return docs.select("doc_id", "file_name", "valid", F.when(v, F.size("groups")).cast("int").alias("groups"),
                       F.when(v, records).cast("int").alias("records"), F.when(v, empty).cast("int").alias("empty_groups"))


def group_rows(docs: DataFrame) -> DataFrame:
    """One row per (document, group) of valid documents, the record list kept whole as JSON."""
    valid = docs.where("valid")
    rows = valid.select("doc_id", F.explode("groups").alias("group_name", "_recs"))
    return rows.select("doc_id", "group_name", F.size("_recs").cast("int").alias("record_count"),
                       F.concat(F.lit("["), F.array_join("_recs", ","), F.lit("]")).alias("records"))


def rule_group_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each rule document's groups as rows, with the record list kept whole."""
    return group_rows(_docs(spark, base))


def flatten_rules(docs: DataFrame, fields: list[str] = RULE_FIELDS) -> DataFrame:
    """One row per record of valid documents (an empty group keeps one row of nulls),
    fields looked up by exact name; numbers and booleans keep their JSON spelling."""
    valid = docs.where("valid")
    spelled = F.from_json(numbers_as_text(F.col("body")), "map<string, array<string>>")
    groups = valid.select("doc_id", F.explode(spelled).alias("name", "_recs"))
    recs = groups.select("doc_id", "name", F.posexplode_outer("_recs").alias("record_pos", "_rec"))
    parsed = recs.withColumn("_m", F.from_json("_rec", "map<string, string>"))
    return parsed.select("doc_id", "name", F.col("record_pos").cast("int"),
                         *[F.element_at("_m", f).alias(f) for f in fields])


def quarantine_rules(docs: DataFrame) -> DataFrame:
    """Invalid rule documents with the reason they were set aside."""
    return docs.where(~F.col("valid")).select("doc_id", "file_name",
                                              invalid_reason(F.col("body"), F.col("valid")).alias("reason"))


def export_rules_csv(flat: DataFrame, path: str) -> DataFrame:
    """Write flattened rules as CSV with header Name then the record fields; returns file status rows."""
    out = flat.select(F.col("name").alias("Name"), *RULE_FIELDS)
    return csv_sink(out, path)


def rule_json_to_csv(spark: SparkSession, base: str) -> DataFrame:
    """Rule documents flattened to one row per record; written as CSV, invalid bodies quarantined."""
    docs = _docs(spark, base)
    folder = scratch_path(spark, "rules-export")
    # flattened once; the CSV files and the result are read from it
    flatten_rules(docs).write.parquet(f"{folder}/rows")
    flat = spark.read.parquet(f"{folder}/rows")
    export_rules_csv(flat, f"{folder}/csv")
    quarantine_rules(docs).write.parquet(f"{folder}/quarantine")
    return flat


def rule_port_counts(spark: SparkSession, base: str) -> DataFrame:
    """Allowing rules per protocol and destination port, with the documents they come from."""
    flat = flatten_rules(_docs(spark, base)).where(F.col("rule_type") == ALLOW)
    return flat.groupBy("protocol", "dst_port").agg(F.count(F.lit(1)).alias("rules"),
                                                    F.count_distinct("doc_id").alias("documents"))


def duplicate_files(docs: DataFrame) -> DataFrame:
    """Files sent more than once: the same ``file_name`` and byte-equal ``body`` under several ``doc_id``s.

    One row per file in such a group, with the group's size, its original (the
    earliest received, then the smallest id; unknown receive times last) and
    whether this row is a copy, so an export can skip rows with ``is_copy``.
    Files without a name or body are not compared.

    Bodies are compared by their SHA-256 digest, so the shuffle carries 64
    characters per file instead of bodies of many kilobytes. The group sizes
    and originals are a partial aggregate (a file re-sent very often is reduced
    map-side), joined back to the files on the group key; adaptive execution
    splits a skewed join partition.
    """
    keyed = (docs.where(F.col("file_name").isNotNull() & F.col("body").isNotNull())
             .select("doc_id", "file_name", "received_at", F.sha2(F.col("body"), 256).alias("body_sha256")))
    order = F.struct(F.col("received_at").isNull().alias("_late"), F.col("received_at"), F.col("doc_id"))
    groups = (keyed.groupBy("file_name", "body_sha256")
              .agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias("_first"))
              .where(F.col("copies") > 1))
    out = keyed.join(groups, ["file_name", "body_sha256"])
    first_id = F.col("_first.doc_id")
    original = F.col("doc_id").eqNullSafe(first_id) & F.col("received_at").eqNullSafe(F.col("_first.received_at"))
    return out.select("file_name", "body_sha256", "doc_id", "received_at", "copies",
                      first_id.alias("original_doc_id"), (~original).alias("is_copy"))


def rule_duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Rule files re-sent under a new id with the same name and body, grouped (see :func:`duplicate_files`)."""
    docs = read_table(spark, base, "rule_documents").select("doc_id", "file_name", "received_at", "body")
    return duplicate_files(docs)


_PARSED = """
WITH d AS (SELECT doc_id, file_name, body,
                  coalesce(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END)
                           = 'OBJECT' END, false) AS obj FROM rule_documents),
g AS (SELECT doc_id, unnest(map_entries(json_transform(CASE WHEN obj THEN body END, '"MAP(VARCHAR, JSON)"')))
             AS e FROM d WHERE obj),
gv AS (SELECT doc_id, e.key AS name, e.value AS v, json_type(e.value) = 'ARRAY' AS is_arr FROM g),
el AS (SELECT doc_id, name, CASE WHEN is_arr THEN json_transform(v, '["JSON"]') END AS items, is_arr FROM gv),
ok AS (SELECT doc_id, bool_and(is_arr AND coalesce(list_bool_and(list_transform(items,
                 lambda x: json_type(x) = 'OBJECT')), true)) AS good,
              count(*) AS groups, sum(len(items)) AS records, count(*) FILTER (WHERE len(items) = 0) AS empty_groups
       FROM el GROUP BY doc_id),
docs AS (SELECT d.doc_id, d.file_name, coalesce(d.obj AND ok.good, d.obj AND ok.doc_id IS NULL) AS valid,
                ok.groups, ok.records, ok.empty_groups
         FROM d LEFT JOIN ok USING (doc_id))"""
RULE_DOCUMENT_SCAN_SQL = _PARSED + """
SELECT doc_id, file_name, valid, CASE WHEN valid THEN coalesce(groups, 0) END::INTEGER AS groups,
       CASE WHEN valid THEN coalesce(records, 0) END::INTEGER AS records,
       CASE WHEN valid THEN coalesce(empty_groups, 0) END::INTEGER AS empty_groups FROM docs
"""
_FLAT = _PARSED + """,
rows AS (SELECT el.doc_id, el.name, unnest(CASE WHEN len(items) = 0 THEN [NULL::JSON] ELSE items END) AS rec,
                unnest(CASE WHEN len(items) = 0 THEN [NULL::INTEGER]
                       ELSE range(0, len(items))::INTEGER[] END) AS record_pos
         FROM el JOIN docs USING (doc_id) WHERE docs.valid),
flat AS (SELECT doc_id, name, record_pos, """ + ", ".join(
    f"CASE WHEN json_type(rec, '$.\"{f}\"') = 'VARCHAR' THEN rec->>'$.\"{f}\"' "
    f"WHEN json_type(rec, '$.\"{f}\"') = 'NULL' THEN NULL ELSE json_extract(rec, '$.\"{f}\"')::VARCHAR END AS {f}"
    for f in RULE_FIELDS) + " FROM rows)"
RULE_JSON_TO_CSV_SQL = _FLAT + " SELECT * FROM flat"
RULE_PORT_COUNTS_SQL = _FLAT + """
SELECT protocol, dst_port, count(*) AS rules, count(DISTINCT doc_id) AS documents
FROM flat WHERE rule_type = 'Allow' GROUP BY protocol, dst_port
"""
RULE_DUPLICATE_FILES_SQL = """
WITH k AS (SELECT doc_id, file_name, received_at, sha256(body) AS body_sha256 FROM rule_documents
           WHERE file_name IS NOT NULL AND body IS NOT NULL),
g AS (SELECT file_name, body_sha256, count(*) AS copies,
             arg_min(doc_id, (received_at IS NULL, received_at, doc_id)) AS original_doc_id,
             arg_min(received_at, (received_at IS NULL, received_at, doc_id)) AS original_received_at
      FROM k GROUP BY file_name, body_sha256 HAVING count(*) > 1)
SELECT file_name, body_sha256, doc_id, received_at, copies, original_doc_id,
       NOT (doc_id IS NOT DISTINCT FROM original_doc_id
            AND received_at IS NOT DISTINCT FROM original_received_at) AS is_copy
FROM k JOIN g USING (file_name, body_sha256)
"""
