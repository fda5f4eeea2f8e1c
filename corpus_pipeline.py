"""From raw documents to token ids: filter, deduplicate twice, mix, encode.

Every stage reads what the one before has written and works on all of it. All
but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_duplicates, mixing, quality, simhash
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table


def _marked(docs: DataFrame) -> DataFrame:
    """Id, text, and what tells rows with the same id apart: the text's hash and length."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))


def _one_per_group(docs: DataFrame, found: DataFrame, group: str) -> DataFrame:
    """One row of ``docs`` for each ``group`` of the marked rows in ``found``: the one with the longest text."""
    alike = found.groupBy(group, "doc_id", "hash", "chars").agg(F.count(F.lit(1)).alias("copies"))
    best = F.min(F.struct((-F.col("chars")).alias("order"), "hash", "doc_id", "copies")).alias("best")
    folder = scratch_path(docs.sparkSession, "kept")
    alike.groupBy(group).agg(best).select(
        F.col("best.doc_id").alias("kept_id"), F.col("best.hash").alias("kept_hash"), "best.copies").write.parquet(folder)
    kept = docs.sparkSession.read.parquet(folder)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    match = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    once = rows.join(kept.where("copies = 1"), match, "left_semi")
    repeated = rows.join(kept.where("copies > 1"), match, "left_semi").dropDuplicates(["id", "hash"])
    return once.union(repeated).select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out in their language and source."""
    return quality.judge(docs).where("kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest of documents that differ only in white space, then the one with the smallest id; of repeated rows one stays."""
    found = exact_duplicates.duplicate_groups(_marked(docs), carry=("hash", "chars"))
    return _one_per_group(docs, found.where("doc_id <=> keep_id"), "digest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates; one without an id stays only if its group has none."""
    found = simhash.near_duplicates(_marked(docs), shingle=3, radius=3, carry=("hash", "chars"))
    return _one_per_group(docs, found.where("doc_id <=> component_id"), "component")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, once for each time that the mix takes them.

    The one document in which a source's demand ends is passed on whole if at
    least half of its words are wanted, and left out otherwise. Repeated rows
    are taken at the same times.
    """
    size = F.coalesce(F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")
    plan = mixing.plan_mix(docs.select("doc_id", "source", F.xxhash64("text").alias("hash"), size.alias("size")))
    wanted = F.filter("passes", lambda p: p["words"] * 2 >= F.col("size"))
    keys = [F.col(c).alias(f"_of_{c}") for c in ("doc_id", "source", "hash")]
    plan = plan.groupBy(*keys).agg(F.min(F.transform(wanted, lambda p: p["time"])).alias("_times"))
    match = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ("doc_id", "source")]
    mixed = docs.join(plan, [*match, F.xxhash64("text") == F.col("_of_hash")])
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode("_times").alias("_time")).orderBy("_time", "doc_id").drop("_time")


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "source", "text"))
    return coded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("bpe encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each reading what the one before has written."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
