"""Ready-made jobs over the table ``documents``: each applies one operator to all of it and returns digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_duplicates, mixing, quality, quality_model, repeated_passages, secret_scan, sharding, simhash, token_counts, token_files
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

CONTEXT_TOKENS = 1024


def _utf8_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests that other tokenizers can be held against."""
    docs = bpe.encode_and_decode(read_table(spark, base, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       _utf8_sha256(F.col("decoded")).alias("decoded_sha256"))


def token_budget(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, base, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and the near-duplicate component it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to token files, read them back, and report where each document lies and its checksum."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal row counts."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return sharding.assign_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    q = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    return quality.judge(read_table(spark, base, "documents"), carry=["doc_id"]).select("doc_id", *[f"quality.{c}" for c in q], "kept")


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for every document, texts being equal if only their white space differs."""
    found = exact_duplicates.duplicate_groups(read_table(spark, base, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """Words that remain of every document once passages of 20 words that occur earlier are gone."""
    found = repeated_passages.without_repeats(read_table(spark, base, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", _utf8_sha256(F.col("kept")).alias("kept_sha256"))


def curriculum_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a training mix takes from every document, in the order in which training meets them."""
    rows = read_table(spark, base, "documents").select(
        "doc_id", "source", F.coalesce(F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long").alias("size"))
    mixed = mixing.plan_mix(rows)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    first = F.get("passes", F.lit(0))["time"].alias("first_time")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), first).orderBy(F.asc_nulls_last("first_time"), "doc_id")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and places of the known forms, and all places found."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents"), carry=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How good every document is, by a model learnt from the labelled ones; a third of the ids is held out to judge the model by."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality_model.learn_quality(docs, read_table(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
