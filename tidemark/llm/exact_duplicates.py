"""Exact duplicates through an extendible-hash index on shared files.

Every text, without its white space, is hashed and packed once and written to
the shared checkpoint folder. A directory of hash prefixes says which bucket a
text belongs to: it starts at one depth, and each bucket that holds more than
it should is split by one more bit, until all fit or a bucket holds one hash
alone. Owner tasks then go through the buckets; texts with equal hashes are
chained and compared byte by byte, so two texts never pass for one by chance.

Copies within a task are merged before they are sent to the bucket's owner, so
a text that fills a third of the table reaches its owner once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path, ship_package

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Packed bytes that a bucket should hold at most; an owner keeps one bucket's distinct texts in memory.
BUCKET_BYTES = 16_000_000
#: Packed bytes of distinct texts that a task merges before it passes them on.
MERGE_BYTES = 32_000_000

FOUND = "bucket long, key long, packed binary, digest binary, chars long, id {id}, copies long"
HASHED = "key long, packed binary, digest binary, chars long"


def _hashed(texts: pa.Array) -> pa.Array:
    pack, rows = zstandard.ZstdCompressor(level=1), []
    for t in texts:
        text = t.as_py() or ""
        solid = text.encode().translate(None, WHITE_SPACE)
        key = xxhash.xxh64_intdigest(solid) - 2**63
        rows.append((key, pack.compress(solid), hashlib.sha256(solid).digest(), len(text)))
    kinds = {"key": pa.int64(), "packed": pa.binary(), "digest": pa.binary(), "chars": pa.int64()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


class Directory:
    """Hash prefixes and the depth at which each is a bucket: ``depth``, or deeper below the prefixes in ``split``."""

    def __init__(self, depth: int, split: frozenset[tuple[int, int]] = frozenset()):
        self.depth, self.split = depth, split

    def bucket(self, key: int) -> int:
        """The bucket's prefix, marked by a leading one so that prefixes of any depth differ."""
        place, depth = key + 2**63, self.depth
        while (depth, place >> (64 - depth)) in self.split:
            depth += 1
        return 1 << depth | place >> (64 - depth)


def build_directory(index: DataFrame, capacity: int = BUCKET_BYTES) -> Directory:
    """Split buckets of the index until none is overfull, unless all it holds has one hash.

    Only sizes per prefix are gathered, and of those only the overfull ones
    leave the executors: at most twice the index size over ``capacity``.
    """
    total = index.agg(F.sum("size")).first()[0] or 0
    depth = start = max(1, (2 * total // capacity).bit_length())
    split: set[tuple[int, int]] = set()
    while depth < 62:
        prefix = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-2**63)), 64 - depth)
        sizes = index.groupBy(prefix.alias("prefix")).agg(
            F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        over = {r.prefix for r in sizes.where((F.col("size") > capacity) & (F.col("low") < F.col("high"))).collect()}
        over = {p for p in over if depth == start or (depth - 1, p >> 1) in split}
        if not over:
            break
        split |= {(depth, p) for p in over}
        depth += 1
    return Directory(start, frozenset(split))


class Chains:
    """Distinct texts by hash; texts with equal hashes form a chain and are told apart by their bytes."""

    def __init__(self):
        self.texts: dict[int, list[list]] = {}
        self.bytes = 0

    def add(self, bucket, key, packed, digest, chars, row_id, copies) -> None:
        chain = self.texts.setdefault(key, [])
        for entry in chain:
            if entry[2] == packed:
                # the longest original stays, then the smallest id; a missing id comes last
                if (-chars, row_id is None, row_id) < (-entry[4], entry[5] is None, entry[5]):
                    entry[4:6] = chars, row_id
                entry[6] += copies
                return
        chain.append([bucket, key, packed, digest, chars, row_id, copies])
        self.bytes += len(packed)

    def taken(self) -> list[list]:
        found, self.texts, self.bytes = [e for chain in self.texts.values() for e in chain], {}, 0
        return found


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``digest`` (SHA-256 of the solid text) and the columns ``carry``.

    Texts are equal if the same bytes remain once white space is removed. The
    row with the longest original text stays, then the one with the smallest
    id. Null texts count as empty. Rows without an id are grouped too; one is
    named only if its group has no id at all. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "exact-index")
    carried = [f"carried_{k}" for k in range(len(carry))]
    entry = docs.select(F.col(id).alias("id"), *[F.col(f"`{c}`").alias(own) for c, own in zip(carry, carried)],
                        F.arrow_udf(_hashed, HASHED)(F.col(text)).alias("e")).select("id", *carried, "e.*")
    entry.withColumn("size", F.length("packed")).write.option("compression", "none").parquet(folder)
    index = spark.read.parquet(folder)
    directory = build_directory(index)
    schema = FOUND.format(id=dict(index.dtypes)["id"])

    def batches(found: list[list], like: pa.Schema) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(found), 2000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found[at:at + 2000]), like)], schema=like)

    def out_schema(batch: pa.RecordBatch) -> pa.Schema:
        kinds = {"bucket": pa.int64(), "key": pa.int64(), "packed": pa.binary(), "digest": pa.binary(),
                 "chars": pa.int64(), "id": batch.schema.field("id").type, "copies": pa.int64()}
        return pa.schema(list(kinds.items()))

    def merged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains, like = Chains(), None
        for part in parts:
            like = like or out_schema(part)
            for key, *rest in zip(*(part[c].to_pylist() for c in ("key", "packed", "digest", "chars", "id"))):
                chains.add(directory.bucket(key), key, *rest, 1)
                if chains.bytes > MERGE_BYTES:
                    yield from batches(chains.taken(), like)
        yield from batches(chains.taken(), like)

    def owned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains, like, current = Chains(), None, None
        for part in parts:
            like = like or out_schema(part)
            for row in zip(*(c.to_pylist() for c in part.columns)):
                if row[0] != current:
                    yield from batches(chains.taken(), like)
                    current = row[0]
                chains.add(*row)
        yield from batches(chains.taken(), like)

    sent = index.select("key", "packed", "digest", "chars", "id").mapInArrow(merged, schema)
    groups = sent.repartition(F.col("bucket")).sortWithinPartitions("bucket").mapInArrow(owned, schema)
    groups = groups.select(F.col("digest").alias("_digest"), F.col("id").alias("keep_id"), F.col("copies").alias("group_size"))
    # many rows may share one digest, but only one row of the groups has it: a join that adaptive execution can split
    joined = index.select("id", "digest", *carried).join(groups, F.col("digest") == F.col("_digest"))
    return joined.select(F.col("id").alias(id), "keep_id", "group_size", "digest", *[F.col(own).alias(c) for c, own in zip(carry, carried)])
