"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit
counts. Two fingerprints within the radius agree in at least one of radius + 1
blocks of bits, so only fingerprints that share a block are compared. They are
cut into tiles by population count, and pairs of tiles whose counts lie further
apart than the radius are skipped: their fingerprints can't be near.

Equal fingerprints are merged first. Each comparison returns only which members
hang together, one link a member at most, never all near pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import smallest_reachable
from tidemark.session import scratch_path, ship_package

BITS = 64
HASH_SEED = 42
#: Fingerprints that one tile holds at most.
TILE = 1024


def _fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if more than half of the word shingles' hashes have it set."""
    words = text.lower().split()  # on bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.r_[0, ends[:len(words) - width]]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), (ends[width - 1:] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, len(starts))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):  # long texts in steps, to keep the unpacked bits small
        counts += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The whole text's SimHash as a long; a text without words, or null, has zero."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [_fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the first member of the group that it hangs together with inside this tile pair."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    group = np.arange(len(values))
    if int(near.sum()) == len(values):
        return group
    while True:  # members take over the lowest group among their neighbours until nothing changes
        lowest = np.where(near, group[None, :], len(values)).min(1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == group).all():
            return group
        group = lowest


def near_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between ids of ``prints`` (``id``, distinct ``print``) that connect all prints within ``radius``.

    Each print is sent once for each of its ``radius + 1`` blocks of bits. The
    prints that share a block arrive in order of their population count and are
    cut into tiles; a task keeps those tiles whose counts are still near enough.
    """
    blocks = radius + 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    block = F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("print", BITS - end), BITS - end + start).alias("bits"))
        for k, (start, end) in enumerate(zip(edges, edges[1:]))]))
    spread = prints.select("id", "print", F.bit_count("print").alias("ones"), block.alias("_b")).select("_b.*", "ones", "id", "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []  # earlier tiles of the same block: counts, ids, prints
        shared = None
        for batch in batches:
            key = np.stack([batch[c].to_numpy() for c in ("block", "bits")])
            ones, ids, values = batch["ones"].to_numpy(), batch["id"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            a, b = [], []
            for first, end in zip(cuts, cuts[1:]):
                if (own := tuple(key[:, first].tolist())) != shared:
                    kept, shared = [], own
                for start in range(first, end, tile):
                    new = tuple(x[start:min(start + tile, end)] for x in (ones, ids, values))
                    kept = [old for old in kept if old[0][-1] >= new[0][0] - radius]
                    for old in [None, *kept]:
                        names, prints = new[1:] if old is None else (np.r_[old[1], new[1]], np.r_[old[2], new[2]])
                        if len(names) > 1:
                            group = _linked(prints, radius)
                            hung = np.flatnonzero(group != np.arange(len(group)))
                            a.append(names[hung])
                            b.append(names[group[hung]])
                    kept.append(new)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    return spread.repartition("block", "bits").sortWithinPartitions("block", "bits", "ones").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text",
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint``, ``component`` (both long), ``component_id`` and the columns ``carry``.

    ``component`` is the same for all rows that hang together over fingerprints
    that differ in at most ``radius`` bits, and ``component_id`` the smallest
    id among them, null if none has one. Null, empty and wordless texts have
    fingerprint zero and are linked like any other. Ids are whole numbers; two
    components may share a ``component_id`` only if texts share an id. Repeated
    rows stay; columns not named are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "fingerprints")
    carried = [f"carried_{k}" for k in range(len(carry))]
    docs.select(F.col(id).cast("long").alias("id"), fingerprint(F.col(text), shingle).alias("print"),
                *[F.col(f"`{c}`").alias(own) for c, own in zip(carry, carried)]).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("print").agg(F.min("id").alias("smallest"))
    roots = smallest_reachable(near_links(prints.select(F.col("print").alias("id"), "print"), radius))
    found = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("_print"), F.coalesce("root", "print").alias("component"), "smallest")
    ids = found.groupBy(F.col("component").alias("_component")).agg(F.min("smallest").alias("component_id"))
    found = found.join(ids, F.col("component") == F.col("_component")).select("_print", "component", "component_id")
    joined = rows.join(found, F.col("print") == F.col("_print"), "left")
    return joined.select(F.col("id").alias(id), F.col("print").alias("fingerprint"), "component", "component_id",
                         *[F.col(own).alias(c) for c, own in zip(carry, carried)])
