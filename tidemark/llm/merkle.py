"""Merkle manifest of a dataset: one root digest for all rows, and a short proof that a row belongs to it.

Every row is a leaf. The leaves of a group, such as a language, form a tree in
order of their id, and the groups' roots form the tree above them. Two
neighbours are hashed together, level by level; a last node without a neighbour
is hashed alone. Digests are SHA-256 in lowercase hex, and joined as such.

Trees are built in blocks of ``2**height`` neighbours: a block's root is a leaf
of the next round, so no task holds more than a block. Proofs are made together:
each block of leaves works out which nodes the proofs of all its leaves need and
the leaves don't give themselves, fetches each of them once, derives the nodes
that the proofs share, and reads every leaf's own proof from those.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: Levels that one block spans.
HEIGHT = 10
PROOF = "array<struct<left:boolean,digest:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""

    def step(node: Column, sibling: Column) -> Column:
        other = F.coalesce(sibling["digest"], F.lit(""))
        return F.sha2(F.when(sibling["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, step)


def _levels(size: int) -> int:
    """Levels between ``size`` leaves and their root."""
    return (size - 1).bit_length()


def _parents(known: np.ndarray, digests: list[str]) -> tuple[np.ndarray, list[str]]:
    """The nodes above the given ones, which ascend and have their siblings among them."""
    above = known >> 1
    first = np.flatnonzero(np.diff(above, prepend=-1))
    ends = [*first[1:].tolist(), len(known)]
    return above[first], [sha256("".join(digests[a:b]).encode()).hexdigest() for a, b in zip(first.tolist(), ends)]


def _raised(table: pa.Table, height: int) -> pa.Table:
    """All nodes of one block above the given ones, up to the block's root or the tree's."""
    table = table.sort_by("position")
    tree, size, base = (table[c][0].as_py() for c in ("tree", "size", "level"))
    known, digests, rows = table["position"].to_numpy(), table["digest"].to_pylist(), []
    for level in range(base + 1, min(base + height, _levels(size)) + 1):
        known, digests = _parents(known, digests)
        rows.append((np.full(len(known), level), known, digests))
    levels, positions, found = zip(*rows) if rows else ((), (), ())
    count = sum(map(len, positions))
    return pa.table({"tree": pa.array([tree] * count, pa.string()), "size": pa.array([size] * count, pa.int64()),
                     "level": pa.array(np.concatenate([np.zeros(0, np.int64), *levels]), pa.int32()),
                     "position": pa.array(np.concatenate([np.zeros(0, np.int64), *positions]), pa.int64()),
                     "digest": pa.array([d for each in found for d in each], pa.string())})


def _grow(rows: DataFrame, folder: str, height: int) -> DataFrame:
    """Write the trees of ``rows`` (``tree``, ``id``, ``digest``) to ``folder``; return ``tree`` and ``digest`` of their roots.

    ``leaves`` gets every row with its position in its tree and the tree's
    size, ``nodes`` the nodes above them, by round of building.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # rows alike in all else may stand in any order; a number of their own spreads them over tasks
    keys = ["tree", "id", "digest", "_own"]
    ordered = rows.withColumn("_own", F.monotonically_increasing_id()).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ordered.select("tree", "id", "digest", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"),
                       (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("_shift"),
                       F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    placed = ordered.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
    placed.select("tree", "id", (F.col("row") + F.col("_shift")).alias("position"), "size", "digest").write.parquet(f"{folder}/leaves")

    leaves = spark.read.parquet(f"{folder}/leaves")
    columns = ["tree", "size", "level", "position", "digest"]
    top = _levels(leaves.agg(F.max("size")).first()[0] or 1)
    level, nodes = 0, leaves.withColumn("level", F.lit(0)).select(*columns)
    roots = [nodes.where("size = 1")]
    while level < top:
        block = F.shiftright("position", height).alias("block")
        raised = nodes.where(F.col("size") > 2**level).groupBy("tree", block).applyInArrow(
            lambda table: _raised(table, height), "tree string, size long, level int, position long, digest string")
        raised.write.parquet(f"{folder}/nodes/round={level // height}")
        written = spark.read.parquet(f"{folder}/nodes/round={level // height}")
        # a tree with more than 2**(level - 1) leaves and at most 2**level has its root at this level
        roots.append(written.where((F.col("size") <= F.pow(F.lit(2.0), "level")) & (F.col("position") == 0)))
        level += height
        nodes = written.where(F.col("level") == level).select(*columns)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found.select("tree", "digest")


def missing_nodes(positions: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and position of the nodes that proofs of these leaves need beyond what the leaves give, each once."""
    known, found = np.unique(positions), []
    for level in range(_levels(size)):
        siblings = known ^ 1
        needed = np.setdiff1d(siblings[siblings < size], known, assume_unique=True)
        found += [(level, p) for p in needed.tolist()]
        known, size = np.unique(known >> 1), (size + 1) // 2
    return found


def _expanded(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every leaf's own proof, from the block's leaves and the nodes fetched for all of them."""
    at, size = leaves["position"].to_numpy(), leaves["size"][0].as_py() if leaves.num_rows else 1
    known, first = np.unique(at, return_index=True)
    digests = leaves["digest"].take(pa.array(first)).to_pylist()
    more: dict[int, list[tuple[int, str]]] = {}
    for level, position, digest in zip(*(fetched[c].to_pylist() for c in ("level", "position", "digest"))):
        more.setdefault(level, []).append((position, digest))
    pool, refs, height = [], np.full((len(at), _levels(size)), -1, np.int64), _levels(size)
    for level in range(height):
        both = sorted([*zip(known.tolist(), digests), *more.get(level, [])])
        known, digests = np.array([p for p, _ in both], np.int64), [d for _, d in both]
        sibling = (at >> level) ^ 1
        place = np.minimum(np.searchsorted(known, sibling), len(known) - 1)
        refs[:, level] = np.where(known[place] == sibling, place + len(pool), -1)
        pool += digests
        known, digests = _parents(known, digests)
    flat = pa.array(refs.ravel(), mask=refs.ravel() < 0)
    left = (at[:, None] >> np.arange(height) & 1).astype(bool).ravel()
    steps = pa.StructArray.from_arrays([pa.array(left, pa.bool_()), pa.array(pool, pa.string()).take(flat)], ["left", "digest"])
    offsets = pa.array(np.arange(len(at) + 1) * height, pa.int32())
    return pa.table({"tree": leaves["tree"], "id": leaves["id"], "leaf": leaves["digest"], "proof": pa.ListArray.from_arrays(offsets, steps)})


def _proofs(spark: SparkSession, folder: str, height: int, chosen: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``tree``, ``id``, ``leaf`` and ``proof`` up to the root of its tree, for every leaf or those chosen."""
    leaves = spark.read.parquet(f"{folder}/leaves")
    kept = leaves if chosen is None else chosen(leaves)
    kept = kept.withColumn("block", F.shiftright("position", height))
    name = kept.schema["id"].dataType.simpleString()

    def needed(table: pa.Table) -> pa.Table:
        found = missing_nodes(table["position"].to_numpy(), table["size"][0].as_py())
        alike = {c: pa.array([table[c][0].as_py()] * len(found), k) for c, k in (("tree", pa.string()), ("block", pa.int64()))}
        return pa.table(alike | {"level": pa.array([x[0] for x in found], pa.int32()), "position": pa.array([x[1] for x in found], pa.int64())})

    wanted = kept.select("tree", "block", "position", "size").groupBy("tree", "block").applyInArrow(needed, "tree string, block long, level int, position long")
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "digest")
    if leaves.where("size > 1").limit(1).count():
        above = spark.read.parquet(f"{folder}/nodes").select("tree", "level", "position", "digest", "round")
        # whole blocks give all nodes below their own root
        nodes = above.where(F.col("level") >= height).drop("round") if chosen is None else nodes.unionByName(above.drop("round"))
    nodes = nodes.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("position").alias("_position"), "digest")
    fetched = wanted.join(nodes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") == F.col("_level")) & (F.col("position") == F.col("_position")))
    fetched = fetched.select("tree", "block", "level", "position", "digest")
    return kept.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _expanded, f"tree string, id {name}, leaf string, proof {PROOF}")


def write_manifest(docs: DataFrame, folder: str, fields: list[str] | None = None, id: str = "doc_id", group: str = "lang",
                   height: int = HEIGHT) -> None:
    """Write the manifest of all rows to ``folder``: leaves over ``fields`` (default: all columns), in trees by ``group``.

    Leaves of a tree ascend by ``id``, those without an id first, and those
    with equal ids by their digest; repeated rows are leaves of their own.
    Groups ascend by the bytes of their name, and rows without one form the
    first. Nulls, empty and long values have digests of their own. Columns may
    have any names. An empty table gives a manifest without leaves. ``height``
    is the number of levels that a task builds.
    """
    ship_package(docs.sparkSession)
    column = lambda name: F.col(f"`{name}`")
    rows = docs.select(column(group).cast("string").alias("tree"), column(id).alias("id"), leaf_digest(*map(column, fields or docs.columns)).alias("digest"))
    rows.write.parquet(f"{folder}/digests")  # the sort by ranges reads its input twice; the texts are read once
    _grow(docs.sparkSession.read.parquet(f"{folder}/digests"), f"{folder}/groups", height).write.parquet(f"{folder}/subroots")
    subroots = docs.sparkSession.read.parquet(f"{folder}/subroots")
    top = _grow(subroots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("id"), "digest"), f"{folder}/top", height)
    root = top.first()  # the only row, if there are leaves
    paths = _proofs(docs.sparkSession, f"{folder}/top", height).select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("path"))
    paths.withColumn("root", F.lit(root.digest if root else None).cast("string")).write.parquet(f"{folder}/paths")


def prove(spark: SparkSession, folder: str, ids: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per leaf of the manifest, or per leaf whose id is in the only column of ``ids``.

    Columns: ``id``, ``leaf``, ``subroot`` of its group, ``root`` and
    ``proof``, the siblings from the leaf up to the root. Each has its
    ``digest``, null where a node is hashed alone, and tells whether it stands
    to the ``left``. ``folded`` turns leaf and proof into the root again.
    """
    ship_package(spark)
    chosen = None if ids is None else lambda leaves: leaves.join(ids.toDF("_wanted").distinct(), F.col("id") == F.col("_wanted"), "left_semi")
    paths = spark.read.parquet(f"{folder}/paths").withColumnRenamed("tree", "_tree")
    proofs = _proofs(spark, f"{folder}/groups", height, chosen).join(paths, F.col("tree").eqNullSafe(F.col("_tree")))
    return proofs.select("id", "leaf", "subroot", "root", F.concat("proof", "path").alias("proof"))
