"""Shards of equal row counts from a keyed permutation of global row numbers.

A Feistel network permutes the grid of a x b cells, the smallest found that
holds all row numbers. A number that lands beyond the last row is permuted
again until it lands on a row (cycle walking), so the result is a permutation
of the rows themselves. The position alone gives shard and slot: anyone who
knows a row's number, the row count and the seed can work them out.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.offsets import laid_end_to_end

ROUNDS = 6
#: Cells of the grid that may hold no row; also the longest possible walk.
SPARE_CELLS = 16


def grid(rows: int) -> tuple[int, int]:
    """Sides a, b of a grid with at least ``rows`` cells and, where one is found, ``SPARE_CELLS`` more at most."""
    root = isqrt(max(rows, 1) - 1) + 1
    best = root
    for side in range(root, 2 * root + 1):
        if -rows % side < -rows % best:
            best = side
        if -rows % best <= SPARE_CELLS:
            break
    return best, max(1, -(-rows // best))


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) after the shuffle; every place is taken once."""
    a, b = grid(rows)
    rounds = F.array(*[F.struct(F.lit(r).alias("key"), F.lit(b if r % 2 else a).cast("long").alias("side"))
                       for r in range(ROUNDS)])

    def encipher(cell: Column) -> Column:
        side = F.lit(b).cast("long")
        row = F.call_function("div", cell, side)
        halves = F.struct(row.alias("old"), (cell - row * side).alias("new"))
        return F.aggregate(rounds, halves, lambda h, r: F.struct(
            h["new"].alias("old"),
            F.pmod(h["old"] + F.pmod(F.xxhash64(F.lit(seed), r["key"], h["new"]), r["side"]), r["side"]).alias("new")),
            lambda h: h["old"] * b + h["new"])

    walk = F.sequence(F.lit(1), F.lit(a * b - rows)) if a * b > rows else F.array().cast("array<int>")
    return F.aggregate(walk, encipher(number), lambda cell, _: F.when(cell < rows, cell).otherwise(encipher(cell)))


def assign_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Shard sizes differ by one row at most. The result depends only on the rows'
    values, ``shards`` and ``seed``. Rows equal in all columns take different
    slots. Nulls are values like any other. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    kept = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")])
    place = permuted(F.col("start"), kept.count(), seed)
    # numbered names can't clash with those of the columns added on the way
    numbered = kept.toDF(*[f"c{k}" for k in range(len(kept.columns))])
    placed = laid_end_to_end(numbered, seed=seed).withColumn("start", place)
    return placed.select(*[F.col(f"c{k}").alias(c) for k, c in enumerate(kept.columns)], F.pmod("start", F.lit(shards)).cast("int").alias("shard"),
                         F.call_function("div", F.col("start"), F.lit(shards).cast("long")).alias("slot"))
