"""Rows laid end to end in a reproducible random order, without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the hash that choose a bucket; 4096 buckets a group keep each window small.
BUCKET_BITS = 12


def laid_end_to_end(rows: DataFrame, size: str | None = None, within: tuple[str, ...] = (), seed: int = 0) -> DataFrame:
    """Add ``start``: the total ``size`` of the rows before this one in its group, or their number without ``size``.

    The order follows a hash of the whole row, so it depends neither on the
    partitioning nor on the run. Rows equal in all columns are counted first
    and given out again at the end: they take consecutive places, and however
    many there are, they travel as one row. Nulls in ``within`` form a group.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    one = F.coalesce(F.col(size), F.lit(0)).cast("long") if size else F.lit(1).cast("long")
    alike = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    alike = alike.select("*", F.xxhash64(F.lit(seed), *columns).alias("_hash"), (one * F.col("_copies")).alias("_held"))
    alike = alike.withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS))
    keys = [*within, "_bucket"]
    sums = alike.groupBy(*keys).agg(F.sum("_held").alias("_sum"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy("_hash", *columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = alike.withColumn("_local", F.sum("_held").over(inside) - F.col("_held"))
    joined = placed.join(sums, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))
    given = joined.select(*columns, "_offset", "_local", copy.alias("_copy"))
    return given.select(*columns, (F.col("_offset") + F.col("_local") + F.col("_copy") * one).alias("start"))
