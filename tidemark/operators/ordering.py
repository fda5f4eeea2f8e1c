"""Sorts, positions and top-k.

Spark has no row order, so ordered results carry their position as a column.
Positions over a whole table never go through a single-partition window: the
table is range-partitioned and sorted, each partition numbers its own rows,
and a table of per-partition counts (one row per partition, so its size is
bounded by the partition count) turns local numbers into global ones.
Positions within a key are numbered in chunks of the key, so that one hot key
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in ``order``; equal sort keys take consecutive positions.

    The range-partitioned, sorted table is checkpointed once so that partition
    bounds and local row numbers are fixed for both uses below (counting and
    numbering), and lineage is cut.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_rid")).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_rid", "_off")


def keyed_position(df: DataFrame, keys: list[str], order: list[Column], chunk: list[Column],
                   name: str = "position") -> DataFrame:
    """Number each key's rows from 1 in ``order``.

    ``chunk`` must be a coarsening of ``order`` (rows of an earlier chunk sort
    before rows of a later one), for example the day of a timestamp that leads
    the order. Rows are numbered within ``keys + chunk``; per-chunk counts, one
    row per key and chunk, give each chunk its offset. A key holding a third of
    all rows is then numbered by as many tasks as it has chunks.
    """
    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    staged = df.select("*", *[c.alias(n) for c, n in zip(chunk, chunk_names)])
    part = keys + chunk_names
    local = staged.withColumn("_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = staged.groupBy(*part).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy(*chunk_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    joined = local.join(offsets, [local[c].eqNullSafe(offsets[c]) for c in part])
    joined = joined.select(local["*"], offsets["_off"])
    return joined.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop(
        "_local", "_off", *chunk_names)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    Planned as a bounded top-k (each task keeps ``k`` rows) before one merge.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(w).cast("int"))


def kth_value(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The ``k``-th row in ``order`` (duplicates count), or nothing if there are fewer."""
    return df.orderBy(*order).limit(k).orderBy(*order).offset(k - 1)
