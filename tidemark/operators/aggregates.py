"""Aggregates, and per-group values attached back to rows.

Attaching a group's aggregate to each of its rows is a join of the rows with
the aggregated groups. The groups' side has one row per key, so adaptive
execution can split the rows of a key that holds a large share of the table
over many tasks, and every row finds exactly one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_group_aggregates(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Add the group aggregates ``aggs`` (aliased columns) to every row of ``df``.

    Keys compare null-safely, so null is a group of its own.
    """
    named = {k: f"_group_{i}" for i, k in enumerate(keys)}
    groups = df.groupBy(*[F.col(k).alias(n) for k, n in named.items()]).agg(*aggs)
    added = [c for c in groups.columns if c not in named.values()]
    joined = df.join(groups, [F.col(k).eqNullSafe(F.col(n)) for k, n in named.items()])
    return joined.select(*df.columns, *added)


def attach_group_counts(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Add the number of rows sharing the row's key (null-safe)."""
    return attach_group_aggregates(df, keys, [F.count(F.lit(1)).alias(name)])


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """Rows, non-null count, sum, minimum, maximum and mean of one column, as one row."""
    c = F.col(col)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(c).alias("counted"), F.sum(c).alias("total"),
                  F.min(c).alias("minimum"), F.max(c).alias("maximum"),
                  F.try_divide(F.sum(c).cast("double"), F.count(c)).alias("mean"))


def value_counts(df: DataFrame, cols: list[str], name: str = "rows") -> DataFrame:
    """Frequency of each value combination, null as a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def groups_having(df: DataFrame, keys: list[str], min_count: int = 2, name: str = "row_count") -> DataFrame:
    """Groups with at least ``min_count`` rows, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= min_count)


def crosstab(df: DataFrame, rows: list[str], column: str, value: str, labels: list[str],
             names: list[str] | None = None) -> DataFrame:
    """Row keys by one column key with non-null count, sum and mean of ``value``.

    Only the given ``labels`` (exact match) become columns. Empty cells are 0,
    the mean too. Conditional aggregates in one pass: no pivot discovery job.
    """
    names = names or [lbl.lower() for lbl in labels]
    aggs = []
    for lbl, nm in zip(labels, names):
        hit = F.col(column) == F.lit(lbl)
        cnt = F.count(F.when(hit, F.col(value)))
        total = F.coalesce(F.sum(F.when(hit, F.col(value))), F.lit(0))
        aggs += [cnt.alias(f"{nm}_count"), total.cast("long").alias(f"{nm}_sum"),
                 F.coalesce(F.try_divide(F.sum(F.when(hit, F.col(value))).cast("double"), cnt),
                            F.lit(0.0)).alias(f"{nm}_mean")]
    labelled = df.where(F.col(column).isin(labels))
    return labelled.groupBy(*rows).agg(*aggs)


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values; ``rsd`` is the relative standard deviation."""
    return F.approx_count_distinct(col, rsd)


def group_any(df: DataFrame, keys: list[str], predicate: Column, order: list[str], value: str,
              name: str = "any_match") -> DataFrame:
    """Per group, whether any row matches ``predicate`` and the value of the first matching
    row in ``order`` (nulls last; null when none). One partial/final aggregate."""
    keys_in_order = [x for c in order for x in (F.col(c).isNull().alias(f"_null_{c}"), F.col(c))]
    first = F.min(F.when(predicate, F.struct(*keys_in_order, F.col(value).alias("_v"))))
    out = df.groupBy(*keys).agg(F.coalesce(F.max(predicate), F.lit(False)).alias(name), first.alias("_f"))
    return out.select(*keys, name, F.col("_f._v").alias(f"first_{value}"))


def distribution_stats(df: DataFrame, keys: list[str], value: str, step: int) -> DataFrame:
    """Per group, the number of ``rows``, the ``total`` and the ``largest`` of a whole-number column, and its exact ``median``.

    Equal values are counted before they travel. Counts by steps of ``step``
    tell in which step the middle rank lies; only values of that step are then
    put in order. A group of any size is never gathered: one task sees its
    steps, or the distinct values of one step. Null values are left out.
    """
    column = F.col(value).cast("long")
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, column.alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    # never null, but saying so makes both uses of the counts alike, and Spark then works them out once
    counts = counts.withColumn("_step", F.floor(F.col("_value") / step)).where(F.col("_step").isNotNull())
    steps = counts.groupBy(*keys, "_step").agg(F.sum("_count").alias("_held"), F.sum(F.col("_count") * F.col("_value")).alias("_sum"),
                                               F.max("_value").alias("_top"))
    group = Window.partitionBy(*keys)
    rows = F.sum("_held").over(group)
    steps = steps.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_step").alias("_in"), rows.alias("rows"), F.sum("_sum").over(group).alias("total"),
                         F.max("_top").over(group).alias("largest"), "_held",
                         (F.sum("_held").over(group.orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_held")).alias("_before"))
    # the two middle ranks, which are one for an odd number of rows
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = steps.where((high > F.col("_before")) & (low <= F.col("_before") + F.col("_held")))
    alike = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    found = counts.join(middle, [*alike, F.col("_step") == F.col("_in")])
    inside = Window.partitionBy(*keys, "_step").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("_upto", F.col("_before") + F.sum("_count").over(inside))
    at = lambda rank: F.max(F.when((rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_count")), F.col("_value")))
    return found.groupBy(*keys).agg(F.max("rows").alias("rows"), F.max("total").alias("total"), F.max("largest").alias("largest"),
                                    ((at(low) + at(high)) / 2).alias("median"))
