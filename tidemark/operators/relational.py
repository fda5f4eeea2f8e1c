"""Projections, filters and row rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.aggregates import attach_group_counts


def filter_prefix(df: DataFrame, col: str, prefix: str, ignore_ascii_case: bool = True) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``; with ``ignore_ascii_case`` only A-Z/a-z fold.

    Folding is done by ``translate`` on the ASCII letters alone, so accented
    letters still compare exactly (as SQL engines with ASCII-only LIKE do).
    """
    if not ignore_ascii_case:
        return df.where(F.col(col).startswith(prefix))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    folded = F.translate(F.col(col), upper, lower)
    return df.where(folded.startswith(prefix.translate(str.maketrans(upper, lower))))


def semi_join_subquery(df: DataFrame, sub: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is among the keys of ``sub``; duplicates in ``sub`` do not multiply."""
    return df.join(sub.select(*on), on, "left_semi")


def split_by_modulus(df: DataFrame, col: str, m: int = 2, labels: tuple[str, ...] = ("even", "odd"),
                     name: str = "parity") -> DataFrame:
    """Label rows by ``col`` modulo ``m`` (never negative); for ``m = 2`` even and odd."""
    r = F.pmod(F.col(col), F.lit(m))
    expr = F.when(r == 0, F.lit(labels[0]))
    for i, lbl in enumerate(labels[1:], start=1):
        expr = expr.when(r == i, F.lit(lbl))
    return df.withColumn(name, expr)


def fill_nulls(df: DataFrame, col: str, value, flag: str = "was_null") -> DataFrame:
    """Flag missing cells of ``col`` and fill them with ``value``."""
    return df.withColumns({flag: F.col(col).isNull(), col: F.coalesce(F.col(col), F.lit(value))})


def case_spread(df: DataFrame, category: str, value: str, labels: dict[str, str]) -> DataFrame:
    """One column per label holding ``value`` where ``category`` equals it exactly, else null.

    Rows are not merged: a projection, no shuffle (unlike a pivot).
    """
    return df.withColumns({name: F.when(F.col(category) == F.lit(lbl), F.col(value))
                           for lbl, name in labels.items()})


def constraint_violations(df: DataFrame, key: str | None, unique: list[str], not_null: list[str],
                          max_len: dict[str, int]) -> DataFrame:
    """One row per (input row, broken rule) for declared key, unique, not-null and length rules.

    Two passes over the input, however many rules there are. The row-local rules
    (not null, length) are one projection that lists the rules each row breaks.
    The repetition rules stack every checked column into (column, value) pairs
    and count them in one grouped pass, with hot values split off, so a value
    repeated on a large share of rows does not land in one task.
    """
    cols = df.columns
    parts: list[DataFrame] = []
    local = [(f"{c}_null", F.col(c).isNull()) for c in not_null]
    local += [(f"{c}_too_long", F.length(c) > limit) for c, limit in max_len.items()]
    if local:
        broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in local]), lambda r: r.isNotNull())
        parts.append(df.select(*cols, F.explode(broken).alias("rule")))
    keyed = list(dict.fromkeys(([key] if key else []) + unique))
    if keyed:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_value"))
                                    for c in keyed])).alias("_kv")
        stacked = df.select(*cols, pairs).select(*cols, "_kv._col", "_kv._value").where(F.col("_value").isNotNull())
        counted = attach_group_counts(stacked, ["_col", "_value"], "_n")
        parts.append(counted.where(F.col("_n") > 1).select(
            *cols, F.concat(F.col("_col"), F.lit("_repeated")).alias("rule")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
