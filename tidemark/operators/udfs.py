"""Caller-supplied functions run on executors in Arrow batches.

* :func:`map_columns` applies a ``pandas.Series -> pandas.Series`` function to
  columns, batch by batch (a vectorized UDF, never row by row).
* :func:`fold_by_key` left-folds each key's ordered values with a Spark lambda,
  inside the JVM.
* :func:`apply_per_group` runs a ``pandas.DataFrame -> pandas.DataFrame`` routine
  on each key's rows (grouped map); use it only for keys of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidemark.session import ship_package


def map_columns(df: DataFrame, cols: list[str], fn: Callable[[pd.Series], pd.Series],
                return_type: DataType | str, suffix: str = "") -> DataFrame:
    """Replace (or, with ``suffix``, add) each of ``cols`` by ``fn`` applied to it in batches."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumns({f"{c}{suffix}": udf(F.col(c)) for c in cols})


def fold_by_key(df: DataFrame, keys: list[str], order: list[str], value: str, zero: Column,
                step: Callable[[Column, Column], Column], name: str = "folded",
                chunk: str | None = None, combine: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``step(...step(step(zero, v1), v2)..., vn)`` over each key's values in ``order``.

    Without ``chunk`` a key's values are gathered in order, so keys must be of
    bounded size. With ``chunk`` (a column that leads ``order``) and an
    associative ``combine`` with identity ``zero``, each (key, chunk) is folded
    on its own and the chunk results are combined in chunk order, so a hot key
    is folded by many tasks.
    """
    def fold(frame: DataFrame, group: list[str], cols: list[str], val: str, fn) -> DataFrame:
        seq = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in cols], F.col(val).alias("_v"))))
        per = frame.groupBy(*group).agg(seq.alias("_seq"))
        return per.select(*group, F.aggregate(F.transform("_seq", lambda s: s["_v"]), zero, fn).alias(name))

    if chunk is None:
        return fold(df, keys, order, value, step)
    if combine is None:
        raise ValueError("a chunked fold needs an associative combine function")
    partial = fold(df, keys + [chunk], order, value, step)
    return fold(partial, keys, [chunk], name, combine)


def apply_per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: StructType | str) -> DataFrame:
    """Run ``fn`` on every key's rows as one pandas frame and gather the results."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)
