"""Comparisons of whole arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_difference(a: Column, b: Column) -> Column:
    """The first position, from 1, at which two arrays without nulls differ or only one has an element; null if they are equal."""
    unlike = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    return F.nullif(F.array_position(unlike, F.lit(True)), F.lit(0).cast("long"))


def same_elements(a: Column, b: Column) -> Column:
    """Whether two arrays have the same distinct elements, whatever their order and number."""
    return (F.size(F.array_except(a, b)) == 0) & (F.size(F.array_except(b, a)) == 0)
