"""Mixing of document sources by a curriculum of time-varying weights.

Each source has a target number of words and a weight schedule over training
time 0 to 1. The schedule's integral is the source's cumulative word demand;
inverting it turns a document's place in its source (the words before it) into
a training time. Sorting by that time yields the training order. A source
whose target exceeds its size is gone through again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.offsets import laid_end_to_end

WEIGHTS = (5, 2, 1)
#: Weight over time for the sources of each weight, at equally spaced times: the heaviest grow, the lightest fade out.
SCHEDULES = ((1.0, 1.5, 2.0), (1.0, 1.0, 1.0), (2.0, 1.0, 0.5))
SHARE = 1.5
MOST_PASSES = 2


def source_targets(sizes: DataFrame, source: str, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   passes: int = MOST_PASSES) -> DataFrame:
    """Add ``turn`` (index into ``weights``) and ``target`` to one row per source with its ``source_size``.

    Sources in order of code points, null last, take the weights in turn. The
    targets add up to ``share`` of all sizes and are in proportion to the
    weights, but for sources that would exceed ``passes`` times their size:
    those stop there and the others take over what is left. The table has one
    row per source, so its windows are small.
    """
    turn = (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % len(weights)
    table = sizes.withColumn("turn", turn.cast("int"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1)
    table = table.select("*", weight.alias("_weight"), (F.col("source_size") * float(passes)).alias("_most"))
    everyone = Window.partitionBy()
    # full sources come first in order of what they hold per weight; the first that isn't full sets the rate
    later = Window.orderBy(F.col("_most") / F.col("_weight"), F.col(source).asc_nulls_last())
    full = F.coalesce(F.sum("_most").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(later.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = table.withColumn("_rate", (F.sum("source_size").over(everyone) * share - full) / open_weight)
    rate = F.max(F.when(F.col("_rate") * F.col("_weight") < F.col("_most"), F.col("_rate"))).over(everyone)
    return table.withColumn("target", F.least("_most", rate * F.col("_weight"))).drop("_weight", "_most", "_rate")


def time_of_demand(share: Column, schedule: tuple[float, ...]) -> Column:
    """The time at which ``share`` (0 to 1) of a source's words has been asked for.

    ``schedule`` gives the weight at equally spaced times, linear in between.
    """
    pieces = len(schedule) - 1
    areas = [(a + b) / 2 / pieces for a, b in zip(schedule, schedule[1:])]
    time, before = F.lit(1.0), sum(areas)
    for k in reversed(range(pieces)):
        start, slope = schedule[k], (schedule[k + 1] - schedule[k]) * pieces
        end, before = before, before - areas[k]
        rest = F.greatest(share * sum(areas) - before, F.lit(0.0))
        root = F.sqrt(F.greatest(start * start + 2 * slope * rest, F.lit(0.0)))
        time = F.when(share * sum(areas) < end, k / pieces + F.coalesce(F.try_divide(2 * rest, start + root), F.lit(0.0))).otherwise(time)
    return time


def plan_mix(rows: DataFrame, source: str = "source", size: str = "size", seed: int = 0,
             schedules: tuple[tuple[float, ...], ...] = SCHEDULES) -> DataFrame:
    """Decide for every row how much of it the mix takes, and when.

    Adds ``source_size``, ``target`` (both of the row's source) and ``passes``,
    an array with one ``(time, words)`` for each time that the row is taken.
    Where a source's demand ends inside a row, only the words up to there count.
    Rows of size zero are never taken. Repeated rows are taken one by one, and
    the plan is the same in every run. Null is a source of its own. Columns may
    have any names; those named like the added ones are replaced.
    """
    names = rows.columns
    own = {name: f"carried_{k}" for k, name in enumerate(names)}
    rows, source, size = rows.toDF(*own.values()), own[source], own[size]
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.coalesce(F.sum(size), F.lit(0)).alias("source_size"))
    targets = source_targets(sizes, "_source")
    placed = laid_end_to_end(rows, size, (source,), seed)
    # one small row per source against many: a source with a third of all rows is split by adaptive execution
    mixed = placed.join(targets, F.col(source).eqNullSafe(F.col("_source")))
    wanted = F.round("target").cast("long")
    taken = []
    for k in range(MOST_PASSES):
        begin = F.col("start") + F.col("source_size") * k
        share, time = F.coalesce(F.try_divide(begin.cast("double"), F.col("target")), F.lit(0.0)), None
        for turn, schedule in enumerate(schedules):
            then = time_of_demand(share, schedule)
            time = F.when(F.col("turn") == turn, then) if time is None else time.when(F.col("turn") == turn, then)
        taken.append(F.struct(time.alias("time"), F.greatest(F.least(wanted - begin, F.col(size)), F.lit(0)).cast("long").alias("words")))
    passes = F.filter(F.array(*taken), lambda x: x["words"] > 0)
    added = ["source_size", "target", "passes"]
    kept = [name for name in names if name.lower() not in added]
    return mixed.select(*[own[name] for name in kept], "source_size", "target", passes.alias("passes")).toDF(*kept, *added)
