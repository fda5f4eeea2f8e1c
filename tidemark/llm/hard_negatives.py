"""Hard negatives for contrastive training: vectors of another label that score almost as high as a true match.

Scores are inner products of whole-number vectors, so they are exact. A chosen
set of anchors meets all rows in blocks. Inside a block, short summaries come
first: a vector is cut into segments, and each segment keeps its mean and how
far its components deviate from it. The product of two means, plus or minus the
product of the deviations, bounds what a segment adds to the score. Few long
segments give a rough bound; rows that may still matter to some anchor are looked
at again with more and shorter ones, and only what is left is scored in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path, ship_package

#: Segments per vector, from the roughest summary to the finest.
SEGMENTS = (4, 16)
#: Rows, and anchors, that meet in one task.
BLOCK = 4096
#: Rows scored at a time; the first steps are short, as they set the limits for the others.
STEPS = (64, 256, 1024)


def whole(vector: Column, scale: int) -> Column:
    """The vector in whole numbers: every component times ``scale``, rounded down. Nulls and non-finite components become null."""
    return F.transform(vector, lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale)))


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means, times the root of the segment's length, and deviations of every vector's segments."""
    length = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * length))
    padded[:, :vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, length)
    means = parts.mean(2)
    return means * np.sqrt(length), np.sqrt(np.square(parts - means[:, :, None]).sum(2))


class Scorer:
    """Scores of a block's rows with its anchors, worked out where the summaries leave them possible."""

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        self.anchors, self.rows = anchors, rows
        self._levels = [(summaries(anchors, n), summaries(rows, n)) for n in SEGMENTS]

    def between(self, mine: np.ndarray, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that may score between ``least`` and ``most`` with one of the anchors ``mine``, and their exact scores."""
        for (means, spreads), (row_means, row_spreads) in self._levels:
            middle, around = means[mine] @ row_means[rows].T, spreads[mine] @ row_spreads[rows].T + 0.5  # half a point covers rounding
            possible = (middle + around >= least[:, None]) & (middle - around <= most[:, None])
            rows = rows[possible.any(0)]
        return rows, self.anchors[mine] @ self.rows[rows].T


class Best:
    """The ``count`` highest scores of each of ``groups`` anchors so far, ties going to the smaller id."""

    def __init__(self, groups: int, count: int):
        self.count, self.floor = count, np.full(groups, -np.inf)
        self.group, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, group: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        group, id, score = np.r_[self.group, group], np.r_[self.id, id], np.r_[self.score, score]
        order = np.lexsort((id, -score, group))
        ordered = group[order]
        rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        kept = order[rank < self.count]
        self.group, self.id, self.score = group[kept], id[kept], score[kept]
        full = order[rank == self.count - 1]
        self.floor[group[full]] = score[full]


def _steps(rows: np.ndarray) -> list[np.ndarray]:
    cuts = np.cumsum([*STEPS, *[STEPS[-1]] * (len(rows) // STEPS[-1])])
    return [part for part in np.split(rows, cuts) if len(part)]


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(np.float64)
    return vectors, *(table[c].to_numpy() for c in ("row", "id", "label"))


def _closest(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's ``count`` best rows of its own label in this block."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        best = Best(anchors.num_rows, count)
        if anchors.num_rows and rows.num_rows:
            (mine, own, _, label), (vectors, row, ids, labels) = _columns(anchors), _columns(rows)
            scorer = Scorer(mine, vectors)
            for each in np.unique(label):
                at = np.flatnonzero(label == each)
                for part in _steps(np.flatnonzero(labels == each)):
                    part, scores = scorer.between(at, part, best.floor[at], np.full(len(at), np.inf))
                    a, r = np.nonzero((scores >= best.floor[at, None]) & (own[at, None] != row[None, part]))
                    best.add(at[a], ids[part[r]], scores[a, r])
        return pa.table({"anchor": anchors["row"].take(pa.array(best.group)), "anchor_id": anchors["id"].take(pa.array(best.group)),
                         "id": pa.array(best.id), "score": pa.array(best.score.astype(np.int64))})

    return find


def _near_misses(count: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and positive, the ``count`` best rows of another label in this block whose score is in the band."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if anchors.num_rows and rows.num_rows:
            (mine, _, _, label), (vectors, _, ids, labels) = _columns(anchors), _columns(rows)
            scorer = Scorer(mine, vectors)
            positives = anchors["positives"].to_pylist()
            width = max(map(len, positives))
            scores = np.full((len(mine), width), np.nan)
            for k, each in enumerate(positives):
                scores[k, :len(each)] = [p["score"] for p in each]
            low, high = np.ceil(least * scores / 100), np.floor(most * scores / 100)
            low, high = np.where(np.isnan(low), np.inf, low), np.where(np.isnan(high), -np.inf, high)
            best = [Best(len(mine), count) for _ in range(width)]
            everyone = np.arange(len(mine))
            for part in _steps(np.arange(len(vectors))):
                floors = np.stack([np.maximum(low[:, k], best[k].floor) for k in range(width)], 1)
                part, exact = scorer.between(everyone, part, floors.min(1), high.max(1))
                other = label[:, None] != labels[None, part]
                for k in range(width):
                    a, r = np.nonzero(other & (exact >= floors[:, k, None]) & (exact <= high[:, k, None]))
                    best[k].add(a, ids[part[r]], exact[a, r])
            found = [(b.group, np.full(len(b.group), k), b.id, b.score.astype(np.int64)) for k, b in enumerate(best)]
        group, place, id, score = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"anchor": anchors["row"].take(pa.array(group)), "place": pa.array(place), "id": pa.array(id), "score": pa.array(score)})

    return find


def _met(anchors: DataFrame, rows: DataFrame, blocks: int, anchor_blocks: int, find: Callable, schema: str) -> DataFrame:
    """Every block of anchors with every block of rows, each pair of blocks in a task of its own."""
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    left = anchors.select("*", own(anchor_blocks).alias("a"), copies(blocks).alias("b"))
    right = rows.select("*", own(blocks).alias("b"), copies(anchor_blocks).alias("a"))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(find, schema)


def hard_negatives(vectors: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), block: int = BLOCK) -> DataFrame:
    """For the rows where ``anchors`` holds: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor's positives are the ``positives`` other rows of its label that
    score highest with it; ties go to the smaller id. Each gets the
    ``negatives`` highest rows of other labels whose score is from ``band[0]``
    to ``band[1]`` percent of the positive's, ``rank`` counting from 1. Pairs
    without such a row, and anchors alone with their label, give no rows.

    Ids and components are whole numbers, and a vector's squared length stays
    below 2**52. A row without an id, a label or a vector, or with a null
    component, takes no part; a shorter vector goes on with zeros. Repeated rows
    are rows of their own. Other columns are not read. All rows are compared
    with all anchors, so the work grows with both.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "vectors")
    column = lambda name: F.col(f"`{name}`")
    rows = vectors.select(column(id).cast("long").alias("id"), column(label).alias("name"), column(vector).cast("array<double>").alias("vector"),
                          F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id IS NOT NULL AND name IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    rows.select("id", F.xxhash64("name").alias("label"), "vector", "is_anchor", F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    even = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), size.width or 1)), 1, size.width or 1)
    blocks, anchor_blocks = max(1, -(-size.rows // block)), max(1, -(-size.anchors // block))
    # read twice, as the two sides of a join of groups may not share columns
    chosen, rows = (spark.read.parquet(folder).where(kept).select("row", "id", "label", even.alias("vector")) for kept in ("is_anchor", "true"))

    top = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    near = _met(chosen, rows, blocks, anchor_blocks, _closest(positives), "anchor long, anchor_id long, id long, score long")
    near = near.withColumn("place", top("anchor")).where(F.col("place") <= positives)
    pairs = near.groupBy("anchor", "anchor_id").agg(F.sort_array(F.collect_list(F.struct(F.col("place") - 1, "id", "score"))).alias("found"))
    pairs = pairs.select("anchor", "anchor_id", F.transform("found", lambda p: F.struct(p["id"].alias("id"), p["score"].alias("score"))).alias("positives"))
    kept = scratch_path(spark, "positives")
    pairs.write.parquet(kept)
    pairs = spark.read.parquet(kept)

    waiting = chosen.join(pairs.select(F.col("anchor").alias("row"), "positives"), "row")
    missed = _met(waiting, rows, blocks, anchor_blocks, _near_misses(negatives, *band), "anchor long, place long, id long, score long")
    missed = missed.withColumn("rank", top("anchor", "place")).where(F.col("rank") <= negatives)
    positive = F.get("positives", F.col("place").cast("int"))
    return missed.join(pairs, "anchor").select("anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                                               positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
