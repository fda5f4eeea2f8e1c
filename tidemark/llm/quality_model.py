"""A quality classifier whose every decision can be read from tables.

The model is additive: each measure of a text, such as the share of capitals, is
cut into bins, and a table says how much each bin speaks for a good text. Some
pairs of measures have a table of their own, for what they say together. The
tables are learnt by boosting in turns: a shallow tree over one measure's bins
corrects a little of what is still wrong, then the next measure has its turn, so
that no measure takes what belongs to another. A score is the sum of one entry
from each table.

Spark measures the texts and scores them, whole. Only a bounded sample of
labelled rows is brought together to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

MEASURES = ("log_words", "word_bytes", "short_words", "long_words", "distinct_words", "repeated_neighbours", "repeated_lines",
            "line_words", "capitals", "digits", "stops", "symbols")
#: Labelled rows that a model learns from at most.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE = 0.1
#: Added to the curvature of every leaf, which keeps leaves of few rows small.
CAUTION = 1.0

CAPITAL, DIGIT, STOP, SYMBOL, SPACE, LETTER = range(6)
_CLASSES = np.full(256, LETTER, np.uint8)
for _kind, _characters in ((SYMBOL, bytes(range(33, 127))), (CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (LETTER, b"abcdefghijklmnopqrstuvwxyz"),
                           (DIGIT, b"0123456789"), (STOP, b".,;:?'\"()-"), (SPACE, b" \t\n\v\f\r")):
    _CLASSES[list(_characters)] = _kind


def _measured(text: bytes) -> tuple[float, ...]:
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    kinds = np.zeros(LETTER + 1, np.int64)
    for at in range(0, len(text), 1 << 20):
        kinds += np.bincount(_CLASSES[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at)], minlength=LETTER + 1)
    inked = max(int(lengths.sum()), 1)
    return (float(np.log1p(len(words))), inked / n, int((lengths <= 3).sum()) / n, int((lengths > 12).sum()) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1),
            *(kinds[[CAPITAL, DIGIT, STOP, SYMBOL]] / inked).tolist())


def _matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_measured(t.as_py() or b"") for t in texts.cast(pa.binary())], np.float64).reshape(-1, len(MEASURES))


def measures(text: Column) -> Column:
    """What the model sees of a whole text, in the order of ``MEASURES``; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        found = _matrix(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(MEASURES), pa.int32()), pa.array(found.ravel()))

    return of(text)


def _cut(gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Along the last axis, the best place to cut in two and what the cut gains."""
    value = lambda g, h: g * g / (h + CAUTION)
    left, weight = gradient.cumsum(-1), curvature.cumsum(-1)
    total, mass = left[..., -1:], weight[..., -1:]
    gains = value(left, weight) + value(total - left, mass - weight)
    at = gains.argmax(-1)
    return at, np.take_along_axis(gains, at[..., None], -1)[..., 0]


def _leaf(gradient: np.ndarray, curvature: np.ndarray) -> float:
    return RATE * float(gradient.sum()) / (float(curvature.sum()) + CAUTION)


def _curve(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """A tree of depth two over the bins of one measure."""
    out = np.zeros(len(gradient))
    middle = int(_cut(gradient, curvature)[0]) + 1
    for start, end in ((0, middle), (middle, len(gradient))):
        if end > start:
            inner = start + int(_cut(gradient[start:end], curvature[start:end])[0]) + 1
            for a, b in ((start, inner), (inner, end)):
                out[a:b] = _leaf(gradient[a:b], curvature[a:b])
    return out


def _surface(gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over the bins of two measures, cut by one and then on either side by the other; with its gain."""
    best: tuple[float, np.ndarray] | None = None
    for turned in (False, True):
        g, h = (gradient.T, curvature.T) if turned else (gradient, curvature)
        above, weight = g.cumsum(0), h.cumsum(0)
        (up, gain), (down, more) = _cut(above, weight), _cut(above[-1] - above, weight[-1] - weight)
        row = int((gain + more).argmax())
        if best is None or gain[row] + more[row] > best[0]:
            out = np.zeros(g.shape)
            for rows, column in ((slice(0, row + 1), int(up[row]) + 1), (slice(row + 1, None), int(down[row]) + 1)):
                for columns in (slice(0, column), slice(column, None)):
                    out[rows, columns] = _leaf(g[rows, columns], h[rows, columns])
            best = float(gain[row] + more[row]), out.T if turned else out
    return best[1], best[0]


@dataclass
class AdditiveModel:
    """``edges`` and ``coarse`` cut each measure into bins; ``curves`` and ``surfaces`` hold what a bin, or a pair of bins, adds."""

    base: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    curves: np.ndarray
    surfaces: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)]) if len(edges) else np.zeros((0, len(values)), np.int64)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row of measures belongs to a good text."""
        fine, coarse = self.bins(values, self.edges), self.bins(values, self.coarse)
        total = self.base + np.take_along_axis(self.curves, fine, 1).sum(0)
        for (a, b), surface in self.surfaces.items():
            total = total + surface[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def learnt(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """The model of measures ``values``, one row a text, and their labels. Without rows, every text scores one half."""
    count = len(MEASURES)
    quantiles = lambda bins: [np.unique(np.quantile(v, np.arange(1, bins) / bins)) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(float(np.log((good.sum() + 1) / ((1 - good).sum() + 1))), quantiles(BINS), quantiles(PAIR_BINS), np.zeros((count, BINS)))
    fine, coarse = model.bins(values, model.edges), model.bins(values, model.coarse)
    total = np.full(len(values), model.base)

    def missing() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(ROUNDS if len(values) else 0):
        for k in range(count):
            gradient, curvature = missing()
            curve = _curve(np.bincount(fine[k], gradient, BINS), np.bincount(fine[k], curvature, BINS))
            model.curves[k] += curve
            total += curve[fine[k]]

    def tree(a: int, b: int) -> tuple[np.ndarray, float]:
        cell = coarse[a] * PAIR_BINS + coarse[b]
        return _surface(*(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in missing()))

    pairs = sorted(combinations(range(count), 2), key=lambda pair: -tree(*pair)[1])[:PAIRS] if len(values) else []
    model.surfaces = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in pairs}
    for _ in range(PAIR_ROUNDS):
        for a, b in pairs:
            surface, _ = tree(a, b)
            model.surfaces[a, b] += surface
            total += surface[coarse[a], coarse[b]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from the documents that ``labels`` marks 1 (good) or 0; other and missing labels are left out.

    Above ``rows`` labels, those with the lowest hash of their id are taken,
    the same in every run. Repeated rows count as often as they occur, up to
    the same limit.
    """
    ship_package(docs.sparkSession)
    marked = labels.select(F.col(id).alias("_id"), F.col(label).cast("double").alias("_good")).where("_id IS NOT NULL AND _good IN (0, 1)")
    marked = marked.orderBy(F.xxhash64("_id"), "_id", "_good").limit(rows)
    found = docs.select(F.col(id).alias("_own"), F.col(text).alias("_text")).join(F.broadcast(marked), F.col("_own") == F.col("_id"))
    found = found.select("_id", "_good", measures(F.col("_text")).alias("_seen")).orderBy(F.xxhash64("_id", "_seen"), "_good").limit(rows)
    sample = found.select("_seen", "_good").collect()
    return learnt(np.array([r["_seen"] for r in sample], np.float64).reshape(-1, len(MEASURES)), np.array([r["_good"] for r in sample], np.float64))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's score of each whole text, from 0 to 1; a null text counts as empty, and empty texts have a score as well."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(texts)))

    return of(text)
