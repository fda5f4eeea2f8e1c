"""Removal of word passages that occur earlier in the corpus, found by level-wise doubling.

A long window can only repeat if the shorter windows it is made of repeat. So
short windows are compared first; those that repeat are joined into windows of
up to twice the length, which are compared in turn, until the wanted length is
reached or nothing repeats any more.

Texts are read in batches, and a batch's windows are numbered. A level takes
two exchanges. First every batch sends its distinct window hashes to the slots
that own ranges of hashes. Then each slot tells the batches which of their
windows are repeated, and gives those a number: equal windows get the same one,
and the next level makes its hashes from the numbers of the two halves. However
often a passage occurs, each batch sends it once, and hashes travel sorted and
packed. They have 64 bits at every length, as a shorter one would make texts
equal that share a half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: No level starts below this many words: shorter windows repeat by chance.
SHORTEST = 8
#: Words whose windows a task keeps at a time.
BATCH_WORDS = 2_000_000
#: Bytes of text whose windows one slot compares.
SLOT_BYTES = 8_000_000

ROW = "slot long, batch long, kind int, size long, hashes binary, places binary, ids binary, starts binary"
ASK, KNOWN, TEXTS, COPIES = range(4)


def levels(window: int) -> list[int]:
    """Window lengths, each at most twice the one before; the last is ``window``."""
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= SHORTEST:
        lengths.insert(0, half)
    return lengths


def _packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """Integers as planes of equal bytes, compressed; ascending ones as their steps."""
    values = np.asarray(values).astype(np.uint64)
    if ascending:
        values = np.diff(values, prepend=np.uint64(0))
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if ascending else values


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in which their order counts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(places: np.ndarray, hashes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Longer windows from those at a place and ``step`` words on, where both are there; ``places`` ascend."""
    at = np.minimum(np.searchsorted(places, places + step), max(len(places) - 1, 0))
    both = places[at] == places + step if len(places) else np.zeros(0, bool)
    return places[both], _mixed(hashes[both], hashes[at[both]])


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by doubling."""
    found, done = words, 1
    while done < length and len(found):
        step = min(done, length - done)
        found = _mixed(found[:len(found) - step], found[step:])
        done += step
    return found if len(words) >= length else words[:0]


class _Rows:
    """Rows of the exchange between batches and slots."""

    def __init__(self):
        self.rows: list[tuple] = []

    def add(self, slot=0, batch=0, kind=ASK, size=0, hashes=b"", places=b"", ids=b"", starts=b"") -> None:
        self.rows.append((slot, batch, kind, size, hashes, places, ids, starts))

    def table(self) -> pa.Table:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
        columns = zip(*self.rows) if self.rows else [[]] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in ROW.split(", ")])


def _sent(rows: _Rows, batch: int, places: np.ndarray, hashes: np.ndarray, slots: int,
          texts: tuple[np.ndarray, np.ndarray] | None) -> None:
    """Send each distinct hash of a batch once, to its slot. ``texts``: ids and first places, for the last level.

    Before the last level, the batch keeps which of its places are copies of an
    earlier one, and marks in ``starts`` the hashes that have any. At the last
    level, all but the earliest of equal windows are known to be copies.
    """
    if texts is None:
        order = np.argsort(hashes, kind="stable")
    else:
        text = np.searchsorted(texts[1], places, "right") - 1
        ids, starts = texts[0][text], places - texts[1][text]
        order = np.lexsort((starts, ids, hashes))
    ordered = hashes[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]
    if texts is None:
        copies = np.flatnonzero(~first)
        if len(copies):
            lead = order[np.flatnonzero(first)[np.cumsum(first)[copies] - 1]]
            by_place = np.argsort(order[copies])
            rows.add(batch % slots, batch, COPIES, len(copies), _packed(places[lead[by_place]]), _packed(places[order[copies[by_place]]], True))
        marks = np.r_[~first[1:], False][:len(first)][first]
    else:
        # the same place in rows that share an id is no earlier place
        lead = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
        known = np.sort(order[(ids[order] != ids[lead]) | (starts[order] != starts[lead])])
        if len(known):
            rows.add(batch % slots, batch, KNOWN, len(known), b"", _packed(places[known], True))
    asked = order[first]
    slot = (hashes[asked] >> np.uint64(65 - slots.bit_length())).astype(np.int64) if slots > 1 else np.zeros(len(asked), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(slot)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            part = asked[start:end]
            more = {"starts": zstandard.compress(np.packbits(marks[start:end]).tobytes())} if texts is None else {"ids": _packed(ids[part].view(np.uint64)), "starts": _packed(starts[part])}
            rows.add(int(slot[start]), batch, ASK, end - start, _packed(hashes[part], True), _packed(places[part]), **more)


def _answers(last: bool) -> Callable[[pa.Table], pa.Table]:
    """What a slot tells the batches: which windows are repeated, with their numbers; at the last level, which another batch has earlier."""

    def answer(table: pa.Table) -> pa.Table:
        rows, asked = _Rows(), []
        for row in table.to_pylist():
            if row["kind"] == ASK:
                asked.append(row)
            else:
                rows.rows.append(tuple(row.values()))
        if asked:
            sizes = [r["size"] for r in asked]
            hashes = np.concatenate([_unpacked(r["hashes"], True) for r in asked])
            owner = np.repeat(np.arange(len(asked)), sizes)
            if last:
                ids = np.concatenate([_unpacked(r["ids"]) for r in asked]).view(np.int64)
                starts = np.concatenate([_unpacked(r["starts"]) for r in asked])
                order = np.lexsort((starts, ids, hashes))
            else:
                order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            first = np.r_[True, ordered[1:] != ordered[:-1]]
            if last:
                lead = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
                told = order[(ids[order] != ids[lead]) | (starts[order] != starts[lead])]
            else:
                copied = np.concatenate([np.unpackbits(np.frombuffer(zstandard.decompress(r["starts"]), np.uint8), count=r["size"]) for r in asked]).astype(bool)
                told = order[~first | np.r_[~first[1:], False] | copied[order]]
                numbers = np.empty(len(order), np.int64)
                numbers[order] = np.cumsum(first) - 1
            told.sort()
            bounds = np.searchsorted(owner[told], np.arange(len(asked) + 1))
            ends = np.cumsum([0, *sizes])
            for k, row in enumerate(asked):
                mine = told[bounds[k]:bounds[k + 1]]
                if len(mine):
                    places = _unpacked(row["places"])[mine - ends[k]]
                    by_place = np.argsort(places)
                    rows.add(row["slot"], row["batch"], KNOWN, len(mine), b"" if last else _packed(numbers[mine][by_place]), _packed(places[by_place], True))
        return rows.table()

    return answer


def _gathered(table: pa.Table, slots: int = 0) -> tuple[int, dict | None, np.ndarray, np.ndarray]:
    """A batch's number, its row of texts, and its repeated places in order; with ``slots`` also their windows' numbers, unique over all slots."""
    rows = table.to_pylist()
    texts = next((r for r in rows if r["kind"] == TEXTS), None)
    found = [r for r in rows if r["kind"] == KNOWN]
    places = np.concatenate([np.zeros(0, np.int64), *[_unpacked(r["places"], True).astype(np.int64) for r in found]])
    places, at = np.unique(places, return_index=True)
    if not slots:
        return rows[0]["batch"], texts, places, places
    names = np.concatenate([np.zeros(0, np.uint64), *[_unpacked(r["hashes"]) * np.uint64(slots) + np.uint64(r["slot"]) for r in found]])[at]
    for row in rows:
        if row["kind"] == COPIES:  # they have the number of the window that they are copies of
            more = names[np.searchsorted(places, _unpacked(row["hashes"]).astype(np.int64))]
            places, names = np.r_[places, _unpacked(row["places"], True).astype(np.int64)], np.r_[names, more]
            order = np.argsort(places)
            places, names = places[order], names[order]
    return rows[0]["batch"], texts, places, names


def repeated_windows(docs: DataFrame, window: int, id: str, text: str) -> DataFrame:
    """``id``, ``digest`` of the text and packed ``starts``: the windows of each text that also start earlier."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slots = 1 << max(0, (size // SLOT_BYTES).bit_length())
    lengths = levels(window)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()
        ids, digests, hashes, starts, held = [], [], [], [], 0

        def sent() -> list[pa.RecordBatch]:
            rows, batch = _Rows(), part << 32 | next(number)
            found = [_window_hashes(h, lengths[0]) for h in hashes]
            # one number is left out between texts, so that no window joined later reaches into the next text
            places = np.concatenate([np.arange(len(f)) + s for f, s in zip(found, starts)])
            first = np.array(starts, np.uint64)
            rows.add(batch % slots, batch, TEXTS, len(ids), _packed(np.array(digests, np.int64)), b"", _packed(np.array(ids, np.int64)), _packed(first, True))
            found = np.concatenate(found)
            _sent(rows, batch, places, found, slots, (np.array(ids, np.int64), first.astype(np.int64)) if len(lengths) == 1 else None)
            return rows.table().to_batches(max_chunksize=256)

        for batch in batches:
            for name, digest, content in zip(batch["id"].to_pylist(), batch["digest"].to_pylist(), batch["text"].cast(pa.binary())):
                words = (content.as_py() or b"").split()
                if len(words) < window:
                    continue
                ids.append(name)
                digests.append(digest)
                hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
                starts.append(held)
                held += len(words) + 1
                if held >= BATCH_WORDS:
                    yield from sent()
                    ids, digests, hashes, starts, held = [], [], [], [], 0
        if ids:
            yield from sent()

    def extended(step: int, last: bool) -> Callable[[pa.Table], pa.Table]:
        def extend(table: pa.Table) -> pa.Table:
            rows = _Rows()
            batch, texts, places, hashes = _gathered(table, slots)
            places, hashes = _joined(places, hashes, step)
            rows.rows.append((batch % slots, *list(texts.values())[1:]))
            known = (_unpacked(texts["ids"]).view(np.int64), _unpacked(texts["starts"], True).astype(np.int64)) if last else None
            _sent(rows, batch, places, hashes, slots, known)
            return rows.table()

        return extend

    def by_text(table: pa.Table) -> pa.Table:
        _, texts, places, _ = _gathered(table)
        first = _unpacked(texts["starts"], True).astype(np.int64)
        text = np.searchsorted(first, places, "right") - 1
        cuts = np.flatnonzero(np.diff(text, prepend=-1))
        hit = text[cuts]
        starts = [_packed(p - first[t], True) for p, t in zip(np.split(places, cuts[1:]), hit)] if len(hit) else []
        return pa.table({"_id": _unpacked(texts["ids"]).view(np.int64)[hit], "_digest": _unpacked(texts["hashes"]).view(np.int64)[hit],
                         "starts": pa.array(starts, pa.binary())})

    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(-2**63)).alias("id"), F.xxhash64(text).alias("digest"),
                       F.col(text).alias("text")).mapInArrow(read, ROW)
    for shorter, longer in zip(lengths, lengths[1:]):
        rows = rows.groupBy("slot").applyInArrow(_answers(False), ROW)
        rows = rows.groupBy("batch").applyInArrow(extended(longer - shorter, longer == window), ROW)
    rows = rows.groupBy("slot").applyInArrow(_answers(True), ROW)
    return rows.groupBy("batch").applyInArrow(by_text, "_id long, _digest long, starts binary")


def without_repeats(docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces.

    Words are runs of anything but ASCII white space. A word goes if it lies in
    a window of ``window`` words that also starts earlier: in a text with a
    smaller id, or further ahead in the same text. Windows are judged on the
    texts as given. Null texts have no words; texts shorter than a window stay.
    Ids are whole numbers, and a missing id comes before all others. Of rows
    that share an id, equal windows at the same start both stay. Other columns
    are not read.
    """
    ship_package(docs.sparkSession)
    found = repeated_windows(docs, window, id, text).dropDuplicates(["_id", "_digest"])

    @F.arrow_udf("binary")
    def packed_text(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=1).compress
        return pa.array([pack(content.as_py() or b"") for content in texts.cast(pa.binary())], pa.binary())

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for content, packed in zip(texts, starts):
            words = zstandard.decompress(content.as_py()).split()
            total = len(words)
            if packed.is_valid:
                edges = np.zeros(total + window + 1, np.int64)
                at = _unpacked(packed.as_py(), True).astype(np.int64)
                edges[at] += 1
                edges[at + window] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:total]) == 0).tolist()]
            rows.append((total, total - len(words), b" ".join(words)))
        columns = zip(*rows) if rows else [[]] * 3
        arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()))]
        return pa.StructArray.from_arrays([*arrays[:2], arrays[2].cast(pa.string())], ["n_words", "n_removed", "kept"])

    name = F.coalesce(F.col(id).cast("long"), F.lit(-2**63))
    # texts travel packed, as they are most of what the join moves
    rows = docs.select(F.col(id), name.alias("_own"), F.xxhash64(text).alias("_hash"), packed_text(F.col(text)).alias("_text"))
    joined = rows.join(found, (F.col("_own") == F.col("_id")) & (F.col("_hash") == F.col("_digest")), "left")
    return joined.select(F.col(id), cut("_text", "starts").alias("_cut")).select(id, "_cut.*")
