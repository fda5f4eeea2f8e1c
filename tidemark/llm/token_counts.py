"""Token counts by rank-synchronous merging of whole batches of words.

The words that a batch of texts brings for the first time are laid out as one
ragged array of symbol ids. Every round finds each word's lowest-rank pair and
joins all its occurrences in all words at the same time; words without a pair
left drop out with their number of symbols. Joining all occurrences of the
best pair at once gives what one-by-one merging gives, as each symbol has one
merge that makes it, of lower rank than any merge that uses it.

Counting is row-wise, without a shuffle; memory is bounded by one slice of a
batch and the memo of counted chunks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.byte_level import MEMO_CHUNKS, Vocabulary, chunks, default_path

#: Characters of text whose new chunks are merged together.
SLICE_CHARACTERS = 4_000_000


class RaggedMerger:
    """Counts the symbols that survive all merges, for many words at a time."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        size = max(self.vocabulary.ids.values()) + 1
        pairs = sorted((a * size + b, rank, joined) for (a, b), (rank, joined) in self.vocabulary.merges.items())
        self._size = size
        self._pairs, self._ranks, self._joined = (np.array(x, np.int64) for x in zip(*pairs))
        self._symbol = np.array(self.vocabulary.bytes, np.int64)
        self._words: dict[str, int] = {}
        self._chunks: dict[str, int] = {}

    def symbols_left(self, words: list[str]) -> np.ndarray:
        """Per word, its number of symbols after all merges."""
        raw = [w.encode() for w in words]
        left = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self._symbol[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(words)), left)
        while len(symbols) > 1:
            pair = symbols[:-1] * self._size + symbols[1:]
            at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            rank = np.where((self._pairs[at] == pair) & (word[:-1] == word[1:]), self._ranks[at], len(self._ranks))
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(np.r_[rank, len(self._ranks)], starts)
            alive = best < len(self._ranks)
            best = np.repeat(np.where(alive, best, -1), np.diff(np.r_[starts, len(symbols)]))
            hit = np.flatnonzero(rank == best[:-1])
            if not len(hit):
                break
            # a run of one symbol hits at each place: every second hit of it counts, from its start
            new = np.r_[True, np.diff(hit) > 1]
            run = np.maximum.accumulate(np.where(new, hit, 0))
            hit = hit[(hit - run) % 2 == 0]
            symbols[hit] = self._joined[at[hit]]
            left -= np.bincount(word[hit], minlength=len(left))
            stay = best >= 0
            stay[hit + 1] = False
            symbols, word = symbols[stay], word[stay]
        return left

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, special strings counting as one."""
        if len(self._chunks) > MEMO_CHUNKS:
            self._chunks.clear()
        if len(self._words) > MEMO_CHUNKS:
            self._words.clear()
        counts, firsts, spaced = [], [], []  # special strings; each part's first chunk and its others
        for text in texts:
            parts = self.vocabulary.parts(text)
            plain = [chunks(p) for p in parts if p not in self.vocabulary.special]
            counts.append(len(parts) - len(plain))
            firsts.append([p[0] for p in plain])
            spaced.append([c for p in plain for c in p[1:]])
        new = set().union(*spaced) - self._chunks.keys()
        split = {c: self.vocabulary.words(" " + c) for c in new}
        starts = [[w for c in first for w in self.vocabulary.words(c)] for first in firsts]
        words = list({w for ws in (*split.values(), *starts) for w in ws} - self._words.keys())
        self._words.update(zip(words, self.symbols_left(words).tolist()))
        left, known = self._words.__getitem__, self._chunks.__getitem__
        self._chunks.update((c, sum(map(left, ws))) for c, ws in split.items())
        return [n + sum(map(left, start)) + sum(map(known, rest)) for n, start, rest in zip(counts, starts, spaced)]


@lru_cache(maxsize=2)
def _merger(path: str) -> RaggedMerger:
    return RaggedMerger(path)


def token_count(text: Column, path: str | None = None) -> Column:
    """Number of tokens of each whole text, as a long; a null or empty text has none.

    Works on any rows, repeated or not, of any table. Very long texts are counted whole.
    """
    path = path or default_path()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        merger, counts, batch, size = _merger(path), [], [], 0
        for t in texts:
            batch.append(t.as_py() or "")
            size += len(batch[-1])
            if size >= SLICE_CHARACTERS:
                counts += merger.count(batch)
                batch, size = [], 0
        return pa.array(counts + merger.count(batch), pa.int64())

    return count(text)
