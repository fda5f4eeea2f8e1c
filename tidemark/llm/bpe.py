"""Byte-level BPE encoding and decoding of text columns.

A word's symbols form a doubly linked list, and a priority queue holds its
adjacent pairs by merge rank and position. The best pair is joined, its new
neighbours are queued, and queue entries whose symbols have changed meanwhile
are skipped when they surface. Decoding concatenates the vocabulary's strings.

Encoding is row-wise: it needs no shuffle, a lost executor costs only its own
tasks, and a worker's memory is bounded by one Arrow batch and the chunk memo.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_level import Memo, Vocabulary, byte_characters, chunks, default_path
from tidemark.session import ship_package

#: Words, and as many chunks, that a worker remembers.
MEMO_WORDS = 500_000


class BytePairCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self._chunks = Memo(lambda chunk: self._encode_chunk(" " + chunk), MEMO_WORDS)
        self._words = Memo(self._encode_word, MEMO_WORDS)
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        strings = {i: bytes(byte_of[c] for c in symbol) for symbol, i in self.vocabulary.ids.items()}
        strings |= {i: content.encode() for content, i in self.vocabulary.special.items()}
        self._strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self._packed = [i.to_bytes(4, "little") for i in range(len(self._strings))]

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids; memos keep them packed, in 32 bits each."""
        ids: list[bytes] = []
        for part in self.vocabulary.parts(text):
            special = self.vocabulary.special.get(part)
            if special is None:
                first, *spaced = chunks(part)
                ids += [self._encode_chunk(first), *map(self._chunks.__getitem__, spaced)]
            else:
                ids.append(self._packed[special])
        return np.frombuffer(b"".join(ids), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._strings.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self.vocabulary.words(chunk)))

    def _encode_word(self, word: str) -> bytes:
        """Join pairs in order of rank, leftmost first, until no adjacent pair is in the merge table."""
        symbols = [self.vocabulary.bytes[b] for b in word.encode()]
        merges, end = self.vocabulary.merges, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(*merges[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, joined, at, pair = heappop(queue)
            right = after[at]
            if right == end or (symbols[at], symbols[right]) != pair:
                continue  # stale: one of the two symbols has been merged since
            symbols[at], symbols[right] = joined, -1
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    pair = symbols[left], symbols[after[left]]
                    if pair in merges:
                        heappush(queue, (*merges[pair], left, pair))
        return b"".join([self._packed[s] for s in symbols if s >= 0])


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def _id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *rows]))


def encoded(text: Column, path: str | None = None) -> Column:
    """The text's token ids as ``array<int>``; a null or empty text has none."""
    path = path or default_path()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(path)
        return _id_lists([codec.encode(t.as_py() or "") for t in texts])

    return encode(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The text that token ids stand for; null ids give the empty text, bytes that aren't UTF-8 become U+FFFD."""
    path = path or default_path()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(path)
        return pa.array([codec.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else "" for r in rows], pa.string())

    return decode(ids)


def encode_and_decode(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Add ``ids`` (``array<int>``) and ``decoded`` (the text read back from them) to every row, in one pass.

    Whole texts are encoded, whatever their length; null counts as empty. All
    other columns and repeated rows stay as they are; columns already named
    ``ids`` or ``decoded`` are replaced. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    path = path or default_path()

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        codec, rows, back = _codec(path), [], []
        for t in texts:
            ids = codec.encode(t.as_py() or "")
            rows.append(ids)
            back.append(codec.decode(ids))
        return pa.StructArray.from_arrays([_id_lists(rows), pa.array(back, pa.string())], ["ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]
    return docs.select(*kept, both(F.col(text)).alias("_codec")).select(*kept, "_codec.ids", "_codec.decoded")
