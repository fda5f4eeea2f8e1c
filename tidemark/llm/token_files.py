"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A file holds the ids of a run of documents, back to back, and says where each
document ends and which id it has. Both lists never fall, so each is stored in
Elias-Fano form: the low bits of every value side by side, and the high bits
in unary. Finding the k-th value means finding the k-th set bit, for which
every 512th position is kept. That takes about two bits a document more than
its low bits, where a table of 64-bit offsets takes 64. Documents without an id
come first; the header has their number, and the list of ids leaves them out.

Layout, little-endian: ``HEADER``; the ends; the document ids less the first;
the token ids as 16 or 32 bits; one closing byte. Spark's own writer commits
the files, so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.byte_level import Memo, Vocabulary, byte_characters, chunks, default_path
from tidemark.session import ship_package

#: Magic, bytes per id, part, file within the part, documents, ids, documents without an id, first document id, bytes of either list.
HEADER = "<4sIIIQQQqQQ"
MAGIC = b"TKE2"
SELECT_EVERY = 512
#: Characters of the text by which documents with the same id, or none, are dealt out to tasks.
PREFIX = 32
#: Bytes of ids after which a new file begins, at the next document.
FILE_BYTES = 16_000_000
#: Words, and as many chunks, that a worker remembers beside the file that it builds.
MEMO_WORDS = 400_000


class EliasFano:
    """A list of non-negative integers that never falls, in near-minimal space."""

    HEAD = struct.Struct("<QBQ")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self._low, self._high = count, low_bits, low, high
        self._ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))[::SELECT_EVERY]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        top = int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(len(values), 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        high = np.zeros(len(values) + (top >> bits) + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))] = 1
        return cls(len(values), bits, np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return self.HEAD.pack(self.count, self.low_bits, len(self._high)) + self._high.tobytes() + self._low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, bits, size = cls.HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=cls.HEAD.size)
        return cls(count, bits, body[size:], body[:size])

    def __getitem__(self, k: int) -> int:
        """The k-th value: start at the kept position before it and count set bits from there."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        at = int(self._ones[k // SELECT_EVERY])
        left, byte = k % SELECT_EVERY, at // 8
        bits = np.unpackbits(self._high[byte:byte + 128], bitorder="little")
        bits[:at % 8] = 0
        while (ones := int(bits.sum())) <= left:
            left, byte = left - ones, byte + 128
            bits = np.unpackbits(self._high[byte:byte + 128], bitorder="little")
        place = byte * 8 + int(np.flatnonzero(bits)[left])
        return (place - k) << self.low_bits | int(self._lows(k, k + 1)[0])

    def _lows(self, start: int, end: int) -> np.ndarray:
        first = start * self.low_bits // 8
        bits = np.unpackbits(self._low[first:(end * self.low_bits + 7) // 8], bitorder="little")
        skip = start * self.low_bits - first * 8
        bits = bits[skip:skip + (end - start) * self.low_bits].reshape(end - start, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        return (ones - np.arange(self.count)) << self.low_bits | self._lows(0, self.count)


def pack_file(part: int, number: int, width: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: list[bytes]) -> bytes:
    """One file's bytes; ``ids`` holds each document's. ``doc_ids`` must not fall and belong to the last documents; those before have none."""
    first = int(doc_ids[0]) if len(doc_ids) else 0
    ends = EliasFano.of(np.cumsum(lengths)).to_bytes()
    names = EliasFano.of(np.asarray(doc_ids, np.int64).astype(np.uint64) - np.int64(first).astype(np.uint64)).to_bytes()
    head = struct.pack(HEADER, MAGIC, width, part, number, len(ids), int(lengths.sum()), len(ids) - len(doc_ids), first, len(ends), len(names))
    return b"".join([head, ends, names, *ids])


class TokenFile:
    """Read access to one file: ``file[k]`` is the k-th document's ids."""

    def __init__(self, data: bytes):
        magic, self.width, self.part, self.number, self.documents, self.tokens, self.nameless, self._first, ends, names = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(HEADER)
        self.ends = EliasFano.from_bytes(data[at:at + ends])
        self._names = EliasFano.from_bytes(data[at + ends:at + ends + names])
        self.ids = np.frombuffer(data, f"<u{self.width}", self.tokens, at + ends + names)

    def __getitem__(self, k: int) -> np.ndarray:
        return self.ids[self.ends[k - 1] if k else 0:self.ends[k]]

    def doc_ids(self) -> np.ndarray:
        """Ids of all documents but the first ``nameless``, which have none."""
        return self._names.all() + self._first


class _IdBytes:
    """The library's merges behind memos of words and chunks; ids come as bytes, ``width`` for each."""

    def __init__(self, path: str, width: int):
        self._model, self.vocabulary = Tokenizer.from_file(path).model, Vocabulary(path)
        self._characters = dict(enumerate(byte_characters()))
        self._bytes = [i.to_bytes(width, "little") for i in range(max(self.vocabulary.ids.values()) + 1)]
        self._words = Memo(self._of_word, MEMO_WORDS)
        self._chunks = Memo(lambda chunk: self._of_chunk(" " + chunk), MEMO_WORDS)
        self.special = {content: i.to_bytes(width, "little") for content, i in self.vocabulary.special.items()}

    def _of_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self._characters)
        return b"".join([self._bytes[token.id] for token in self._model.tokenize(symbols)])

    def _of_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self.vocabulary.words(chunk)))

    def of(self, text: str) -> bytes:
        out = []
        for part in self.vocabulary.parts(text):
            if part in self.special:
                out.append(self.special[part])
            else:
                first, *spaced = chunks(part)
                out += [self._of_chunk(first), *map(self._chunks.__getitem__, spaced)]
        return b"".join(out)


@lru_cache(maxsize=2)
def _id_bytes(path: str, width: int) -> _IdBytes:
    return _IdBytes(path, width)


def write_token_files(docs: DataFrame, folder: str, id: str = "doc_id", text: str = "text", end_id: int = 0,
                      path: str | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Encode all texts and write them to ``folder`` in ascending order of ``id``, each followed by ``end_id``.

    Ids must be integers and may repeat; rows with equal ids are ordered by
    their text. Rows without an id come first. Null texts count as empty. An empty table gives an empty folder. Other
    columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = path or default_path()
    vocabulary = Vocabulary(path)
    width = 2 if max(*vocabulary.ids.values(), *vocabulary.special.values(), end_id) < 2**16 else 4

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(width, "little")
        names, ids, size, encoder = [], [], 0, _id_bytes(path, width)

        def file() -> pa.RecordBatch:
            data = pack_file(part, number, width, np.array([n for n in names if n is not None], np.int64), np.array([len(i) // width for i in ids], np.int64), ids)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for name, content in zip(batch["id"], batch["text"]):
                names.append(name.as_py())
                ids.append(encoder.of(content.as_py() or "") + end)
                size += len(ids[-1])
                if size >= file_bytes:
                    yield file()
                    names, ids, size, number = [], [], 0, number + 1
        if names:
            yield file()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(parts, "id", F.substring("text", 1, PREFIX))
    files = ordered.sortWithinPartitions("id", "text").mapInArrow(pack, "value binary")
    # one row is one file; a cast to string leaves the bytes as they are, and the writer adds the closing byte
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``id`` (null if it has none), ``start`` (ids of all documents before it) and ``ids``, in 32 bits each.

    ``start`` adds up the files before the document's own, of which there is one per ``FILE_BYTES``.
    """
    ship_package(spark)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                file = TokenFile(data.as_py())
                names, ends = pa.array(file.doc_ids(), pa.int64()), file.ends.all()
                names = pa.concat_arrays([pa.nulls(file.nameless, pa.int64()), names])
                starts = np.r_[0, ends[:-1]]
                for at in range(0, file.documents, 1000):
                    rows = range(at, min(at + 1000, file.documents))
                    count = len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(count, file.part), pa.int64()), pa.array(np.full(count, file.number), pa.int64()),
                         names[at:at + count], pa.array(starts[at:at + count], pa.int64()),
                         pa.array([file[k].astype("<u4").tobytes() for k in rows], pa.binary())],
                        ["part", "number", "id", "local", "ids"])

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack(HEADER, x.as_py()) for x in batch["head"]]
            yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in heads], pa.int64()) for k in (2, 3, 5)], ["part", "number", "tokens"])

    files = spark.read.format("binaryFile").load(folder)
    heads = files.select(F.substring("content", 1, struct.calcsize(HEADER)).alias("head")).mapInArrow(head, "part long, number long, tokens long")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = heads.select("part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    rows = files.select("content").mapInArrow(unpack, "part long, number long, id long, local long, ids binary")
    return rows.join(F.broadcast(offsets), ["part", "number"]).select("id", (F.col("offset") + F.col("local")).alias("start"), "ids")
