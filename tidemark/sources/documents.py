"""Document folders: paragraphs of .docx files and lines of .txt files as rows.

Each file is parsed whole by one task of a ``mapInArrow`` over the binary file
scan; other types are reported as unsupported rather than skipped silently.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ship_package

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
TEXT_SCHEMA = "path string, extension string, para_no long, text string, error string"
ROW_TYPES = {"path": pa.string(), "extension": pa.string(), "para_no": pa.int64(), "text": pa.string(), "error": pa.string()}
#: Partitions of the file scan that one task reads at most, if there are more than the session's shuffle partitions.
SCANS_PER_TASK = 32
#: Rows, and bytes of files, after which a task passes on what it has parsed.
BATCH_ROWS = 10_000
BATCH_BYTES = 16_000_000


def docx_paragraphs(content: bytes) -> list[str]:
    """Text of every paragraph of a .docx body, in order (runs joined, tabs and breaks kept)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        root = ET.fromstring(zf.read("word/document.xml"))
    out = []
    for p in root.iter(f"{_W}p"):
        parts = []
        for node in p.iter():
            if node.tag == f"{_W}t":
                parts.append(node.text or "")
            elif node.tag == f"{_W}tab":
                parts.append("\t")
            elif node.tag in (f"{_W}br", f"{_W}cr"):
                parts.append("\n")
        out.append("".join(parts))
    return out


def _rows(path: str, content: bytes, encoding: str) -> list[tuple]:
    ext = path.rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    try:
        if ext == "docx":
            texts = docx_paragraphs(content)
        elif ext == "txt":
            texts = content.decode(encoding).splitlines()
        else:
            return [(path, ext, None, None, f"unsupported document type: .{ext}" if ext else "no file extension")]
    except Exception as exc:  # a damaged file gives an error row, not a failed job
        return [(path, ext, None, None, f"{type(exc).__name__}: {exc}")]
    return [(path, ext, number, text, None) for number, text in enumerate(texts, 1)]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(ROW_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, ROW_TYPES.values())], list(ROW_TYPES))


def document_text_scan(spark: SparkSession, root: str, encoding: str = "utf-8") -> DataFrame:
    """``(path, extension, para_no, text, error)`` for every file under ``root``.

    Spark's file scan puts few small files into a partition. A task reads up to
    ``SCANS_PER_TASK`` of these one after another, and passes on the rows of
    many files at a time, so a folder of many small files takes few tasks.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows += _rows(path.as_py(), content.as_py(), encoding)
                size += content.as_buffer().size
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)

    ship_package(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "content"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), files.rdd.getNumPartitions() // SCANS_PER_TASK)
    return files.coalesce(tasks).mapInArrow(parse, TEXT_SCHEMA)
