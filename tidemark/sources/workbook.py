"""Spreadsheet workbooks (.xlsx) read and written on executors.

An .xlsx file is a zip of XML parts. The reader resolves sheet names through
the workbook relationships, reads shared and inline strings, numbers, booleans,
dates, sparse cells and hyperlinks; the writer emits a header row, inline strings
and real dates, and goes on in further sheets where a table exceeds one. A
workbook is read and written by one task. Large tables are therefore written as
many workbooks of bounded size, and Spark's own writer puts them in place.
"""

from __future__ import annotations

import datetime
import io
import os
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tidemark.session import scratch_path, ship_package
from tidemark.sources.files import write_files

MAX_SHEET_ROWS = 1_048_576
#: Rows that one task holds to write them as a workbook.
BLOCK_ROWS = 100_000
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
#: Number formats that every workbook knows and that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DAY_ZERO = datetime.datetime(1899, 12, 30)
_R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


# ---------------------------------------------------------------------------
# reading
# ---------------------------------------------------------------------------

def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """The cell styles that show their number as a date or a time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for f in styles.iterfind("m:numFmts/m:numFmt", _NS):
        # quoted text, escaped signs and [colours] don't count as date letters
        shown = re.sub(r'"[^"]*"|\\.|_.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", f.get("formatCode").lower())
        if re.search("[ymdhs]", shown.replace("general", "")):
            dates.add(int(f.get("numFmtId")))
    return {i for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _moment(serial: float, since_1904: bool) -> datetime.date | datetime.datetime | datetime.time:
    """A serial day number as a date, with its time if it has one; below one it is a time alone."""
    if 0 < serial < 1:
        return (_DAY_ZERO + datetime.timedelta(seconds=round(serial * 86400))).time()
    # serials below 60 count from a day later, as 1900 is taken for a leap year
    days = serial + (1462 if since_1904 else 1 if serial < 60 else 0)
    moment = _DAY_ZERO + datetime.timedelta(seconds=round(days * 86400))
    return moment.date() if float(serial).is_integer() else moment


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        return [s.get("name") for s in wb.find("m:sheets", _NS)]


def read_sheet(content: bytes, sheet: str | None = None) -> tuple[list[list[object]], dict[tuple[int, int], str]]:
    """Cell values of one sheet (the first when ``sheet`` is None) as rows of a dense grid,
    and its hyperlinks by (row, column), both 0-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheets = list(wb.find("m:sheets", _NS))
        chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            raise KeyError(f"no sheet named {sheet!r}")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == chosen.get(_R_ID))
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.findall("m:si", _NS)]
        dates, props = _date_styles(zf), wb.find("m:workbookPr", _NS)
        since_1904 = props is not None and props.get("date1904") in ("1", "true")
        root = ET.fromstring(zf.read(part))
        cells: dict[tuple[int, int], object] = {}
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r_idx = int(row.get("r")) - 1
            for c in row.findall("m:c", _NS):
                col = _col_index(c.get("r"))
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                elif v is None:
                    continue
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = v.text == "1"
                elif kind in ("str", "e"):
                    value = v.text
                else:
                    num = float(v.text)
                    value = int(num) if num.is_integer() else num
                    if int(c.get("s", 0)) in dates:
                        value = _moment(num, since_1904)
                cells[(r_idx, col)] = value
        links: dict[tuple[int, int], str] = {}
        hl = root.find("m:hyperlinks", _NS)
        if hl is not None:
            sheet_rels_path = part.replace("worksheets/", "worksheets/_rels/") + ".rels"
            targets = {}
            if sheet_rels_path in zf.namelist():
                for r in ET.fromstring(zf.read(sheet_rels_path)).findall("pr:Relationship", _NS):
                    targets[r.get("Id")] = r.get("Target")
            for h in hl.findall("m:hyperlink", _NS):
                ref = h.get("ref").split(":")[0]
                row_no = int(re.search(r"\d+", ref).group(0)) - 1
                loc = targets.get(h.get(_R_ID)) if h.get(_R_ID) else f"#{h.get('location')}"
                links[(row_no, _col_index(ref))] = loc
    if not cells:
        return [], links
    n_rows = max(r for r, _ in cells) + 1
    n_cols = max(c for _, c in cells) + 1
    grid = [[cells.get((r, c)) for c in range(n_cols)] for r in range(n_rows)]
    return grid, links


def _sheets_of(content: bytes, sheet: str | None) -> list[str | None]:
    """The sheet and those in which its table goes on, which have its name and a number."""
    if sheet is None:
        return [None]
    there, names = set(sheet_names(content)), [sheet]
    while (name := _sheet_name(sheet, len(names) + 1)) in there:
        names.append(name)
    return names


def _typed_frame(grid: list[list[object]], schema: StructType) -> pd.DataFrame:
    header = [str(h) if h is not None else "" for h in (grid[0] if grid else [])]
    body = grid[1:]
    out = {}
    for field in schema.fields:
        idx = header.index(field.name) if field.name in header else None
        values = [row[idx] if idx is not None and idx < len(row) else None for row in body]
        if field.dataType.typeName() in ("date", "timestamp", "timestamp_ntz"):
            # plain numbers in a column of dates are serial day numbers without a date format
            values = [_moment(v, False) if type(v) in (int, float) and 1 <= v < 2_958_466 else v for v in values]
        out[field.name] = pd.Series(values, dtype=object)
    return pd.DataFrame(out)


def workbook_scan(spark: SparkSession, folder: str, schema: str, sheet: str | None = None,
                  glob: str = "*.xlsx") -> DataFrame:
    """Rows of a named sheet (or the first) of every workbook in ``folder``, typed by ``schema``.

    The header row names the columns; cells are read as text and cast to the
    schema's types by Spark (a cell that does not convert becomes null). Where
    a table goes on in further sheets ("Data (2)" after "Data"), they are read as well.
    Files without that sheet, or unreadable files, give one row with an error.
    """
    target = _parse_datatype_string(schema)
    out_schema = f"path string, sheet_row long, error string, {', '.join(f'`{f.name}` string' for f in target)}"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    for name in _sheets_of(bytes(content), sheet):
                        grid, _ = read_sheet(bytes(content), name)
                        frame = _typed_frame(grid, target).astype(object)
                        frame = frame.map(lambda v: None if v is None else (str(v) if not isinstance(v, bool)
                                                                            else str(v).lower()))
                        frame.insert(0, "error", None)
                        frame.insert(0, "sheet_row", range(2, len(frame) + 2))
                        frame.insert(0, "path", path)
                        yield frame
                except Exception as exc:  # one error row per unreadable file
                    row = {"path": [path], "sheet_row": [None], "error": [f"{type(exc).__name__}: {exc}"]}
                    row.update({f.name: [None] for f in target})
                    yield pd.DataFrame(row)

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    rows = files.mapInPandas(parse, out_schema)
    return rows.select("path", "sheet_row", "error", *[F.col(f.name).try_cast(f.dataType).alias(f.name)
                                                       for f in target])


LINK_CELL_SCHEMA = "file_name string, sheet_name string, row_no long, cell_text string, hyperlink string"


def workbook_link_cells(spark: SparkSession, folder: str, sheet: str | None = None,
                        glob: str = "*.xlsx") -> DataFrame:
    """Column A of a sheet (or the first) of every workbook as ``(file_name, sheet_name, row_no,
    cell_text, hyperlink)``; empty cells give null text, unlinked cells a null target."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                content = bytes(content)
                name = sheet or sheet_names(content)[0]
                grid, links = read_sheet(content, name)
                rows = [(os.path.basename(path), name, r + 1, None if not row or row[0] is None else str(row[0]),
                         links.get((r, 0))) for r, row in enumerate(grid)]
                yield pd.DataFrame(rows, columns=["file_name", "sheet_name", "row_no", "cell_text", "hyperlink"])

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(parse, LINK_CELL_SCHEMA)


# ---------------------------------------------------------------------------
# writing
# ---------------------------------------------------------------------------

def _col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def _cell(ref: str, value: object) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NaT:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, datetime.date) and value.year > 1900:
        timed = isinstance(value, datetime.datetime)
        span = (value.replace(tzinfo=None) if timed else datetime.datetime(value.year, value.month, value.day)) - _DAY_ZERO
        return f'<c r="{ref}" s="{2 if timed else 1}"><v>{span / datetime.timedelta(days=1) if timed else span.days}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet_xml(frame: pd.DataFrame) -> str:
    rows = []
    header = "".join(_cell(f"{_col_name(j)}1", str(c)) for j, c in enumerate(frame.columns))
    rows.append(f'<row r="1">{header}</row>')
    for i, rec in enumerate(frame.itertuples(index=False, name=None), start=2):
        cells = "".join(_cell(f"{_col_name(j)}{i}", v.item() if hasattr(v, "item") else v) for j, v in enumerate(rec))
        rows.append(f'<row r="{i}">{cells}</row>')
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(rows)}</sheetData></worksheet>')


def _sheet_name(base: str, n: int) -> str:
    """A name of up to 31 characters for the n-th sheet of that name."""
    return base[:31] if n == 1 else f"{base[:31 - len(f' ({n})')]} ({n})"


def _fitted(sheets: list[tuple[str, pd.DataFrame]], most: int) -> list[tuple[str, pd.DataFrame]]:
    """Sheets of at most ``most`` data rows with names a workbook allows: up to 31 characters, unlike in more than case."""
    out, taken = [], set()
    for name, frame in sheets:
        base = re.sub(r"[\[\]:*?/\\]", "_", name) or "_"
        for start in range(0, max(len(frame), 1), most):
            n = 1
            while (fit := _sheet_name(base, n)).lower() in taken:
                n += 1
            taken.add(fit.lower())
            out.append((fit, frame.iloc[start:start + most]))
    return out


def workbook_bytes(sheets: list[tuple[str, pd.DataFrame]], sheet_rows: int = MAX_SHEET_ROWS) -> tuple[bytes, list[tuple[str, int]]]:
    """A workbook of the sheets (name, frame), each with a header row and no index column.

    Also returns the names of the sheets with their data rows. A frame beyond
    ``sheet_rows`` goes on in further sheets; names too long or already taken
    end in a number. The file ends in a line feed, held as the archive's comment.
    """
    sheets = _fitted(sheets, sheet_rows - 1)
    ct = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
          '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
          '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
          '<Default Extension="xml" ContentType="application/xml"/>'
          '<Override PartName="/xl/workbook.xml" '
          'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
          '<Override PartName="/xl/styles.xml" '
          'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
          + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
                    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                    for i in range(1, len(sheets) + 1)) + "</Types>")
    root_rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                 f'<Relationships xmlns="{_NS["pr"]}"><Relationship Id="rId1" '
                 'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                 'Target="xl/workbook.xml"/></Relationships>')
    wb = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
          f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
          + "".join(f'<sheet name={quoteattr(n)} sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
          + "</sheets></workbook>")
    wb_rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               f'<Relationships xmlns="{_NS["pr"]}">'
               + "".join(f'<Relationship Id="rId{i}" '
                         'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                         f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
               + '<Relationship Id="rIdStyles" '
                 'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
               + "</Relationships>")
    # style 0 is plain, 1 a date, 2 a date with its time
    styles = (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><styleSheet xmlns="{_NS["m"]}">'
              '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
              '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0"/>'
              '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.comment = b"\n"
        zf.writestr("[Content_Types].xml", ct)
        zf.writestr("_rels/.rels", root_rels)
        zf.writestr("xl/workbook.xml", wb)
        zf.writestr("xl/_rels/workbook.xml.rels", wb_rels)
        zf.writestr("xl/styles.xml", styles)
        for i, (_, frame) in enumerate(sheets, 1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(frame))
    return out.getvalue(), [(name, len(frame)) for name, frame in sheets]


def table_to_workbooks(df: DataFrame, folder: str, sheet: str, prefix: str = "part", block_rows: int = BLOCK_ROWS) -> None:
    """Write ``df`` as workbooks with one sheet each, of at most ``block_rows`` rows.

    Every task writes the rows it has as they come, so no task holds more than
    a block and nothing is shuffled.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held = TaskContext.get().partitionId(), 0, pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch.astype(object)], ignore_index=True)
            while len(held) >= block_rows:
                yield file(part, number, held.iloc[:block_rows])
                held, number = held.iloc[block_rows:], number + 1
        if len(held):
            yield file(part, number, held)

    def file(part: int, number: int, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"name": [f"{prefix}-{part:05d}-{number:04d}.xlsx"], "content": [workbook_bytes([(sheet, block)])[0]]})

    ship_package(df.sparkSession)
    write_files(df.mapInPandas(write, "name string, content binary"), folder)


def _file_part(key: str) -> str:
    """The key as part of a file name; signs that file systems refuse are written as %XX, so two keys never meet."""
    return re.sub(r'[%/\\:*?"<>|\x00-\x1f]', lambda m: f"%{ord(m.group()):02X}", key)


def workbook_sink(df: DataFrame, folder: str, file_key: str, sheet_key: str, file_name: str = "{key}.xlsx",
                  order: list[str] | None = None, apart: str | None = None) -> DataFrame:
    """Write one workbook per ``file_key`` value with one sheet per ``sheet_key`` value.

    Rows that differ in the column ``apart``, which is not written, get sheets of their own.

    A key's workbook is made in one task, so a key's rows must fit there.
    Returns a manifest row per sheet: file key, sheet name, data rows and file name.
    """
    cols = [c for c in df.columns if c not in (file_key, apart)]
    made = f"{file_key} string, sheet_name string, row_count long, file_name string, content binary"
    sort_cols = order or []

    def write(frame: pd.DataFrame) -> pd.DataFrame:
        key = str(frame[file_key].iloc[0])
        name = file_name.format(key=_file_part(key))
        sheets = []
        for (sheet, *_), part in frame.groupby([sheet_key, apart] if apart else [sheet_key], sort=True):
            part = part.sort_values(sort_cols) if sort_cols else part
            sheets.append((str(sheet), part[cols].reset_index(drop=True)))
        content, written = workbook_bytes(sheets)
        return pd.DataFrame({file_key: key, "sheet_name": [s for s, _ in written], "row_count": [n for _, n in written], "file_name": name,
                             "content": [content] + [None] * (len(written) - 1)})

    spark = df.sparkSession
    ship_package(spark)
    kept = scratch_path(spark, "workbooks")
    df.groupBy(file_key).applyInPandas(write, made).write.parquet(kept)
    written = spark.read.parquet(kept)
    write_files(written.where("content IS NOT NULL").select(F.col("file_name").alias("name"), "content"), folder)
    return written.drop("content")


COPY_STATUS_SCHEMA = "path string, csv_path string, rows long, success boolean, error string"


def workbook_to_csv(spark: SparkSession, folder: str, dst: str, sheet: str | None = None,
                    glob: str = "*.xlsx") -> DataFrame:
    """Copy every row of a chosen sheet (or the first) of each workbook to a fully quoted CSV in
    ``dst``, with one status row per file."""
    import csv

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = os.path.splitext(os.path.basename(path))[0] + ".csv"
                try:
                    grid, _ = read_sheet(bytes(content), sheet)
                    text = io.StringIO()
                    csv.writer(text, quoting=csv.QUOTE_ALL).writerows([["" if v is None else v for v in row] for row in grid])
                    out = (path, f"{dst}/{name}", len(grid), True, None, name, text.getvalue().encode() or b"\n")
                except Exception as exc:  # the file's status row carries the failure
                    out = (path, None, None, False, f"{type(exc).__name__}: {exc}", None, None)
                yield pd.DataFrame([out], columns=["path", "csv_path", "rows", "success", "error", "name", "content"])

    ship_package(spark)
    kept = scratch_path(spark, "csv-copies")
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    files.mapInPandas(copy, f"{COPY_STATUS_SCHEMA}, name string, content binary").write.parquet(kept)
    copied = spark.read.parquet(kept)
    write_files(copied.where("success").select("name", "content"), dst)
    return copied.drop("name", "content")
