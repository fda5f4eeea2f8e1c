"""File sources: a workbook built by hand here (not by our writer), CSV round trips of awkward
text, workbook write-read round trips and text files in another character set."""

import datetime
import os
import tempfile
import uuid
import zipfile
from pathlib import Path
from urllib.parse import unquote

import pandas as pd
import pytest
from tidemark.plans.links import harvest_links
from tidemark.sources.documents import document_text_scan
from tidemark.sources.web import download_links, webhook_sink
from tidemark.sources.workbook import read_sheet, sheet_names, table_to_workbooks, workbook_bytes, workbook_link_cells, workbook_scan, workbook_sink, workbook_to_csv

_SHEET = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheetData>'
          '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
          '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>42</v></c></row>'
          '<row r="4"><c r="B4"><v>2.5</v></c><c r="C4" t="inlineStr"><is><t> x </t></is></c></row>'
          '</sheetData><hyperlinks><hyperlink ref="A2" r:id="rId1"/><hyperlink ref="B4" location="Sheet1!A5"/>'
          '</hyperlinks></worksheet>')


def _hand_workbook(path):
    # made up for the test: two sheets, shared strings, a sparse row and two links
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                    '<sheet name="Other" sheetId="1" r:id="rId2"/><sheet name="Data" sheetId="2" r:id="rId1"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet9.xml"/>'
                    '<Relationship Id="rId2" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml",
                    '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                    '<si><t>name</t></si><si><t>size</t></si><si><r><t>ru</t></r><r><t>ns</t></r></si></sst>')
        zf.writestr("xl/worksheets/sheet9.xml", _SHEET)
        zf.writestr("xl/worksheets/_rels/sheet9.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="https://example.test/a.pdf" TargetMode="External"/>'
                    '</Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml",
                    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>')


def test_hand_built_workbook_is_read_exactly():
    folder = tempfile.mkdtemp(prefix="wb-hand-")
    path = os.path.join(folder, "hand.xlsx")
    _hand_workbook(path)
    content = open(path, "rb").read()
    grid, links = read_sheet(content, "Data")
    assert grid == [["name", "size", None], ["runs", 42, None], [None, None, None], [None, 2.5, " x "]]
    assert links == {(1, 0): "https://example.test/a.pdf", (3, 1): "#Sheet1!A5"}
    first, _ = read_sheet(content)
    assert first == [["other"]]


def test_workbook_write_then_scan(spark):
    folder = tempfile.mkdtemp(prefix="wb-rt-")
    frame = pd.DataFrame({"name": ["a", 'q"uote', " lead", None, "<&>"], "size": [1, 2, None, 4, 5]})
    Path(folder, "one.xlsx").write_bytes(workbook_bytes([("Data", frame), ("Empty", frame.iloc[:0])])[0])
    got = workbook_scan(spark, folder, "name string, size bigint", sheet="Data").orderBy("sheet_row").collect()
    assert [(r.name, r.size) for r in got] == [("a", 1), ('q"uote', 2), (" lead", None), (None, 4), ("<&>", 5)]
    missing = workbook_scan(spark, folder, "name string", sheet="Nope").collect()
    assert len(missing) == 1 and missing[0].error


def test_dates_in_workbooks(spark, tmp_path):
    days = [datetime.date(2026, 1, 1), None, datetime.date(1999, 12, 31)]
    frame = pd.DataFrame({"day": days, "at": [pd.Timestamp("2026-01-01 06:30:00")] * 3, "n": [46023, 1, 2]})
    (tmp_path / "d.xlsx").write_bytes(workbook_bytes([("Data", frame)])[0])
    grid, _ = read_sheet((tmp_path / "d.xlsx").read_bytes())
    assert grid[1] == [days[0], datetime.datetime(2026, 1, 1, 6, 30), 46023]
    got = workbook_scan(spark, str(tmp_path), "day date, at timestamp_ntz, n long").orderBy("sheet_row").collect()
    assert [r.day for r in got] == days and got[0]["at"] == datetime.datetime(2026, 1, 1, 6, 30)
    assert workbook_scan(spark, str(tmp_path), "n date").orderBy("sheet_row").first().n == days[0]


def test_sheet_names_stay_apart_and_long_tables_go_on():
    long, frame = "a district with a very long name ", pd.DataFrame({"n": range(5)})
    content, written = workbook_bytes([(long + "north", frame), (long + "south", frame[:1]), ('x "&" y', frame[:0])], sheet_rows=4)
    assert [n for _, n in written] == [3, 2, 1, 0]
    assert sheet_names(content) == [name for name, _ in written] and len({name for name, _ in written}) == 4
    assert [row[0] for row in read_sheet(content, written[1][0])[0]] == ["n", 3, 4]


def test_workbooks_of_similar_keys_and_a_district_named_like_its_state(spark, tmp_path):
    rows = [("A/B", "state", "A/B", 1), ("A/B", "district", "A/B", 2), ("A_B", "state", "A_B", 3), ("A B", "state", "A B", 4)]
    df = spark.createDataFrame(rows, "state string, level string, sheet string, n int")
    manifest = workbook_sink(df, str(tmp_path), "state", "sheet", apart="level").collect()
    assert len({m.file_name for m in manifest}) == 3 == len(list(tmp_path.glob("*.xlsx")))
    assert len({(m.state, m.sheet_name) for m in manifest}) == 4 and all(m.row_count == 1 for m in manifest)


def test_tables_in_blocks_and_continued_sheets_are_read_whole(spark, tmp_path):
    rows = [(k, f" Name {k} é", None if k % 7 == 0 else datetime.date(2026, 1, 1) + datetime.timedelta(k % 50), None if k % 5 == 0 else k) for k in range(950)]
    df = spark.createDataFrame(rows, "k long, name string, day date, n long").repartition(3)
    table_to_workbooks(df, str(tmp_path / "books"), "Data", block_rows=100)
    files = list((tmp_path / "books").glob("*.xlsx"))
    assert len(files) == 12 and all(len(read_sheet(f.read_bytes(), "Data")[0]) <= 101 for f in files)
    assert sorted(map(tuple, workbook_scan(spark, str(tmp_path / "books"), df.schema.simpleString()[7:-1].replace(":", " "), "Data").drop("path", "sheet_row", "error").collect())) == rows
    (tmp_path / "long").mkdir()
    frame = df.toPandas().astype(object)
    (tmp_path / "long" / "one.xlsx").write_bytes(workbook_bytes([("Data", frame), ("Other", frame)], sheet_rows=301)[0])
    assert sorted(r.k for r in workbook_scan(spark, str(tmp_path / "long"), "k long", "Data").collect()) == list(range(950))


def test_sheets_are_copied_to_named_csv_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b%.xlsx").write_bytes(workbook_bytes([("Data", pd.DataFrame({"x": ['q"', None], "y": [1, 2]}))])[0])
    (tmp_path / "in" / "broken.xlsx").write_bytes(b"no workbook")
    status = {os.path.basename(unquote(r.path)): r for r in workbook_to_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert status["a b%.xlsx"].success and status["a b%.xlsx"].rows == 3 and not status["broken.xlsx"].success
    [copy] = [f for f in (tmp_path / "out").iterdir() if f.suffix == ".csv"]
    assert copy.read_bytes() == b'"x","y"\r\n"q""","1"\r\n"","2"\r\n'


def test_types_are_asked_first_and_targets_fetched_once(spark, tmp_path):
    # made up for the test: a server that keeps a record of what it was asked
    log = str(tmp_path)

    def noted(kind: str, url: str) -> None:
        open(os.path.join(log, f"{kind} {url.replace('/', '_')} {uuid.uuid4().hex}"), "w").close()

    def ask(url: str) -> str:
        noted("ask", url)
        if url.startswith("bad"):
            raise ConnectionError("no answer")
        return "Text/HTML; charset=utf-8" if url.endswith("html") else "application/pdf"

    def fetch(url: str) -> bytes:
        noted("fetch", url)
        if "gone" in url:
            raise ConnectionError("cut off")
        return b"" if "empty" in url else url.encode()

    targets = ["h/a.pdf", "h/a.pdf", "h/A.pdf", "h/x.html", "h/x.html", "bad/1", "h/empty.PDF", "h/gone.pdf", None, "h/a.pdf"]
    links = spark.createDataFrame([(i, "same name", t) for i, t in enumerate(targets)], "row_no int, link_name string, target string").repartition(4)
    folder = str(tmp_path / "bodies")
    found = {r.row_no: r for r in download_links(links, "target", ask, fetch, folder).collect()}
    assert [found[i].outcome for i in range(10)] == ["saved"] * 3 + ["rejected"] * 2 + ["failed", "saved", "failed", "failed", "saved"]
    assert found[0].saved_as == found[1].saved_as != found[2].saved_as and found[6].saved_as.endswith(".pdf") and found[3].saved_as is None
    bodies = {r.saved_as: bytes(r.content) for r in spark.read.parquet(folder).where("content IS NOT NULL").collect()}
    assert {bodies[found[i].saved_as] for i in (0, 2, 6)} == {b"h/a.pdf", b"h/A.pdf", b""} and len(bodies) == 3
    calls = sorted(" ".join(name.split()[:2]) for name in os.listdir(log) if " " in name)
    distinct = {t.replace("/", "_") for t in targets if t}
    assert calls == sorted([f"ask {t}" for t in distinct] + [f"fetch {t}" for t in distinct if t not in ("h_x.html", "bad_1")])


def test_unsupported_documents_are_reported(spark, tmp_path):
    (tmp_path / "a.pdf").write_bytes(b"%PDF-1.4")
    (tmp_path / "b.txt").write_text("one\ntwo")
    got = {(r.extension, r.text, r.error is not None) for r in document_text_scan(spark, str(tmp_path)).collect()}
    assert got == {("pdf", None, True), ("txt", "one", False), ("txt", "two", False)}


def test_many_small_documents_take_few_tasks(spark, tmp_path):
    for k in range(120):
        (tmp_path / f"{k}.txt").write_text(f"first {k}\nsecond")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        found = document_text_scan(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() == 2
        assert sorted((r.para_no, r.text) for r in found.collect()) == sorted([(1, f"first {k}") for k in range(120)] + [(2, "second")] * 120)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_equal_records_are_posted_under_keys_of_their_own(spark, tmp_path):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 1}',), ('{"a": 2}',)], "body string")
    folder = str(tmp_path)

    def receive(key: str, body: str) -> int:
        open(os.path.join(folder, key), "w").close()
        return 200

    webhook_sink(df, "body", receive)
    assert len(os.listdir(folder)) == 3


def test_links_harvested_from_workbook_files(spark):
    folder = tempfile.mkdtemp(prefix="wb-links-")
    _hand_workbook(os.path.join(folder, "hand.xlsx"))
    cells = workbook_link_cells(spark, folder, sheet="Data")
    got = [(r.row_no, r.link_name, r.target) for r in harvest_links(cells, sheet="Data").collect()]
    # row 3 is empty, so reading stops before the link on row 4
    assert got == [(2, "runs", "https://example.test/a.pdf")]


def test_refused_posts_raise(spark):
    df = spark.createDataFrame([('{"a": 1}',)], "body string")
    with pytest.raises(Exception, match="refused"):
        webhook_sink(df, "body", lambda key, body: 500)
