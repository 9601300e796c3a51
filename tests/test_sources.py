"""CSV binding by header name, and XLSX decoding of a small hand-written workbook."""

import io
import tempfile
import zipfile

from heatsheet.sources import workbook
from heatsheet.sources.csv import csv_scan
from heatsheet.sources.tables import new_run_dir
from heatsheet.sources.workbook import decode_workbook, sheet_extract, take_in_workbooks, workbook_scan
from heatsheet.spec import SPECS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def test_csv_binds_by_name(spark):
    d = tempfile.mkdtemp(prefix="heatsheet-csv-")
    # Made-up rows: header reordered, an extra column, a quoted comma and an empty field.
    text = 'extra,roleTitle,roleTypeID,numberRequired\nx,"Judge, stroke",rt1,2\ny,Starter,rt2,\n'
    with open(f"{d}/roles.csv", "w") as f:
        f.write(text)
    from heatsheet.spec import I, S, TableSpec

    spec = TableSpec("role_types", (("roleTypeID", S), ("roleTitle", S), ("numberRequired", I)))
    got = sorted(tuple(r) for r in csv_scan(spark, d, spec).collect())
    assert got == [("rt1", "Judge, stroke", 2), ("rt2", "Starter", None)]


def tiny_workbook() -> bytes:
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>lane1</t></is></c><c r="B3"><f>1+1</f><v>30.5</v></c>'
        '<c r="D3" t="s"><v>1</v></c><c r="E3" s="1"><v>45717</v></c></row>'
        '<row r="4"><c r="A4"><v>0</v></c></row>'
        "</sheetData></worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>title</t></si><si><r><t>ra</t></r><r><t>ce1</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return buf.getvalue()


def test_decode_handles_strings_formulas_gaps_and_dates():
    rows = list(decode_workbook("f.xlsx", tiny_workbook()))
    assert rows[0] == ("f.xlsx", "S", 1, ["title"])
    assert rows[1] == ("f.xlsx", "S", 3, ["lane1", "30.5", None, "race1", "2025-03-01"])
    assert rows[2][3] == ["0", None, None, None, None]


def test_rows_come_before_the_sheet_is_read_to_its_end():
    """A made-up sheet of 50,000 rows, with a row for each kind of text that a parser may split."""
    lines = "".join(f'<row r="{r}"><c r="A{r}" t="inlineStr"><is><t>a &amp; b {r}</t></is></c><c r="AB{r}"><v>{r}.50</v></c></row>' for r in range(1, 50_001))
    sheet = io.BytesIO(f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>'.encode())
    rows = workbook._sheet_rows(sheet, [], set())
    assert next(rows) == (1, {0: "a & b 1", 27: "1.5"})
    assert sheet.tell() < len(sheet.getvalue()) / 2
    assert [(n, c[0], float(c[27])) for n, c in rows] == [(r, f"a & b {r}", r + 0.5) for r in range(2, 50_001)]


def test_workbook_with_junk_is_refused_as_a_whole(spark):
    """The second workbook holds text where a time belongs; the third is fine."""
    d, root = tempfile.mkdtemp(prefix="heatsheet-xlsx-"), new_run_dir(spark, "workbook-tables")
    for i, value in enumerate(["30.5", "n/a", "3.1E1"]):
        with zipfile.ZipFile(io.BytesIO(tiny_workbook())) as old, zipfile.ZipFile(f"{d}/book{i}.xlsx", "w") as new:
            for name in old.namelist():
                kind = b' t="str"' if value == "n/a" else b""
                new.writestr(name, old.read(name).replace(b'<c r="B3"><f>1+1</f><v>30.5', b'<c r="B3"%s><v>%s' % (kind, value.encode())))
    got = {tuple(r) for r in take_in_workbooks(spark, d, {"S": (SPECS["race_lanes"], 2)}, root).collect()}
    assert got == {("book1.xlsx", "refused", "S", 3, "timeTakenToCompleteRace", "n/a"), ("book0.xlsx", "loaded", *[None] * 4), ("book2.xlsx", "loaded", *[None] * 4)}
    assert sorted(r.timeTakenToCompleteRace for r in spark.read.parquet(f"{root}/race_lanes.parquet").collect()) == [30.5, 31.0]


def test_workbook_scan_and_extract(spark):
    d = tempfile.mkdtemp(prefix="heatsheet-xlsx-")
    for i in range(3):
        with open(f"{d}/book{i}.xlsx", "wb") as f:
            f.write(tiny_workbook())
    rows = workbook_scan(spark, d)
    assert rows.count() == 9
    lanes = sheet_extract(rows, "S", SPECS["race_lanes"], first_row=2).collect()
    assert len(lanes) == 3 and lanes[0]["timeTakenToCompleteRace"] == 30.5 and lanes[0]["laneTypeID"] == "race1"
