"""Spreadsheet workbooks (XLSX) as a Spark source.

:func:`workbook_scan` reads a folder of ``.xlsx`` files with the
``binaryFile`` source and decodes each file inside ``mapInArrow``, so files
are decoded in parallel, one task per file split. A workbook is a zip of XML
parts; decoding handles shared and inline strings, skipped cells, cached
formula values and date-styled serial numbers (days since 1899-12-30),
which come out as ISO dates. :func:`sheet_extract` turns the decoded rows of
one sheet into a typed table.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from heatsheet.functions import coerce_double, coerce_int
from heatsheet.sources.store import hadoop_fs
from heatsheet.sources.tables import stored, table_path
from heatsheet.spec import TableSpec

ROW_SCHEMA = "file string, sheet string, row_no long, cells array<string>"
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EPOCH = dt.datetime(1899, 12, 30)

#: Sheets are decompressed and parsed in pieces of so many bytes.
PIECE_BYTES = 1 << 18

ROW, CELL, VALUE, TEXT, STRING = (f"{NS['m']}}}{name}" for name in ("row", "c", "v", "t", "si"))
_WHOLE = re.compile(r"-?[0-9]+").fullmatch
_LETTERS = re.compile(r"[A-Z]+").fullmatch


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(content: bytes) -> list[str]:
    """The texts of the shared-string table, rich-text runs included."""
    strings: list[str] = []
    text, inside = "", False

    def start(name: str, _: dict[str, str]) -> None:
        nonlocal text, inside
        if name == STRING:
            text = ""
        inside = name == TEXT

    def data(part: str) -> None:
        nonlocal text
        if inside:
            text += part

    def end(name: str) -> None:
        nonlocal inside
        inside = False
        if name == STRING:
            strings.append(text)

    _parser(start, data, end).Parse(content, True)
    return strings


def _parser(start: Callable, data: Callable, end: Callable) -> expat.XMLParserType:
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, data, end
    return parser


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = set()
    for fmt in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        if re.search(r"[dmyhs]", code):
            custom.add(int(fmt.get("numFmtId")))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or fid in custom:
            styles.add(i)
    return styles


def _serial_to_iso(value: str) -> str:
    days = float(value)
    moment = EPOCH + dt.timedelta(days=days)
    if days == int(days):
        return moment.date().isoformat()
    if days < 1:
        return moment.time().replace(microsecond=0).isoformat()
    return moment.replace(microsecond=0).isoformat(sep=" ")


def _plain_number(text: str) -> str:
    """The shortest decimal text of a stored number, without an exponent; whole numbers have no point."""
    if _WHOLE(text):
        return text
    shortest = repr(float(text))
    if "e" not in shortest and not shortest.endswith(".0"):
        return shortest
    value = Decimal(shortest)
    return f"{value:f}".rstrip("0").rstrip(".") if value % 1 else f"{value:.0f}"


def _sheet_rows(content: IO[bytes], shared: list[str], dates: set[int]) -> Iterator[tuple[int, dict[int, str | None]]]:
    """``(row_no, cells by column)`` for every row of a sheet, which is read piece by piece and never held as a tree."""
    columns: dict[str, int] = {}
    date_styles = {str(s) for s in dates}
    rows: list[tuple[int, dict[int, str | None]]] = []
    cells: dict[int, str | None] = {}
    cell: dict[str, str] = {}
    number = text = stored_value = ""
    inside = False

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, cell, number, text, stored_value, inside
        inside = False
        if name == CELL:
            cell, text, stored_value = attributes, "", ""
        elif name == VALUE or name == TEXT:
            inside = True
        elif name == ROW:
            number, cells = attributes["r"], {}

    def data(part: str) -> None:
        nonlocal text
        if inside:
            text += part

    def end(name: str) -> None:
        nonlocal text, stored_value, inside
        inside = False
        if name == VALUE:
            text, stored_value = "", text
        elif name == CELL:
            letters = cell.get("r", "").rstrip("0123456789")
            column = columns.get(letters)
            if column is None:
                column = columns[letters] = _col_index(letters) if _LETTERS(letters) else -1
            kind, value = cell.get("t", "n"), stored_value
            if kind == "inlineStr":
                value = text
            elif not value:
                pass
            elif kind == "s":
                value = shared[int(value)]
            elif kind == "b":
                value = "TRUE" if value == "1" else "FALSE"
            elif kind == "n":
                value = _serial_to_iso(value) if cell.get("s", "0") in date_styles else _plain_number(value)
            cells[len(cells) if column < 0 else column] = value or None
        elif name == ROW:
            rows.append((int(number), cells))

    parser = _parser(start, data, end)
    while piece := content.read(PIECE_BYTES):
        parser.Parse(piece, False)
        yield from rows
        rows.clear()
    parser.Parse(b"", True)


def decode_workbook(path: str, content: bytes) -> Iterator[tuple[str, str, int, list[str | None]]]:
    """Yield ``(file, sheet, row_no, cells)`` for every row with content of every sheet of one workbook.

    Empty text is null. Rows are filled up with nulls to the width of the widest row so far, which is usually the header.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    try:
        shared = _shared_strings(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        shared = []
    dates = _date_styles(zf)
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    for sheet in book.iterfind("m:sheets/m:sheet", NS):
        target = targets[sheet.get(REL_NS)].lstrip("/")
        name, width = sheet.get("name"), 0
        with zf.open(target if target.startswith("xl/") else f"xl/{target}") as part:
            for number, cells in _sheet_rows(part, shared, dates):
                width = max(width, max(cells, default=-1) + 1)
                if any(cells.values()):
                    yield path, name, number, [cells.get(i) for i in range(width)]


CHUNK_ROWS = 10_000


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"file": pa.string(), "sheet": pa.string(), "row_no": pa.int64(), "cells": pa.list_(pa.string())}
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = decode_workbook(path.as_py(), content.as_py())
            while chunk := list(islice(rows, CHUNK_ROWS)):
                columns = [pa.array(values, kind) for values, kind in zip(zip(*chunk), kinds.values())]
                yield pa.RecordBatch.from_arrays(columns, names=list(kinds))


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value, so executors need not install this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def workbook_scan(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``folder`` into ``file, sheet, row_no, cells`` rows; ``file`` is its path below ``folder``."""
    ship_by_value(__name__)
    system, place = hadoop_fs(spark, folder)
    above = len(system.makeQualified(place).toString().rstrip("/")) + 2
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.expr(f"substr(path, {above})").alias("path"), "content").mapInArrow(_decode_partition, ROW_SCHEMA)


def _convert(cell: F.Column, kind) -> F.Column:
    if isinstance(kind, (IntegerType, LongType)):
        return coerce_int(cell).try_cast(kind)
    if isinstance(kind, DoubleType):
        return coerce_double(cell)
    if isinstance(kind, DateType):
        return F.try_to_date(F.substring(cell, 1, 10), "yyyy-MM-dd")
    if isinstance(kind, StringType):
        return cell
    return cell.try_cast(kind)


def _body(rows: DataFrame, sheet: str, first_row: int) -> DataFrame:
    body = rows.where((F.col("sheet") == sheet) & (F.col("row_no") >= first_row))
    first = F.get(F.col("cells"), 0)
    return body.where(first.isNotNull() & (F.trim(first) != "") & ~F.coalesce(coerce_double(first) == 0, F.lit(False)))


def _typed(spec: TableSpec) -> list[F.Column]:
    return [_convert(F.get(F.col("cells"), i), t).alias(c) for i, (c, t) in enumerate(spec.columns)]


def sheet_extract(rows: DataFrame, sheet: str, spec: TableSpec, first_row: int = 2) -> DataFrame:
    """One sheet's decoded rows as ``spec``'s table.

    Rows before ``first_row`` (headers) are skipped, rows whose first cell is
    empty or a numeric zero are dropped, and the leading cells are bound to
    the spec's columns by position and converted to their types. A cell that can't be
    converted becomes null; :func:`junk_cells` lists these.
    """
    return _body(rows, sheet, first_row).select(*_typed(spec))


def junk_cells(rows: DataFrame, sheet: str, spec: TableSpec, first_row: int = 2) -> DataFrame:
    """``file, sheet, row_no, column_name, cell`` for every cell with content that doesn't convert to its column's type."""
    checks = []
    for i, (name, kind) in enumerate(spec.columns):
        cell = F.get(F.col("cells"), i)
        if not isinstance(kind, StringType):
            checks.append(F.when(cell.isNotNull() & _convert(cell, kind).isNull(), F.struct(F.lit(name).alias("column_name"), cell.alias("cell"))))
    none = F.array().cast("array<struct<column_name:string,cell:string>>")
    found = F.array_compact(F.array(*checks)) if checks else none
    return _body(rows, sheet, first_row).select("file", "sheet", "row_no", F.explode(found).alias("junk")).select("file", "sheet", "row_no", "junk.*")


def take_in_workbooks(spark: SparkSession, folder: str, sheets: dict[str, tuple[TableSpec, int]], stored_root: str) -> DataFrame:
    """Load the workbooks of ``folder`` into ``<stored_root>/<table>.parquet``; refuse those with a cell that can't be converted.

    ``sheets`` gives each sheet's table and first data row. A workbook is loaded as a whole or not at all. Returns ``file, status,
    sheet, row_no, column_name, cell``: a row with status ``refused`` for each such cell, and one with status
    ``loaded`` and nulls for each loaded workbook.
    """
    rows = stored(workbook_scan(spark, folder), "workbook-rows")
    junk = [junk_cells(rows, sheet, spec, first) for sheet, (spec, first) in sheets.items()]
    junk = stored(reduce(DataFrame.unionByName, junk), "workbook-junk")
    good = rows.join(junk.select("file").distinct(), "file", "left_anti")
    for sheet, (spec, first) in sheets.items():
        sheet_extract(good, sheet, spec, first).write.mode("overwrite").parquet(table_path(stored_root, spec.name))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("sheet", "string"), ("row_no", "long"), ("column_name", "string"), ("cell", "string"))]
    loaded = good.select("file").distinct().select("file", F.lit("loaded").alias("status"), *nothing)
    return junk.select("file", F.lit("refused").alias("status"), "sheet", "row_no", "column_name", "cell").unionByName(loaded)
