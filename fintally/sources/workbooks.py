"""Decoding spreadsheet workbooks (.xlsx) into grid rows on the executors.

No spreadsheet library is needed: an .xlsx file is a zip archive of XML
parts. Files are listed and loaded by Spark's ``binaryFile`` source, and
each task decodes its files with ``zipfile`` and ``xml.etree`` inside
``mapInPandas``, so many workbooks decode in parallel and nothing passes
through the driver. A workbook is bounded by the format (1,048,576 rows per
sheet), which keeps one file's work inside one task.

Output rows: (source_file, sheet_no, sheet, row_no, cells) with 0-based
sheet and row positions and cells as text (NULL for blank cells). Numbers come
as plain numerals and dates as ``yyyy-mm-dd``: a spreadsheet stores a date as a
day number, and only the cell's style tells that it is one.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = "source_file string, sheet_no int, sheet string, row_no bigint, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Number formats that every spreadsheet knows as dates, by their number.
_DATE_FORMATS = frozenset([*range(14, 18), 22, *range(27, 37), *range(50, 59)])
#: Parts of a number format that are shown as they stand.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|[_*].')
#: Rows that a task passes on at a time.
_CHUNK_ROWS = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _date_styles(styles: bytes) -> set[int]:
    """Numbers of the cell styles that show a number as a date."""
    root = ElementTree.fromstring(styles)
    own = {int(f.get("numFmtId")) for f in root.iter(f"{_MAIN}numFmt")
           if re.search("[dy]", _LITERAL.sub("", f.get("formatCode", "")), re.I)}
    formats = root.find(f"{_MAIN}cellXfs")
    return {i for i, xf in enumerate(formats if formats is not None else [])
            if int(xf.get("numFmtId", 0)) in _DATE_FORMATS | own}


def _date_text(serial: str, from_1904: bool) -> str:
    """A day number as ``yyyy-mm-dd``, with the time of day if it has one."""
    days = float(serial)
    # day 60 is 1900-02-29, which never was, so earlier days count from one day later
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
    moment = start + dt.timedelta(seconds=round(days * 86400))
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def _number_text(value: str) -> str:
    """A number without exponent and without a fraction of zero."""
    if re.fullmatch("-?[0-9]+", value):
        return value
    text = format(Decimal(repr(float(value))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def decode_workbook(content: bytes, wanted: set[str] | None = None) -> Iterator[tuple]:
    """Yield (sheet_no, sheet, row_no, cells) for every row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        settings = book.find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        for sheet_no, s in enumerate(book.iter(f"{_MAIN}sheet")):
            name = s.get("name")
            if wanted is not None and name not in wanted:
                continue
            target = targets[s.get(f"{_REL}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            row_no = -1
            with z.open(part) as sheet:
                for _, row in ElementTree.iterparse(sheet):
                    if row.tag != f"{_MAIN}row":
                        continue
                    row_no = int(row.get("r") or row_no + 2) - 1
                    cells: dict[int, str | None] = {}
                    for c in row.iter(f"{_MAIN}c"):
                        ref = _CELL_REF.match(c.get("r", ""))
                        col = _column_index(ref.group(1)) if ref else max(cells, default=-1) + 1
                        cells[col] = _cell_text(c, shared, dates, from_1904)
                    row.clear()
                    yield sheet_no, name, row_no, [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _cell_text(c, shared: list[str], dates: set[int], from_1904: bool) -> str | None:
    kind, v = c.get("t", "n"), c.find(f"{_MAIN}v")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return _text(node) if node is not None else None
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind == "d":
        return v.text.removesuffix("T00:00:00")
    if kind == "n":
        return _date_text(v.text, from_1904) if int(c.get("s", 0)) in dates else _number_text(v.text)
    return v.text


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/", path).replace("//", "/")


def decode_workbooks(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Decode workbooks given as ``path`` and ``content`` into grid rows.

    ``source_file`` is the path as given. With ``sheets`` only the named sheets are
    returned. Rows are passed on in chunks, so a task holds one workbook's
    file and a chunk of its rows at a time.
    """
    wanted = set(sheets) if sheets else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = ((path, *row) for row in decode_workbook(bytes(content), wanted))
                while chunk := list(islice(rows, _CHUNK_ROWS)):
                    yield pd.DataFrame(chunk, columns=["source_file", "sheet_no", "sheet", "row_no", "cells"])

    return files.where(F.col("content").isNotNull()).select("path", "content").mapInPandas(decode, GRID_SCHEMA)


def read_workbooks(spark: SparkSession, root: str, glob: str = "*.xlsx",
                   sheets: list[str] | None = None) -> DataFrame:
    """Decode every workbook under ``root`` (recursively) into grid rows.

    ``source_file`` is the file's path relative to ``root``. With ``sheets``
    only the named sheets are returned.
    """
    prefix = _strip_scheme(root).rstrip("/") + "/"
    plain = F.regexp_replace(F.regexp_replace("path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/"), "//", "/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_replace(plain, "^" + re.escape(prefix), "").alias("path"), "content"))
    return decode_workbooks(files, sheets)
