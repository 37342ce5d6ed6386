"""Decode delivered ``.xlsx`` workbooks into sheet rows on the executors.

Files are listed with Spark's ``binaryFile`` source and decoded one file per
input row inside ``mapInPandas``, so workbooks decode in parallel and only
sheet rows leave the tasks.  The decoder reads the parts of the Office Open
XML package that matter for values: sheet order and names, shared and inline
strings, cached formula values, and number formats (to tell dates from
numbers, in the 1900 or 1904 date system).

A sheet row is ``(sheet_idx, sheet_name, row_idx, cells)`` with zero-based
ordinals; ``cells`` holds one ``(text, number, ts)`` struct per column up to
the last cell written in that row, a blank cell being null.  Rows missing
between written rows come out as empty arrays, so positions keep meaning.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.inbox import SHEET_ROWS_SCHEMA

# Python workers decode without this package installed: the module travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

# Day zero of the two Excel date systems.  The 1900 system counts a 29 February
# 1900 that never was, so its serials from 61 on are one day ahead.
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

DECODED_SCHEMA = "source_file string, sheet_idx int, sheet_name string, row_idx bigint, " + (
    "cells array<struct<text:string,number:double,ts:timestamp_ntz>>"
)


def _is_date_format(code: str) -> bool:
    return bool(_DATE_CODE.search(_QUOTED.sub("", code)))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _serial_to_timestamp(serial: float, date1904: bool) -> dt.datetime:
    if date1904:
        base = EPOCH_1904
    else:
        base = EPOCH_1900 if serial >= 61 else EPOCH_1900 + dt.timedelta(days=1)
    stamp = base + dt.timedelta(days=serial)
    micros = round(stamp.microsecond / 1000) * 1000
    if micros == 1_000_000:
        return stamp.replace(microsecond=0) + dt.timedelta(seconds=1)
    return stamp.replace(microsecond=micros)


def _sheet_parts(pkg: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    book = ElementTree.fromstring(pkg.read("xl/workbook.xml"))
    pr = book.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ElementTree.fromstring(pkg.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    sheets = []
    for s in book.iter(f"{_MAIN}sheet"):
        target = targets[s.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        sheets.append((s.get("name"), part))
    return sheets, date1904


def _shared_strings(pkg: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in pkg.namelist():
        return []
    root = ElementTree.fromstring(pkg.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _date_styles(pkg: zipfile.ZipFile) -> list[bool]:
    if "xl/styles.xml" not in pkg.namelist():
        return []
    root = ElementTree.fromstring(pkg.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.iter(f"{_MAIN}numFmt"):
            custom[int(f.get("numFmtId"))] = _is_date_format(f.get("formatCode", ""))
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is None:
        return []
    out = []
    for xf in xfs.iter(f"{_MAIN}xf"):
        fid = int(xf.get("numFmtId", "0"))
        out.append(custom.get(fid, fid in BUILTIN_DATE_FORMATS))
    return out


def _cell_value(c, strings: list[str], date_styles: list[bool], date1904: bool):
    kind = c.get("t", "n")
    v = c.find(f"{_MAIN}v")
    raw = v.text if v is not None else None
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return None if node is None else (_text_of(node), None, None)
    if raw is None:
        return None
    if kind == "s":
        return (strings[int(raw)], None, None)
    if kind in ("str", "e"):
        return (raw, None, None)
    number = float(raw)
    style = int(c.get("s", "0"))
    if style < len(date_styles) and date_styles[style]:
        return (None, None, _serial_to_timestamp(number, date1904))
    return (None, number, None)


def decode_workbook(data: bytes) -> Iterator[tuple[int, str, int, list]]:
    """Every row of every sheet of one workbook, in sheet and row order."""
    with zipfile.ZipFile(io.BytesIO(data)) as pkg:
        sheets, date1904 = _sheet_parts(pkg)
        strings = _shared_strings(pkg)
        date_styles = _date_styles(pkg)
        for sheet_idx, (name, part) in enumerate(sheets):
            root = ElementTree.fromstring(pkg.read(part))
            data_node = root.find(f"{_MAIN}sheetData")
            next_row = 0
            for row in data_node.iter(f"{_MAIN}row") if data_node is not None else ():
                row_idx = int(row.get("r")) - 1 if row.get("r") else next_row
                while next_row < row_idx:
                    yield sheet_idx, name, next_row, []
                    next_row += 1
                cells: list = []
                for pos, c in enumerate(row.iter(f"{_MAIN}c")):
                    ref = _CELL_REF.match(c.get("r", "")) if c.get("r") else None
                    col = _column_index(ref.group(1)) if ref else pos
                    while len(cells) <= col:
                        cells.append(None)
                    cells[col] = _cell_value(c, strings, date_styles, date1904)
                yield sheet_idx, name, row_idx, cells
                next_row = row_idx + 1


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = [(path, *row) for row in decode_workbook(content)]
            yield pd.DataFrame(rows, columns=["source_file", "sheet_idx", "sheet_name", "row_idx", "cells"])


def read_workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files under ``folder`` (recursively), lock files excluded: ``path, content``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.filter(~name.startswith("~$")).select("path", "content")


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of every workbook in ``files`` (columns ``path``, ``content``).

    One file decodes in one task; files spread over tasks as the input is
    partitioned, one Arrow batch holding a few files.
    """
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)
