"""Bulk decoding of report workbooks into sheet rows.

Workbooks are read as binary files and decoded on the executors, one file per
task, with ``mapInPandas``: the first sheet only, shared and inline strings,
numbers as text, date-formatted numbers as ``YYYY-MM-DD HH:MM:SS``, blank rows
kept in the numbering. A file that cannot be decoded yields one row with its
error instead of failing the job. The output has the shape of ``sheet_rows``,
so every sheet job downstream runs unchanged.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SCAN_SCHEMA = "file string, row_idx long, cells array<string>, error string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EXCEL_EPOCH = datetime(1899, 12, 30)
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in styles.findall("m:numFmts/m:numFmt", _NS)
    }
    dated = set()
    xfs = styles.find("m:cellXfs", _NS)
    for i, xf in enumerate([] if xfs is None else xfs.findall("m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, "")).lower()
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and re.search(r"[ymdhs]", code)):
            dated.add(i)
    return dated


def decode_workbook(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows of a workbook's first sheet as (row_idx, cells); blank rows are ``[None]``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dated = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, list[str | None]] = {}
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        r = int(row.get("r")) - 1
        cells: list[str | None] = []
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _column_index(ref.group(1)) if ref else len(cells)
            kind, style = c.get("t", "n"), int(c.get("s", "0"))
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "n" and style in dated:
                stamp = _EXCEL_EPOCH + timedelta(days=float(v.text))
                value = stamp.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
            else:
                value = v.text
            cells.extend([None] * (col - len(cells)))
            cells.append(value)
        rows[r] = cells or [None]
    last = max(rows) if rows else -1
    return [(i, rows.get(i, [None])) for i in range(last + 1)]


def _decode_batches(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = posixpath.basename(path)
            try:
                for idx, cells in decode_workbook(bytes(content)):
                    out.append((name, idx, cells, None))
            except Exception as exc:  # an unreadable workbook becomes an error row
                out.append((name, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["file", "row_idx", "cells", "error"])


def scan_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook below ``folder`` whose name matches ``pattern``.

    Spark lists and reads the files (``binaryFile``), splitting them into
    partitions of bounded byte size; each task decodes its files one at a time,
    so decoding runs in parallel across files, and a workbook is bounded by the
    sheet size limit of the format.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decode_batches, SCAN_SCHEMA).withColumn("row_idx", F.col("row_idx").cast("long"))
